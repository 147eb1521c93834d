"""Queries that run each corpus operator on a directory of tables with its production parameters."""

from __future__ import annotations

import hashlib
import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.frames import aggregate, with_columns, salted_lookup_join, select
from barloom.llm import (
    context_mixing,
    language_id,
    quality,
    sentence_pieces,
    source_mix,
    vector_codes,
    word_model,
)
from barloom.llm.license_scan import scan_licenses
from barloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from barloom.llm.packing import pack_documents, explode_pieces
from barloom.llm.randomness import fit_randomness_model, build_training_samples
from barloom.llm.secret_scan import SecretScanner, scan_secrets
from barloom.llm.tables import read_table
from barloom.llm.warc import Archive
from barloom.session import materialize, new_scratch_path

IS_HELD_OUT = "crc32(string(doc_id)) % 7 <=> 2"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# DuckDB equivalent of archived_pages.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER equal, page_id) END AS refers_to
    FROM payloads
    WINDOW equal AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""


def build_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Build a secret scanner trained with words from ``docs`` as non-random examples."""
    return SecretScanner(fit_randomness_model(build_training_samples(docs)))


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two copies per document."""
    return source_mix.plan_mix(
        docs, source_mix.assign_cyclic_weights(docs, (3, 1, 2)), share=1.5, max_copies=2
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_piece_vocabulary(
    tokenizer_dir: str | None = None,
) -> sentence_pieces.Vocabulary:
    """Load the 32,000-token SentencePiece vocabulary."""
    return sentence_pieces.load_vocabulary(
        get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a 0.85 similarity threshold, and whether it is retained."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the regex-matched spans, and all detected spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return scan_secrets(docs, build_secret_scanner(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(filter_spans("assign", "access", "hex")), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("random")).cast("long").alias("n_random"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected license, if any, with all matched phrases."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word and context-mixing models.

    One seventh of the documents are held out from training for both models.
    """
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.filter(f"NOT ({IS_HELD_OUT})")
    word_lm = word_model.fit_word_model(train_docs)
    context_scores = context_mixing.score_texts(
        docs, context_mixing.fit_context_model(train_docs)
    )
    context_scores = aggregate(
        context_scores.withColumnRenamed("doc_id", "id"),
        ["id"],
        bits="sum(bits)",
        n_bytes="sum(n_bytes)",
    )
    return select(
        word_model.score_words(docs, word_lm).join(
            context_scores, F.expr("doc_id <=> id")
        ),
        "doc_id",
        held_out=IS_HELD_OUT,
        n_tokens="n_tokens",
        n_known="n_known",
        train_tokens=f"{word_lm.tokens}L",
        base_score="log10_probability",
        score=f"-bits * {math.log10(2)}D",
        bits_per_byte="bits / n_bytes",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a scratch WARC archive, read them back and return each page's payload metadata."""
    archive = Archive(spark, new_scratch_path(spark, "warc")).write(
        read_table(spark, data_dir, "pages")
    )
    records = select(
        archive.records(),
        "record_id",
        "page_id",
        "record_type",
        holder="coalesce(refers_to, record_id)",
        payload_bytes="bigint(length(payload))",
        payload_digest="sha2(payload, 256)",
    )
    records = materialize(records, "archived-pages")
    responses = records.filter("record_type = 'response'")
    payloads = select(
        responses,
        "payload_bytes",
        "payload_digest",
        holder="record_id",
        refers_to="page_id",
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    revisits = revisits.join(materialize(payloads, "payloads"), "holder")
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, filter results, quality score and rule votes."""
    scored_docs = quality.score_quality(read_table(spark, data_dir, "documents"))
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_docs.select(
        "doc_id", *base_metrics, "base_failed", "kept", "quality", "votes"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on the document labels. Pages provide markup and a URL as additional signals; documents
    provide only their source.
    """
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_text_model(docs)
    pages = language_id.extract_page_features(read_table(spark, data_dir, "pages"))
    page_languages = language_id.identify_languages(
        pages, model, host="host", declared="declared"
    )
    doc_languages = language_id.identify_languages(docs, model, host="source")
    return doc_languages.unionByName(
        page_languages.withColumnRenamed("doc_id", "page_id"), allowMissingColumns=True
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_training_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), load_piece_vocabulary(tokenizer_dir)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position and checksum of each document piece."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    pieces = with_columns(explode_pieces(sequences), ids_crc32="crc32(ids)")
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to 16 indexes into 64-entry codebooks, with its error and the total error for its label.

    Null labels form a single group, and a total that overflows 64 bits is null.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    codes = with_columns(
        materialize(vector_codes.encode_vectors(vectors, codebooks, "label"), "codes"),
        label="struct(label)",
    )
    label_errors = aggregate(
        codes,
        ["label"],
        label_error="try_cast(sum(CAST(error AS DECIMAL(19, 0))) AS BIGINT)",
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    result = with_columns(
        salted_lookup_join(codes, label_errors, ["label"]),
        code="lower(hex(code))",
        codebooks_sha256=repr(digest),
    )
    return result.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
