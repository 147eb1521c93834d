"""A five-stage pipeline of ``barloom.llm`` operators that turns raw documents into training tokens.

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous one. All but the last
preserve their input columns, including extra ones. Texts are never truncated, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import language_id, queries, sentence_pieces
from barloom.llm.near_duplicates import deduplicate
from barloom.llm.secret_scan import redact_secrets
from barloom.llm.source_mix import apply_mix
from barloom.llm.tables import read_table
from barloom.session import materialize

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since an executor holds several copies of each batch.

    The setting is not restored, because a stage's plan is evaluated lazily after the stage returns.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents in a language found in the labelled data in ``data_dir``, and set ``lang`` to the prediction.

    Texts with no letters (including null and empty ones) or in an unknown language are dropped. A document's source
    is used as its host, and rows that share an id are kept or dropped together.
    """
    _use_small_batches(spark)
    model = language_id.fit_text_model(read_table(spark, data_dir, "documents"))
    return language_id.filter_identified(docs, model, host="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents transitively at 80% five-word shingle similarity and keep the smallest id in each cluster.

    Null and empty texts never match and are always kept. Rows that share an id are kept or dropped together.
    """
    _use_small_batches(spark)
    return deduplicate(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. Keep all rows, even duplicate, null or empty."""
    redacted = redact_secrets(docs, queries.build_secret_scanner(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that its source meets its target. Copies keep their ``doc_id``.

    Null and empty texts have zero weight but are sampled like any other. Rows sharing an id are sampled equally often.
    """
    return apply_mix(docs, queries.plan_training_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode all rows, including duplicates, as SentencePiece ids (none if null or empty) and check the round trip."""
    _use_small_batches(spark)
    return sentence_pieces.encode(docs, queries.load_piece_vocabulary())


STAGES = [
    ("language_id", filter_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each output as Parquet in scratch space."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
