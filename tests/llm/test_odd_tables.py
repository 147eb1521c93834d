"""Tests for every query and stage on an empty table and on one with nulls, duplicates and column name collisions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barloom.llm import queries
from barloom.llm.fingerprints import fingerprint_documents
from barloom.llm.tables import read_table
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_words, words

TEXT = " ".join(generate_words(0, 100))
# 13 rows with 12 distinct IDs (including null); one ID is duplicated.
IDS = [*range(10), 10, 10, None]
TEXTS = [*EDGE_CASE_TEXTS, TEXT, TEXT, TEXT]
LABELS = [None, *["en"] * 12]


def compute_fingerprints(spark, folder):
    return fingerprint_documents(read_table(spark, folder, "documents"))


EXPECTED_ROW_COUNTS = {
    queries.near_duplicate_groups: 11,
    queries.secret_findings: 13,
    queries.license_findings: 13,
    queries.language_model_scores: 12,
    queries.archived_pages: 13,
    queries.quality_verdicts: 13,
    queries.languages: 26,
    queries.mixed_sources: 12,
    queries.piece_ids: 13,
    compute_fingerprints: 13,
}

# Maps a query to an output column and a function that computes its expected value from the input text.
EXPECTED_VALUES = {
    queries.near_duplicate_groups: ("kept", lambda text: text != "one two three"),
    queries.secret_findings: ("spans", lambda text: ""),
    queries.license_findings: ("matches", lambda text: []),
    queries.language_model_scores: ("n_tokens", lambda text: len(words(text)) + 1),
    queries.archived_pages: ("payload_bytes", lambda text: len((text or "").encode())),
    queries.quality_verdicts: ("n_words", lambda text: len(words(text))),
    queries.mixed_sources: ("size", lambda text: len(words(text))),
    queries.piece_ids: ("round_trips", lambda text: True),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables") / request.param
    docs = documents(spark, TEXTS, IDS, lang=LABELS, source=LABELS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = docs.filter(F.lit(request.param == "odd"))
    docs.write.parquet(f"{folder}/documents.parquet")
    pages = docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    pages.write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_query_returns_expected_rows(spark, folder, query):
    rows = query(spark, str(folder)).toArrow()
    assert rows.num_rows == (EXPECTED_ROW_COUNTS[query] if folder.name == "odd" else 0)
    if rows.num_rows and query in EXPECTED_VALUES:
        column, expected_fn = EXPECTED_VALUES[query]
        actual = dict(zip(rows[0].to_pylist(), rows[column].to_pylist()))
        assert [actual[doc] for doc in range(len(EDGE_CASE_TEXTS))] == list(
            map(expected_fn, EDGE_CASE_TEXTS)
        )


def test_packing_includes_every_document(spark, folder):
    pieces = queries.packed_pieces(spark, str(folder))
    assert pieces.filter("start = 0").count() == (
        len(IDS) if folder.name == "odd" else 0
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_returns_expected_rows(spark, folder, stage):
    docs = read_table(spark, str(folder), "documents")
    result_df = stage(spark, docs, str(folder))
    rows = result_df.toArrow()
    assert result_df.dtypes == docs.dtypes
    assert set(rows["a.b"].to_pylist()) == ({"mine"} if folder.name == "odd" else set())
    output_counts = Counter(rows["doc_id"].to_pylist())
    input_counts = Counter(IDS if folder.name == "odd" else [])
    if stage is corpus_pipeline.filter_known_languages:
        assert (
            [output_counts[doc] for doc in (0, 1, 2)] == [0, 0, 0]
            and output_counts[10] in (0, 2)
            and output_counts[9] == input_counts[9]
        )
    elif stage is corpus_pipeline.mix_sources:
        assert all(
            output_counts[doc] in (0, count, 2 * count)
            for doc, count in input_counts.items()
        )
    else:
        dropped_counts = Counter(
            [5] if stage is corpus_pipeline.drop_near_duplicates else []
        )
        assert output_counts == input_counts - dropped_counts and set(
            rows["text"].to_pylist()
        ) <= set(TEXTS)


def test_tokenize_stage_round_trips_every_row(spark, folder):
    rows = corpus_pipeline.tokenize(
        spark, read_table(spark, str(folder), "documents"), str(folder)
    ).toArrow()
    assert Counter(rows["doc_id"].to_pylist()) == Counter(
        IDS if folder.name == "odd" else []
    )
    assert all(rows["round_trips"].to_pylist())
