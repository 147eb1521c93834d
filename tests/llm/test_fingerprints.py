"""Tests that compare scaled sketches with the exact shingle sets they approximate."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barloom.llm import fingerprints
from barloom.llm.fingerprints import (
    estimate_collection_containment,
    fingerprint,
    fingerprint_documents,
    sketch,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    replace_random_words,
    generate_words,
    words,
)


def shingles(text: str | None) -> set:
    tokens = words((text or "").lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def test_unscaled_sketch_keeps_all_shingles_and_can_be_downsampled(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 4000))]
    docs = documents(spark, texts)
    unscaled = fingerprint_documents(docs, scale=1).withColumn(
        "thinned", fingerprints.downsample_sketch(F.col("sketch"), 8)
    )
    assert not re.search(
        "Python|InArrow|Pandas",
        unscaled._jdf.queryExecution().executedPlan().toString(),
    )
    unscaled, scaled = index_by_key(unscaled), index_by_key(
        fingerprint_documents(docs, scale=8)
    )
    for doc_id, text in enumerate(texts):
        assert len(unscaled[doc_id]["sketch"]) == len(shingles(text))
        assert (
            scaled[doc_id]["sketch"]
            == unscaled[doc_id]["thinned"]
            == [h for h in sorted(unscaled[doc_id]["sketch"]) if h < 2**60]
        )
    assert unscaled[4]["sketch"] == unscaled[5]["sketch"]
    assert len(scaled[len(EDGE_CASE_TEXTS)]["sketch"]) == pytest.approx(500, rel=0.15)


def test_estimates_jaccard_and_containment_for_equal_and_skewed_lengths(spark):
    book = generate_words("book", 50_000)
    half_quoted = book[900:1900] + generate_words("own", 1000)
    pairs = [
        (book[:4000], replace_random_words(book[:4000], 0, 200)),
        (half_quoted, book),
        ([], []),
        ([], book),
    ]
    texts = [(" ".join(left), " ".join(right)) for left, right in pairs]
    df = spark.createDataFrame(texts, "a string, b string")
    a, b = fingerprint(df.a), fingerprint(df.b)
    actual = df.select(
        fingerprints.estimate_jaccard(a, b),
        fingerprints.estimate_containment(a.sketch, b.sketch),
    ).collect()
    for (left, right), estimates in zip(
        (map(shingles, pair) for pair in texts[:2]), actual
    ):
        exact = len(left & right) / len(left | right), len(left & right) / len(left)
        assert tuple(estimates) == pytest.approx(exact, abs=0.07)
    assert list(map(tuple, actual[2:])) == [(1, None), (0, None)]


def test_texts_with_empty_sketches_match_only_if_tokens_are_equal(spark):
    texts = [
        ("red fox", "blue whale"),
        ("red fox", "Red  fox"),
        ("red fox", None),
        ("", None),
    ]
    df = spark.createDataFrame(texts, "a string, b string")
    a = fingerprint(df.a, scale=2**40)
    b = fingerprint(df.b, scale=2**40)
    assert [
        similarity
        for (similarity,) in df.select(fingerprints.estimate_jaccard(a, b)).collect()
    ] == [0, 1, 0, 1]


@pytest.mark.parametrize("count", [214, 1, 0])
def test_next_document_and_version_similarity_use_only_fingerprints(
    spark, scattered, count
):
    def compute_jaccard(left: dict, right: dict) -> float:
        intersection = set(left["sketch"]) & set(right["sketch"])
        union = {*left["sketch"], *right["sketch"]}
        return 1 if left == right else len(intersection) / max(len(union), 1)

    texts = [
        *(" ".join(generate_words(i // 4, i)) for i in range(200)),
        *EDGE_CASE_TEXTS,
        "b",
        "a",
        "twin",
        "twin",
    ][:count]
    ids = [
        *(2**63 - 1 - i // 2 for i in range(200)),
        *range(-5, 5),
        None,
        None,
        7,
        7,
    ][:count]
    paired_df = fingerprints.compare_with_next(
        documents(spark, texts, ids), range_rows=16
    )
    rows = (
        fingerprints.compare_with_version(paired_df, "next_text").toArrow().to_pylist()
    )

    sorted_docs = sorted(
        (doc_id is not None, doc_id, text or "") for doc_id, text in zip(ids, texts)
    )
    expected = [
        (*doc[1:], next_doc[2])
        for doc, next_doc in zip(sorted_docs, sorted_docs[1:] + sorted_docs[:1])
    ]
    assert Counter(
        (row["doc_id"], row["text"], row["next_text"]) for row in rows
    ) == Counter(expected)
    fingerprint_by_text = {row["text"]: row["fingerprint"] for row in rows}
    for row in rows:
        assert (row["fingerprint"], row["next_text_fingerprint"]) == (
            fingerprint_by_text[row["text"]],
            fingerprint_by_text[row["next_text"]],
        )
        assert (
            row["near_next"]
            == row["near_next_text"]
            == compute_jaccard(row["fingerprint"], row["next_text_fingerprint"])
        )


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    tokens = generate_words(0, 2000)
    first, second, expected = (
        sketch(F.lit(" ".join(chunk)))
        for chunk in (tokens[:1004], tokens[1000:], tokens)
    )
    assert (
        spark.range(1)
        .select(fingerprints.merge_sketches(first, second) == expected)
        .first()[0]
    )


def test_estimates_collection_containment(spark):
    parts = [generate_words(seed, 1000) for seed in range(4)]
    collection = fingerprint_documents(documents(spark, map(" ".join, parts[:2] * 2)))
    query_docs = documents(
        spark,
        [*map(" ".join, [parts[0][100:400], parts[1] + parts[2], parts[3]]), None],
    )
    actual = index_by_key(
        estimate_collection_containment(fingerprint_documents(query_docs), collection)
    )
    assert [actual[doc_id]["containment"] for doc_id in range(4)] == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        None,
    ]
