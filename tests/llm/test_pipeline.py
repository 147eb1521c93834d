"""End-to-end pipeline tests, with one synthetic test case injected for each stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from barloom.llm import queries, tables
from barloom.llm.sentence_pieces import decode
from barloom.llm.tables import read_table
from tests.llm.made_up import (
    replace_random_words,
    make_pairs_with_shared_passage,
    generate_words,
)


def test_every_stage_takes_effect_with_broadcast_disabled(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    original = generate_words("original", 300)
    filler = " ".join(generate_words("leak", 100))
    injected_texts = {
        9001: "12345 67890 ... !!!",
        9002: " ".join(original),
        9003: " ".join(replace_random_words(original, 0, 3)),
        9004: f"{filler} password = made-up-4-the-test",
    }
    sample_df = read_table(spark, small_dir, "documents")
    rows = [
        (doc, text, None, "a small source", len(text))
        for doc, text in injected_texts.items()
    ]
    sample_df.union(spark.createDataFrame(rows, sample_df.schema)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.filter("NOT round_trips").isEmpty()
    decoded_counts = Counter(
        map(tuple, decode(encoded_df, queries.load_piece_vocabulary()).collect())
    )
    assert {row: count for row, count in decoded_counts.items() if row[0] > 9000} == {
        (9002, injected_texts[9002]): 2,
        (9004, f"{filler} password = [REDACTED]"): 2,
    }
    assert (
        set(decoded_counts.values()) == {1, 2}
        and len(decoded_counts) > 0.7 * sample_df.count()
    )


def test_drops_near_duplicates_among_many_docs_with_shared_passage(spark, small_dir):
    # Each pair has Jaccard similarity 0.806. With these seeds, other documents sort between the two in every LSH tree.
    docs, pairs = make_pairs_with_shared_passage(
        spark, [9, 11, 17, 39, 58, 148, 180, 203], own=12, others_own=range(60, 88)
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    dropped_df = docs.select("doc_id").exceptAll(deduplicated_df.select("doc_id"))
    assert {row.doc_id for row in dropped_df.collect()} == {
        duplicate_id for _, duplicate_id in pairs
    }
