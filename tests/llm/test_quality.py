"""Test text statistics against a Python reference, and the label model against known accuracies and held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from barloom.llm import queries
from barloom.llm.quality import Rule, fit_label_model, score_quality
from barloom.llm.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    generate_words,
    words,
)


def reference_text_stats(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens),
    }


def test_sample_stats_match_reference_and_verdicts_match_held_out_labels(
    spark, medium_dir, sample_docs
):
    verdicts = index_by_key(queries.quality_verdicts(spark, medium_dir))
    for doc_id, row in index_by_key(sample_docs).items():
        assert reference_text_stats(row["text"]).items() <= verdicts[doc_id].items()
    labels = (
        read_table(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    outcomes = [
        (verdicts[doc_id]["kept"], is_good)
        for doc_id, is_good in labels
        if not verdicts[doc_id]["base_failed"]
    ]
    assert np.mean([is_kept for is_kept, is_good in outcomes if is_good]) > 0.98
    assert np.mean([is_kept for is_kept, is_good in outcomes if not is_good]) < 0.1


def test_edge_case_texts_match_reference_stats_and_are_rejected(spark):
    phrase = " ".join(generate_words("phrase", 9))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{phrase} x\n{phrase}",
        phrase,
        "a a a a a a a a a",
        "a a a a a a a a",
        "l\r\nl\nl\r\n<#>",
    ]
    verdicts = index_by_key(score_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert (
            reference_text_stats(text).items() <= verdicts[doc_id].items()
            and not verdicts[doc_id]["kept"]
        )


def test_rejection_requires_multiple_failed_rules(spark):
    clean = [generate_words(doc_id, 200) for doc_id in range(100)]
    # Deliberately degraded so that several quality rules fail.
    degraded = [[f"{word.upper()}!!" for word in tokens] for tokens in clean[:15]]
    unpunctuated = [word.rstrip(".") for word in clean[0]]
    verdicts = index_by_key(
        score_quality(
            documents(spark, map(" ".join, [unpunctuated, *clean, *degraded]))
        )
    )
    assert verdicts[0]["votes"].count(-1) == 1
    assert [verdicts[doc_id]["kept"] for doc_id in range(116)] == [True] * 101 + [
        False
    ] * 15


def test_label_model_recovers_accuracies(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.95, 0.9, 0.8, 0.7, 0.55]
    accuracy_on_bad = [0.7, 0.9, 0.6, 0.85, 0.5]
    is_good = rng.random(40_000) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random((40_000, 5)) < 0.8
    )
    votes_df = spark.createDataFrame(pd.DataFrame(votes, columns=list("abcde")))
    model = fit_label_model(
        votes_df, [Rule(name, name, (1, 1), (0, 1)) for name in "abcde"]
    )
    estimated = [model.share_good, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert estimated == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.025
    )
