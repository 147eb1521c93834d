"""Test source mix targets against exact rational arithmetic, and check the invariants of cube method sampling."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.source_mix import (
    LANDING_UNITS,
    apply_mix,
    assign_cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, index_by_key, documents, words


def compute_exact_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, Fraction(3, 2) * sizes.total()
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_plan_meets_targets(plan: dict, docs: dict, tolerance: float) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, row in docs.items():
        assert plan[doc_id]["size"] == len(words(row["text"]))
        assert (
            plan[doc_id]["taken"] == plan[doc_id]["copies"] * plan[doc_id]["size"]
            and 0 <= plan[doc_id]["copies"] <= 2
        )
        sizes[row["source"]] += plan[doc_id]["size"]
        sampled_sizes[row["source"]] += plan[doc_id]["taken"]
    targets = compute_exact_targets(sizes)
    for row in plan.values():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert all(
        abs(sampled_sizes[source] - target) <= tolerance * target
        for source, target in targets.items()
    )


def test_sample_plan_meets_targets(spark, medium_dir, sample_docs):
    assert_plan_meets_targets(
        index_by_key(queries.mixed_sources(spark, medium_dir)),
        index_by_key(sample_docs),
        tolerance=0.02,
    )


def test_skewed_source_across_blocks_is_balanced_and_deterministic(spark):
    sizes = np.random.default_rng(0).integers(0, 300, 1500)
    sources = ["hot"] * 900 + ["Z", "é", "\U0001f600", "￿", "", None] * 100
    docs = documents(
        spark, [*("w " * size for size in sizes), None], source=[*sources, "wordless"]
    )
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    plan = index_by_key(plan_mix(docs, weights, share=1.5, block_docs=48))
    assert_plan_meets_targets(plan, index_by_key(docs), tolerance=0.002)
    hot_rows = [row for row in plan.values() if row["source"] == "hot"]
    assert (
        abs(sum(row["copies"] - row["target"] / row["source_size"] for row in hot_rows))
        < 2
    )
    assert (
        index_by_key(
            plan_mix(docs.repartition(5, "text"), weights, share=1.5, block_docs=48)
        )
        == plan
    )


def test_flight_phase_preserves_totals_and_sampling_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    inclusion_probs = rng.uniform(0.1, 0.9, 60)
    sizes = np.append(rng.integers(0, 500, 55), [7] * 5)
    samples = []
    for _ in range(1500):
        flight_probs = run_flight_phase(inclusion_probs, sizes, rng)
        assert np.count_nonzero(flight_probs % 1) <= LANDING_UNITS
        assert [flight_probs.sum(), flight_probs @ sizes] == pytest.approx(
            [inclusion_probs.sum(), inclusion_probs @ sizes]
        )
        samples.append(run_landing_phase(flight_probs, sizes, rng))
    assert np.abs(np.mean(samples, axis=0) - inclusion_probs).max() < 0.06
    assert np.abs((np.array(samples) - inclusion_probs) @ sizes).mean() < 10


def test_apply_mix_replicates_and_drops_whole_rows(spark):
    texts = ["a b", "a b", "c", *EDGE_CASE_TEXTS]
    docs = documents(
        spark,
        texts,
        ids=[1, 1, None, *range(2, 12)],
        source=["twice"] * 3 + ["unweighted"] * 10,
    )
    weights = spark.createDataFrame(
        [("twice", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed = apply_mix(docs, plan_mix(docs, weights))
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 4, None: 2}
