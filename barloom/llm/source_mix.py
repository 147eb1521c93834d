"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

Upsampling a source by 1.3 includes every document once, and a second time with probability 0.3. Independent Bernoulli
sampling would miss the target by a few long documents. Instead, the *flight phase* randomly updates three inclusion
probabilities at a time, along the direction that preserves the expected word and document counts, until one of them
reaches 0 or 1. Each step has zero mean, so every document keeps its inclusion probability. Once at most
``LANDING_UNITS`` are undecided, the *landing phase* rounds them jointly.

Large sources run the flight phase in blocks. Undecided documents are regrouped into fewer blocks on each iteration, so
no task has to hold an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.frames import aggregate, with_columns
from barloom.functions.ranking import partition_by_range, with_positions
from barloom.llm.expressions import WHITESPACE
from barloom.llm.tables import join_to_documents, materialize_for_join, select_texts
from barloom.session import materialize

LANDING_UNITS = 12

_PROBABILITY_TOLERANCE = 1e-12
# Imbalance tolerated by the landing phase: in words, as a fraction of the mean undecided document; and in documents.
_WORD_SLACK, _DOCUMENT_SLACK = 0.02, 0.5


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources_df = docs.selectExpr(
        "0 AS corpus", "source IS NULL AS unnamed", "string(source) AS source"
    ).distinct()
    order_cols = ["unnamed", "source"]
    ranked_df = with_positions(
        partition_by_range(sources_df, ["corpus"], order_cols), ["corpus"], order_cols
    )
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("position") - 1) % len(cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    block_docs: int = 4096,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix of ``share`` times the corpus word count.

    ``weights_df`` has a ``weight`` per ``source``. Sources without a weight contribute nothing, and null counts as a
    source. Each source is capped at ``max_copies`` times its size, and the shortfall is redistributed by weight.
    The output has ``doc_id``, ``source``, ``size`` in words (0 for null text), ``source_size``, the source's
    ``target``, ``copies`` and ``taken`` (sampled words). Rows with the same id and source count as one document.
    The plan is deterministic for a given ``seed``, regardless of input partitioning. Extra columns are ignored, and
    empty input returns an empty plan.
    """
    if block_docs < 4 * LANDING_UNITS:
        raise ValueError(f"block_docs must be at least {4 * LANDING_UNITS}")
    word_count = F.regexp_count("text", F.lit(f"[^{WHITESPACE}]+"))
    texts_df = select_texts(docs, F.col("source").cast("string").alias("source"))
    sizes_df = materialize(
        texts_df.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size")),
        "document-sizes",
    )
    targets_df = materialize_for_join(
        _compute_source_targets(
            sizes_df, weights_df, share, max_copies
        ).withColumnRenamed("source", "name"),
        "targets",
    )
    pending_df = sizes_df.join(targets_df, F.expr("source <=> name")).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "coalesce(try_divide(target, source_size), 0D) AS copies",
        f"xxhash64(doc_id, source, {seed:d}) AS lot",
        f"ceil(documents / {block_docs}) AS blocks",
    )

    decided_dfs = []
    while not decided_dfs or not pending_df.isEmpty():
        blocks = with_columns(pending_df, block="pmod(lot, blocks)").groupBy(
            "source", "block"
        )
        sampled_df = materialize(
            blocks.applyInArrow(_sample_balanced_block, pending_df.schema),
            "balanced-sample",
        )
        decided_dfs.append(sampled_df.filter("copies % 1 = 0"))
        pending_df = with_columns(
            sampled_df.filter("copies % 1 > 0"),
            blocks=f"ceil(blocks * {LANDING_UNITS} / {block_docs})",
        )
    plan_df = with_columns(
        reduce(DataFrame.union, decided_dfs),
        copies="bigint(copies)",
        taken="bigint(copies) * size",
    )
    return plan_df.drop("lot", "blocks")


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to the plan, dropping rows with zero copies."""
    copies_df = materialize_for_join(
        plan_df.select("doc_id", "source", "copies").filter("copies <> 1"), "copies"
    )
    joined_df = join_to_documents(docs, copies_df, "doc_id", "source")
    return joined_df.selectExpr("inline(array_repeat(doc, int(coalesce(copies, 1))))")


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return ``documents``, ``source_size`` and ``target`` per source.

    Targets are allocated by water-filling: the level (words per unit of weight) is raised until the budget is met.
    """
    totals_df = aggregate(
        sizes_df, ["source"], documents="count(*)", source_size="sum(size)"
    )
    max_weights_df = aggregate(
        weights_df.withColumnRenamed("source", "name"),
        ["name"],
        weight="double(max(weight))",
    )
    sources_df = totals_df.join(max_weights_df, F.expr("source <=> name"), "left").drop(
        "name"
    )
    sources_df = with_columns(
        sources_df, weight="greatest(weight, 0D)", cap=f"{max_copies:d} * source_size"
    )
    sources_df = materialize(sources_df, "sources")

    level, next_level = -1.0, 0.0
    while next_level is not None and next_level > level:
        level = next_level
        is_capped = F.col("cap") <= next_level * F.col("weight")
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        next_level = sources_df.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
    return sources_df.withColumn(
        "target", F.least(F.col("cap").cast("double"), level * F.col("weight"))
    )


def _sample_balanced_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on one block, followed by the landing phase if it is the source's only block."""
    block = block.drop_columns("block").sort_by(
        [("lot", "ascending"), ("doc_id", "ascending")]
    )
    num_blocks = block["blocks"][0].as_py()
    sizes = block["size"].to_numpy()
    rng = np.random.default_rng([abs(block["lot"][0].as_py()), num_blocks])
    base_copies, probs = np.divmod(block["copies"].to_numpy(), 1)
    probs = run_flight_phase(probs, sizes, rng)
    if num_blocks == 1:
        probs = run_landing_phase(probs, sizes, rng)
    return block.set_column(
        block.column_names.index("copies"), block.field("copies"), [base_copies + probs]
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round inclusion probabilities to 0 or 1 until at most ``LANDING_UNITS`` are undecided.

    Preserves their sum, their size-weighted sum and the expected value of each.
    """
    undecided = np.flatnonzero(probs % 1).tolist()
    probs, sizes = probs.tolist(), sizes.tolist()
    while len(undecided) > LANDING_UNITS:
        active_units = [undecided.pop() for _ in range(3)]
        a, b, c = (sizes[unit] for unit in active_units)
        # The cross product of (1, 1, 1) and the sizes spans the null space of the two constraints.
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        updates = [
            (probs[unit], delta)
            for unit, delta in zip(active_units, direction)
            if delta
        ]
        step_bounds = [
            sorted((-prob / delta, (1 - prob) / delta)) for prob, delta in updates
        ]
        min_step = max(low for low, _ in step_bounds)
        max_step = min(high for _, high in step_bounds)
        step = min_step if rng.random() * (max_step - min_step) < max_step else max_step
        for unit, delta in zip(active_units, direction):
            probs[unit] += step * delta
            if _PROBABILITY_TOLERANCE < probs[unit] < 1 - _PROBABILITY_TOLERANCE:
                undecided.append(unit)
            else:
                probs[unit] = round(probs[unit])
    return np.array(probs, float)


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a joint rounding of the undecided probabilities, weighted by likelihood with a penalty for imbalance."""
    undecided = np.flatnonzero(probs % 1)
    if not len(undecided):
        return probs
    prob, size = probs[undecided], sizes[undecided]
    roundings = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    word_error = (roundings - prob) @ size / (_WORD_SLACK * max(size.mean(), 1))
    document_error = (roundings - prob).sum(axis=1) / _DOCUMENT_SLACK
    log_weights = (
        roundings @ np.log(prob / (1 - prob)) - (word_error**2 + document_error**2) / 2
    )
    rounded = probs.copy()
    rounded[undecided] = roundings[
        np.argmax(log_weights + rng.gumbel(size=len(roundings)))
    ]
    return rounded
