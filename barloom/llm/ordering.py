"""Utilities for processing documents in id order, partitioned by id range to bound the work per task."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.frames import repartition_for_compute

RANGE_ROWS = 1024

_MAX_RANGES = 2**17
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class IdRanges:
    """Contiguous ``doc_id`` ranges. Range 0 starts at ``smallest`` (possibly null), and the others at ``starts``.

    Unlike Spark's range partitioning, the boundaries depend only on the ids, so they are deterministic across runs
    and clusters.
    """

    smallest: int | None
    starts: list[int]

    @classmethod
    def of(cls, docs: DataFrame, rows_per_range: int = RANGE_ROWS) -> IdRanges:
        """Build ranges of about ``rows_per_range`` documents, or more if there would be over 131,072 ranges.

        Only the ids are read. A hash-based sample of at most about two million ids is collected to the driver.
        """
        row_count, min_id = docs.select(
            F.count("*"), F.min(F.struct("doc_id"))["doc_id"]
        ).first()
        sample_modulus = max(
            rows_per_range // _SAMPLES_PER_RANGE,
            row_count // (_MAX_RANGES * _SAMPLES_PER_RANGE),
            1,
        )
        sampled_ids = (
            docs.select("doc_id")
            .dropna()
            .filter(F.pmod(F.xxhash64("doc_id"), sample_modulus) == 0)
            .distinct()
        )
        return cls(
            min_id,
            sampled_ids.toArrow()["doc_id"]
            .sort()[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
            .to_pylist(),
        )

    def number(self, doc_id: Column) -> Column:
        """Return the index of the range containing ``doc_id``, using binary search."""
        steps = F.lit(
            [2**bit for bit in reversed(range(len(self.starts).bit_length() or 1))]
        )

        def advance(index: Column, step: Column) -> Column:
            return F.when(self.opening(index + step) <= doc_id, index + step).otherwise(
                index
            )

        return F.aggregate(steps, F.lit(0), advance)

    def opening(self, index: Column) -> Column:
        """Return the smallest id in the range at ``index``."""
        return F.get(
            F.from_json(
                F.lit(json.dumps([self.smallest, *self.starts])), "array<bigint>"
            ),
            index,
        )


def with_next_row(
    texts: DataFrame, rows_per_range: int = RANGE_ROWS, **derived_cols: Column
) -> DataFrame:
    """Add ``derived_cols`` to rows of ``doc_id`` and ``text``, plus a ``next`` struct holding the following row.

    Rows are ordered by id (nulls first), then by text, and the last row wraps around to the first. Rows with a range's
    smallest id are replicated to the previous range, so texts are shuffled once and ``derived_cols`` are computed once.
    """
    ranges = IdRanges.of(texts, rows_per_range)
    doc_id = F.col("doc_id")
    is_range_start = doc_id.eqNullSafe(ranges.opening(F.col("home")))
    replicated = texts.withColumn("home", ranges.number(doc_id))
    replicated = replicated.withColumn(
        "is_lent",
        F.explode(
            F.when(is_range_start, F.lit([False, True])).otherwise(F.lit([False]))
        ),
    )
    with_range = replicated.withColumn(
        "range", F.expr(f"pmod(home - int(is_lent), {len(ranges.starts) + 1})")
    )
    row_cols = ["doc_id", "text", *derived_cols]
    window = Window.partitionBy("range").orderBy("is_lent", "doc_id", "text")
    paired = (
        repartition_for_compute(with_range, "range")
        .withColumns(derived_cols)
        .withColumn("next", F.lead(F.struct(*row_cols)).over(window))
    )
    return paired.filter("NOT is_lent").select(*row_cols, "next")
