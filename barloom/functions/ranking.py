"""Exact ranks and percentiles within groups of any size.

A window function sorts an entire group in one task. This module range-partitions the rows instead, so a large group
spans many tasks. A row's position is its position within its partition plus its group's size in all earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import (
    CUMULATIVE_FRAME,
    aggregate,
    array,
    with_columns,
    comma_join,
    select,
)
from barloom.functions.numeric import double, safe_divide
from barloom.session import materialize


def partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``.

    The boundaries are sampled, so the result is materialized to give all consumers the same partitioning.
    """
    return materialize(
        with_columns(
            df.repartitionByRange(*keys, *order_by), _range="spark_partition_id()"
        ),
        "ranges",
    )


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Add ``position`` (cumulative ``weight`` per group) and ``group_size`` to the output of ``partition_by_range``.

    ``keys`` must not be null, and the ascending ``order_by`` columns must be unique within each group.
    """
    partition_by = f"PARTITION BY {comma_join(keys)}"
    offsets = select(
        aggregate(df, [*keys, "_range"], size=f"sum({weight})"),
        *keys,
        "_range",
        _offset=f"sum(size) OVER ({partition_by} ORDER BY _range) - size",
        group_size=f"sum(size) OVER ({partition_by})",
    )
    running_sum = f"sum({weight}) OVER ({partition_by}, _range ORDER BY {comma_join(order_by)} {CUMULATIVE_FRAME})"
    return with_columns(
        df.join(offsets, [*keys, "_range"]), position=f"_offset + {running_sum}"
    ).drop("_range", "_offset")


def describe_small(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the same statistics as ``describe`` in a single aggregation, for groups known to fit in one task."""
    percentiles_expr = (
        f"percentile(value, {array(double(percent / 100) for percent in percentiles)})"
    )
    return aggregate(
        df.filter("value IS NOT NULL"),
        keys,
        n="count(*)",
        mean="avg(value)",
        std="stddev_samp(value)",
        minimum="min(value)",
        **{
            f"p{percent}": f"{percentiles_expr}[{i}]"
            for i, percent in enumerate(percentiles)
        },
        maximum="max(value)",
    )


def describe(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Summarize non-null ``value`` per group: count, mean, sample stddev, min, max, exact interpolated percentiles."""
    value_counts = aggregate(
        df.filter("value IS NOT NULL"), [*keys, "value"], copies="count(*)"
    )
    partitioned = partition_by_range(value_counts, keys, ["value"])
    means = aggregate(partitioned, keys, mean="sum(value * copies) / sum(copies)")

    def percentile_expr(percent: int) -> str:
        index = f"{double(percent / 100)} * (group_size - 1)"
        lower, upper = (
            f"min(value) FILTER (WHERE position > {round_fn}({index}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + min({index} % 1) * ({upper} - {lower})"

    return aggregate(
        with_positions(partitioned, keys, ["value"], weight="copies").join(
            means, list(keys)
        ),
        keys,
        n="sum(copies)",
        mean="min(mean)",
        std=f"sqrt({safe_divide('sum(pow(value - mean, 2) * copies)', 'sum(copies) - 1')})",
        minimum="min(value)",
        **{f"p{percent}": percentile_expr(percent) for percent in percentiles},
        maximum="max(value)",
    )
