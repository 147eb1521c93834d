"""DataFrame helpers that accept SQL expression strings, plus shared deduplication, join and partitioning utilities."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import round_half_even
from barloom.session import (
    get_broadcast_threshold,
    get_parallelism,
    estimate_size_bytes,
    estimate_input_partitions,
    get_shuffle_partitions,
    underfills_cores,
)

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

PORTION_BYTES = 4 * 2**20
_MAX_PARTITIONS_PER_CORE = 128
_SALTS_PER_PARTITION = 4
_MAX_BROADCAST_BYTES = 8 * 2**20
_MAX_BROADCAST_ROWS = 500_000


def comma_join(items: Iterable[object]) -> str:
    """Join SQL expressions with commas."""
    return ", ".join(map(str, items))


def array(items: Iterable[object]) -> str:
    """Return SQL for an array of expressions."""
    return f"array({comma_join(items)})"


def struct(*columns: str, **fields: object) -> str:
    """Return SQL for a struct of columns and aliased expressions."""
    return f"struct({comma_join([*columns, *_alias_expressions(fields)])})"


def _alias_expressions(columns: dict[str, object]) -> list[str]:
    return [f"{sql} AS `{name}`" for name, sql in columns.items()]


def select(rows: DataFrame, /, *columns: str, **exprs: str) -> DataFrame:
    """Select ``columns``, followed by aliased SQL expressions."""
    return rows.selectExpr(*columns, *_alias_expressions(exprs))


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(agg_exprs)))


def explode(rows: DataFrame, name: str, array_expr: str) -> DataFrame:
    """Explode ``array_expr`` into the column ``name``, keeping all existing columns."""
    return rows.selectExpr("*", f"explode({array_expr}) AS {name}")


def inline(rows: DataFrame, array_expr: str) -> DataFrame:
    """Explode an array of structs and add their fields as columns, keeping all existing columns."""
    return rows.selectExpr("*", f"inline({array_expr})")


def with_columns_no_pushdown(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add expensive columns without letting predicate pushdown copy their expressions into downstream filters."""
    return inline(rows.drop(*exprs), array([struct(**exprs)]))


def latest_per_key(rows: DataFrame, keys: Sequence[str], *version: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version``. Tied rows must be exact duplicates.

    This is an aggregation, so each task deduplicates map-side before the shuffle. With a single version column, each
    value column is aggregated separately, which lets Spark use hash aggregation and prune unused columns.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if len(version) == 1:
        return aggregate(
            rows, keys, **{name: f"max_by({name}, {version[0]})" for name in value_cols}
        )
    return aggregate(
        rows, keys, _row=f"max_by({struct(*value_cols)}, {struct(*version)})"
    ).selectExpr(*keys, "_row.*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, count: int
) -> DataFrame:
    """Keep the first ``count`` rows of each group and add their row number as ``position``.

    Spark applies the limit within each task before the shuffle, so a large group is never shuffled in full.
    """
    ranked = with_columns(
        rows,
        position=f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY {order_by})",
    )
    return ranked.filter(f"position <= {count:d}")


def salted_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, which must have one row per key, using salting to handle key skew.

    Each lookup row is replicated only for the salt values that occur with its key. Adaptive query execution (AQE)
    cannot handle this skew: it does not split a join whose other side was just aggregated on the same keys.
    """
    hash_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if dtype in ("bigint", "int", "string", "date", "timestamp_ntz")
    ]
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salted = with_columns(
        rows, _salt=f"pmod(xxhash64({comma_join(hash_cols)}), {num_salts})"
    )
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def salted_join(
    rows: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    by: str,
    num_salts: int = 32,
) -> DataFrame:
    """Inner-join ``rows`` to the much smaller ``small_df``, salting the join keys with a hash of the column ``by``.

    If the estimated size of ``small_df`` is within the broadcast threshold, broadcast it instead to avoid a shuffle.
    """
    if estimate_size_bytes(small_df) <= get_broadcast_threshold(small_df.sparkSession):
        return rows.join(F.broadcast(small_df), list(keys))
    replicated = explode(small_df, "_salt", f"sequence(0, {num_salts - 1})")
    return (
        with_columns(rows, _salt=f"pmod(hash({by}), {num_salts})")
        .join(replicated, [*keys, "_salt"])
        .drop("_salt")
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the source files of ``rows`` are small. Otherwise the join shuffles as usual."""
    return (
        F.broadcast(rows) if estimate_size_bytes(rows) <= _MAX_BROADCAST_BYTES else rows
    )


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Count the rows of a narrow DataFrame and add a broadcast hint if the count is low.

    Spark overestimates small results read from large files, and only sees their size after shuffling the other side.
    """
    return (
        F.broadcast(rows)
        if get_broadcast_threshold(rows.sparkSession) > 0
        and rows.count() <= _MAX_BROADCAST_ROWS
        else rows
    )


def round_doubles(rows: DataFrame, places: int, but: Iterable[str] = ()) -> DataFrame:
    """Round all double columns half to even, excluding those listed in ``but``."""
    double_cols = [
        name for name, dtype in rows.dtypes if dtype == "double" and name not in but
    ]
    return with_columns(
        rows, **{name: round_half_even(f"`{name}`", places) for name in double_cols}
    )


def ensure_min_partitions(documents: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing. Large or streaming inputs are unchanged."""
    if documents.isStreaming or not underfills_cores(documents):
        return documents
    return documents.repartition(get_parallelism(documents.sparkSession))


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before compute-intensive work, such as many window functions or a large explode.

    AQE sizes the partitions of a large input, but would coalesce a small input onto only one or two cores.
    """
    return (
        rows.repartition(get_parallelism(rows.sparkSession), *keys)
        if underfills_cores(rows)
        else rows.repartition(*keys)
    )


def repartition_for_memory(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before memory-intensive work, such as a chain of sorts.

    AQE sizes partitions by compressed bytes and would assign millions of rows to a task. This targets a few MB of
    input per task, so a larger input produces more tasks rather than larger ones.
    """
    spark = rows.sparkSession
    num_splits = estimate_input_partitions(rows, PORTION_BYTES)
    if num_splits == 1:
        return repartition_for_compute(rows, *keys)
    max_partitions = max(
        _MAX_PARTITIONS_PER_CORE * get_parallelism(spark), get_shuffle_partitions(spark)
    )
    return rows.repartition(
        min(
            math.ceil(num_splits / get_parallelism(spark)) * get_parallelism(spark),
            max_partitions,
        ),
        *keys,
    )
