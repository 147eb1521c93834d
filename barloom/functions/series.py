"""Per-symbol time series of bars, split into overlapping segments when a series is too long for one task.

A cleaned half-hour series grows by only 3,300 rows a year and normally needs no splitting. Finer bars or a very long
history can exceed a task's capacity, though. An operator therefore declares its lookback and lookahead in rows, runs
on ``segments`` with that much overlap, and gets whole-series aggregates from ``with_totals``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barloom.functions.frames import (
    UNBOUNDED_FRAME,
    aggregate,
    with_columns,
    explode,
    repartition_for_memory,
    comma_join,
    salted_lookup_join,
    select,
)
from barloom.functions.ranking import partition_by_range, with_positions
from barloom.session import estimate_size_bytes, materialize

SEGMENT_ROWS = 2**17  # About 40 years of half-hour bars
_SURELY_SHORT_BYTES = 8 * 2**20

Transform = Callable[..., Mapping[str, np.ndarray]]


@dataclass(frozen=True)
class Series:
    """Bars uniquely keyed by ``symbol`` and ``ts``. ``segment_rows`` caps the rows per segment, excluding overlap."""

    bars: DataFrame
    segment_rows: int | None = None

    @classmethod
    def of(cls, bars: DataFrame, source: DataFrame | None = None) -> Series:
        """Create a series that is segmented only if a symbol has more than ``SEGMENT_ROWS`` rows.

        ``source``, the data before cleaning, is checked first because it can rule that out cheaply.
        """

        def has_long_symbol(rows: DataFrame) -> bool:
            return (
                not aggregate(rows, ["symbol"], rows="count(*)")
                .filter(f"rows > {SEGMENT_ROWS}")
                .isEmpty()
            )

        dfs_to_check = [bars] if source is None else [source, bars]
        is_long = estimate_size_bytes(dfs_to_check[0]) >= _SURELY_SHORT_BYTES and all(
            map(has_long_symbol, dfs_to_check)
        )
        return cls(bars, SEGMENT_ROWS if is_long else None)

    @property
    def keys(self) -> list[str]:
        return ["symbol", "segment"] if self.segment_rows else ["symbol"]

    @property
    def order(self) -> str:
        """The ``PARTITION BY ... ORDER BY ...`` clause for windows over ``segments``."""
        return f"PARTITION BY {comma_join(self.keys)} ORDER BY ts"

    def segments(self, *columns: str, before: int = 0, after: int = 0) -> DataFrame:
        """Return ``columns`` with each bar's zero-based ``row`` index and the ``length`` of its series.

        Each segment also includes ``before`` preceding and ``after`` following rows as overlap. Every row is marked
        ``owned`` in exactly one segment.
        """
        bars = select(self.bars, "symbol", "ts", *columns)
        if not self.segment_rows:
            row_expr = f"row_number() OVER ({self.order}) - 1"
            length_expr = f"count(*) OVER ({self.order} {UNBOUNDED_FRAME})"
            return with_columns(
                repartition_for_memory(bars, "symbol"),
                row=row_expr,
                length=length_expr,
                owned="true",
            )
        ranked_df = with_positions(
            partition_by_range(bars, ["symbol"], ["ts"]), ["symbol"], ["ts"]
        )
        indexed_df = select(
            ranked_df, *bars.columns, row="position - 1", length="group_size"
        )
        first_row = f"greatest(row - {after}, 0)"
        last_row = f"least(row + {before}, length - 1)"
        segment_ids = f"sequence({first_row} div {self.segment_rows}, {last_row} div {self.segment_rows})"
        exploded_df = with_columns(
            explode(indexed_df, "segment", segment_ids),
            owned=f"segment = row div {self.segment_rows}",
        )
        return repartition_for_memory(exploded_df, *self.keys)

    def with_totals(
        self, rows: DataFrame, by: Sequence[str] = (), **agg_exprs: str
    ) -> DataFrame:
        """Add aggregates to every row, grouped by symbol and any ``by`` columns across all segments."""
        keys = ["symbol", *by]
        if not self.segment_rows:
            return with_columns(
                rows,
                **{
                    name: f"{sql} OVER (PARTITION BY {comma_join(keys)})"
                    for name, sql in agg_exprs.items()
                },
            )
        materialized_df = materialize(rows, "segments")
        return salted_lookup_join(
            materialized_df, aggregate(materialized_df, keys, **agg_exprs), keys
        )

    def transform(
        self, rows: DataFrame, value: str, func: Transform, added_schema: str, *by: str
    ) -> DataFrame:
        """Apply a NumPy function to each segment's ``value`` column and append the columns in ``added_schema``.

        ``by`` splits a segment into several series. NaN results become null.
        """

        def transform_segment(segment: pa.Table) -> pa.Table:
            segment = segment.sort_by("ts")
            for name, column in func(segment[value].to_numpy()).items():
                segment = segment.append_column(
                    name, pa.array(column, mask=np.isnan(column))
                )
            return segment

        return rows.groupBy(*self.keys, *by).applyInArrow(
            transform_segment,
            StructType([*rows.schema, *StructType.fromDDL(added_schema)]),
        )

    def summarize(
        self, rows: DataFrame, value: str, func: Transform, columns: str
    ) -> DataFrame:
        """Aggregate each segment into the declared ``columns``. ``func`` takes its ``value`` and ``owned`` arrays."""

        def summarize_segment(segment: pa.Table) -> pa.Table:
            segment = segment.sort_by("ts")
            summary = pa.table(
                func(segment[value].to_numpy(), segment["owned"].to_numpy())
            )
            return summary.add_column(
                0, "symbol", pa.repeat(segment["symbol"][0], len(summary))
            )

        input_df = rows.select(*self.keys, "ts", value, "owned")
        return input_df.groupBy(*self.keys).applyInArrow(
            summarize_segment, f"symbol string, {columns}"
        )
