"""Lookback checkpoints (tails): each symbol's trailing rows needed to compute volatility terms for later dates.

The terms use row-based windows, so an illiquid symbol's lookback is unbounded in time and no date filter is safe. A
checkpoint *as of* a date holds exactly the required rows, regardless of age. Checkpoints are kept for every Monday and
the day after the last run. A daily run reads a checkpoint plus its own day; late rows are reprocessed from their Monday.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, explode
from barloom.operators import term_structure
from barloom.operators.calendar import shift_date
from barloom.session import materialize
from barloom.sources.scopes import Span
from barloom.sources.store import TableLayout, Store

# Returns `term_structure.build_input_rows` output for a date range and a DataFrame of symbols (None for all symbols).
InputReader = Callable[[Span, DataFrame | None], DataFrame]


class LookbackState:
    """A job's lookback checkpoints, stored under ``name`` and built from the rows that ``inputs`` returns."""

    def __init__(self, store: Store, name: str, inputs: InputReader):
        self.store = store
        self.name = name
        self.table = store.table(
            TableLayout(
                name, by=("as_of", "symbol"), folders=("as_of",), bucketed_by="symbol"
            )
        )
        self.marks = list(
            map(date.fromisoformat, store.read_note(name).get("marks", []))
        )
        self._inputs = inputs
        self._revised: tuple[date, DataFrame, DataFrame] | None = (
            None  # (start date, symbols, input rows)
        )

    def rows_for(
        self, first: date, last: date | None = None, symbols: DataFrame | None = None
    ) -> DataFrame:
        """Return input rows for a date range, with enough lookback that the terms match a full-history computation."""
        checkpoint = self._mark_for(first)
        input_df = self._inputs(Span(checkpoint, last), symbols)
        if checkpoint is None:
            return input_df
        lookback_df = (
            self.table.read(as_of=checkpoint)
            if symbols is None
            else self.table.read_keys(symbols, as_of=checkpoint)
        )
        return input_df.unionByName(lookback_df.drop("as_of"))

    def revise(
        self, changed_keys: DataFrame, first: date
    ) -> tuple[DataFrame, DataFrame]:
        """Update the checkpoints affected by ``changed_keys`` (``symbol``, ``is_minute``, ``date``).

        ``first`` is the earliest changed date. Returns the changed symbols' input rows and each symbol's affected
        date range, from ``stale_from`` to ``stale_until``.
        """
        symbols = changed_keys.select("symbol").distinct()
        input_df = materialize(
            term_structure.with_last_use(self.rows_for(first, symbols=symbols)),
            "term-inputs",
        )
        self._revised = self._mark_for(first) or date.min, symbols, input_df
        changed_df = input_df.join(
            changed_keys, ["symbol", "is_minute", "date"], "left_semi"
        )
        stale_ranges = aggregate(
            changed_df, ["symbol"], stale_from="min(date)", stale_until="max(last_use)"
        )
        if later_checkpoints := [
            checkpoint for checkpoint in self.marks if checkpoint > first
        ]:
            stale_keys = explode(
                stale_ranges,
                "as_of",
                term_structure.dates_in_range_sql(
                    later_checkpoints, "stale_from", "stale_until"
                ),
            )
            stale_keys = stale_keys.select("as_of", "symbol")
            lookback_df = term_structure.tails(input_df, later_checkpoints).join(
                stale_keys, stale_keys.columns, "left_semi"
            )
            self.table.replace_keys(lookback_df, stale_keys, as_of=later_checkpoints)
        return input_df, stale_ranges

    def advance(self, dates: Sequence[date]) -> None:
        """Add checkpoints for the Mondays of ``dates`` and the day after the last date, where they advance the state.

        Reuses the rows that ``revise`` materialized for its symbols, if they start early enough.
        """
        if not dates:
            return
        next_day = shift_date(max(dates), 1)
        if any(
            next_day <= checkpoint <= shift_date(next_day, 7)
            for checkpoint in self.marks
        ):
            return
        candidates = {next_day, *(day - timedelta(day.weekday()) for day in dates)}
        new_checkpoints = sorted(
            checkpoint
            for checkpoint in candidates
            if checkpoint > (self._mark_for(next_day) or date.min)
        )
        input_df = self.rows_for(new_checkpoints[0], max(dates))
        if self._revised and self._revised[0] < new_checkpoints[0]:
            _, symbols, revised_df = self._revised
            input_df = term_structure.with_last_use(
                input_df.join(symbols, "symbol", "left_anti")
            ).unionByName(revised_df)
        else:
            input_df = term_structure.with_last_use(input_df)
        self.table.replace(
            term_structure.tails(input_df, new_checkpoints), as_of=new_checkpoints
        )

        expired_checkpoints = [
            checkpoint for checkpoint in self.marks if checkpoint.weekday()
        ]
        self.marks = sorted(
            {*self.marks, *new_checkpoints}.difference(expired_checkpoints)
        )
        self.store.write_note(self.name, marks=self.marks)
        if expired_checkpoints:
            self.table.clear(as_of=expired_checkpoints)

    def _mark_for(self, day: date) -> date | None:
        return max(
            (checkpoint for checkpoint in self.marks if checkpoint <= day), default=None
        )
