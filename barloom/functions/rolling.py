"""Rolling-window formulas for both completed bars and partial (still forming) bars.

Every rolling statistic has two parts: a *carried* value that a window function computes from the preceding rows, and
a scalar expression that combines it with the current row. For example, a 20-day mean is the carried sum of 19 closes
plus today's close, divided by 20. Carried values do not change intraday, so they are computed once per day and
reused for every cutoff::

    days = Formulas("day", inputs=["c"])
    days.define("close_20DMA", days.mean("c", 20))
    days.over_series(daily, ["close_20DMA"], "PARTITION BY symbol ORDER BY date")

The available history may start later than the series. The ``<grain>_rows`` column holds its row count, including
the current row, and a carried value whose lookback exceeds it is trimmed to null.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from barloom.functions.frames import select, struct
from barloom.functions.numeric import double, double_array_literal, simple_return

_IDENTIFIER_PATTERN = re.compile(r"\w+")
_NO_FRAME = ""


@dataclass(frozen=True)
class _ColumnDefinition:
    """A column's SQL expression, its dependencies (``reads``) and the first row at which it is defined (``warmup``).

    Window functions have a ``frame``. Carried values have a ``trim`` template that limits ``{value}`` to the
    available history.
    """

    sql: str
    reads: tuple[str, ...]
    warmup: int
    frame: str | None = None
    trim: str | None = None


class Formulas:
    """A registry of named column definitions over one ordered series, derived from the ``inputs`` columns."""

    def __init__(self, grain: str, inputs: Sequence[str]):
        self.grain = grain
        self.inputs = tuple(inputs)
        self.rows = f"{grain}_rows"
        self.state = f"{grain}_state"
        self._columns: dict[str, _ColumnDefinition] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._columns

    # Defining formulas. The statistic methods return SQL for use in a definition.

    def define(self, name: str, sql: str) -> str:
        """Define a column from inputs and earlier definitions, and return its name."""
        deps = self._reads(sql)
        self._columns[name] = _ColumnDefinition(sql, deps, self._warmup(*deps))
        return name

    def define_with_gap(self, name: str, sql: str, value: str) -> None:
        """Define a statistic and ``<name>_diff``, the relative difference of ``value`` from it."""
        self.define(f"{name}_diff", simple_return(value, self.define(name, sql)))

    def lag(self, column: str, rows: int = 1) -> str:
        """Return SQL for ``column`` lagged by ``rows`` rows."""
        return self._carry(
            f"{column}_lag{rows}", f"lag({column}, {rows})", reach=rows, frame=_NO_FRAME
        )

    def change(self, column: str, rows: int = 1) -> str:
        """Return SQL for the simple return over ``rows`` rows."""
        return simple_return(column, self.lag(column, rows))

    def sum(self, column: str, rows: int) -> str:
        """Return SQL for the rolling sum of the last ``rows`` values, which is null if any value is null."""
        preceding = self._earlier("sum", self._null_as_nan(column), rows - 1)
        return f"({self._carry(f'{column}_total{rows}', f'nanvl({preceding}, NULL)')} + {column})"

    def sum_of_sums(self, column: str, rows: int, num_windows: int) -> str:
        """Return SQL for the sum over ``num_windows`` adjacent windows, where ``column`` is a sum of ``rows`` rows.

        Spark recomputes a sliding frame for every row, so a few lags are much cheaper than one long frame.
        """
        if num_windows == 1:
            return column
        preceding = " + ".join(
            self.lag(column, rows * k) for k in range(num_windows - 1, 0, -1)
        )
        return f"({self._carry(f'{column}_times{num_windows}', preceding)} + {column})"

    def mean(self, column: str, rows: int) -> str:
        """Return SQL for the rolling mean of the last ``rows`` values, which is null if any value is null."""
        return f"({self.sum(column, rows)} / {rows})"

    def stddev(self, column: str, rows: int, parts: int = 1) -> str:
        """Return SQL for the sample standard deviation of the last ``rows`` values; exactly 0 if all are equal.

        The preceding rows are aggregated in ``parts`` equal frames and combined, which is cheaper than one long frame.
        """
        frame_size, remainder = divmod(rows - 1, parts)
        if remainder:
            raise ValueError(
                f"{rows - 1} earlier rows do not split into {parts} equal parts"
            )

        def aggregate_frames(agg_fn: str) -> list[str]:
            latest = self._earlier(agg_fn, self._null_as_nan(column), frame_size)
            return [
                latest,
                *(self.lag(latest, frame_size * k) for k in range(1, parts)),
            ]

        sums = aggregate_frames("sum")
        within_var = f"({' + '.join(aggregate_frames('var_pop'))}) / {parts}"
        between_terms = [
            f"pow(({a} - {b}) / {rows - 1}, 2)" for a, b in combinations(sums, 2)
        ]
        variance = self._carry(
            f"{column}_variance{rows}",
            f"nanvl({' + '.join([within_var, *between_terms])}, NULL)",
        )
        # The mean of identical values must equal that value exactly, which a floating-point sum does not guarantee.
        exact_mean = (
            f"if({variance} = 0, {self.lag(column)}, ({' + '.join(sums)}) / {rows - 1})"
        )
        preceding_mean = self._carry(f"{column}_centre{rows}", exact_mean)
        return f"sqrt({variance} + pow({column} - {preceding_mean}, 2) / {rows})"

    def max(self, column: str, rows: int) -> str:
        """Return SQL for the rolling maximum of the last ``rows`` values."""
        preceding = self._earlier("max", column, rows - 1)
        return f"if({column} > {preceding}, {column}, {preceding})"

    def min(self, column: str, rows: int) -> str:
        """Return SQL for the rolling minimum of the last ``rows`` values."""
        preceding = self._earlier("min", column, rows - 1)
        return f"if({column} < {preceding}, {column}, {preceding})"

    def weighted_sum(self, label: str, column: str, weights: Sequence[float]) -> str:
        """Return SQL for a weighted sum over the available history, where ``weights[k]`` applies at lag ``k``.

        ``column`` may be null only during its warm-up period; those rows do not contribute to the sum.
        """
        warmup = self._warmup(column)
        history = f"slice(reverse({{value}}), 1, greatest({self.rows} - {warmup}, 0))"
        terms = f"transform({history}, (x, age) -> x * {double_array_literal(weights[1:])}[age])"
        values = self._earlier("collect_list", column, len(weights) - 1)
        preceding = self._carry(
            label, values, trim=f"aggregate({terms}, 0D, (total, x) -> total + x)"
        )
        return f"({preceding} + {double(weights[0])} * if({self.rows} >= {warmup}, {column}, 0D))"

    # Evaluating formulas. ``series`` is always a ``PARTITION BY ... ORDER BY ...`` window specification.

    def over_series(
        self, rows: DataFrame, names: Sequence[str], series: str
    ) -> DataFrame:
        """Add the columns in ``names`` to a series of completed bars."""
        columns = {name: self._expand(name, self._trimmed) for name in names}
        return select(self._with_windows(rows, names, series), *rows.columns, **columns)

    def with_state(
        self, rows: DataFrame, names: Iterable[str], series: str, **extra_windows: str
    ) -> DataFrame:
        """Add a row number and a ``state`` struct of the carried values for ``names`` to completed bars.

        ``extra_windows`` are additional window expressions over the series, evaluated without a separate pass.
        """
        carried = self._carried(names)
        state = (
            struct(**{name: self._untrimmed(name) for name in carried})
            if carried
            else struct(self.rows)
        )
        output_cols = dict.fromkeys([*rows.columns, *extra_windows, self.rows])
        return select(
            self._with_windows(rows, carried, series, **extra_windows),
            *output_cols,
            **{self.state: state},
        )

    def trimmed_state(self, names: Iterable[str]) -> str:
        """Return SQL for the ``state`` struct trimmed to the history length in the ``<grain>_rows`` column."""
        fields = {
            name: self._trimmed(name, f"{self.state}.{name}")
            for name in self._carried(names)
        }
        return struct(**fields) if fields else self.state

    def forming(self, name: str, source: str = "") -> str:
        """Return SQL for a column of a partial bar, using its trimmed ``state`` and ``source``-prefixed inputs."""
        return self._expand(name, lambda field: f"{self.state}.{field}", source)

    def forming_inputs(self, names: Iterable[str]) -> list[str]:
        """Return the input columns required to compute ``names`` for a partial bar."""
        return [
            name
            for name in self._behind(names, through_carried=False)
            if name in self.inputs
        ]

    def reach(self, names: Iterable[str]) -> int:
        """Return the lookback of ``names``: the number of preceding rows they depend on."""
        return self._warmup(*self._behind(names, through_carried=True)) - 1

    def _reads(self, sql: str) -> tuple[str, ...]:
        return tuple(
            token
            for token in _IDENTIFIER_PATTERN.findall(sql)
            if token in self or token in self.inputs
        )

    def _warmup(self, *names: str) -> int:
        return max(
            (self._columns[name].warmup for name in names if name in self), default=1
        )

    def _carry(
        self,
        label: str,
        sql: str,
        reach: int = 0,
        frame: str | None = None,
        trim: str | None = None,
    ) -> str:
        name = f"_{self.grain}_{label}"
        deps = self._reads(sql)
        warmup = 1 if trim else self._warmup(*deps) + reach
        trim = trim or f"if({self.rows} >= {warmup}, {{value}}, NULL)"
        self._columns[name] = _ColumnDefinition(sql, deps, warmup, frame, trim)
        return name

    def _earlier(self, agg_fn: str, column: str, rows: int) -> str:
        frame = f"ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING"
        return self._carry(
            f"{column}_{agg_fn}{rows}", f"{agg_fn}({column})", rows, frame
        )

    def _null_as_nan(self, column: str) -> str:
        """Replace nulls with NaN so they propagate through aggregates, avoiding a second aggregate to count nulls."""
        return self.define(f"{column}_or_nan", f"coalesce({column}, double('NaN'))")

    def _behind(self, names: Iterable[str], through_carried: bool) -> list[str]:
        """Return ``names`` and their transitive dependencies in definition order, ignoring names from other series."""
        required = {name for name in names if name in self}
        for name, column in reversed(self._columns.items()):
            if name in required and (through_carried or not column.trim):
                required.update(column.reads)
        return [name for name in (*self.inputs, *self._columns) if name in required]

    def _carried(self, names: Iterable[str]) -> list[str]:
        deps = self._behind(names, through_carried=False)
        return [name for name in deps if name in self and self._columns[name].trim]

    def _substitute(self, name: str, resolve: Callable[[str], str]) -> str:
        column = self._columns[name]
        return _IDENTIFIER_PATTERN.sub(
            lambda m: resolve(m[0]) if m[0] in column.reads else m[0], column.sql
        )

    def _expand(
        self, name: str, resolve_carried: Callable[[str], str], source: str = ""
    ) -> str:
        """Recursively inline a definition down to inputs and carried values, so one projection computes everything."""
        if name in self.inputs:
            return source + name
        if self._columns[name].trim:
            return resolve_carried(name)
        return f"({self._substitute(name, lambda dep: self._expand(dep, resolve_carried, source))})"

    def _untrimmed(self, name: str) -> str:
        is_window = self._columns[name].frame is not None
        return name if is_window else f"({self._substitute(name, self._untrimmed)})"

    def _trimmed(self, name: str, value: str | None = None) -> str:
        return self._columns[name].trim.format(value=value or self._untrimmed(name))

    def _window_input(self, name: str) -> str:
        """Expand a column for use in a window function. Lags are null before the series starts, so need no trimming."""
        return self._expand(
            name,
            lambda dep: (
                dep if self._columns[dep].frame == _NO_FRAME else self._trimmed(dep)
            ),
        )

    def _with_windows(
        self, rows: DataFrame, names: Iterable[str], series: str, **extra_windows: str
    ) -> DataFrame:
        """Add the window columns that ``names`` depend on, using one pass over the series per dependency depth."""
        if self.rows not in rows.columns:
            extra_windows[self.rows] = f"row_number() OVER ({series})"
        windows_by_depth = {1: extra_windows}
        depth = dict.fromkeys(self.inputs, 0)
        for name in self._behind(names, through_carried=True):
            if name in self.inputs:
                continue
            column = self._columns[name]
            depth[name] = max(depth[dep] for dep in column.reads)
            if column.frame is not None:
                depth[name] += 1
                window_fn = self._substitute(name, self._window_input)
                windows_by_depth.setdefault(depth[name], {})[
                    name
                ] = f"{window_fn} OVER ({series} {column.frame})"
        for _, windows in sorted(windows_by_depth.items()):
            rows = select(rows, "*", **windows)
        return rows
