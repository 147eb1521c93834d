"""Point-in-time features for every symbol and cutoff, computed with one shuffle, one sort and no look-ahead.

At 11:00 the latest "daily" bar covers only 09:30 to 11:00. Joining a cutoff to the completed day would leak future
data, and rebuilding the history for every cutoff would multiply the data by a thousand. Instead:

1. each half-hour bar gets running aggregates for its hour and day, and the cutoffs at which it is the latest bar;
2. bars roll up into completed hours and hours into completed days, each nesting its source rows in a small array, and
   windows over the completed rows supply the state that indicators carry over from earlier rows;
3. the days are exploded into one row per cutoff, where row-level arithmetic adds the partial hour and day.

Long calendars are split into blocks that overlap by the lookback, which bounds the work per task regardless of the
length of a symbol's history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.clock import SLOTS_PER_DAY
from barloom.functions.frames import (
    CUMULATIVE_FRAME,
    with_columns,
    repartition_for_compute,
    explode,
    inline,
    comma_join,
    select,
    struct,
)
from barloom.functions.rolling import Formulas
from barloom.operators.calendar import Calendar, filter_date_range
from barloom.operators.indicators import HALF_HOURLY, HOURLY, lookback_formulas
from barloom.operators.labels import HOURLY_PATHS, PATH_DAYS, PATH_WEEKDAYS

# Columns that describe the latest bar before a cutoff. `aligned_ts` is the latest bar start time, within that bar's
# clock hour, that falls exactly on a half-hour boundary.
_LAST_BAR = {
    "bar_ts": "ts",
    "aligned_ts": "aligned_ts",
    "alert_price": "c",
    "vw": "vw",
    "n": "n",
    "day": "day(date)",
    "month": "month(date)",
}
_PARTIAL_BAR_AGGREGATES = {"o": "first(o)", "h": "max(h)", "l": "min(l)", "v": "sum(v)"}
PARTIAL_BAR_COLUMNS = tuple(
    f"{grain}_{field}" for grain in ("hour", "day") for field in _PARTIAL_BAR_AGGREGATES
)


@dataclass(frozen=True)
class HistoryWindow:
    """A cutoff's lookback window, which starts at midnight ``days`` before its date and requires ``min_bars`` bars.

    Each task handles up to ``block_days`` days of a symbol's cutoffs. This setting does not affect results.
    """

    days: int
    min_bars: int = 1
    block_days: int = 730

    @property
    def daily(self) -> Formulas:
        """The daily formulas, sized to cover the full lookback window."""
        return lookback_formulas(self.days)

    @property
    def grains(self) -> tuple[Formulas, ...]:
        """The half-hourly, hourly and daily formulas."""
        return HALF_HOURLY, HOURLY, self.daily


LIVE_HISTORY = HistoryWindow(days=70)
TRAINING_HISTORY = HistoryWindow(days=112, min_bars=100)


def features_at_cutoffs(
    session_bars: DataFrame,
    calendar: Calendar,
    history: HistoryWindow,
    feature_names: Sequence[str],
) -> DataFrame:
    """Compute ``feature_names``, returning one row per symbol and cutoff with enough history.

    A feature is an indicator, one of ``PARTIAL_BAR_COLUMNS``, ``history_bars``, or the latest bar's ``bar_ts``,
    ``alert_price``, ``vw``, ``n``, ``day`` or ``month``. Each uses only the cutoff's lookback window. The latest
    bar may be stale, so a halted symbol still produces rows until too few bars remain in the window.
    """
    states = CutoffStates(calendar, history, feature_names).of(session_bars)
    return select(
        states,
        "symbol",
        "cutoff",
        **{name: feature_sql(name, history) for name in feature_names},
    )


def features_at_bar_close(
    session_bars: DataFrame,
    calendar: Calendar,
    history: HistoryWindow,
    feature_names: Sequence[str],
) -> DataFrame:
    """Like ``features_at_cutoffs``, but use the close time of each bar that closes within the calendar as the cutoff."""
    extended_calendar = replace(
        calendar, start=calendar.start - timedelta(minutes=clock.SLOT_MINUTES)
    )
    states = CutoffStates(
        extended_calendar, history, ["bar_ts", *feature_names], until_next_bar=False
    ).of(session_bars)
    close_time = f"bar.bar_ts + INTERVAL {clock.SLOT_MINUTES} MINUTES"
    features = select(
        states,
        "symbol",
        cutoff=close_time,
        **{name: feature_sql(name, history) for name in feature_names},
    )
    day_end = clock.slot_cutoff(
        f"((unix_date(to_date(cutoff)) + 1) * {SLOTS_PER_DAY} - 1)"
    )
    start = clock.datetime_literal(calendar.start)
    end = clock.datetime_literal(calendar.end)
    return features.filter(f"cutoff >= {start} AND cutoff <= least({end}, {day_end})")


def feature_sql(name: str, history: HistoryWindow) -> str:
    """Return the SQL expression that computes a feature from ``CutoffStates`` rows."""
    for formulas in history.grains:
        if name in formulas:
            return formulas.forming(name, source="bar.")
    if name == "history_bars":
        return "bigint(bar_rows)"
    if name in _LAST_BAR or name in PARTIAL_BAR_COLUMNS:
        return f"bar.{name}"
    raise ValueError(f"unknown feature {name!r}")


@dataclass(frozen=True)
class CutoffStates:
    """Builds one row per ``symbol`` and ``cutoff``, with the state structs ``feature_sql`` needs to compute ``names``.

    The rows are narrow, so they are cheap to join before the wide projection. With ``paths``, each row also has the
    ``path`` of future hourly bars, which is used for labels and never for features.

    With ``by_date``, the output is partitioned by date, ready to be written. That shuffle runs before the daily rows
    are exploded, when they are a fraction of the size of the resulting features.
    """

    calendar: Calendar
    history: HistoryWindow
    names: Sequence[str]
    paths: bool = False
    until_next_bar: bool = True
    by_date: bool = False

    def of(self, session_bars: DataFrame) -> DataFrame:
        """Compute the cutoff states from session bars."""
        days = self._finished_days(
            self._finished_hours(self._half_hours(self._blocks(session_bars)))
        )
        return self._unroll(self._per_cutoff_date(days))

    @property
    def _last_day(self) -> int:
        """The offset in days from the calendar's first date to its last."""
        return (self.calendar.last - self.calendar.first).days

    @property
    def _keys(self) -> list[str]:
        return (
            ["symbol", "block"]
            if self._last_day >= self.history.block_days
            else ["symbol"]
        )

    def _series(self, order_by: str, *extra_keys: str) -> str:
        return (
            f"PARTITION BY {comma_join([*self._keys, *extra_keys])} ORDER BY {order_by}"
        )

    def _so_far(self, order_by: str, *extra_keys: str) -> str:
        return f"OVER ({self._series(order_by, *extra_keys)} {CUMULATIVE_FRAME})"

    def _blocks(self, session_bars: DataFrame) -> DataFrame:
        """Replicate each bar into the blocks whose cutoffs need it, then repartition."""
        lookback_start = self.calendar.first - timedelta(self.history.days)
        if self.paths:
            bars = filter_date_range(
                session_bars, lookback_start, self.calendar.last + timedelta(PATH_DAYS)
            )
        else:
            bars = filter_date_range(session_bars, lookback_start, None).filter(
                f"t < {clock.to_epoch_millis(self.calendar.end)}"
            )
        if "block" in self._keys:
            day_offset = (
                f"datediff(date, {clock.datetime_literal(self.calendar.first)})"
            )
            first_block = f"greatest({day_offset} - {PATH_DAYS if self.paths else 0}, 0) div {self.history.block_days}"
            last_block = f"least({day_offset} + {self.history.days}, {self._last_day}) div {self.history.block_days}"
            bars = explode(bars, "block", f"sequence({first_block}, {last_block})")
        return repartition_for_compute(bars, *self._keys)

    def _served_slots(self) -> dict[str, str]:
        """Return SQL for the first and last slot at which a bar is the latest one, based on the next bar's time."""
        bar_slot = clock.slot_after("date", "hour", "minute")
        lower_bounds = [bar_slot, clock.slot_at_or_after(self.calendar.start)]
        upper_bounds = [
            (
                f"{clock.slot_after('next_date', 'next_hour', 'next_minute')} - 1"
                if self.until_next_bar
                else bar_slot
            ),
            f"(unix_date(date) + {self.history.days + 1}) * {SLOTS_PER_DAY} - 1",
            clock.slot_at_or_before(self.calendar.end),
        ]
        if "block" in self._keys:
            block_start_day = f"int({clock.epoch_day(self.calendar.first)} + block * {self.history.block_days})"
            lower_bounds.append(f"{block_start_day} * {SLOTS_PER_DAY}")
            upper_bounds.append(
                f"({block_start_day} + {self.history.block_days}) * {SLOTS_PER_DAY} - 1"
            )
        return {
            "from_slot": f"greatest({comma_join(lower_bounds)})",
            "to_slot": f"least({comma_join(upper_bounds)})",
        }

    def _half_hours(self, bars: DataFrame) -> DataFrame:
        """Add each bar's indicator state, running hourly and daily aggregates, and slot range."""
        window_spec = self._series("date, hour, t")
        lead_columns = {
            f"next_{part}": f"lead({part}) OVER ({window_spec})"
            for part in ("date", "hour", "minute")
        }
        windows = {
            "hour": self._so_far("t", "date", "hour"),
            "day": self._so_far("hour, t", "date"),
        }
        return with_columns(
            HALF_HOURLY.with_state(bars, self.names, window_spec, **lead_columns),
            ends_day="NOT next_date <=> date",
            ends_hour="NOT (next_date <=> date AND next_hour = hour)",
            **self._served_slots(),
            **{
                f"{grain}_{name}": f"{sql} {window}"
                for grain, window in windows.items()
                for name, sql in _PARTIAL_BAR_AGGREGATES.items()
            },
            aligned_ts=f"max(if(t % {clock.SLOT_MINUTES * clock.MINUTE_MILLIS} = 0, ts, NULL)) {windows['hour']}",
            bars_before=f"first(bar_rows) {windows['day']} - 1",
        )

    def _finished_hours(self, bars: DataFrame) -> DataFrame:
        """Roll up to completed hours by keeping each hour's last bar, nesting the ``bars`` with a non-empty slot range."""
        fields = [
            name
            for name in self.names
            if name in _LAST_BAR or name in PARTIAL_BAR_COLUMNS
        ]
        fields += [
            name
            for formulas in self.history.grains
            for name in formulas.forming_inputs(self.names)
        ]
        values = struct(**{name: _LAST_BAR.get(name, name) for name in ["c", *fields]})
        bar_struct = struct("from_slot", "to_slot", "bar_rows", "bar_state", bar=values)
        bars_expr = f"collect_list(if(from_slot <= to_slot, {bar_struct}, NULL)) {self._so_far('t', 'date', 'hour')}"
        columns = [
            *self._keys,
            "date",
            "hour",
            "ends_hour",
            "ends_day",
            "bars_before",
            "c",
            *PARTIAL_BAR_COLUMNS,
        ]
        hours = select(bars, *columns, bars=bars_expr).filter("ends_hour")
        return HOURLY.with_state(hours, self.names, self._series("date, hour"))

    def _finished_days(self, hours: DataFrame) -> DataFrame:
        """Roll up to completed days by keeping each date's last hour, nesting the ``hours`` with a non-empty slot range."""
        running_window = self._so_far("hour", "date")
        aggregations = {
            "hours": f"collect_list(if(size(bars) > 0, struct(bars, hour_rows, hour_state), NULL)) {running_window}",
            "hours_before": f"first(hour_rows) {running_window} - 1",
            "from_slot": f"min(array_min(bars.from_slot)) {running_window}",
            "to_slot": f"max(array_max(bars.to_slot)) {running_window}",
        }
        if self.paths:
            step = HOURLY_PATHS.step(
                "date", "hour * 60", o="hour_o", h="hour_h", l="hour_l", c="c"
            )
            aggregations["steps"] = f"collect_list({step}) {running_window}"
        daily_formulas = self.history.daily
        days = select(
            hours,
            *self._keys,
            "date",
            "ends_day",
            "bars_before",
            *daily_formulas.inputs,
            **aggregations,
        ).filter("ends_day")
        return daily_formulas.with_state(days, self.names, self._series("date"))

    def _per_cutoff_date(self, days: DataFrame) -> DataFrame:
        """Explode each day into the trading dates in its slot range; ``skipped`` counts the rows before each lookback."""
        window_spec = self._series("date")
        row_offsets = struct(
            day="unix_date(date)",
            bars="bars_before",
            hours="hours_before",
            days="day_rows - 1",
        )
        context_columns = {
            "recent": f"collect_list({row_offsets}) OVER ({window_spec} RANGE {self.history.days} PRECEDING)",
            "served": f"sequence({clock.slot_day('from_slot')}, {clock.slot_day('to_slot')})",
        }
        if self.paths:
            # A cutoff date is no later than the next day with bars, so its path ends at most five rows ahead.
            frame = f"ROWS BETWEEN CURRENT ROW AND {PATH_WEEKDAYS + 1} FOLLOWING"
            context_columns["later"] = (
                f"collect_list(steps) OVER ({window_spec} {frame})"
            )
        cutoff_date = "date_from_unix_date(cutoff_day)"
        dates = explode(
            select(days, "symbol", "hours", "day_rows", "day_state", **context_columns),
            "cutoff_day",
            "served",
        )
        dates = dates.filter(self.calendar.is_trading_day(cutoff_date))
        if self.paths:
            dates = HOURLY_PATHS.with_path(
                dates, "flatten(later)", clock.weekday_number(cutoff_date)
            )
        return with_columns(
            dates,
            skipped=f"filter(recent, d -> d.day >= cutoff_day - {self.history.days})[0]",
        )

    def _unroll(self, dates: DataFrame) -> DataFrame:
        """Explode days into hours, bars and slots, trimming the state at each grain to the lookback window."""
        days = self._trim(dates, self.history.daily, "skipped.days")
        hours = inline(
            days.hint("rebalance", "cutoff_day") if self.by_date else days, "hours"
        )
        bars = inline(self._trim(hours, HOURLY, "skipped.hours"), "bars")
        bars = self._trim(bars, HALF_HOURLY, "skipped.bars")
        first_slot = f"greatest(from_slot, cutoff_day * {SLOTS_PER_DAY})"
        last_slot = f"least(to_slot, (cutoff_day + 1) * {SLOTS_PER_DAY} - 1)"
        eligible_bars = bars.filter(
            f"{first_slot} <= {last_slot} AND bar_rows >= {self.history.min_bars}"
        )
        return with_columns(
            explode(eligible_bars, "slot", f"sequence({first_slot}, {last_slot})"),
            cutoff=clock.slot_cutoff("slot"),
        )

    def _trim(self, rows: DataFrame, formulas: Formulas, row_offset: str) -> DataFrame:
        adjusted = with_columns(
            rows, **{formulas.rows: f"{formulas.rows} - {row_offset}"}
        )
        return with_columns(
            adjusted, **{formulas.state: formulas.trimmed_state(self.names)}
        )
