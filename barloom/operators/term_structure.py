"""The volatility term structure: mean absolute price and volume change from 15 minutes to 30 days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import (
    CUMULATIVE_FRAME,
    aggregate,
    array,
    with_columns,
    explode,
    salted_lookup_join,
    select,
    struct,
)
from barloom.functions.numeric import safe_divide
from barloom.functions.rolling import Formulas
from barloom.functions.series import Series
from barloom.operators.bars import resample, filter_usable_session_rows

# Source column for each measure, and term lengths in minutes, hours and days.
MEASURES = {"return": "c", "volume": "v"}
TERMS = {"M": (15, 30, 60, 120, 240, 450), "H": (4, 8, 16), "D": (3, 5, 10, 30)}

# The (short, long) term pairs used to compute each measure's spreads.
SPREADS = {
    "return": (
        ("15M", "240M"),
        ("30M", "240M"),
        ("4H", "16H"),
        ("3D", "10D"),
        ("3D", "30D"),
    ),
    "volume": (("240M", "450M"), ("8H", "16H"), ("3D", "10D"), ("3D", "30D")),
}

_BLOCK_ROWS = 30
_INPUT_COLUMNS = ("symbol", "date", "hour", *MEASURES.values())


def _term_column_names(*units: str) -> list[str]:
    return [
        f"{measure}_vol_{window_size}{unit}"
        for measure in MEASURES
        for unit in units
        for window_size in TERMS[unit]
    ]


def _formulas(grain: str, unit: str) -> Formulas:
    formulas = Formulas(grain, list(MEASURES.values()))
    for measure, column in MEASURES.items():
        abs_change = formulas.define(
            f"_{measure}_size", f"abs({formulas.change(column)})"
        )
        block_sum = formulas.define(
            f"_{measure}_block", formulas.sum(abs_change, _BLOCK_ROWS)
        )
        for window_size in TERMS[unit]:
            num_blocks, remainder = divmod(window_size, _BLOCK_ROWS)
            total = (
                formulas.sum(abs_change, window_size)
                if remainder
                else formulas.sum_of_sums(block_sum, _BLOCK_ROWS, num_blocks)
            )
            formulas.define(
                f"{measure}_vol_{window_size}{unit}", f"{total} / {window_size}"
            )
    return formulas


def _spreads() -> dict[str, str]:
    columns = {}
    for measure, pairs in SPREADS.items():
        for short, long in pairs:
            name = f"{measure}_spread_{short}_{long}"
            spread = f"{measure}_vol_{short} - {measure}_vol_{long}"
            columns |= {
                name: spread,
                f"{name}_pct": safe_divide(spread, f"{measure}_vol_{long}"),
            }
    return columns


TERM_COLUMNS = (*_term_column_names(*TERMS), *_spreads())


def term_structure(minutes: Series, session_bars: DataFrame) -> DataFrame:
    """Compute ``TERM_COLUMNS`` for every symbol and full-hour cutoff with an earlier one-minute bar that day.

    ``minutes`` holds cleaned one-minute bars; hourly and daily terms use the half-hour ``session_bars``. Only bars
    before the cutoff are included, so the last day may be partial. The two sides are combined with an as-of join,
    implemented as a union in which each cutoff takes the latest completed hour.
    """
    return _compute_terms(minutes, resample(session_bars, "date", "hour"))


def build_input_rows(minutes: DataFrame, session_bars: DataFrame) -> DataFrame:
    """Union the term structure inputs: cleaned one-minute bars and half-hour ``session_bars`` resampled to hourly."""
    hourly_bars = select(
        resample(session_bars, "date", "hour"),
        *_INPUT_COLUMNS,
        ts="NULL",
        is_minute="false",
    )
    return select(minutes, *_INPUT_COLUMNS, "ts", is_minute="true").union(hourly_bars)


def compute_terms_from_inputs(rows: DataFrame) -> DataFrame:
    """Compute the same result as ``term_structure`` from the output of ``build_input_rows``."""
    return _compute_terms(
        Series.of(rows.filter("is_minute")),
        rows.filter("NOT is_minute").select(*_INPUT_COLUMNS),
    )


def with_last_use(rows: DataFrame) -> DataFrame:
    """Add ``last_use`` to the output of ``build_input_rows``: the last date on which any window includes the row.

    After ``last_own_use``, an hourly bar is needed only for its daily aggregate. Both columns are ``date.max`` until
    enough later rows exist.
    """
    minute_series = Series.of(rows.filter("is_minute"))
    day_window = "PARTITION BY symbol ORDER BY day_number"
    minute_lookback, hour_lookback, day_lookback = (
        max(terms) + 1 for terms in TERMS.values()
    )

    def build_expiry_sql(function: str, window: str) -> str:
        return (
            f"coalesce({function} OVER ({window}), {clock.datetime_literal(date.max)})"
        )

    minute_bars = minute_series.segments(
        *_INPUT_COLUMNS[1:], "is_minute", after=minute_lookback
    )
    minute_bars = with_columns(
        minute_bars,
        last_use=build_expiry_sql(
            f"lead(date, {minute_lookback})", minute_series.order
        ),
    ).filter("owned")
    hourly_bars = with_columns(
        rows.filter("NOT is_minute"),
        last_own_use=build_expiry_sql(
            f"lead(date, {hour_lookback})", "PARTITION BY symbol ORDER BY date, hour"
        ),
        day_number="dense_rank() OVER (PARTITION BY symbol ORDER BY date)",
    )
    expiry_window = f"{day_window} RANGE BETWEEN {day_lookback} FOLLOWING AND {day_lookback} FOLLOWING"
    hourly_bars = select(
        hourly_bars,
        *rows.columns,
        "last_own_use",
        last_use=build_expiry_sql("max(date)", expiry_window),
    )
    return select(
        minute_bars, *rows.columns, last_own_use="last_use", last_use="last_use"
    ).union(hourly_bars)


def dates_in_range_sql(marks: Sequence[date], after: str, through: str) -> str:
    """Return SQL for the sorted array of ``marks`` in the interval (``after``, ``through``].

    Uses an unrolled binary search, which supports Spark codegen. An array filter would be interpreted per element.
    """
    sorted_dates = sorted(marks)

    def build_bisect_sql(
        date_expr: str, low: int = 0, high: int = len(sorted_dates)
    ) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        left = build_bisect_sql(date_expr, low, middle)
        right = build_bisect_sql(date_expr, middle + 1, high)
        return f"if({date_expr} < {clock.datetime_literal(sorted_dates[middle])}, {left}, {right})"

    count = f"if({after} < {through}, {build_bisect_sql(through)} - {build_bisect_sql(after)}, 0)"
    return f"slice({clock.date_array(sorted_dates)}, {build_bisect_sql(after)} + 1, {count})"


def tails(rows: DataFrame, marks: Sequence[date]) -> DataFrame:
    """Build the lookback state for each ``as_of`` date in ``marks`` from the output of ``with_last_use``.

    The state holds the earlier rows needed to compute terms from that date on: at most 451 minutes, 17 hours and
    31 days per symbol. Older hourly bars are aggregated into one row per day.
    """
    lookback_rows = explode(
        rows, "as_of", dates_in_range_sql(marks, "date", "last_use")
    )
    keyed_rows = with_columns(
        lookback_rows, own_hour="if(as_of <= last_own_use, hour, NULL)"
    )
    group_keys = ["as_of", "symbol", "date", "ts", "is_minute", "own_hour"]
    return aggregate(
        keyed_rows, group_keys, hour="max(hour)", c="max_by(c, hour)", v="sum(v)"
    ).drop("own_hour")


def _compute_terms(minutes: Series, hours: DataFrame) -> DataFrame:
    combined = _minute_terms(minutes).unionByName(
        _hour_and_day_terms(hours), allowMissingColumns=True
    )
    as_of_window = f"OVER (PARTITION BY symbol ORDER BY cutoff, fine IS NOT NULL {CUMULATIVE_FRAME})"
    forward_filled = with_columns(
        combined, coarse=f"last(coarse, true) {as_of_window}"
    ).filter("fine IS NOT NULL")
    terms = forward_filled.selectExpr("symbol", "cutoff", "fine.*", "coarse.*")
    return select(terms, "symbol", "cutoff", *_term_column_names(*TERMS), **_spreads())


def get_cutoff_keys(minute_bars: DataFrame) -> DataFrame:
    """Return the ``symbol`` and ``cutoff`` keys that ``term_structure`` would produce, without computing the terms."""
    usable_bars = filter_usable_session_rows(minute_bars.filter("multiplier = 1"))
    first_bar_times = aggregate(
        with_columns(usable_bars, date=clock.exchange_date("t")),
        ["symbol", "date"],
        t="min(t)",
    )
    cutoff_hours = explode(first_bar_times, "hour", array(clock.FULL_HOURS)).filter(
        f"hour > {clock.exchange_hour('t')}"
    )
    return select(cutoff_hours, "symbol", cutoff=clock.at_hour("date", "hour"))


def _minute_terms(minutes: Series) -> DataFrame:
    """Compute the minute terms (``fine``) at each cutoff, as of the last one-minute bar before it."""
    formulas = _formulas("minute", "M")
    window = minutes.order
    bars = minutes.segments(
        "date",
        "hour",
        *formulas.inputs,
        before=formulas.reach(_term_column_names("M")),
        after=1,
    )
    last_cutoff_hour = f"if(lead(date) OVER ({window}) = date, lead(hour) OVER ({window}), {clock.FULL_HOURS[-1]})"
    terms = formulas.over_series(
        with_columns(bars, until=last_cutoff_hour), _term_column_names("M"), window
    )
    cutoffs = explode(
        terms.filter("owned AND hour < until"),
        "cutoff_hour",
        "sequence(hour + 1, until)",
    )
    return select(
        cutoffs,
        "symbol",
        cutoff=clock.at_hour("date", "cutoff_hour"),
        fine=struct(*_term_column_names("M")),
    )


def _hour_and_day_terms(hours: DataFrame) -> DataFrame:
    """Compute the hourly and daily terms (``coarse``) as of the end of each traded hour."""
    hourly_columns = _term_column_names("H")
    daily_columns = _term_column_names("D")
    hours = _formulas("hour", "H").over_series(
        hours, hourly_columns, "PARTITION BY symbol ORDER BY date, hour"
    )

    intraday_window = "OVER (PARTITION BY symbol, date ORDER BY hour)"
    partial_days = with_columns(
        hours,
        v=f"sum(v) {intraday_window}",
        ends_day=f"lead(hour) {intraday_window} IS NULL",
    )
    days = with_columns(
        partial_days,
        parts=f"collect_list({struct('hour', 'c', 'v', *hourly_columns)}) {intraday_window}",
    ).filter("ends_day")

    formulas = _formulas("day", "D")
    days = formulas.with_state(days, daily_columns, "PARTITION BY symbol ORDER BY date")
    exploded = explode(
        with_columns(days, day_state=formulas.trimmed_state(daily_columns)),
        "part",
        "parts",
    )
    term_exprs = {name: f"part.{name}" for name in hourly_columns} | {
        name: formulas.forming(name, "part.") for name in daily_columns
    }
    return select(
        exploded,
        "symbol",
        cutoff=clock.at_hour("date", "part.hour + 1"),
        coarse=struct(**term_exprs),
    )


def merge_with_alerts(alerts: DataFrame, terms: DataFrame) -> DataFrame:
    """Full outer join alerts with term structure rows, setting ``found_in`` to 'both', 'alerts' or 'features'.

    Implemented as a left join plus an anti join, because skewed keys can be salted only in a one-sided join.
    """
    join_keys = ["symbol", "cutoff"]
    joined = salted_lookup_join(
        alerts.select(*join_keys, "alert_id", "strategy"),
        with_columns(terms, found_in="'both'"),
        join_keys,
    )
    unmatched = with_columns(
        terms.join(alerts.select(*join_keys).distinct(), join_keys, "left_anti"),
        found_in="'features'",
    )
    merged = with_columns(joined, found_in="coalesce(found_in, 'alerts')").unionByName(
        unmatched, allowMissingColumns=True
    )
    return merged.selectExpr(
        *join_keys, "alert_id", "strategy", "found_in", *TERM_COLUMNS
    )
