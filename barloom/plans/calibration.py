"""Jobs that recalibrate the alert thresholds weekly from stored summaries of the preceding days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from barloom.market import Market
from barloom.operators import alerts, profiles, thresholds
from barloom.operators.calendar import Calendar
from barloom.plans.training import UNIVERSE, training_rows
from barloom.session import materialize
from barloom.sources.scopes import (
    Span,
    to_period_condition,
    build_week_span,
    filter_to_scope,
)
from barloom.sources.store import TableLayout, Store

SUMMARIES = TableLayout("thresholds/daily_summaries", by=("date",))
THRESHOLDS = TableLayout("thresholds/weekly", by=("week_start",))
COMPARISONS = TableLayout("thresholds/alert_counts", by=("week_start",))

_WEEK = timedelta(7)


def summarize_measures(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    universe: str = UNIVERSE,
) -> DataFrame:
    """Write a compact daily summary of each alert measure, overwriting only the given date range."""
    calendar = market.calendar(first, last)
    return _write_daily_summaries(
        store, _compute_measure_values(market, calendar, universe), calendar
    )


def read_quantiles(
    store: Store,
    first: date | None = None,
    last: date | None = None,
    shares: Sequence[float] = (0.4, 0.6),
) -> DataFrame:
    """Return each measure's quantiles at ``shares`` over a date range, reading only the stored summaries."""
    return thresholds.quantiles(
        store.table(SUMMARIES).read(date=Span(first, last)), shares
    )


def set_thresholds(
    market: Market,
    store: Store,
    *,
    first_week: date | None = None,
    last_week: date | None = None,
    history_days: int = thresholds.HISTORY_DAYS,
) -> DataFrame:
    """Write weekly thresholds using only the stored summaries. Live runs opt in to them with ``recalibrated``.

    The quantile sketches are randomized, so a rerun may shift a threshold within its error bound.
    """
    build_week_span(first_week, last_week)
    weeks = Span(first_week, last_week)
    history_start = first_week and first_week - timedelta(history_days)
    summaries = store.table(SUMMARIES).read(
        date=Span(history_start, last_week and last_week - timedelta(1))
    )
    thresholds_df = filter_to_scope(
        thresholds.weekly_thresholds(summaries, history_days=history_days),
        week_start=weeks,
    )
    return (
        store.table(THRESHOLDS)
        .replace(thresholds_df, week_start=weeks)
        .read(week_start=weeks)
    )


def recalibrate(
    market: Market,
    store: Store,
    *,
    first_week: date | None = None,
    last_week: date | None = None,
    history_days: int = thresholds.HISTORY_DAYS,
    universe: str = UNIVERSE,
) -> DataFrame:
    """Summarize whole weeks, set their and the next week's thresholds, and count fixed vs. recalibrated alerts."""
    requested_span = build_week_span(first_week, last_week)
    calendar = market.calendar(requested_span.first, requested_span.last)
    first, last = (
        day - timedelta(day.weekday()) for day in (calendar.first, calendar.last)
    )
    measures_df = materialize(
        _compute_measure_values(market, calendar, universe), "measures"
    )
    _write_daily_summaries(store, measures_df, calendar)
    thresholds_df = set_thresholds(
        market,
        store,
        first_week=first,
        last_week=last + _WEEK,
        history_days=history_days,
    )
    scope = {"week_start": Span(first, last)}
    return (
        store.table(COMPARISONS)
        .replace(thresholds.alert_counts(measures_df, thresholds_df), **scope)
        .read(**scope)
    )


def load_active_rules(store: Store, day: date) -> dict[str, str]:
    """Return the alert rules for the week of ``day``, falling back to fixed thresholds where none are stored."""
    table = store.table(THRESHOLDS)
    threshold_rows = (
        table.read(week_start=to_period_condition(day, "week_start")).collect()
        if table.exists()
        else []
    )
    return alerts.trend_rules({row.alert_type: row.threshold for row in threshold_rows})


def _compute_measure_values(
    market: Market, calendar: Calendar, universe: str
) -> DataFrame:
    training_df = training_rows(market, calendar, universe, alerts.TREND_INPUTS)
    return profiles.unpivot_measures(training_df).select("cutoff", "feature", "value")


def _write_daily_summaries(
    store: Store, measures_df: DataFrame, calendar: Calendar
) -> DataFrame:
    dates = Span(calendar.first, calendar.last)
    return (
        store.table(SUMMARIES)
        .replace(thresholds.daily_summaries(measures_df), date=dates)
        .read(date=dates)
    )
