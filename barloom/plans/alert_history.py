"""Jobs that validate, label and enrich previously published alerts."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import with_columns
from barloom.market import Market
from barloom.operators import (
    alerts,
    backtest,
    bars,
    labels,
    options,
    retrospective,
    term_structure,
    validation,
)
from barloom.operators.calendar import EMPTY_DATE_RANGE, filter_date_range
from barloom.plans.tails import LookbackState
from barloom.session import cached, materialize
from barloom.sources.scopes import Span, get_covering_scope, build_week_span
from barloom.sources.store import LOAD_COLUMN, TableLayout, Store

log = logging.getLogger(__name__)

VALIDATIONS = TableLayout("alert_validations", by=("date", "slot"), folders=("date",))
LABELLED_ALERTS = TableLayout("labelled_alerts", by=("date", "hour"), folders=("date",))
UNLABELLED_ALERTS = TableLayout(
    "unlabelled_alerts", by=("date", "hour"), folders=("year_start",)
)
STORED_ALERTS = TableLayout(
    "alerts", by=("date", "hour"), folders=("date", LOAD_COLUMN)
)
ALERTS_WITH_TERMS = TableLayout(
    "alerts_with_term_structure", by=("date", "hour"), folders=("date",)
)
CONTRACT_LISTINGS = TableLayout(
    "contract_listings",
    by=("expiration_date", "underlying"),
    folders=("expiration_date",),
)
ALERT_CONTRACTS = TableLayout(
    "alert_contracts", by=("strategy", "date"), folders=("strategy", "week_start")
)
OPTION_RETURNS = TableLayout(
    "option_backtest", by=ALERT_CONTRACTS.by, folders=ALERT_CONTRACTS.folders
)
COMBINED_PREDICTIONS = TableLayout("combined_predictions", by=("date", "slot"))


def validate_prices(
    market: Market, store: Store, *, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Write the alert price validation report and its status counts. Use ``check_price_report`` to raise on failures."""
    dates = Span(first, last)
    alert_prices = market.alerts(first, last).select(
        "alert_id", "symbol", "cutoff", "alert_price"
    )
    open_prices = validation.five_minute_opens(
        filter_date_range(market.table("minute_bars"), first, last)
    )
    validated = clock.with_slot_columns(
        validation.validate_prices(alert_prices, open_prices)
    )
    report = store.table(VALIDATIONS).replace(validated, date=dates).read(date=dates)
    counts = validation.count_by_status(report)
    store.write_note(VALIDATIONS.name, first=first, last=last, **counts)
    log.info("alert prices checked: %s", counts)
    return report


def check_price_report(
    market: Market, store: Store, *, first: date | None = None, last: date | None = None
) -> None:
    """Raise ``ValidationFailed`` if any alert in the stored report failed price validation."""
    validation.raise_on_failures(
        validation.count_by_status(
            store.table(VALIDATIONS).read(date=Span(first, last))
        )
    )


def label_alerts(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    anchor: str = "hour",
) -> DataFrame:
    """Write alerts in the date range with their forward returns. Alerts without later bars go to a separate table."""
    dates = Span(first, last)
    forward_bars = filter_date_range(
        market.session(), first, last and last + timedelta(labels.PATH_DAYS)
    )
    logged_alerts = clock.with_hour_columns(market.alerts(first, last))
    with cached(logged_alerts), cached(
        labels.with_labels(logged_alerts, forward_bars, market.data_end(first), anchor)
    ) as df:
        store.table(LABELLED_ALERTS).replace(labels.filter_labelled(df), date=dates)
        store.table(UNLABELLED_ALERTS).replace(labels.filter_unlabelled(df), date=dates)
    return store.table(LABELLED_ALERTS).read(date=dates)


def add_dispersion(
    market: Market, store: Store, *, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Append new alerts from the log, then add or replace the dispersion columns in place for the date range."""
    dates = Span(first, last)
    table = store.table(STORED_ALERTS)
    table.append(
        table.lacking(
            clock.with_hour_columns(market.alerts(first, last)), "alert_id", date=dates
        )
    )
    lookback_start = first and first - timedelta(retrospective.DISPERSION_DAYS)
    daily = bars.daily_bars(filter_date_range(market.session(), lookback_start, last))
    return table.update(
        lambda df: retrospective.with_dispersion(df, daily), date=dates
    ).read(date=dates)


def merge_term_structure(
    market: Market, store: Store, *, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Upsert alerts joined with the volatility term structure, for keys that are missing or have new rows.

    Missing rows are detected by comparing keys only. Terms are then computed for the affected symbols and dates, using
    their bars and the stored lookback state.
    """
    lookback_state = _refresh_tails(market, store)
    dates = Span(first, last)
    table = store.table(ALERTS_WITH_TERMS)
    join_keys = ["symbol", "cutoff"]
    logged_alerts = market.alerts(first, last)
    term_keys = term_structure.get_cutoff_keys(
        filter_date_range(market.table("minute_bars"), first, last)
    )
    new_alerts = table.lacking(logged_alerts, "alert_id", date=dates)
    new_term_keys = table.lacking(
        term_keys, *join_keys, date=dates, found_in=["both", "features"]
    )
    pending_keys = materialize(
        new_alerts.select(*join_keys).union(new_term_keys).distinct(), "unwritten-slots"
    )
    pending_scope = get_covering_scope(clock.with_hour_columns(pending_keys), "date")
    if pending_scope["date"] or not table.exists():
        term_dates = get_covering_scope(
            clock.with_hour_columns(
                pending_keys.join(term_keys, join_keys, "left_semi")
            ),
            "date",
        )["date"]
        date_bounds = (
            (term_dates[0], term_dates[-1]) if term_dates else EMPTY_DATE_RANGE
        )
        terms = term_structure.compute_terms_from_inputs(
            lookback_state.rows_for(
                *date_bounds, pending_keys.select("symbol").distinct()
            )
        )
        with cached(terms.join(pending_keys, join_keys, "left_semi")) as terms:
            merged = term_structure.merge_with_alerts(
                logged_alerts.join(pending_keys, join_keys, "left_semi"), terms
            )
            table.replace_keys(
                clock.with_hour_columns(merged), pending_keys, **pending_scope
            )
        lookback_state.advance(term_dates)
    return table.read(date=dates)


def _refresh_tails(market: Market, store: Store) -> LookbackState:
    """Return the stored lookback state, updated with any late-arriving bars since the last run."""

    def load_inputs(dates: Span, symbols: DataFrame | None) -> DataFrame:
        source = market if symbols is None else market.only(symbols)
        input_bars = (
            filter_date_range(df, dates.first, dates.last)
            for df in (source.session_minutes(), source.session())
        )
        return term_structure.build_input_rows(*input_bars)

    state = LookbackState(store, "term_structure_tails", load_inputs)
    half_hour_arrivals, minute_arrivals = (
        market.arrivals(name, store, state.name) for name in ("bars", "minute_bars")
    )
    if (
        state.marks
        and (
            earliest_date := min(
                half_hour_arrivals.dates + minute_arrivals.dates, default=date.max
            )
        )
        < state.marks[-1]
    ):
        new_bars = with_columns(half_hour_arrivals.rows, multiplier="30").unionByName(
            minute_arrivals.rows.filter("multiplier = 1")
        )
        usable_bars = with_columns(
            bars.filter_usable_session_rows(new_bars),
            is_minute="multiplier = 1",
            date=clock.exchange_date("t"),
        )
        state.revise(
            usable_bars.select("symbol", "is_minute", "date").distinct(), earliest_date
        )
    half_hour_arrivals.record()
    minute_arrivals.record()
    return state


def list_contracts(
    market: Market, store: Store, *, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Write each alert with the out-of-the-money contracts that its strategy could trade.

    Each contract's first-seen date is stored in a table that is updated incrementally from new files.
    """
    dates = Span(first, last)
    alert_contracts = clock.with_hour_columns(
        _load_alerts_with_contracts(market, store, first, last)
    )
    return (
        store.table(ALERT_CONTRACTS)
        .replace(alert_contracts, date=dates)
        .read(date=dates)
    )


def backtest_options(
    market: Market,
    store: Store,
    *,
    first_week: date | None = None,
    last_week: date | None = None,
) -> DataFrame:
    """Write backtested one-day and three-day returns for each alert's contracts, over a range of full weeks."""
    dates = build_week_span(first_week, last_week)
    alert_contracts = _load_alerts_with_contracts(
        market, store, dates.first, dates.last
    ).filter("size(contracts) > 0")
    alert_contracts = materialize(
        alert_contracts.select("alert_id", "symbol", "strategy", "cutoff", "contracts"),
        "contract-lists",
    )
    holding_period_end = dates.last and dates.last + timedelta(labels.PATH_DAYS)
    forward_bars = filter_date_range(
        market.table("option_bars"), dates.first, holding_period_end
    )
    returns = with_columns(
        backtest.contract_returns(alert_contracts, forward_bars), date="to_date(cutoff)"
    )
    return store.table(OPTION_RETURNS).replace(returns, date=dates).read(date=dates)


def _load_alerts_with_contracts(
    market: Market, store: Store, first: date | None, last: date | None
) -> DataFrame:
    listings = store.table(CONTRACT_LISTINGS)
    arrivals = market.arrivals("option_bars", store, CONTRACT_LISTINGS.name)
    if not (arrivals.is_empty and listings.exists()):
        with cached(
            options.friday_listings(options.filter_usable_rows(arrivals.rows))
        ) as new_listings:
            listings.merge(
                new_listings,
                options.friday_listings,
                **get_covering_scope(new_listings, "expiration_date"),
            )
        arrivals.record()
    expiring_listings = listings.read(
        expiration_date=Span(first, last and last + timedelta(6))
    )
    return options.with_otm_contracts(market.alerts(first, last), expiring_listings)


def combine_predictions(market: Market, store: Store) -> DataFrame:
    """Combine each strategy's latest batch of scores and write the result under the latest slot."""
    latest_batches = alerts.get_latest_batches(market.table("alert_log"))
    latest_cutoff = market.table("alert_log").selectExpr("max(cutoff)").first()[0]
    if latest_cutoff is None:
        return latest_batches
    scope = {"date": latest_cutoff.date(), "slot": clock.slot_name(latest_cutoff)}
    predictions = with_columns(
        latest_batches,
        date=clock.datetime_literal(scope["date"]),
        slot=repr(scope["slot"]),
    )
    return (
        store.table(COMBINED_PREDICTIONS)
        .replace(predictions, **scope)
        .read(**scope)
        .drop(*scope)
    )
