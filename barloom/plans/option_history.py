"""Jobs that backfill option snapshots and the put/call features built on them."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.contracts import CONTRACT_PARTS
from barloom.functions.frames import with_columns, select
from barloom.market import Market
from barloom.operators import options, put_call
from barloom.operators.calendar import (
    expand_dates,
    filter_near_dates,
    filter_date_range,
)
from barloom.plans.ingest import capture_chains
from barloom.session import cached, materialize
from barloom.sources.scopes import (
    Span,
    get_covering_scope,
    build_hour_scope,
    build_week_span,
    filter_to_scope,
)
from barloom.sources.store import LOAD_COLUMN, TableLayout, Store, Table

UNIVERSE = "options"
PCR_STRATEGIES = ("gainers_call", "losers_put")

# Partition by source so that the backfill and capture jobs cannot overwrite each other's snapshots.
HOURLY_SNAPSHOTS = TableLayout(
    "option_snapshots/hourly",
    ("source", "date", "hour", "underlying"),
    ("source", "date"),
    bucketed_by="underlying",
)
HOURLY_COVERAGE = TableLayout(
    "option_snapshots/coverage", by=("date",), folders=("month_start",)
)
WEEKLY_SNAPSHOTS = TableLayout(
    "option_snapshots/weekly", by=("date", "hour", "underlying"), folders=("date",)
)
DAILY_SNAPSHOTS = TableLayout(
    "option_snapshots/daily", by=("date", "underlying"), folders=("date", LOAD_COLUMN)
)
DAYS_WITHOUT_ROWS = TableLayout(
    "option_snapshots/days_without_rows", by=("date",), folders=("month_start",)
)
DAYS_WITHOUT_CLOSE = TableLayout(
    "option_snapshots/days_without_close", by=("date",), folders=("year_start",)
)
PCR_FEATURES = TableLayout("pcr_features", by=("date", "hour"), folders=("date",))
LIVE_PCR_FEATURES = TableLayout("live/pcr_features", by=("date", "hour"))
POOLED_RATIOS = TableLayout("pcr_pooled", by=("date", "hour"), folders=("date",))
PCR_ALERTS = TableLayout(
    "alerts_with_pcr", by=("date", "strategy", "hour"), folders=("date",)
)

_MAX_FILTER_UNDERLYINGS = 100
_SENTINEL_HOUR = datetime(1970, 1, 3)


def _read_contract_bars(
    market: Market, first: date | None, last: date | None
) -> DataFrame:
    return options.contract_bars(
        filter_date_range(market.table("option_bars"), first, last)
    )


def _read_universe_option_bars(
    market: Market, members: DataFrame, first: date, last: date
) -> DataFrame:
    return options.filter_member_rows(
        filter_date_range(market.table("option_bars"), first, last), members
    )


def _to_storage_schema(snapshots: DataFrame, source: str) -> DataFrame:
    df = snapshots.select(*options.HOURLY_SNAPSHOT, "expiration_date")
    return with_columns(df, volume="double(volume)", source=repr(source))


def _build_filtered_snapshots(
    option_bars: DataFrame, daily_closes: DataFrame
) -> DataFrame:
    snapshots = options.hourly_snapshots(
        options.select_hourly_contract_bars(option_bars, daily_closes)
    )
    return with_columns(snapshots, expiration_date=CONTRACT_PARTS["expiration_date"])


def _overwrite_hourly_snapshots(
    store: Store, snapshots: DataFrame, source: str, **scope: object
) -> DataFrame:
    """Overwrite one source's hourly snapshots within ``scope``, and return the stored rows."""
    df = _to_storage_schema(snapshots, source)
    scope = {**scope, "source": source}
    return (
        store.table(HOURLY_SNAPSHOTS)
        .replace(df, **scope)
        .read(**scope)
        .select(*options.HOURLY_SNAPSHOT)
    )


def _read_closes(market: Market, first: date, last: date) -> DataFrame:
    return options.closes(filter_date_range(market.session(), first, last))


def backfill_hourly(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    universe: str = UNIVERSE,
) -> DataFrame:
    """Backfill cumulative hourly snapshots for near-term expiries and strikes around each day's close.

    Days on which an underlying has no close are skipped and recorded in a separate table.
    """
    calendar = market.calendar(first, last)
    dates = Span(calendar.first, calendar.last)
    members = options.underlyings(market.table("universes"), universe)
    store.table(HOURLY_COVERAGE).clear(date=dates)
    with cached(
        options.join_daily_closes(
            members, calendar, _read_closes(market, calendar.first, calendar.last)
        )
    ) as daily_closes:
        store.table(DAYS_WITHOUT_CLOSE).replace(
            daily_closes.filter("close IS NULL").select("underlying", "date"),
            date=dates,
        )
        snapshots = _build_filtered_snapshots(
            _read_universe_option_bars(market, members, calendar.first, calendar.last),
            daily_closes,
        )
        return _overwrite_hourly_snapshots(store, snapshots, "backfill", date=dates)


def repair_hourly(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    universe: str = UNIVERSE,
) -> DataFrame:
    """Update the hourly snapshots to match a full backfill, and return the hours still missing, with the reason.

    An underlying-day is built if no repair has covered it yet, or if new bars have landed for it since. Only the bars
    for those days are read. Coverage is recorded last, so an interrupted run rebuilds the day on retry. Days that are
    no longer expected are left unchanged.
    """
    coverage = _refresh_covered_days(market, store)
    calendar = market.calendar(first, last)
    key_columns = ["underlying", "date"]
    members = options.underlyings(market.table("universes"), universe)
    dates = Span(calendar.first, calendar.last)
    expected_days = calendar.on_each_date(members).select(*key_columns)
    gaps = materialize(
        coverage.lacking(expected_days, *key_columns, date=dates), "gaps"
    )
    if (gap_dates := get_covering_scope(gaps, "date")["date"]) or not coverage.exists():
        session_bars, option_bars = _read_bars_for_gaps(
            market, gaps, gap_dates, gap_dates
        )
        daily_closes = materialize(
            gaps.join(options.closes(session_bars), key_columns, "left"), "priced-gaps"
        )
        member_bars = options.filter_member_rows(option_bars, members)
        scope = {"source": "backfill", "date": gap_dates}
        snapshots = _to_storage_schema(
            _build_filtered_snapshots(member_bars, daily_closes), "backfill"
        )
        stored_df = (
            store.table(HOURLY_SNAPSHOTS)
            .replace_keys(snapshots, gaps, **scope)
            .read_keys(gaps, **scope)
        )
        coverage.extend_folders(
            options.day_coverage(daily_closes, member_bars, stored_df)
        )
    return options.diagnose_missing_hours(coverage.read_keys(expected_days, date=dates))


def _refresh_covered_days(market: Market, store: Store) -> Table:
    """Invalidate repair coverage for underlying-days with newly landed bars, and return the coverage table."""
    table = store.table(HOURLY_COVERAGE)
    for table_name, underlying_column in (
        ("option_bars", "underlying"),
        ("bars", "symbol"),
    ):
        arrivals = market.arrivals(table_name, store, HOURLY_COVERAGE.name)
        if table.exists() and arrivals.dates:
            stale_keys = select(
                arrivals.rows,
                underlying=underlying_column,
                date=clock.exchange_date("t"),
            ).distinct()
            table.replace_keys(
                table.read(date=arrivals.dates).limit(0),
                stale_keys,
                date=arrivals.dates,
            )
        arrivals.record()
    return table


def _read_bars_for_gaps(
    market: Market, gaps: DataFrame, pricing_days: list[date], dates: list[date]
) -> tuple[DataFrame, DataFrame]:
    """Read the session and option bars needed to fill ``gaps``, using predicate pushdown to skip most other rows."""
    session_bars = filter_near_dates(market.session(), pricing_days)
    option_bars = filter_near_dates(market.table("option_bars"), dates)
    underlyings = [
        row.underlying
        for row in gaps.select("underlying")
        .distinct()
        .take(_MAX_FILTER_UNDERLYINGS + 1)
    ]
    if len(underlyings) > _MAX_FILTER_UNDERLYINGS:
        return session_bars, option_bars
    return filter_to_scope(session_bars, symbol=underlyings), filter_to_scope(
        option_bars, underlying=underlyings
    )


def backfill_daily(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    universe: str = UNIVERSE,
) -> DataFrame:
    """Build daily snapshots for the underlying-days missing from the store, and return the full table.

    Only the bars for those days are read. A day that produces no rows is recorded and retried once it has new bars.
    """
    calendar = market.calendar(first, last)
    table = store.table(DAILY_SNAPSHOTS)
    empty_days_table = _refresh_days_without_rows(market, store)
    members = options.underlyings(market.table("universes"), universe)
    dates = Span(calendar.first, calendar.last)
    expected_days = options.with_pricing_day(calendar.on_each_date(members), calendar)
    missing_days = table.lacking(expected_days, "date", "underlying", date=dates)
    gaps = materialize(
        empty_days_table.lacking(missing_days, *expected_days.columns, date=dates),
        "gaps",
    )
    gap_scope = get_covering_scope(gaps, "date", "pricing_day")
    if gap_scope["date"] or not table.exists():
        session_bars, option_bars = _read_bars_for_gaps(
            market, gaps, gap_scope["pricing_day"], gap_scope["date"]
        )
        daily_closes = options.join_pricing_day_closes(
            gaps, options.closes(session_bars)
        )
        table.append(
            options.daily_snapshots(
                options.select_daily_contract_bars(
                    options.filter_member_rows(option_bars, members), daily_closes
                )
            )
        )
        empty_days_table.extend_folders(
            table.lacking(gaps, "date", "underlying", date=gap_scope["date"])
        )
    return table.read()


def _refresh_days_without_rows(market: Market, store: Store) -> Table:
    """Return the table of underlying-days without snapshots, after clearing the dates that new bars could affect."""
    table = store.table(DAYS_WITHOUT_ROWS)
    for table_name, window_days in (
        ("option_bars", (0, 0)),
        ("bars", options.CLOSE_LOOKUP_DAYS),
    ):
        arrivals = market.arrivals(table_name, store, DAYS_WITHOUT_ROWS.name)
        if table.exists() and arrivals.dates:
            table.clear(date=expand_dates(arrivals.dates, *window_days))
        arrivals.record()
    return table


def backfill_weekly(
    market: Market,
    store: Store,
    *,
    first_week: date | None = None,
    last_week: date | None = None,
    universe: str = UNIVERSE,
) -> DataFrame:
    """Backfill hourly snapshots for whole weeks (keyed by Monday), selecting contracts by each week's first close."""
    requested_span = build_week_span(first_week, last_week)
    calendar = market.calendar(requested_span.first, requested_span.last)
    first = calendar.first - timedelta(calendar.first.weekday())
    last = calendar.last + timedelta(6 - calendar.last.weekday())
    members = options.underlyings(market.table("universes"), universe)
    weekly_closes = options.join_weekly_closes(
        members, calendar, _read_closes(market, first, last)
    )
    option_bars = _read_universe_option_bars(market, members, first, last).filter(
        f"NOT {calendar.is_holiday('date')}"
    )
    snapshots = options.hourly_snapshots(
        options.select_weekly_contract_bars(option_bars, weekly_closes)
    )
    weekly_df = snapshots.selectExpr(f"{clock.week_start('date')} AS week_start", "*")
    return (
        store.table(WEEKLY_SNAPSHOTS)
        .replace(weekly_df, date=Span(first, last))
        .read(date=Span(first, last))
    )


def _load_hourly_snapshots(
    market: Market, store: Store, dates: Span, backfilled: bool
) -> DataFrame:
    """Load hourly snapshots for ``dates`` plus the lookback, from the store (preferring captures) or all option bars."""
    first = dates.first and dates.first - timedelta(put_call.LOOKBACK_DAYS)
    if backfilled:
        stored_df = store.table(HOURLY_SNAPSHOTS).read(
            source=["backfill", "capture"], date=Span(first, dates.last)
        )
        return options.prefer_captured_snapshots(
            with_columns(stored_df, captured="source = 'capture'")
        )
    return options.hourly_snapshots(_read_contract_bars(market, first, dates.last))


def build_pcr_features(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    backfilled: bool = False,
) -> DataFrame:
    """Write the 23 put/call features for every underlying and snapshot hour. Missing snapshots are skipped."""
    dates = Span(first, last)
    features_df = put_call.compute_features(
        put_call.compute_ratios(
            _load_hourly_snapshots(market, store, dates, backfilled)
        )
    )
    return (
        store.table(PCR_FEATURES)
        .replace(filter_to_scope(features_df, date=dates), date=dates)
        .read(date=dates)
    )


def build_live_pcr_features(
    market: Market,
    store: Store,
    *,
    first_slot: datetime | None = None,
    last_slot: datetime | None = None,
) -> DataFrame:
    """Store the option chains captured in the given hours as hourly snapshots, and write their 23 put/call features.

    History comes from the store: earlier captures, falling back to backfilled snapshots where there are none.
    """
    if not (first_slot and last_slot):
        captured_at = clock.exchange_time("unix_millis(captured_at)")
        capture_bounds = (
            market.table("chain_responses")
            .selectExpr(f"min({captured_at})", f"max({captured_at})")
            .first()
        )
        first_slot = first_slot or capture_bounds[0] or _SENTINEL_HOUR
        last_slot = last_slot or capture_bounds[1] or _SENTINEL_HOUR
    hour_scope = build_hour_scope(first_slot, last_slot)
    chains = capture_chains(
        market, store, cutoff=first_slot, last_slot=last_slot
    ).filter("weekday(date) < 5")
    captured_df = _overwrite_hourly_snapshots(
        store,
        filter_to_scope(chains, hour=list(clock.FULL_HOURS)),
        "capture",
        **hour_scope,
    )

    snapshots = _load_hourly_snapshots(
        market, store, Span(first_slot.date(), last_slot.date()), backfilled=True
    )
    join_keys = list(put_call.KEY)
    features_df = put_call.compute_features(put_call.compute_ratios(snapshots)).join(
        captured_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return (
        store.table(LIVE_PCR_FEATURES)
        .replace(features_df, **hour_scope)
        .read(**hour_scope)
    )


def build_pooled_ratios(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    backfilled: bool = False,
) -> DataFrame:
    """Write the pooled put/call ratios for every underlying and snapshot hour."""
    dates = Span(first, last)
    ratios_df = put_call.compute_pooled_ratios(
        _load_hourly_snapshots(market, store, dates, backfilled)
    )
    return (
        store.table(POOLED_RATIOS)
        .replace(filter_to_scope(ratios_df, date=dates), date=dates)
        .read(date=dates)
    )


def add_pcr_to_alerts(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    backfilled: bool = False,
) -> DataFrame:
    """Write a copy of the gainer and loser alerts, enriched with the market-wide put/call features for their hour."""
    dates = Span(first, last)
    alerts = filter_to_scope(market.alerts(first, last), strategy=PCR_STRATEGIES)
    index_snapshots = filter_to_scope(
        _load_hourly_snapshots(market, store, dates, backfilled),
        underlying=market.index,
    )
    enriched_df = put_call.with_market_features(
        alerts, put_call.compute_features(put_call.compute_ratios(index_snapshots))
    )
    return store.table(PCR_ALERTS).replace(enriched_df, date=dates).read(date=dates)
