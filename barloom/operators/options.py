"""Option bar cleaning, hourly and daily snapshots, and contract selection.

A single index fund can account for much of all option trading, so large shuffles are keyed or salted by contract to
avoid skew. Bar selection depends only on contract and timestamp, so backfills filter before deduplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import clock
from barloom.functions.contracts import (
    CONTRACT_PARTS,
    DAILY_BAND,
    EXPIRY_POLICIES,
    EXPIRY_DAY_OFFSETS,
    HOURLY_BAND,
    IS_WELL_FORMED,
    WEEKLY_BAND,
    StrikeBand,
    contract_stem,
    strike_digits,
)
from barloom.functions.frames import (
    aggregate,
    array,
    broadcast_if_small,
    with_columns,
    with_columns_no_pushdown,
    repartition_for_compute,
    explode,
    inline,
    latest_per_key,
    comma_join,
    salted_lookup_join,
    salted_join,
    struct,
)
from barloom.functions.numeric import finite_or_null
from barloom.operators.bars import IS_USABLE
from barloom.operators.calendar import Calendar
from barloom.session import get_shuffle_partitions

SNAPSHOT_VALUES = ("contract", "option_type", "high", "low", "volume")
HOURLY_SNAPSHOT = ("underlying", "date", "hour", *SNAPSHOT_VALUES)
DAILY_SNAPSHOT = ("underlying", "date", *SNAPSHOT_VALUES)
_BAR_KEY = ("underlying", "contract", "date", "hour", "t")
DEDUPLICATED_BAR_COLUMNS = (*_BAR_KEY, "bar_id", "h", "l", "v")

INDEX_UNIVERSE = "index"
MON_WED_FRI_UNIVERSE = "index_mwf"
CLOSE_LOOKUP_DAYS = (
    1,
    7,
)  # days (before, after) a close in which daily snapshots can use it as their reference price
_WEEKLY_EXPIRIES = (4, 11, 18)  # day offsets from Monday to the next three Fridays
_SNAPSHOT_MEASURES = {"high": "max(h)", "low": "min(l)", "volume": "sum(v)"}
_IN_SNAPSHOT_HOURS = f"hour BETWEEN {clock.OPEN_HOUR} AND {clock.FULL_HOURS[-1]}"


def with_contract_parts(rows: DataFrame) -> DataFrame:
    """Add the ``root``, ``expiration_date``, ``option_type``, ``strike`` and ``days_to_expiration`` of ``contract``."""
    if "expiration_date" not in rows.columns:
        rows = with_columns_no_pushdown(
            rows, expiration_date=CONTRACT_PARTS["expiration_date"]
        )
    missing_parts = {
        name: sql for name, sql in CONTRACT_PARTS.items() if name not in rows.columns
    }
    return with_columns(
        rows, **missing_parts, days_to_expiration="datediff(expiration_date, date)"
    )


def _valid_weekday_bars(bars: DataFrame) -> DataFrame:
    """Filter to weekday bars of valid contracts, adding the exchange ``date`` and ``hour`` and ``expiration_date``."""
    expiry_expr = f"if({IS_WELL_FORMED}, {CONTRACT_PARTS['expiration_date']}, NULL)"
    parsed = with_columns_no_pushdown(
        bars,
        date=clock.exchange_date("t"),
        hour=clock.exchange_hour("t"),
        expiration_date=expiry_expr,
    )
    return parsed.filter("expiration_date IS NOT NULL AND weekday(date) < 5")


def filter_usable_rows(option_bars: DataFrame) -> DataFrame:
    """Filter to usable weekday bars of valid contracts. Duplicates are retained, for queries they do not affect."""
    return _valid_weekday_bars(option_bars.filter(IS_USABLE))


def filter_standard_contracts(option_bars: DataFrame) -> DataFrame:
    """Filter to usable bars of standard contracts, whose root equals the underlying."""
    return filter_usable_rows(
        option_bars.filter(f"{CONTRACT_PARTS['root']} = underlying")
    )


def filter_member_rows(option_bars: DataFrame, members: DataFrame) -> DataFrame:
    """Filter to usable bars of standard contracts whose underlying is in ``members``."""
    return filter_standard_contracts(option_bars).join(
        broadcast_if_small(members.select("underlying")), "underlying", "left_semi"
    )


def standing_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate ``filter_usable_rows`` output by contract and timestamp, keeping the highest ``bar_id``.

    Only the columns needed for snapshots are returned.
    """
    return latest_per_key(rows.select(*DEDUPLICATED_BAR_COLUMNS), _BAR_KEY, "bar_id")


def find_invalid_contracts(option_bars: DataFrame) -> DataFrame:
    """Return bars whose contract ID cannot be parsed, deduplicated by ``bar_id``."""
    is_invalid = f"NOT {IS_WELL_FORMED} OR {CONTRACT_PARTS['expiration_date']} IS NULL"
    return option_bars.filter(is_invalid).dropDuplicates(["bar_id"])


def contract_bars(option_bars: DataFrame) -> DataFrame:
    """Deduplicate usable bars by underlying, contract and timestamp, and add the parsed contract fields.

    A bar is ``active`` if it has positive volume and its contract expires after the bar's date.
    """
    dedup_keys = ["underlying", "contract", "t"]
    deduplicated = latest_per_key(
        option_bars.filter(IS_USABLE).selectExpr(*dedup_keys, "bar_id", "h", "l", "v"),
        dedup_keys,
        "bar_id",
    )
    enriched = with_columns(
        with_contract_parts(_valid_weekday_bars(deduplicated)),
        active="v > 0 AND days_to_expiration > 0",
    )
    return enriched.selectExpr(
        *dedup_keys,
        "date",
        "hour",
        *CONTRACT_PARTS,
        "days_to_expiration",
        "active",
        "h",
        "l",
        "v",
    )


def hourly_snapshots(bars: DataFrame, include_current_hour: bool = True) -> DataFrame:
    """Compute each contract's high, low and volume since 09:00, at every hour from 10 to 15 once it has a bar.

    By default a snapshot includes the bar that *starts* at its hour, matching the stored history. This introduces one
    hour of look-ahead; pass ``include_current_hour=False`` for point-in-time correct snapshots.
    """

    def build_snapshot_expr(hour: int) -> str:
        hour_filter = (
            f"FILTER (WHERE hour < {hour + 1 if include_current_hour else hour})"
        )
        return struct(
            hour=hour,
            **{
                name: f"{sql} {hour_filter}" for name, sql in _SNAPSHOT_MEASURES.items()
            },
        )

    snapshots_expr = array(map(build_snapshot_expr, clock.FULL_HOURS))
    days = aggregate(
        bars.filter(_IN_SNAPSHOT_HOURS),
        ["underlying", "date", "contract"],
        hours=snapshots_expr,
    )
    hours = inline(
        with_columns(days, option_type=CONTRACT_PARTS["option_type"]), "hours"
    )
    return hours.filter("volume IS NOT NULL").selectExpr(*HOURLY_SNAPSHOT)


def daily_snapshots(bars: DataFrame) -> DataFrame:
    """Aggregate each contract's high, low and volume by date."""
    days = aggregate(bars, ["underlying", "date", "contract"], **_SNAPSHOT_MEASURES)
    return with_columns(days, option_type=CONTRACT_PARTS["option_type"]).selectExpr(
        *DAILY_SNAPSHOT
    )


def prefer_captured_snapshots(snapshots: DataFrame) -> DataFrame:
    """For each underlying, date and hour, keep only the ``captured`` rows if any exist; otherwise keep all rows."""
    join_keys = ["underlying", "date", "hour"]
    captured_keys = with_columns(
        snapshots.filter("captured").select(*join_keys).distinct(), has_capture="true"
    )
    return (
        salted_lookup_join(snapshots, captured_keys, join_keys)
        .filter("captured OR has_capture IS NULL")
        .drop("has_capture")
    )


def active(snapshots: DataFrame) -> DataFrame:
    """Add the parsed contract fields and keep rows with positive volume that expire after the snapshot date."""
    return with_contract_parts(snapshots).filter(
        "volume > 0 AND days_to_expiration > 0"
    )


def exclude_in_the_money(snapshots: DataFrame, hourly_bars: DataFrame) -> DataFrame:
    """Return active contracts at or out of the money, with the strike's ``distance`` from the underlying's hourly open."""
    prices = hourly_bars.selectExpr(
        "symbol AS underlying", "date", "hour", "o AS underlying_price"
    )
    joined = salted_lookup_join(
        active(snapshots), prices, ["underlying", "date", "hour"]
    )
    return joined.filter(
        "if(option_type = 'call', strike >= underlying_price, strike <= underlying_price)"
    ).selectExpr(
        "underlying",
        "date",
        "hour",
        "contract",
        "option_type",
        "strike",
        "days_to_expiration",
        "underlying_price",
        "abs(strike - underlying_price) AS distance",
        "volume",
    )


def underlyings(universes: DataFrame, name: str) -> DataFrame:
    """Return a universe's symbols as ``underlying``, with the ``is_index`` and ``is_mwf`` flags used by expiry rules."""
    universe_by_flag = {
        "is_member": name,
        "is_index": INDEX_UNIVERSE,
        "is_mwf": MON_WED_FRI_UNIVERSE,
    }
    flags = [
        F.bool_or(F.col("universe") == universe).alias(flag)
        for flag, universe in universe_by_flag.items()
    ]
    return (
        universes.groupBy(F.expr("symbol AS underlying"))
        .agg(*flags)
        .filter("is_member")
        .drop("is_member")
    )


def closes(session_bars: DataFrame) -> DataFrame:
    """Return each underlying's ``close`` per ``date``."""
    return aggregate(
        session_bars, ["symbol", "date"], close="max_by(c, t)"
    ).withColumnRenamed("symbol", "underlying")


def expiry_schedule(members: DataFrame, calendar: Calendar) -> DataFrame:
    """List the expiries to fetch for each underlying and trading date, under each of the ``EXPIRY_POLICIES``.

    The schedule depends only on ``is_index`` and ``is_mwf``, so it is computed once per combination and joined back.
    """
    flags = ["is_index", "is_mwf"]
    expiry_range = f"sequence(date_add(date, {EXPIRY_DAY_OFFSETS[0]}), date_add(date, {EXPIRY_DAY_OFFSETS[-1]}))"
    candidates = explode(
        calendar.on_each_date(members.select(*flags).distinct()),
        "expiration_date",
        expiry_range,
    )
    policies = array(
        f"if({condition}, '{name}', NULL)"
        for name, condition in EXPIRY_POLICIES.items()
    )
    schedule = explode(candidates, "policy", policies).filter("policy IS NOT NULL")
    expiries_by_date = aggregate(
        schedule,
        [*flags, "date"],
        expiries="collect_list(struct(policy, expiration_date))",
    )
    days = calendar.on_each_date(repartition_for_compute(members, "underlying")).join(
        expiries_by_date, [*flags, "date"]
    )
    return days.selectExpr("underlying", "date", "inline(expiries)")


def join_daily_closes(
    members: DataFrame, calendar: Calendar, daily_closes: DataFrame
) -> DataFrame:
    """Return one row per member and trading date with that date's ``close``, or null if it is missing."""
    return calendar.on_each_date(members).join(
        daily_closes, ["underlying", "date"], "left"
    )


def join_weekly_closes(
    members: DataFrame, calendar: Calendar, daily_closes: DataFrame
) -> DataFrame:
    """Return each member's first ``close`` of each trading week: Monday's, or Tuesday's after a holiday."""
    member_closes = with_columns(
        daily_closes.join(members, "underlying", "left_semi"),
        week_start=clock.week_start("date"),
    )
    is_trading_week = " OR ".join(
        calendar.is_trading_day(f"date_add(week_start, {offset})")
        for offset in range(5)
    )
    first_closes = member_closes.filter(
        f"date = {calendar.week_opening('week_start')} AND ({is_trading_week})"
    )
    return first_closes.select("underlying", "week_start", "close")


def with_pricing_day(days: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``pricing_day``, the date whose close is the reference price for a member's daily snapshot.

    Index funds use their nearest expiry. Stocks use the previous Monday, or Tuesday after a holiday.
    """
    nearest_expiry = "if(is_mwf AND weekday(date) IN (1, 3), date_add(date, 1), date)"
    week_opening_day = calendar.week_opening(clock.week_start("date_sub(date, 1)"))
    return with_columns(
        days, pricing_day=f"if(is_index, {nearest_expiry}, {week_opening_day})"
    )


def join_pricing_day_closes(days: DataFrame, daily_closes: DataFrame) -> DataFrame:
    """Join ``with_pricing_day`` output to the pricing day's ``close``, dropping unmatched rows."""
    return days.join(
        daily_closes.withColumnRenamed("date", "pricing_day"),
        ["underlying", "pricing_day"],
    )


def _select_contract_bars(
    bars_with_close: DataFrame,
    band: StrikeBand,
    expiry_filter: str,
    are_standing: bool = False,
) -> DataFrame:
    rows = with_contract_parts(bars_with_close).filter(
        f"{band.contains('strike', 'close')} AND {expiry_filter}"
    )
    return (
        rows.select(*DEDUPLICATED_BAR_COLUMNS) if are_standing else standing_rows(rows)
    )


def select_hourly_contract_bars(
    rows: DataFrame, days: DataFrame, band: StrikeBand = HOURLY_BAND
) -> DataFrame:
    """Select deduplicated bars within the strike band that have a near-term Monday, Wednesday or Friday expiry.

    ``rows`` comes from ``filter_member_rows`` and ``days`` from ``join_daily_closes``.
    """
    bars_with_close = salted_join(
        rows,
        days.select("underlying", "date", "close"),
        ["underlying", "date"],
        by="contract",
    )
    return _select_contract_bars(bars_with_close, band, EXPIRY_POLICIES["mon_wed_fri"])


def select_daily_contract_bars(
    rows: DataFrame,
    days: DataFrame,
    band: StrikeBand = DAILY_BAND,
    *,
    are_standing: bool = False,
) -> DataFrame:
    """Select deduplicated bars within the strike band: daily expiries for index funds, Friday expiries for stocks.

    ``rows`` comes from ``filter_member_rows`` and ``days`` from ``join_pricing_day_closes``. Set ``are_standing`` to
    skip deduplication when ``rows`` is already deduplicated, as stored bars are, and ``days`` has no duplicate keys.
    """
    index_policy = EXPIRY_POLICIES["index_daily"]
    stock_policy = EXPIRY_POLICIES["three_fridays"]
    in_expiry_range = f"datediff(expiration_date, date) BETWEEN {EXPIRY_DAY_OFFSETS[0]} AND {EXPIRY_DAY_OFFSETS[-1]}"
    bars_with_close = rows.filter(in_expiry_range).join(days, ["underlying", "date"])
    return _select_contract_bars(
        bars_with_close,
        band,
        f"if(is_index, {index_policy}, {stock_policy})",
        are_standing,
    )


def select_weekly_contract_bars(
    rows: DataFrame, weekly_closes: DataFrame, band: StrikeBand = WEEKLY_BAND
) -> DataFrame:
    """Select and deduplicate ``filter_member_rows`` bars whose contract ``weekly_contracts`` would list that week."""
    bars_with_close = with_columns(rows, week_start=clock.week_start("date")).join(
        weekly_closes, ["underlying", "week_start"]
    )
    return _select_contract_bars(
        bars_with_close,
        band,
        f"datediff(expiration_date, week_start) IN ({comma_join(_WEEKLY_EXPIRIES)})",
    )


def weekly_contracts(
    weekly_closes: DataFrame, band: StrikeBand = WEEKLY_BAND
) -> DataFrame:
    """Generate every contract to request for each row of ``join_weekly_closes``, whether or not it trades."""
    expiries = explode(
        weekly_closes,
        "expiration_date",
        array(f"date_add(week_start, {offset})" for offset in _WEEKLY_EXPIRIES),
    )
    chains = explode(expiries, "option_type", "array('call', 'put')")
    chains = with_columns(
        chains, stem=contract_stem("underlying", "expiration_date", "option_type")
    )
    # Each row explodes into hundreds, so set the partition count to stop AQE from coalescing these small partitions.
    chains = chains.repartition(
        get_shuffle_partitions(weekly_closes.sparkSession), "stem"
    )
    strikes = with_columns(
        explode(chains, "halves", band.half_units("close")), strike="halves / 2"
    )
    contracts = with_columns(
        strikes, contract=f"concat('O:', stem, {strike_digits('strike')})"
    )
    return contracts.select(
        "underlying",
        "week_start",
        "contract",
        "expiration_date",
        "option_type",
        "strike",
    )


def _first_hours(rows: DataFrame, name: str) -> DataFrame:
    return aggregate(
        rows.filter(_IN_SNAPSHOT_HOURS), ["underlying", "date"], **{name: "min(hour)"}
    )


def snapshot_hours(rows: DataFrame) -> DataFrame:
    """Derive snapshot keys (underlying, date, hour) from ``filter_usable_rows`` output without building snapshots."""
    first_hours = _first_hours(rows, "first_hour")
    hour_range = (
        f"sequence(greatest(first_hour, {clock.FULL_HOURS[0]}), {clock.FULL_HOURS[-1]})"
    )
    return first_hours.selectExpr(
        "underlying", "date", f"explode({hour_range}) AS hour"
    )


def find_missing_snapshots(
    members: DataFrame, calendar: Calendar, snapshots: DataFrame
) -> DataFrame:
    """Return each member's trading hours missing from ``snapshots``; ``whole_day`` flags dates with no rows at all."""
    existing_hours = aggregate(
        snapshots, ["underlying", "date"], hours="collect_set(hour)"
    )
    days = calendar.on_each_date(members).join(
        existing_hours, ["underlying", "date"], "left"
    )
    missing_hours = f"array_except({array(clock.FULL_HOURS)}, coalesce(hours, array()))"
    return days.selectExpr(
        "underlying",
        "date",
        f"explode({missing_hours}) AS hour",
        "hours IS NULL AS whole_day",
    )


def day_coverage(days: DataFrame, rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each day's first hour with a bar (``first_traded``) and first hour with a snapshot (``first_stored``).

    ``days`` comes from ``join_daily_closes`` and ``rows`` from ``filter_member_rows``.
    """
    join_keys = ["underlying", "date"]
    bar_coverage = days.select(*join_keys, "close").join(
        _first_hours(rows, "first_traded"), join_keys, "left"
    )
    return bar_coverage.join(_first_hours(snapshots, "first_stored"), join_keys, "left")


def diagnose_missing_hours(coverage: DataFrame) -> DataFrame:
    """Return the hours in ``day_coverage`` output that have no snapshot, with the first ``reason`` that applies.

    ``no_close``: the underlying has no session bar that day. ``no_bars``: none of its contracts has a bar by that hour.
    ``none_wanted``: bars exist, but none passes the strike and expiry filters, so refetching would not help.
    """
    missing_hours = explode(coverage, "hour", array(clock.FULL_HOURS)).filter(
        "first_stored IS NULL OR hour < first_stored"
    )
    reason = "CASE WHEN close IS NULL THEN 'no_close' WHEN first_traded <= hour THEN 'none_wanted' ELSE 'no_bars' END"
    return missing_hours.selectExpr(
        "underlying",
        "date",
        "hour",
        "first_stored IS NULL AS whole_day",
        f"{reason} AS reason",
    )


def friday_listings(rows: DataFrame) -> DataFrame:
    """Return the first ``date`` on which each standard contract with a Friday expiry appears.

    Accepts ``filter_usable_rows`` output or existing listings.
    """
    friday_contracts = rows.filter(
        f"{CONTRACT_PARTS['root']} = underlying AND weekday(expiration_date) = 4"
    )
    return aggregate(
        friday_contracts,
        ["underlying", "contract", "expiration_date"],
        date="min(date)",
    )


def with_otm_contracts(alerts: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the out-of-the-money ``contracts`` matching each alert strategy's option type, nearest strike first.

    Strikes come from the ``friday_listings`` for the coming Friday, as of the alert's date. They are listed first for
    the following Friday's expiry, then for the coming one. Listings are pre-aggregated into one small sorted array of
    strikes per option chain before the join with alerts.
    """
    friday_contracts = with_contract_parts(listings)
    otm_sign = "if(option_type = 'call', 1, -1)"
    strike_struct = struct(
        level=f"{otm_sign} * strike", since="date", digits=strike_digits("strike")
    )
    chain_keys = ["symbol", "option_type", "expiry_1wk"]
    strikes_by_chain = aggregate(
        with_columns(friday_contracts, symbol="root", expiry_1wk="expiration_date"),
        chain_keys,
        ladder=f"sort_array(collect_list({strike_struct}))",
    )
    keyed_alerts = with_columns(
        alerts,
        option_type="if(endswith(strategy, '_put'), 'put', 'call')",
        expiry_1wk="date_add(to_date(cutoff), pmod(4 - weekday(cutoff), 7))",
        expiry_2wk="date_add(to_date(cutoff), pmod(11 - weekday(cutoff), 14))",
    )
    is_listed_otm = f"r -> r.level > {otm_sign} * {finite_or_null('alert_price')} AND r.since <= to_date(cutoff)"
    alerts_with_strikes = with_columns(
        salted_lookup_join(keyed_alerts, strikes_by_chain, chain_keys),
        digits=f"coalesce(filter(ladder, {is_listed_otm}).digits, array())",
        far=contract_stem("symbol", "expiry_2wk", "option_type"),
        near=contract_stem("symbol", "expiry_1wk", "option_type"),
    )
    contract_ids = "concat(transform(digits, d -> concat(far, d)), transform(digits, d -> concat(near, d)))"
    return alerts_with_strikes.selectExpr(
        *keyed_alerts.columns, f"{contract_ids} AS contracts"
    )
