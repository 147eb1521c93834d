"""Queries for option contracts, their snapshots and put/call ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.market import Market
from barloom.operators import bars, options, put_call
from barloom.plans import option_history
from barloom.sources.store import Store


def _build_hourly_snapshots(market: Market) -> DataFrame:
    return options.hourly_snapshots(options.contract_bars(market.table("option_bars")))


def _read_underlyings(market: Market) -> DataFrame:
    return options.underlyings(market.table("universes"), option_history.UNIVERSE)


def option_snapshot_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's cumulative high, low and volume at every hour from 10:00 to 15:00."""
    return _build_hourly_snapshots(Market(spark, data_dir))


def option_snapshot_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily high, low and volume of every contract."""
    return options.daily_snapshots(
        options.contract_bars(Market(spark, data_dir).table("option_bars"))
    )


def option_backfill_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly snapshots for the universe, covering near-term expiries and strikes around each day's close."""
    return option_history.backfill_hourly(Market(spark, data_dir), Store.scratch(spark))


def option_backfill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily snapshots for the universe, with separate contract rules for stocks and index funds."""
    return option_history.backfill_daily(Market(spark, data_dir), Store.scratch(spark))


def option_backfill_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly snapshots for the contracts selected from each week's first closing price."""
    return option_history.backfill_weekly(Market(spark, data_dir), Store.scratch(spark))


def moneyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's contracts that are not in the money, with their distance from the underlying price."""
    market = Market(spark, data_dir)
    return options.exclude_in_the_money(
        _build_hourly_snapshots(market), bars.hourly_bars(market.session())
    )


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading hours with no option snapshot for each underlying in the universe."""
    market = Market(spark, data_dir)
    existing_hours = options.snapshot_hours(
        options.filter_usable_rows(market.table("option_bars"))
    )
    return options.find_missing_snapshots(
        _read_underlyings(market), market.calendar(), existing_hours
    )


def snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the stored option snapshots and return the trading hours still missing, with reasons."""
    return option_history.repair_hourly(Market(spark, data_dir), Store.scratch(spark))


def expiry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expiries to fetch per trading day and underlying in the universe, under each of six policies."""
    market = Market(spark, data_dir)
    return options.expiry_schedule(_read_underlyings(market), market.calendar())


def contract_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the puts and calls to request each week: strikes in 0.5 steps around the close, for three Fridays."""
    market = Market(spark, data_dir)
    weekly_closes = options.join_weekly_closes(
        _read_underlyings(market), market.calendar(), options.closes(market.session())
    )
    return options.weekly_contracts(weekly_closes)


def put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and cumulative intraday put/call ratios over each underlying's active contracts."""
    return put_call.compute_ratios(_build_hourly_snapshots(Market(spark, data_dir)))


def causal_put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time put/call ratios from the bars closed by each hour, counting each trade once."""
    contract_bars = options.contract_bars(Market(spark, data_dir).table("option_bars"))
    return put_call.compute_ratios(
        options.hourly_snapshots(contract_bars, include_current_hour=False),
        count_trades_once=True,
    )


def pcr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 23 put/call and option volume features for each underlying as of each snapshot."""
    return option_history.build_pcr_features(
        Market(spark, data_dir), Store.scratch(spark)
    )


def live_pcr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 23 put/call features for each captured option chain, using backfilled snapshots as prior history."""
    market = Market(spark, data_dir)
    store = Store.scratch(spark)
    option_history.backfill_hourly(market, store)
    return option_history.build_live_pcr_features(market, store)


def pcr_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute put/call ratios pooled over the last snapshot, day and ten days."""
    return option_history.build_pooled_ratios(
        Market(spark, data_dir), Store.scratch(spark)
    )


def enrich_pcr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich gainer and loser alerts with the market-wide put/call features for the same hour."""
    enriched = option_history.add_pcr_to_alerts(
        Market(spark, data_dir), Store.scratch(spark)
    )
    return enriched.selectExpr(
        "alert_id", "symbol", "strategy", "cutoff", *put_call.ALERT_FEATURES
    )
