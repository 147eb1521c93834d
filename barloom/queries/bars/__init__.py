"""Queries that load, clean and reshape bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions import clock
from barloom.market import Market
from barloom.operators import bars, intraday
from barloom.operators.point_in_time import (
    PARTIAL_BAR_COLUMNS,
    TRAINING_HISTORY,
    features_at_cutoffs,
)
from barloom.sources.store import Store


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned half-hour bars for the regular session, in exchange time."""
    return Market(spark, data_dir).session()


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest session bar for each symbol."""
    return bars.latest_bars(Market(spark, data_dir).session())


def ohlcv_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample session bars to hourly and daily bars."""
    resampled_df = bars.clock_aligned_bars(
        Market(spark, data_dir).session(), widths=(60, 24 * 60)
    )
    grain_sql = "if(width_minutes = 60, 'hour', 'day') AS grain"
    return resampled_df.selectExpr("symbol", grain_sql, "ts", *bars.OHLCV, "bar_count")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cutoff of every trading day that the bars span, with its week anchor and exit dates."""
    return Market(spark, data_dir).calendar().cutoffs(spark)


def timeframe_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last half-hour bar and partial hourly and daily bars per cutoff, for symbols with enough history."""
    market = Market(spark, data_dir)
    columns = ["history_bars", "bar_ts", "alert_price", *PARTIAL_BAR_COLUMNS]
    return features_at_cutoffs(
        market.session(), market.calendar(), TRAINING_HISTORY, columns
    )


def partial_day_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial daily bar at each full hour, with its change from the previous close."""
    partial_bars = intraday.partial_days(Market(spark, data_dir).session())
    return partial_bars.selectExpr(
        "symbol", "cutoff", *bars.OHLCV, "close_1 AS prev_close", "close_diff"
    )
