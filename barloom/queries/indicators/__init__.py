"""Queries for each indicator family over the full history of every symbol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.market import Market
from barloom.operators import bars, indicators, intraday, retrospective
from barloom.operators.term_structure import term_structure
from barloom.plans.daily import build_daily_table
from barloom.sources.store import Store


def _compute_hourly_indicators(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    return indicators.hourly_indicators(
        bars.hourly_bars(Market(spark, data_dir).session()), names
    )


def _compute_daily_indicators(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    return indicators.daily_indicators(
        bars.daily_bars(Market(spark, data_dir).session()), names
    )


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute half-hour returns and ranges, and compare fast and slow volume moving averages."""
    return indicators.half_hour_indicators(
        Market(spark, data_dir).half_hours(), indicators.VOLUME_TREND
    )


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly returns, ranges and their rolling volatility."""
    return _compute_hourly_indicators(spark, data_dir, indicators.HOURLY_VOLATILITY)


def hourly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly RSI and rate of change, and compare each with its moving average."""
    return _compute_hourly_indicators(spark, data_dir, indicators.HOURLY_MOMENTUM)


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, ranges and their rolling volatility."""
    return _compute_daily_indicators(spark, data_dir, indicators.DAILY_VOLATILITY)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multi-day returns, distance from moving averages, and position in the 30-day price channel."""
    return _compute_daily_indicators(spark, data_dir, indicators.PRICE_TREND)


def daily_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily RSI, rate of change and range oscillator, and compare each with its moving average."""
    return _compute_daily_indicators(spark, data_dir, indicators.DAILY_MOMENTUM)


def money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of traded value on up days over a 20-day window."""
    return _compute_daily_indicators(spark, data_dir, indicators.MONEY_FLOW)


def directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true range, directional movement and trend strength."""
    return _compute_daily_indicators(spark, data_dir, indicators.DIRECTIONAL_INDEX)


def macd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average convergence/divergence (MACD) of the daily close."""
    return _compute_daily_indicators(
        spark, data_dir, ("macd_line", "signal_line", *indicators.MACD)
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day Bollinger Bands, their width, the closing price trend and a breakout category."""
    return _compute_daily_indicators(spark, data_dir, indicators.BOLLINGER_BANDS)


def rolling_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each symbol set its 30-day high."""
    return retrospective.recent_high(bars.daily_bars(Market(spark, data_dir).session()))


def garman_klass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised Garman-Klass volatility for each symbol."""
    return retrospective.garman_klass(
        bars.daily_bars(Market(spark, data_dir).session())
    )


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy table of retrospective daily indicators."""
    return build_daily_table(Market(spark, data_dir), Store.scratch(spark))


def volume_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate cumulative volume at each full hour to a whole day and compare it with the previous day."""
    partial_days = intraday.partial_days(Market(spark, data_dir).session())
    return partial_days.selectExpr(
        "symbol", "cutoff", "v", "adjusted_volume", "v_diff_pct"
    )


def benchmark_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's return as of the cutoff with the index's one-, three- and five-day returns."""
    market = Market(spark, data_dir)
    return intraday.index_excess(market.session(), market.index)


def volatility_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute price and volume change at each full hour, over horizons from 15 minutes to 30 days."""
    market = Market(spark, data_dir)
    return term_structure(market.minutes(), market.session())
