"""Daily statistics that can use a symbol's full history, excluded from the training table to avoid look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import (
    aggregate,
    with_columns,
    salted_lookup_join,
    select,
    struct,
)
from barloom.functions.numeric import relative_difference, simple_return, price_range
from barloom.functions.rolling import Formulas
from barloom.operators import indicators
from barloom.operators.intraday import SESSION_HOURS

TRADING_DAYS_PER_YEAR = 252
_BY_DATE = "PARTITION BY symbol ORDER BY date"

DAILY_TABLE = (
    "adjusted_volume",
    "v_diff_pct",
    "price7",
    "price14",
    "vol7",
    "vol14",
    "close_diff",
    "close_diff3",
    "close_diff5",
    "oneD_stddev50",
    "threeD_stddev50",
    "range_vol",
    "range_vol5MA",
    "range_vol10MA",
    "range_vol25MA",
    "price_10MA",
    "price_25MA",
    "volume_10MA",
    "volume_25MA",
    "price_10DDiff",
    "price_25DDiff",
    "volume_10DDiff",
    "volume_25DDiff",
    "rsi",
    "rsi3",
    "rsi5",
    "roc",
    "roc3",
    "roc5",
    "cmf",
    "adx",
    "macd",
    *indicators.BOLLINGER_BANDS,
)

# Dispersion column -> (return lag, window size), both in rows. Columns with the "100" suffix use a 70-row window.
DISPERSIONS = {
    "oneD_stddev100": (1, 70),
    "oneD_stddev50": (1, 50),
    "threeD_stddev100": (3, 70),
    "threeD_stddev50": (3, 50),
    "fiveD_stddev100": (5, 70),
    "fiveD_stddev50": (5, 50),
}
RANGE_MEANS = {
    "range_vol": 1,
    "range_vol5MA": 5,
    "range_vol10MA": 10,
    "range_vol25MA": 25,
}
DISPERSION_DAYS = 145


def _daily_table_formulas(hour: int) -> Formulas:
    formulas = indicators.daily_formulas()
    projected_volume = f"if({formulas.rows} > 2, {SESSION_HOURS} * day_v / {hour - clock.OPEN_HOUR}, NULL)"
    formulas.define(
        "v_diff_pct",
        simple_return(
            formulas.define("adjusted_volume", projected_volume), formulas.lag("day_v")
        ),
    )
    for suffix, period in (("", 1), ("3", 3), ("5", 5)):
        formulas.define(f"close_diff{suffix}", formulas.change("c", period))
    formulas.define("range_vol", "price_range_D")
    for period in (5, 10, 25):
        formulas.define(f"range_vol{period}MA", formulas.mean("price_range_D", period))
    for prefix, column in (("price", "c"), ("volume", "adjusted_volume")):
        for period in (10, 25):
            mean = formulas.define(
                f"{prefix}_{period}MA", formulas.mean(column, period)
            )
            formulas.define(
                f"{prefix}_{period}DDiff", f"100 * {relative_difference(column, mean)}"
            )
    for period in (3, 5):
        indicators.define_rsi(formulas, f"rsi{period}", period)
    return formulas


def daily_table(daily: DataFrame, hour: int = 15) -> DataFrame:
    """Build the legacy daily table: volume projected from ``hour``, slopes, returns, averages and technical indicators."""
    if hour not in clock.FULL_HOURS:
        raise ValueError(f"hour must be one of {list(clock.FULL_HOURS)}")
    formulas = _daily_table_formulas(hour)
    numbered = with_columns(
        indicators.with_grain_names(daily, "day"),
        day_rows=f"row_number() OVER ({_BY_DATE})",
    )
    numbered = indicators.with_macd(numbered)
    features = formulas.over_series(
        numbered, [name for name in DAILY_TABLE if name in formulas], _BY_DATE
    )
    return with_columns(
        features,
        **{f"price{n}": _slope("c", n) for n in (7, 14)},
        **{f"vol{n}": _slope("adjusted_volume", n) for n in (7, 14)},
        oneD_stddev50="stddev_samp(close_diff) OVER (PARTITION BY symbol)",
        threeD_stddev50="stddev_samp(close_diff3) OVER (PARTITION BY symbol)",
    ).selectExpr("symbol", "date", *DAILY_TABLE)


def _slope(column: str, window_size: int) -> str:
    """Return SQL for the rolling least-squares slope per row, null until the row after the first full window."""
    frame = f"OVER ({_BY_DATE} ROWS {window_size - 1} PRECEDING)"
    return f"if(day_rows > {window_size} AND count({column}) {frame} = {window_size}, regr_slope({column}, day_rows) {frame}, NULL)"


def recent_high(daily: DataFrame, window_size: int = 30) -> DataFrame:
    """Return the rolling high over ``window_size`` daily bars, its date (earliest on ties) and the row count since."""
    numbered = with_columns(daily, row=f"row_number() OVER ({_BY_DATE})")
    rolling_max = f"max(struct(h, -row AS earliness, date)) OVER ({_BY_DATE} ROWS {window_size - 1} PRECEDING)"
    return with_columns(
        numbered, best=f"if(row >= {window_size}, {rolling_max}, NULL)"
    ).selectExpr(
        "symbol",
        "date",
        f"best.h AS max_{window_size}",
        "best.date AS max_date",
        "row + best.earliness AS rows_since",
    )


def garman_klass(daily: DataFrame) -> DataFrame:
    """Estimate annualised volatility per symbol (Garman and Klass, 1980). It is null if the variance is negative."""
    variance = "avg(0.5D * pow(ln(h / l), 2) - (2 * ln(2) - 1) * pow(ln(c / o), 2))"
    symbol_stats = aggregate(daily, ["symbol"], day_count="count(*)", variance=variance)
    return symbol_stats.selectExpr(
        "symbol",
        "day_count",
        f"if(variance >= 0, sqrt({TRADING_DAYS_PER_YEAR} * variance), NULL) AS volatility",
    )


def with_dispersion(
    alerts: DataFrame, daily: DataFrame, lookback_days: int = DISPERSION_DAYS
) -> DataFrame:
    """Add or replace long-run return dispersion and average daily range as of each alert's date.

    The lookback includes the alert's entire day. Statistics are computed once per distinct symbol and date.
    """
    alerts = alerts.drop(*DISPERSIONS, *RANGE_MEANS)
    dated_alerts = with_columns(alerts, _date="to_date(cutoff)")
    statistics = _compute_dispersion(
        daily,
        dated_alerts.selectExpr("symbol", "_date AS date").distinct(),
        lookback_days,
    )
    joined = salted_lookup_join(
        dated_alerts, statistics.withColumnRenamed("date", "_date"), ["symbol", "_date"]
    )
    return joined.selectExpr(*alerts.columns, *DISPERSIONS, *RANGE_MEANS)


def _compute_dispersion(
    daily: DataFrame, target_keys: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute dispersion statistics for each symbol and date in ``target_keys``, even if that date has no bar."""
    returns = {
        f"return{lag}": simple_return("c", f"lag(c, {lag}) OVER ({_BY_DATE})")
        for lag, _ in DISPERSIONS.values()
    }
    daily_metrics = select(
        daily, "symbol", "date", day=struct(span=price_range("h", "l", "c"), **returns)
    )
    lookback = f"collect_list(day) OVER ({_BY_DATE} RANGE {lookback_days} PRECEDING)"
    history = with_columns(
        daily_metrics.unionByName(target_keys, allowMissingColumns=True),
        series=lookback,
    ).filter("day IS NULL")

    max_window_size = max(window_size for _, window_size in DISPERSIONS.values())
    explode_expr = (
        f"posexplode(slice(reverse(series), 1, {max_window_size})) AS (age, day)"
    )
    aggregations = {}
    for name, (lag, window_size) in DISPERSIONS.items():
        aggregations[name] = (
            f"stddev_pop(day.return{lag}) FILTER (WHERE age < {window_size} AND age + {lag} < length)"
        )
    for name, window_size in RANGE_MEANS.items():
        aggregations[name] = (
            f"avg(day.span) FILTER (WHERE age < {window_size} AND length >= {window_size})"
        )
    exploded = select(history, "symbol", "date", explode_expr, length="size(series)")
    return aggregate(exploded, ["symbol", "date"], **aggregations)
