"""Shared technical indicator definitions for half-hour, hourly and daily bars.

Several intentionally differ from the standard definitions because the deployed models were trained on them: RSI uses
simple moving averages, "volatility" is a mean absolute return, money flow is a ratio between 0 and 1, and the
directional index is unbounded. Windows are row-based, not time-based, and require every value to be present.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.frames import PRECEDING_FRAME, CUMULATIVE_FRAME, with_columns
from barloom.functions.numeric import (
    double,
    relative_difference,
    simple_return,
    price_range,
    safe_divide,
)
from barloom.functions.rolling import Formulas
from barloom.functions.series import Series

SMOOTHING_ROWS = 15
MACD_SPANS = (12, 26, 9)  # fast EMA, slow EMA, signal line

_BY_DATE = "PARTITION BY symbol ORDER BY date"
_DECAY_BLOCK_ROWS = 1024  # keeps 1 / decay**n well below overflow within a block, even for the fastest decay

VOLUME_TREND = (
    "std_volatility",
    "range_volatility",
    "volume_5MA",
    "volume_14MA",
    "volume_28MA",
    "volume_56MA",
    "volume_84MA",
    "volume_14_56MA_diff",
    "volume_14_84MA_diff",
    "volume_28_84MA_diff",
    "volume_sum15",
    "volume_sum15_5DMA",
    "volume_sum15_10DMA",
    "volume_sum15_5DMA_diff",
    "volume_sum15_10DMA_diff",
)
HOURLY_VOLATILITY = (
    "price_change_absolute_H",
    "price_change_H",
    "price_range_H",
    "price_range_8MA",
    "price_range_8MA_diff",
    "return_vol_8H",
    "return_vol_8H_diff",
    "ret_vol_stddev40H",
    "ret_vol_stddev40H_diff",
    "volume_vol_stddev40H",
    "volume_vol_stddev40H_diff",
    "range_vol_stddev40H",
    "range_vol_stddev40H_diff",
)
HOURLY_MOMENTUM = (
    "rsiH",
    "rsiH_15MA",
    "rsiH_15MA_diff",
    "roc8H",
    "roc8H_15MA",
    "roc8H_15MA_diff",
)
DAILY_VOLATILITY = (
    "price_change_absolute_D",
    "price_change_D",
    "price_range_D",
    "price_range_5DMA",
    "price_range_5DMA_diff",
    "return_vol_5D",
    "return_vol_5D_diff",
    "return_vol_10D",
    "return_vol_10D_diff",
    "ret_vol_stddev20D",
    "ret_vol_stddev20D_diff",
    "range_vol_stddev20D",
    "range_vol_stddev20D_diff",
)
PRICE_RETURNS = (
    "price_3Ddiff",
    "price_5Ddiff",
    "price_10Ddiff",
    "price_20Ddiff",
    "price_3D20D_diff",
    "close_20DMA",
    "close_20DMA_diff",
    "close_10DMA",
    "close_10DMA_diff",
)
PRICE_CHANNEL = ("max_30", "min_30", "max_30_diff", "min_30_diff")
PRICE_TREND = (*PRICE_RETURNS, *PRICE_CHANNEL)
PRICE_MOMENTUM = (
    "rsi",
    "rsi_15MA",
    "rsi_15MA_diff",
    "roc",
    "roc3",
    "roc5",
    "roc_15MA",
    "roc_15MA_diff",
)
RANGE_MOMENTUM = (
    "roc_vol",
    "roc_vol3",
    "roc_vol5",
    "roc_vol_15MA",
    "roc_vol_15MA_diff",
)
DAILY_MOMENTUM = (*PRICE_MOMENTUM, *RANGE_MOMENTUM)
DIRECTIONAL_INDEX = (
    "High_Low",
    "High_Close",
    "Low_Close",
    "TR",
    "H_L",
    "H_PrevClose",
    "PrevClose_L",
    "DMplus",
    "DMminus",
    "DIplus",
    "DIminus",
    "DX",
    "adx",
)
MACD = ("macd", "macd_15MA", "macd_15MA_diff")
BOLLINGER_BANDS = ("bbu", "bbl", "bbm", "bb_spread", "bb_trend", "bb_category")
MONEY_FLOW = ("cmf", "cmf_15MA", "cmf_15MA_diff")


def _define_moving_average(formulas: Formulas, name: str) -> None:
    formulas.define_with_gap(f"{name}_15MA", formulas.mean(name, SMOOTHING_ROWS), name)


def define_rate_of_change(
    formulas: Formulas, name: str, column: str, periods: int
) -> None:
    """Define the percentage change of ``column`` over ``periods`` rows, and its moving average."""
    _define_moving_average(
        formulas, formulas.define(name, f"100 * {formulas.change(column, periods)}")
    )


def _define_up_share(
    formulas: Formulas, name: str, up_col: str, total_col: str, periods: int, scale: int
) -> None:
    """Define the scaled ratio of the rolling sums of ``up_col`` and ``total_col``, and its moving average.

    The first row of a history has no previous close and counts as unchanged. The first ratio therefore covers
    ``periods - 1`` price changes instead of ``periods``, as does the oldest term of the first moving average.
    """
    partial_up_sum = formulas.sum(up_col, periods - 1)
    partial_total_sum = formulas.sum(total_col, periods - 1)
    initial_ratio = formulas.define(
        f"_{name}_opening",
        f"{scale} * {safe_divide(partial_up_sum, partial_total_sum)}",
    )
    up_sum = f"coalesce({formulas.lag(up_col, periods - 1)}, 0D) + {partial_up_sum}"
    total_sum = (
        f"coalesce({formulas.lag(total_col, periods - 1)}, 0D) + {partial_total_sum}"
    )
    formulas.define(name, f"{scale} * {safe_divide(up_sum, total_sum)}")
    max_lag = SMOOTHING_ROWS - 1
    oldest_term = f"coalesce({formulas.lag(name, max_lag)}, {formulas.lag(initial_ratio, max_lag)})"
    formulas.define_with_gap(
        f"{name}_15MA",
        f"({oldest_term} + {formulas.sum(name, max_lag)}) / {SMOOTHING_ROWS}",
        name,
    )


def _define_move(formulas: Formulas) -> str:
    return formulas.define(f"_{formulas.grain}_move", f"c - {formulas.lag('c')}")


def define_rsi(formulas: Formulas, name: str, periods: int) -> None:
    """Define the RSI of the close over ``periods`` rows: 100 if there are no losses, null if the price is flat."""
    delta = _define_move(formulas)
    gain = formulas.define(f"_{formulas.grain}_gain", f"greatest({delta}, 0D)")
    abs_delta = formulas.define(f"_{formulas.grain}_move_size", f"abs({delta})")
    _define_up_share(formulas, name, gain, abs_delta, periods, scale=100)


def define_money_flow(formulas: Formulas, periods: int = 20) -> None:
    """Define ``cmf``, the ratio of positive money flow (traded value on up days) to total money flow."""
    delta = _define_move(formulas)
    traded_value = "(day_h + day_l + c) / 3 * day_v"
    positive_flow = formulas.define("_inflow", f"if({delta} > 0, {traded_value}, 0D)")
    total_flow = formulas.define("_flow", f"if({delta} != 0, {traded_value}, 0D)")
    _define_up_share(formulas, "cmf", positive_flow, total_flow, periods, scale=1)


def define_directional_index(formulas: Formulas, periods: int = 14) -> None:
    """Define true range, directional movement relative to the previous close, and trend strength (``adx``)."""
    formulas.define("High_Low", "day_h - day_l")
    formulas.define("H_L", "day_h - day_l")
    up_move = formulas.define("H_PrevClose", f"day_h - {formulas.lag('c')}")
    down_move = formulas.define("PrevClose_L", f"{formulas.lag('c')} - day_l")
    formulas.define("High_Close", f"abs({up_move})")
    formulas.define("Low_Close", f"abs({down_move})")
    formulas.define("TR", "greatest(High_Low, High_Close, Low_Close)")
    for direction, move, opposite_move in (
        ("plus", up_move, down_move),
        ("minus", down_move, up_move),
    ):
        is_dominant = formulas.define(
            f"DM{direction}",
            f"coalesce({move} > {opposite_move} AND {move} > 0, false)",
        )
        move_ratio = formulas.define(
            f"_movement_{direction}", safe_divide(f"int({is_dominant}) * {move}", "H_L")
        )
        formulas.define(f"DI{direction}", formulas.mean(move_ratio, periods))
    formulas.define("DX", f"abs({safe_divide('DIplus', 'DIminus')})")
    formulas.define("adx", f"100 * {formulas.mean('DX', periods)}")


def define_bollinger_bands(
    formulas: Formulas, periods: int = 20, num_stddevs: int = 2
) -> None:
    """Define Bollinger Bands on the close. ``bb_category`` is 1 above the bands, -1 below them and 0 otherwise."""
    formulas.define("bbm", formulas.mean("c", periods))
    half_width = formulas.define(
        "_band_width", f"{num_stddevs} * {formulas.stddev('c', periods)}"
    )
    formulas.define("bbu", f"bbm + {half_width}")
    formulas.define("bbl", f"bbm - {half_width}")
    formulas.define("bb_spread", safe_divide("bbu - bbl", "c"))
    formulas.define("bb_trend", simple_return("c", "bbm"))
    formulas.define(
        "bb_category",
        f"CASE WHEN {half_width} = 0 THEN 0 WHEN c > bbu THEN 1 WHEN c < bbl THEN -1 ELSE 0 END",
    )


def _decay_factor(span: int) -> float:
    """Return the per-row decay factor (1 - alpha) of an exponential moving average (EMA)."""
    return 1 - 2 / (span + 1)


def define_macd(formulas: Formulas, history_rows: int) -> None:
    """Define the MACD line, signal line and histogram (``macd``) for histories of up to ``history_rows`` rows.

    EMAs are linear, so each output is a weighted sum of close-to-close changes, weighted by the unit step
    response at each lag. This avoids recursion, resets at the start of each history, and gives exactly 0 until
    the price first changes.
    """
    lags = np.arange(max(history_rows, 2))
    fast_decay, slow_decay, signal_decay = (
        _decay_factor(span) ** (lags + 1) for span in MACD_SPANS
    )
    macd_weights = slow_decay - fast_decay
    signal_weights = np.convolve(
        macd_weights, signal_decay * (1 / signal_decay[0] - 1)
    )[: len(lags)]
    smoothed_weights = np.convolve(
        macd_weights - signal_weights, np.ones(SMOOTHING_ROWS) / SMOOTHING_ROWS
    )[: len(lags)]
    delta = _define_move(formulas)
    for name, weights in (
        ("macd_line", macd_weights),
        ("signal_line", signal_weights),
        ("macd", macd_weights - signal_weights),
    ):
        formulas.define(name, formulas.weighted_sum(name, delta, weights))
    moving_avg = formulas.weighted_sum("macd_15MA", delta, smoothed_weights)
    formulas.define_with_gap(
        "macd_15MA",
        f"if({formulas.rows} >= {SMOOTHING_ROWS}, {moving_avg}, NULL)",
        "macd",
    )


def with_macd(daily_bars: DataFrame) -> DataFrame:
    """Add ``macd_line``, ``signal_line`` and the ``MACD`` columns to daily bars, over each symbol's full history.

    An EMA seeded with the first close equals the current close minus an exponentially decayed sum of price changes.
    """
    fast_decay, slow_decay, signal_decay = map(_decay_factor, MACD_SPANS)
    delta = f"coalesce(c - lag(c) OVER ({_BY_DATE}), 0D)"
    df = with_columns(
        daily_bars, _row=f"row_number() OVER ({_BY_DATE}) - 1", _move=delta
    )
    df = _with_decayed_sums(df, "_move", _fast=fast_decay, _slow=slow_decay)
    df = with_columns(
        df, macd_line=f"{double(slow_decay)} * _slow - {double(fast_decay)} * _fast"
    )
    df = _with_decayed_sums(
        df, f"{double(1 - signal_decay)} * macd_line", signal_line=signal_decay
    )
    smoothing = Formulas("macd", ["macd"])
    _define_moving_average(smoothing, "macd")
    df = smoothing.over_series(
        with_columns(df, macd="macd_line - signal_line"), MACD[1:], _BY_DATE
    )
    return df.select(*daily_bars.columns, "macd_line", "signal_line", *MACD)


def _with_decayed_sums(df: DataFrame, expr: str, **decays: float) -> DataFrame:
    """Add an exponentially decayed cumulative sum of ``expr`` per symbol, one column for each decay factor.

    Rows are split into blocks, each with one running sum. Earlier blocks are carried forward via their final sums.
    """
    block_size = _DECAY_BLOCK_ROWS
    offset = f"_row % {block_size}"
    block_window = (
        f"OVER (PARTITION BY symbol, _block ORDER BY date {CUMULATIVE_FRAME})"
    )
    block_sums = {}
    prior_block_sums = {}
    total_sums = {}
    for name, decay in decays.items():
        block_sums[name] = (
            f"pow({double(decay)}, {offset}) * sum({expr} / pow({double(decay)}, {offset})) {block_window}"
        )
        block_end_sum = f"if({offset} = {block_size - 1}, {name}, NULL)"
        prior_block_sums[f"{name}_ends"] = (
            f"collect_list({block_end_sum}) OVER ({_BY_DATE} {PRECEDING_FRAME})"
        )
        carryover = f"aggregate({name}_ends, 0D, (total, closing) -> total * {double(decay**block_size)} + closing)"
        total_sums[name] = f"{name} + pow({double(decay)}, {offset} + 1) * {carryover}"
    return with_columns(
        with_columns(
            with_columns(
                with_columns(df, _block=f"_row div {block_size}"), **block_sums
            ),
            **prior_block_sums,
        ),
        **total_sums,
    )


def half_hour_formulas(open_to_close: bool = False) -> Formulas:
    """Build return, range and volume formulas for half-hour bars. The range is high-low unless ``open_to_close``."""
    formulas = Formulas("bar", [*("o" if open_to_close else "hl"), "c", "v"])
    formulas.define("std_volatility", formulas.change("c"))
    formulas.define(
        "range_volatility",
        safe_divide("o - c", "o") if open_to_close else price_range("h", "l", "c"),
    )
    sum5, sum14 = (
        formulas.define(f"_volume_sum{periods}", formulas.sum("v", periods))
        for periods in (5, 14)
    )
    formulas.define("volume_5MA", f"{sum5} / 5")
    for periods in (14, 28, 56, 84):
        formulas.define(
            f"volume_{periods}MA",
            f"{formulas.sum_of_sums(sum14, 14, periods // 14)} / {periods}",
        )
    for fast, slow in ((14, 56), (14, 84), (28, 84)):
        formulas.define(
            f"volume_{fast}_{slow}MA_diff",
            relative_difference(f"volume_{fast}MA", f"volume_{slow}MA"),
        )
    formulas.define("volume_sum15", formulas.sum_of_sums(sum5, 5, 3))
    # Despite their names, these two columns average raw volume over bars, not days.
    for periods in (5, 10):
        mean = f"{formulas.sum_of_sums(sum5, 5, periods // 5)} / {periods}"
        formulas.define_with_gap(f"volume_sum15_{periods}DMA", mean, "volume_sum15")
    return formulas


def hourly_formulas() -> Formulas:
    """Build volatility and momentum formulas for hourly bars."""
    formulas = Formulas("hour", ["hour_h", "hour_l", "c", "hour_v"])
    change = formulas.define("price_change_H", formulas.change("c"))
    abs_change = formulas.define("price_change_absolute_H", f"abs({change})")
    bar_range = formulas.define("price_range_H", price_range("hour_h", "hour_l", "c"))
    volume_change = formulas.define("_volume_change_H", formulas.change("hour_v"))
    abs_volume_change = formulas.define(
        "_volume_change_absolute_H", f"abs({volume_change})"
    )
    formulas.define_with_gap("price_range_8MA", formulas.mean(bar_range, 8), bar_range)
    formulas.define_with_gap("return_vol_8H", formulas.mean(abs_change, 8), abs_change)
    formulas.define_with_gap(
        "ret_vol_stddev40H", formulas.stddev(abs_change, 40, parts=3), change
    )
    formulas.define_with_gap(
        "volume_vol_stddev40H",
        formulas.stddev(abs_volume_change, 40, parts=3),
        volume_change,
    )
    formulas.define_with_gap(
        "range_vol_stddev40H", formulas.stddev(bar_range, 40, parts=3), bar_range
    )
    define_rsi(formulas, "rsiH", 16)
    define_rate_of_change(formulas, "roc8H", "c", 8)
    return formulas


def daily_formulas() -> Formulas:
    """Build volatility, trend and momentum formulas for daily bars."""
    formulas = Formulas("day", ["day_h", "day_l", "c", "day_v"])
    change = formulas.define("price_change_D", formulas.change("c"))
    abs_change = formulas.define("price_change_absolute_D", f"abs({change})")
    bar_range = formulas.define("price_range_D", price_range("day_h", "day_l", "c"))
    formulas.define_with_gap("price_range_5DMA", formulas.mean(bar_range, 5), bar_range)
    for periods in (5, 10):
        formulas.define_with_gap(
            f"return_vol_{periods}D", formulas.mean(abs_change, periods), abs_change
        )
    formulas.define_with_gap(
        "ret_vol_stddev20D", formulas.stddev(abs_change, 20), change
    )
    formulas.define_with_gap(
        "range_vol_stddev20D", formulas.stddev(bar_range, 20), bar_range
    )

    for periods in (3, 5, 10, 20):
        formulas.define(f"price_{periods}Ddiff", formulas.change("c", periods))
    formulas.define("price_3D20D_diff", simple_return("price_3Ddiff", "price_20Ddiff"))
    for periods in (10, 20):
        formulas.define_with_gap(
            f"close_{periods}DMA", formulas.mean("c", periods), "c"
        )
    formulas.define_with_gap("max_30", formulas.max("day_h", 30), "day_h")
    formulas.define_with_gap("min_30", formulas.min("day_l", 30), "day_l")

    define_rsi(formulas, "rsi", 14)
    for suffix, periods in (("", 10), ("3", 3), ("5", 5)):
        define_rate_of_change(formulas, f"roc{suffix}", "c", periods)
        define_rate_of_change(formulas, f"roc_vol{suffix}", bar_range, periods)
    define_money_flow(formulas)
    define_directional_index(formulas)
    define_bollinger_bands(formulas)
    return formulas


@cache
def lookback_formulas(lookback_days: int) -> Formulas:
    """Build the daily formulas, including MACD over a lookback window of ``lookback_days`` days."""
    formulas = daily_formulas()
    define_macd(formulas, history_rows=lookback_days + 1)
    return formulas


HALF_HOURLY = half_hour_formulas()
HOURLY = hourly_formulas()
DAILY = daily_formulas()


def with_grain_names(bars: DataFrame, grain: str) -> DataFrame:
    """Prefix the high, low and volume columns with ``grain``, as its formulas expect. All grains share the close."""
    return bars.withColumnsRenamed({name: f"{grain}_{name}" for name in "hlv"})


def half_hour_indicators(
    series: Series, names: Sequence[str], formulas: Formulas = HALF_HOURLY
) -> DataFrame:
    """Compute the named indicators for every session bar, over each symbol's full history."""
    bars = series.segments(*formulas.inputs, before=formulas.reach(names))
    return (
        formulas.over_series(bars, names, series.order)
        .filter("owned")
        .selectExpr("symbol", "ts", *names)
    )


def hourly_indicators(hourly_bars: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the named indicators for every hourly bar, over each symbol's full history."""
    df = HOURLY.over_series(
        with_grain_names(hourly_bars, "hour"), names, "PARTITION BY symbol ORDER BY ts"
    )
    return df.selectExpr("symbol", "ts", *names)


def daily_indicators(daily_bars: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the named indicators for every daily bar, over each symbol's full history."""
    rolling_names = [name for name in names if name in DAILY]
    df = DAILY.over_series(with_grain_names(daily_bars, "day"), rolling_names, _BY_DATE)
    return (df if len(rolling_names) == len(names) else with_macd(df)).selectExpr(
        "symbol", "date", *names
    )
