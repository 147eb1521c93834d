"""Put/call ratios and derived features.

Contract volumes are pre-aggregated map-side, so window functions see six rows a day even for the busiest underlying.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import (
    CUMULATIVE_FRAME,
    aggregate,
    with_columns,
    repartition_for_compute,
    select,
    struct,
)
from barloom.functions.numeric import relative_difference, safe_divide
from barloom.functions.rolling import Formulas
from barloom.operators.options import active

LOOKBACK_DAYS = 28
KEY = ("underlying", "date", "hour")

LEVELS = ("total_volume_H", "total_volume_D", "PCR_H", "PCR_D", "PCR_HD_diff")
HOURLY_RATIO = (
    "PCR_H_change",
    "PCR_H_change8",
    "PCR_H_change_10std",
    "PCR_H_change_10std_diff",
    "PCR_H_10MA",
    "PCR_H_10MA_diff",
)
DAILY_RATIO = (
    "PCR_D_change",
    "PCR_D_change5",
    "PCR_D_change_10std",
    "PCR_D_change_10std_diff",
    "PCR_D_10MA",
    "PCR_D_10MA_diff",
)
HOURLY_VOLUME = (
    "total_volume_H_change",
    "total_volume_H_change8",
    "total_volume_H_8MA",
    "total_volume_H_8MA_diff",
    "total_volume_change_10std",
    "total_volume_change_10std_diff",
)
FEATURES = (*LEVELS, *HOURLY_RATIO, *DAILY_RATIO, *HOURLY_VOLUME)

# Market-wide features that are joined onto alerts.
ALERT_FEATURES = (
    "PCR_H",
    "PCR_D",
    "PCR_HD_diff",
    "PCR_H_change",
    "PCR_H_change_10std_diff",
    "PCR_H_change8",
    "PCR_H_10MA_diff",
    "total_volume_H_change",
    "total_volume_H_change8",
    "total_volume_H_8MA_diff",
    "total_volume_change_10std_diff",
    "PCR_D_change",
    "PCR_D_change_10std_diff",
    "PCR_D_change5",
    "PCR_D_10MA_diff",
)

# Rolling window size, in snapshots, for each pooled ratio.
POOLING_WINDOWS = {"hour_pcr": 1, "day_pcr": 6, "ten_day_pcr": 60}

_BY_HOUR = "PARTITION BY underlying ORDER BY date, hour"
_BY_DATE = "PARTITION BY underlying ORDER BY date"


def side_volumes(snapshots: DataFrame) -> DataFrame:
    """Sum ``call_volume`` and ``put_volume`` per underlying, date and hour; null for an option type with no rows."""
    aggregations = {
        f"{side}_volume": f"sum(volume) FILTER (WHERE option_type = '{side}')"
        for side in ("call", "put")
    }
    return aggregate(snapshots, KEY, **aggregations)


def _totals(grain: str, call_column: str, put_column: str) -> dict[str, str]:
    return {
        f"total_volume_{grain}": f"{call_column} + {put_column}",
        f"PCR_{grain}": safe_divide(put_column, call_column),
    }


def chain_ratios(contracts: DataFrame) -> DataFrame:
    """Compute the hourly ratio from deduplicated chain captures, using traded contracts that expire after that day."""
    volumes = side_volumes(contracts.filter("volume > 0 AND expiration_date > date"))
    return with_columns(volumes, **_totals("H", "call_volume", "put_volume"))


def compute_ratios(snapshots: DataFrame, count_trades_once: bool = False) -> DataFrame:
    """Compute hourly (``_H``) and day-to-date (``_D``) volumes and put/call ratios of each underlying's active contracts.

    By default, daily volume is the sum of the day's snapshots. Snapshots are cumulative, so early trades are counted up
    to six times, matching the deployed features. With ``count_trades_once``, only the latest snapshot is used.
    """
    agg_template = "last({}, true)" if count_trades_once else "sum({})"
    running_template = (
        f"{agg_template} OVER (PARTITION BY underlying, date ORDER BY hour)"
    )
    volumes = side_volumes(active(snapshots))
    volumes = with_columns(
        volumes,
        calls=running_template.format("call_volume"),
        puts=running_template.format("put_volume"),
    )
    ratios = select(
        volumes,
        *KEY,
        call_volume_H="call_volume",
        put_volume_H="put_volume",
        **_totals("H", "call_volume", "put_volume"),
        call_volume_D="calls",
        put_volume_D="puts",
        **_totals("D", "calls", "puts"),
    )
    return with_columns(ratios, PCR_HD_diff="PCR_H - PCR_D")


def _define_trend(
    formulas: Formulas, column: str, long_lag: int, mean_rows: int, deviation: str
) -> None:
    """Define trend features for ``column``. Changes use forward-filled values; the moving average uses raw values."""
    change = formulas.define(f"{column}_change", formulas.change(f"{column}_filled"))
    formulas.define(
        f"{column}_change{long_lag}", formulas.change(f"{column}_filled", long_lag)
    )
    formulas.define_with_gap(deviation, formulas.stddev(change, 10), change)
    formulas.define_with_gap(
        f"{column}_{mean_rows}MA", formulas.mean(column, mean_rows), column
    )


_HOURLY_FORMULAS = Formulas(
    "hour", ["PCR_H", "PCR_H_filled", "total_volume_H", "total_volume_H_filled"]
)
_define_trend(
    _HOURLY_FORMULAS, "PCR_H", long_lag=8, mean_rows=10, deviation="PCR_H_change_10std"
)
_define_trend(
    _HOURLY_FORMULAS,
    "total_volume_H",
    long_lag=8,
    mean_rows=8,
    deviation="total_volume_change_10std",
)
_DAILY_FORMULAS = Formulas("day", ["PCR_D", "PCR_D_filled"])
_define_trend(
    _DAILY_FORMULAS, "PCR_D", long_lag=5, mean_rows=10, deviation="PCR_D_change_10std"
)


def _forward_fill(rows: DataFrame, window_spec: str, *columns: str) -> DataFrame:
    """Add a ``row`` number and a forward-filled ``<name>_filled`` copy of each of ``columns``."""
    filled_columns = {
        f"{name}_filled": f"last({name}, true) OVER ({window_spec} {CUMULATIVE_FRAME})"
        for name in columns
    }
    return with_columns(
        rows, row=f"row_number() OVER ({window_spec})", **filled_columns
    )


def _history_rows(column: str, lookback_days: int) -> str:
    """Return SQL for the number of rows in a row's history.

    The history starts at the first non-null value in the lookback window, so nothing is forward-filled from outside it.
    """
    first_row = f"min(if({column} IS NULL, NULL, row)) OVER ({_BY_DATE} RANGE {lookback_days} PRECEDING)"
    return f"coalesce(row - {first_row} + 1, 0)"


def compute_features(
    hourly_ratios: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the 23 point-in-time ``FEATURES`` for each row of ``compute_ratios``, using only the lookback window.

    The daily series consists of the last row of each earlier date, followed by the current row.
    """
    hourly_features = (*HOURLY_RATIO, *HOURLY_VOLUME)
    hours = _forward_fill(hourly_ratios, _BY_HOUR, "PCR_H", "total_volume_H")
    hours = _HOURLY_FORMULAS.over_series(
        with_columns(hours, hour_rows=_history_rows("PCR_H", lookback_days)),
        hourly_features,
        _BY_HOUR,
    )

    hours_expr = f"collect_list({struct('hour', *LEVELS, *hourly_features)})"
    days = aggregate(
        hours, ["underlying", "date"], PCR_D="max_by(PCR_D, hour)", hours=hours_expr
    )
    days = with_columns(
        _forward_fill(days, _BY_DATE, "PCR_D"),
        day_rows=_history_rows("PCR_D", lookback_days),
    )
    days = _DAILY_FORMULAS.with_state(
        days, DAILY_RATIO, _BY_DATE, previous=f"lag(PCR_D_filled) OVER ({_BY_DATE})"
    )

    rows = select(
        days,
        "underlying",
        "date",
        "previous",
        "inline(hours)",
        day_state=_DAILY_FORMULAS.trimmed_state(DAILY_RATIO),
    )
    rows = with_columns(rows, PCR_D_filled="coalesce(PCR_D, previous)")
    return with_columns(
        rows, **{name: _DAILY_FORMULAS.forming(name) for name in DAILY_RATIO}
    ).selectExpr(*KEY, *FEATURES)


def compute_pooled_ratios(
    snapshots: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute put/call volume ratios pooled over the last snapshot, day and ten days, and their percentage differences.

    All contracts are included, missing call or put volume counts as 0, and each window is truncated to the lookback.
    """
    prior_days_window = (
        f"OVER ({_BY_DATE} RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    )
    intraday_window = "OVER (PARTITION BY underlying, date ORDER BY hour)"
    volumes = select(
        side_volumes(snapshots),
        *KEY,
        calls="coalesce(call_volume, 0D)",
        puts="coalesce(put_volume, 0D)",
    )
    lookback_totals = {
        f"lookback_{name}": f"coalesce(sum({sql}) {prior_days_window}, 0) + sum({sql}) {intraday_window}"
        for name, sql in (("calls", "calls"), ("puts", "puts"), ("rows", "1"))
    }
    volumes = with_columns(
        repartition_for_compute(volumes, "underlying"), **lookback_totals
    )

    def build_rolling_sum_expr(side: str, window_size: int) -> str:
        rolling_sum = f"sum({side}) OVER ({_BY_HOUR} ROWS {window_size - 1} PRECEDING)"
        return f"if(lookback_rows < {window_size}, lookback_{side}, {rolling_sum})"

    ratio_exprs = {
        name: safe_divide(
            build_rolling_sum_expr("puts", size), build_rolling_sum_expr("calls", size)
        )
        for name, size in POOLING_WINDOWS.items()
    }
    return with_columns(
        select(volumes, *KEY, **ratio_exprs),
        hour_pcr_dff1D=f"100 * {relative_difference('hour_pcr', 'day_pcr')}",
        hour_pcr_dff10D=f"100 * {relative_difference('hour_pcr', 'ten_day_pcr')}",
        day_pcr_dff10D=f"100 * {relative_difference('day_pcr', 'ten_day_pcr')}",
    )


def with_market_features(alerts: DataFrame, index_features: DataFrame) -> DataFrame:
    """Left join a single underlying's ``ALERT_FEATURES`` onto alerts by date and hour; unmatched alerts get nulls."""
    market_features = index_features.selectExpr("date", "hour", *ALERT_FEATURES)
    keyed_alerts = clock.with_hour_columns(alerts)
    return keyed_alerts.join(market_features, ["date", "hour"], "left").selectExpr(
        *keyed_alerts.columns, *ALERT_FEATURES
    )
