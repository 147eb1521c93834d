"""Feature snapshots: per-symbol indicators at each cutoff, benchmark-relative features, and model inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.frames import array, with_columns, round_doubles, select, struct
from barloom.functions.numeric import safe_divide, round_half_even
from barloom.operators import indicators as ind
from barloom.operators.calendar import Calendar
from barloom.operators.labels import HOURLY_PATHS, label_columns
from barloom.operators.point_in_time import (
    CutoffStates,
    HistoryWindow,
    feature_sql,
    features_at_cutoffs,
)

PLACES = 6

# Maps each benchmark column to its source feature. Columns with "diff" in the name are
# (symbol - benchmark) / symbol; the others hold the benchmark's value.
BENCHMARK_COLUMNS = {
    "bench_diff_H": "price_change_absolute_H",
    "bench_diff_D": "price_change_absolute_D",
    "bench_5d": "price_5Ddiff",
    "bench_20d": "price_20Ddiff",
    "bench_5d_diff": "price_5Ddiff",
    "bench_20d_diff": "price_20Ddiff",
    "bench_range_vol": "price_range_D",
}
_MAX_BROADCAST_DAYS = 50_000  # about 40 MB at 12 narrow rows per day

CUTOFF_COLUMNS = {
    "date": "to_date(cutoff)",
    "hour": "hour(cutoff)",
    "minute": "minute(cutoff)",
    "year": "year(cutoff)",
    "day_of_month": "day(cutoff)",
    "day_of_week": "weekday(cutoff)",
}

FAMILIES = {
    "volume_trend": ind.VOLUME_TREND,
    "hourly_volatility": ind.HOURLY_VOLATILITY,
    "hourly_momentum": ind.HOURLY_MOMENTUM,
    "daily_volatility": ind.DAILY_VOLATILITY,
    "price_trend": ind.PRICE_TREND,
    "daily_momentum": ind.DAILY_MOMENTUM,
    "directional_index": ind.DIRECTIONAL_INDEX,
    "macd": ind.MACD,
    "bollinger_bands": ind.BOLLINGER_BANDS,
    "money_flow": ind.MONEY_FLOW,
}
_NOT_DOUBLES = {
    *CUTOFF_COLUMNS,
    "day",
    "month",
    "n",
    "bar_ts",
    "aligned_ts",
    "history_bars",
    "DMplus",
    "DMminus",
    "bb_category",
    "label_complete",
}
_NON_ARRAY_COLUMNS = {*_NOT_DOUBLES, *ind.MACD}

SNAPSHOT_COLUMNS = (
    "date",
    "hour",
    "minute",
    "day",
    "month",
    "alert_price",
    "vw",
    "n",
    *(name for family in FAMILIES.values() for name in family),
    *BENCHMARK_COLUMNS,
)

# The 111 input features shared by all models, in the order the models expect.
MODEL_INPUTS = (
    "hour",
    "day",
    "month",
    *ind.VOLUME_TREND[2:],
    *ind.HOURLY_VOLATILITY,
    *ind.HOURLY_MOMENTUM,
    *ind.DAILY_VOLATILITY,
    *ind.PRICE_RETURNS,
    *ind.PRICE_MOMENTUM,
    *ind.DIRECTIONAL_INDEX,
    *ind.MACD,
    *ind.BOLLINGER_BANDS,
    *ind.MONEY_FLOW,
    *ind.PRICE_CHANNEL,
    *ind.RANGE_MOMENTUM,
    *BENCHMARK_COLUMNS,
    "minute",
    "cd_vol",
    "day_of_week",
    "day_of_month",
    "year",
)

# One-day and three-day returns normalized by recent volatility, computed from already rounded snapshot values.
CD_VOL = round_half_even(safe_divide("price_change_D", "return_vol_5D"), 3)
CD_VOL3 = round_half_even(safe_divide("price_3Ddiff", "return_vol_5D"), 3)
CD_VOL_INPUTS = ("price_change_D", "return_vol_5D")

_DERIVED_INPUTS = {**CUTOFF_COLUMNS, "month": "month(cutoff)", "cd_vol": CD_VOL}


def snapshots(
    session: DataFrame,
    calendar: Calendar,
    history: HistoryWindow,
    benchmark: str,
    *,
    symbols: DataFrame | None = None,
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
    places: int | None = PLACES,
    labels_through: date | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Compute ``columns`` for each of ``symbols`` (default: all) at each cutoff, skipping unneeded features.

    Doubles are rounded to ``places`` decimals, matching the published snapshots that alert rules and models consume.
    The benchmark need not be in ``symbols``. Its columns are null where it has insufficient history.

    If ``labels_through`` (the last date of the data) is set, forward labels are added and unlabelled rows are dropped.
    ``by_date`` partitions rows by date during the computation, which is much cheaper than shuffling the result.
    """
    benchmark_cols = {
        name: BENCHMARK_COLUMNS[name] for name in columns if name in BENCHMARK_COLUMNS
    }
    symbol_cols = [
        name
        for name in columns
        if name not in benchmark_cols and name not in CUTOFF_COLUMNS
    ]
    required_cols = [
        *symbol_cols,
        *(feature for name, feature in benchmark_cols.items() if "diff" in name),
        "alert_price",
    ]
    bars = session if symbols is None else session.join(symbols, "symbol", "left_semi")
    df = CutoffStates(
        calendar,
        history,
        required_cols,
        paths=labels_through is not None,
        by_date=by_date,
    ).of(bars)

    exprs = {
        **CUTOFF_COLUMNS,
        **{name: feature_sql(name, history) for name in symbol_cols},
    }
    if benchmark_cols:
        benchmark_df = benchmark_features(
            session, calendar, history, benchmark, benchmark_cols
        ).drop("symbol")
        can_broadcast = (calendar.last - calendar.first).days <= _MAX_BROADCAST_DAYS
        df = df.join(
            F.broadcast(benchmark_df) if can_broadcast else benchmark_df,
            "cutoff",
            "left",
        )
        exprs |= {
            name: _benchmark_comparison_sql(name, feature_sql(feature, history))
            for name, feature in benchmark_cols.items()
        }
    select_exprs = {name: exprs[name] for name in columns}
    if labels_through:
        df = HOURLY_PATHS.with_horizons(df).filter("path_start IS NOT NULL")
        select_exprs |= label_columns(
            feature_sql("alert_price", history), labels_through
        )
    if places is not None:
        select_exprs |= {
            name: round_half_even(expr, places)
            for name, expr in select_exprs.items()
            if name not in _NOT_DOUBLES
        }
    return select(df, "symbol", "cutoff", **select_exprs)


def benchmark_features(
    session: DataFrame,
    calendar: Calendar,
    history: HistoryWindow,
    benchmark: str,
    columns: Iterable[str] = BENCHMARK_COLUMNS,
) -> DataFrame:
    """Return the benchmark's source features for ``columns`` in a ``market`` struct, one narrow row per cutoff."""
    feature_names = symbol_level_columns(columns)
    features_df = features_at_cutoffs(
        session.filter(F.col("symbol") == benchmark), calendar, history, feature_names
    )
    return select(features_df, "symbol", "cutoff", market=struct(*feature_names))


def symbol_level_columns(columns: Iterable[str]) -> list[str]:
    """Replace each benchmark column with its source feature and deduplicate the names, preserving order."""
    return list(dict.fromkeys(BENCHMARK_COLUMNS.get(name, name) for name in columns))


def with_benchmark_features(features_df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Join unrounded ``symbol_level_columns`` to ``benchmark_features``, add the benchmark columns, and round."""
    joined_df = features_df.join(benchmark.select("cutoff", "market"), "cutoff", "left")
    enriched_df = with_columns(
        joined_df,
        **{
            name: _benchmark_comparison_sql(name, feature)
            for name, feature in BENCHMARK_COLUMNS.items()
        },
    )
    return round_doubles(enriched_df.drop("market"), PLACES)


def _benchmark_comparison_sql(name: str, symbol_expr: str) -> str:
    benchmark_expr = f"market.{BENCHMARK_COLUMNS[name]}"
    return (
        safe_divide(f"{symbol_expr} - {benchmark_expr}", symbol_expr)
        if "diff" in name
        else benchmark_expr
    )


def snapshot_columns_for(inputs: Iterable[str]) -> list[str]:
    """Return the snapshot columns required to compute the given model inputs and ``cd_vol``."""
    passthrough_cols = [name for name in inputs if name not in _DERIVED_INPUTS]
    return list(dict.fromkeys([*passthrough_cols, *CD_VOL_INPUTS]))


def model_input(name: str) -> str:
    """Return SQL for a model input cast to double. Booleans become 1 or 0, and ``month`` comes from the cutoff."""
    return f"double({_DERIVED_INPUTS.get(name, name)})"


def model_matrix(snapshot_df: DataFrame) -> DataFrame:
    """Assemble the ordered ``inputs`` feature array for each snapshot row. Missing values stay null."""
    return select(
        snapshot_df, "symbol", "cutoff", inputs=array(map(model_input, MODEL_INPUTS))
    )


def with_family_arrays(snapshot_df: DataFrame) -> DataFrame:
    """Pack each indicator family's double columns into a single array column. Expects full snapshots."""
    family_cols = {
        family: [name for name in names if name not in _NON_ARRAY_COLUMNS]
        for family, names in FAMILIES.items()
    }
    array_exprs = {
        name: f"{array(names)} AS {family}"
        for family, names in family_cols.items()
        for name in names
    }
    return snapshot_df.selectExpr(
        *dict.fromkeys(array_exprs.get(name, name) for name in snapshot_df.columns)
    )
