"""Alert rules, and transformations that collect, rank and enrich alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import (
    aggregate,
    array,
    with_columns,
    explode,
    latest_per_key,
    round_doubles,
)
from barloom.functions.numeric import double
from barloom.operators.features import CD_VOL, CD_VOL_INPUTS, PLACES
from barloom.operators.indicators import daily_indicators
from barloom.operators.labels import LABELS

# The metric, comparison operator and threshold for each alert type. Comparisons are strict, and nulls never match.
TREND_TESTS = {
    "cdvol_gainers": ("cd_vol", ">"),
    "cdvol_losers": ("cd_vol", "<"),
    "volume_diff": ("volume_14_56MA_diff", ">"),
}
FIXED_THRESHOLDS = {"cdvol_gainers": 0.36, "cdvol_losers": -0.21, "volume_diff": 0.078}


def trend_rules(thresholds: Mapping[str, float]) -> dict[str, str]:
    """Build the SQL predicate for each alert type, with ``thresholds`` overriding the defaults."""
    merged_thresholds = FIXED_THRESHOLDS | dict(thresholds)
    return {
        name: f"{metric} {op} {double(merged_thresholds[name])}"
        for name, (metric, op) in TREND_TESTS.items()
    }


TREND_RULES = trend_rules(FIXED_THRESHOLDS)
MOVER_RULES = {"gt": "close_diff > 0.025D", "lt": "close_diff < -0.025D"}

TREND_INPUTS = (*CD_VOL_INPUTS, "volume_14_56MA_diff")


def apply_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Evaluate all rules in one pass. Return a row per input row and matching rule, named in ``alert_type``."""
    matches = array(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return explode(df, "alert_type", matches).filter("alert_type IS NOT NULL")


def trend_alerts(
    snapshot: DataFrame, rules: Mapping[str, str] = TREND_RULES
) -> DataFrame:
    """Find gainers, losers and volume surges in rounded snapshot rows, and add their ``cd_vol``."""
    return apply_rules(with_columns(snapshot, cd_vol=CD_VOL), rules)


def closing_alerts(daily_bars: DataFrame) -> DataFrame:
    """Find gainers and losers at each day's close: symbols with large moves relative to their recent volatility."""
    indicators = round_doubles(daily_indicators(daily_bars, CD_VOL_INPUTS), PLACES)
    return trend_alerts(
        indicators,
        {name: TREND_RULES[name] for name in ("cdvol_gainers", "cdvol_losers")},
    )


def mover_alerts(
    partial_days: DataFrame, rules: Mapping[str, str] = MOVER_RULES
) -> DataFrame:
    """Find symbols trading well above or below their previous close."""
    movers = apply_rules(partial_days, rules)
    return movers.selectExpr(
        "symbol", "cutoff", "alert_type", "c AS alert_price", "close_diff"
    )


def summarize_outcomes(
    training_df: DataFrame, rules: Mapping[str, str] = TREND_RULES
) -> DataFrame:
    """Average labels by alert type and hour over fully labelled rows. The type ``all`` is the unfiltered baseline."""
    alerts = trend_alerts(
        training_df.filter("label_complete"), {**rules, "all": "true"}
    )
    mean_exprs = {f"mean_{label}": f"avg({label})" for label in LABELS}
    return aggregate(
        with_columns(alerts, hour="hour(cutoff)"),
        ["alert_type", "hour"],
        alerts="count(*)",
        **mean_exprs,
    )


def get_latest_batches(alert_log: DataFrame) -> DataFrame:
    """Return each strategy's scores at its latest cutoff. For reruns of a symbol, keep the highest ``alert_id``."""
    scores = alert_log.select(
        "strategy", "symbol", "cutoff", "alert_id", "hosted_score"
    )
    latest = scores.join(
        aggregate(scores, ["strategy"], cutoff="max(cutoff)"),
        ["strategy", "cutoff"],
        "left_semi",
    )
    return latest_per_key(latest, ["strategy", "symbol"], "alert_id")


def with_stored_features(
    alerts: DataFrame,
    features: DataFrame,
    sources: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Join archived alerts to the first feature row for their desk, cutoff and symbol.

    One whole row is chosen, by the order of ``sources`` and then by the lowest ``line``. Unmatched alerts are dropped.
    """
    join_keys = ["desk", "cutoff", "symbol"]
    feature_rows = features.selectExpr(
        *join_keys, "dataset AS source", "line", *columns
    )
    preferred_rows = latest_per_key(
        feature_rows, join_keys, f"-{_source_order(sources)}", "-line"
    )
    distinct_alerts = alerts.selectExpr("dataset AS alert_type", *join_keys).distinct()
    return distinct_alerts.join(preferred_rows, join_keys).select(
        "alert_type", *join_keys, "source", *columns
    )


def consolidate(
    features: DataFrame, sources: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Combine stored feature sets into one snapshot per desk and cutoff, with a zero-based ``position``.

    Each window partition holds the rows of one file per source.
    """
    position_expr = f"row_number() OVER (PARTITION BY desk, cutoff ORDER BY {_source_order(sources)}, line) - 1"
    with_source = features.withColumnRenamed("dataset", "source")
    return with_source.selectExpr(
        "desk", "cutoff", f"{position_expr} AS position", "source", "symbol", *columns
    )


def _source_order(sources: Sequence[str]) -> str:
    return f"array_position({array(map(repr, sources))}, source)"
