"""Compute alert thresholds from compact, mergeable daily summaries.

A summary is a KLL sketch (Karnin, Lang and Liberty, 2016) of one measure over all symbols. Each task sketches its own
rows, so only sketches are shuffled. Quantiles for any date range are estimated by merging its daily sketches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import (
    aggregate,
    array,
    broadcast_if_small,
    with_columns,
    explode,
    inline,
    select,
    struct,
)
from barloom.functions.numeric import double
from barloom.operators.alerts import FIXED_THRESHOLDS, TREND_TESTS

# The quantile of recent values used as each alert type's threshold.
ALERT_QUANTILES = {"cdvol_gainers": 0.6, "cdvol_losers": 0.4, "volume_diff": 0.6}
HISTORY_DAYS = 28

# At most 50 kB per sketch. Rank error is under 0.15% with 99% confidence, however many sketches are merged.
SKETCH_SIZE = 2048


def daily_summaries(values: DataFrame) -> DataFrame:
    """Aggregate ``profiles.unpivot_measures`` rows into an exact count ``n`` and a ``sketch`` per date and feature."""
    dated_values = with_columns(values, date="to_date(cutoff)")
    return aggregate(
        dated_values,
        ["date", "feature"],
        n="count(*)",
        sketch=f"kll_sketch_agg_double(value, {SKETCH_SIZE})",
    )


def quantiles(
    summaries: DataFrame, probabilities: Sequence[float], *group_keys: str
) -> DataFrame:
    """Return the count ``n`` and approximate quantile (``threshold``) per group, feature and probability (``share``)."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"shares must lie from 0 to 1, not {list(probabilities)}")
    merged = aggregate(
        summaries,
        [*group_keys, "feature"],
        n="sum(n)",
        sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
    )
    quantile_exprs = (
        struct(share=p, threshold=f"kll_sketch_get_quantile_double(sketch, {p})")
        for p in map(double, probabilities)
    )
    return inline(merged, array(quantile_exprs)).drop("sketch")


def weekly_thresholds(
    summaries: DataFrame,
    probabilities: Mapping[str, float] = ALERT_QUANTILES,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compute each alert type's ``threshold`` for every week with values in the ``history_days`` before its Monday."""
    if history_days < 1:
        raise ValueError(f"a history needs at least one day, not {history_days}")
    week_starts = f"filter(sequence(date_add(date, 1), date_add(date, {history_days:d})), day -> weekday(day) = 0)"
    weekly_quantiles = quantiles(
        explode(summaries, "week_start", week_starts),
        sorted(set(probabilities.values())),
        "week_start",
    )
    alert_type_exprs = (
        f"if(feature = '{TREND_TESTS[name][0]}' AND share = {double(probability)}, '{name}', NULL)"
        for name, probability in probabilities.items()
    )
    thresholds = explode(
        weekly_quantiles, "alert_type", array(alert_type_exprs)
    ).filter("alert_type IS NOT NULL")
    return select(
        thresholds,
        "alert_type",
        "week_start",
        history_values="n",
        threshold="threshold",
    )


def alert_counts(values: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Extend ``weekly_thresholds`` rows with the week's value count and alert counts under weekly and fixed thresholds.

    Weeks without values are dropped. The thresholds have three rows per week and are broadcast after a size check.
    """

    def build_alert_count_sql(limits: Mapping[str, str]) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN value {operator} {limits[name]}"
            for name, (_, operator) in TREND_TESTS.items()
        )
        return f"count_if(CASE alert_type {cases} END)"

    feature_cases = " ".join(
        f"WHEN '{name}' THEN '{measure}'" for name, (measure, _) in TREND_TESTS.items()
    )
    threshold_lookup = broadcast_if_small(
        with_columns(thresholds, feature=f"CASE alert_type {feature_cases} END")
    )
    return aggregate(
        with_columns(values, week_start=clock.week_start("to_date(cutoff)")).join(
            threshold_lookup, ["week_start", "feature"]
        ),
        thresholds.columns,
        week_values="count(*)",
        alerts=build_alert_count_sql(dict.fromkeys(TREND_TESTS, "threshold")),
        fixed_alerts=build_alert_count_sql(
            {name: double(limit) for name, limit in FIXED_THRESHOLDS.items()}
        ),
    )
