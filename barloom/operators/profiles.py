"""Feature distributions and coverage for choosing alert thresholds, and differences between ticker universes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import (
    aggregate,
    array,
    with_columns,
    explode,
    inline,
    select,
    struct,
)
from barloom.functions.numeric import double
from barloom.functions.ranking import describe
from barloom.operators.features import CD_VOL, CUTOFF_COLUMNS

PERCENTILES = (10, 30, 40, 50, 60, 70, 90)
ALERT_MEASURES = {"volume_14_56MA_diff": "volume_14_56MA_diff", "cd_vol": CD_VOL}
PROFILED_FEATURES = ALERT_MEASURES | {
    name: name
    for name in ("volume_cycle_z_scores", "return_vol_8H", "range_volatility")
}


def unpivot_measures(
    rows: DataFrame, features: Mapping[str, str] = ALERT_MEASURES
) -> DataFrame:
    """Unpivot features into (``feature``, ``value``) rows, dropping null values."""
    feature_structs = array(
        struct(feature=repr(name), value=sql) for name, sql in features.items()
    )
    return inline(rows, feature_structs).filter("value IS NOT NULL")


def feature_profile(
    snapshots: DataFrame,
    universes: DataFrame,
    features: Mapping[str, str] = PROFILED_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute exact feature distributions overall and by hour, weekday, year and universe."""
    time_dimensions = {"all": "'all'"} | {
        name: CUTOFF_COLUMNS[name] for name in ("hour", "day_of_week", "year")
    }
    time_groups = array(
        struct(dimension=repr(name), group_value=f"string({sql})")
        for name, sql in time_dimensions.items()
    )
    universe_groups = f"transform(coalesce(lists, array()), name -> {struct(dimension=repr('universe'), group_value='name')})"
    joined = snapshots.join(
        aggregate(universes, ["symbol"], lists="collect_set(universe)"),
        "symbol",
        "left",
    )
    unpivoted = unpivot_measures(
        with_columns(joined, groups=f"concat({time_groups}, {universe_groups})"),
        features,
    )
    return describe(
        inline(unpivoted, "groups"),
        ["feature", "dimension", "group_value"],
        percentiles,
    )


def threshold_percentiles(
    rows: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of ``ALERT_MEASURES`` by hour and overall, with a relative rank error of ``1 / accuracy``.

    Uses mergeable sketches to avoid a full sort or shuffle.
    """
    unpivoted = explode(
        unpivot_measures(rows), "hour_group", "array('all', string(hour(cutoff)))"
    )
    probabilities = array(double(percentile / 100) for percentile in percentiles)
    percentile_expr = f"percentile_approx(value, {probabilities}, {accuracy})"
    group_stats = aggregate(
        unpivoted, ["feature", "hour_group"], n="count(*)", estimates=percentile_expr
    )
    estimates = array(
        struct(percentile=percentile, estimate=f"estimates[{i}]")
        for i, percentile in enumerate(percentiles)
    )
    return inline(group_stats, estimates).select(
        "feature", "hour_group", "percentile", "n", "estimate"
    )


def column_coverage(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count total rows and non-null values per month and column."""
    counts = array(
        struct(column_name=repr(name), row_count="count(*)", non_null=f"count({name})")
        for name in columns
    )
    keyed_snapshots = with_columns(
        snapshots, year="year(cutoff)", month="month(cutoff)"
    )
    return inline(
        aggregate(keyed_snapshots, ["year", "month"], counts=counts), "counts"
    ).drop("counts")


def universe_diff(universes: DataFrame) -> DataFrame:
    """For each pair of universes, return the symbols in ``universe`` but not in ``missing_from``.

    Avoids pairwise comparison by collecting each symbol's universes and subtracting them from the set of all
    universes, so every exploded row is part of the result.
    """
    all_universes = aggregate(universes, [], names="collect_set(universe)").scalar()
    memberships = aggregate(
        universes, ["symbol"], lists="collect_set(universe)"
    ).withColumn("names", all_universes)
    missing_memberships = explode(
        memberships, "missing_from", "array_except(names, lists)"
    )
    return select(
        explode(missing_memberships, "universe", "lists"),
        "universe",
        "missing_from",
        "symbol",
    )
