"""Rank feature-selection runs and the features used by the best runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.frames import aggregate, array, struct, top_n_per_group
from barloom.functions.numeric import is_finite
from barloom.functions.ranking import partition_by_range, with_positions

# Maps each rank column to its metric. Higher values are better.
METRICS = {
    "gross_acc_median_rank": "median_gross_accuracy",
    "median_tp_rank": "median_tp",
    "tp_avg_rank": "tp_avg",
    "gross_acc_rank": "gross_accuracy",
}

_NAME = r"""(?:'[^']*+'|"[^"]*+")"""
_NAME_LIST = rf"^\s*+\[\s*+{_NAME}(?:\s*+,\s*+{_NAME})*+\s*+\]\s*+\z"


def filter_complete_runs(experiments: DataFrame) -> DataFrame:
    """Keep runs whose four metrics are all finite, deduplicated by ``run_id``."""
    return experiments.filter(
        " AND ".join(map(is_finite, METRICS.values()))
    ).dropDuplicates(["run_id"])


def composite_rank(experiments: DataFrame) -> DataFrame:
    """Rank each strategy's runs on every metric, breaking ties by lower ``run_id``. ``weighted_rank`` is the mean rank.

    There are few strategies and each may be large, so ranking uses range partitioning instead of a window function.
    """
    metric_structs = array(
        struct(metric=i, badness=f"0D - {metric}")
        for i, metric in enumerate(METRICS.values())
    )
    unpivoted = filter_complete_runs(experiments).selectExpr(
        "run_id", "strategy", f"inline({metric_structs})"
    )
    group_keys = ["strategy", "metric"]
    sort_keys = ["badness", "run_id"]
    ranked = with_positions(
        partition_by_range(unpivoted, group_keys, sort_keys), group_keys, sort_keys
    )
    rank_exprs = {
        name: f"max(position) FILTER (WHERE metric = {i})"
        for i, name in enumerate(METRICS)
    }
    return aggregate(
        ranked, ["run_id", "strategy"], **rank_exprs, weighted_rank="avg(position)"
    )


def top_experiments(experiments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each strategy's top runs, best first in ``run_ids``, with their mean feature count and metrics."""
    top_runs = top_n_per_group(
        composite_rank(experiments), ["strategy"], "weighted_rank, run_id", top_n
    ).select("run_id", "position")
    return aggregate(
        experiments.join(top_runs, "run_id").dropDuplicates(["run_id"]),
        ["strategy"],
        run_ids="sort_array(collect_list(struct(position, run_id))).run_id",
        **{
            f"mean_{name}": f"avg({name})"
            for name in ("num_features", *METRICS.values())
        },
    )


def feature_mentions(experiments: DataFrame) -> DataFrame:
    """Parse ``features`` strings such as ``['rsi', 'roc']`` into one row per run and name, skipping malformed lists."""
    valid_runs = filter_complete_runs(
        experiments.filter(F.col("features").rlike(_NAME_LIST))
    )
    quoted_names = valid_runs.select(
        "run_id",
        F.explode(F.regexp_extract_all("features", F.lit(_NAME), 0)).alias("name"),
    )
    return quoted_names.selectExpr(
        "run_id", "substring(name, 2, length(name) - 2) AS feature"
    )


def feature_ranking(experiments: DataFrame, top_n: int = 25) -> DataFrame:
    """Return each strategy's top features, ranked by the mean composite rank of the runs that use them."""
    mentions = feature_mentions(experiments).join(composite_rank(experiments), "run_id")
    feature_stats = aggregate(
        mentions,
        ["strategy", "feature"],
        mentions="count(*)",
        mean_rank="avg(weighted_rank)",
    )
    top_features = top_n_per_group(
        feature_stats, ["strategy"], "mean_rank, feature", top_n
    )
    return top_features.select(
        "strategy", "feature", "position", "mentions", "mean_rank"
    )


def feature_shortlist(ranking: DataFrame) -> DataFrame:
    """Return the distinct features in a ``feature_ranking``, each with the ``strategies`` that selected it."""
    return aggregate(
        ranking, ["feature"], strategies="sort_array(collect_set(strategy))"
    )
