"""Data skew tests: a hot key is spread across tasks and does not affect results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barloom import Market
from barloom.functions.frames import with_columns, explode, salted_lookup_join
from barloom.operators import experiments, options
from barloom.operators.point_in_time import LIVE_HISTORY
from barloom.session import scoped_defaults
from tests.support.compare import assert_same_rows


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate cluster-scale inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_defaults(spark, settings):
        yield


def test_salted_lookup_join_spreads_hot_key_and_matches_unsalted_join(
    spark, as_on_a_cluster
):
    skewed_df = spark.range(8000).selectExpr(
        "id", "CASE WHEN id < 7000 THEN 0 WHEN id < 7990 THEN id END AS key"
    )
    lookup_df = spark.range(0, 7500, 2).selectExpr("id AS key", "id + 0.5D AS value")
    joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"])
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    rows_per_task = (
        joined_df.select("*", F.spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    assert rows_per_task.max() < 8000 / 3


def test_hot_option_chain_is_spread_across_tasks(spark, as_on_a_cluster, monkeypatch):
    day_df = spark.range(1).selectExpr(
        "'AAA' AS underlying", "DATE '2024-04-08' AS date", "10 AS hour"
    )
    chain_df = with_columns(
        explode(day_df, "step", "sequence(0, 7999)"),
        contract="format_string('O:AAA240412C%08d', 10000000 + 500 * step)",
        volume="1D",
    )
    monkeypatch.setattr(options, "standing_rows", lambda df: df)
    for joined_df in (
        options.exclude_in_the_money(
            chain_df,
            with_columns(day_df, symbol="underlying", o="10000D").drop("underlying"),
        ),
        options.select_hourly_contract_bars(
            chain_df, with_columns(day_df, close="12000D")
        ),
    ):
        rows_per_task = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .toPandas()
            .task.value_counts()
        )
        assert rows_per_task.sum() == 8000 and rows_per_task.max() < 8000 / 3


def test_features_are_unaffected_by_duplicates_row_order_and_other_symbols(
    spark, market, small_dir
):
    bars_df = market.table("bars")
    columns = ["volume_56MA", "rsiH", "macd", "bench_diff_D"]
    superseded_df = with_columns(
        explode(bars_df.where("symbol = 'ZMKT'"), "copy", "sequence(1, 40)"),
        bar_id="-bar_id * 100 - copy",
        c="c + copy",
    )
    other_symbols_df = with_columns(
        bars_df, symbol="concat(symbol, '_OTHER')", bar_id="bar_id + 1000000000"
    )
    skewed_market = Market(
        spark,
        small_dir,
        bars=superseded_df.drop("copy")
        .union(other_symbols_df)
        .union(bars_df)
        .repartition(5),
    )
    calendar = market.calendar()
    assert_same_rows(
        *(
            m.snapshots(calendar, LIVE_HISTORY, "live", columns=columns)
            for m in (skewed_market, market)
        )
    )


def test_composite_rank_handles_skewed_strategy_with_ties(spark, as_on_a_cluster):
    metrics = {
        name: f"double(id % {k + 1})"
        for k, name in enumerate(experiments.METRICS.values())
    }
    runs_df = with_columns(
        spark.range(5000),
        run_id="id",
        strategy="if(id < 4990, 'large', 'small')",
        **metrics,
    )
    expected = runs_df.toPandas()
    for rank, metric in experiments.METRICS.items():
        expected[rank] = (
            expected.groupby("strategy")[metric]
            .rank(method="first", ascending=False)
            .astype(int)
        )
    ranked_df = experiments.composite_rank(runs_df).drop("weighted_rank")
    assert_same_rows(ranked_df, expected[ranked_df.columns])
