"""Queries over the archive of CSV snapshots and the ticker lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.market import Market
from barloom.operators import profiles
from barloom.plans import archive
from barloom.sources import archive as csv
from barloom.sources.store import Store


def _read_trend_rows(market: Market) -> DataFrame:
    return csv.parse_datasets(
        csv.snapshot_files(market.table("snapshot_files")), "trend"
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole archive, across all header versions, into one typed table."""
    return archive.scan(Market(spark, data_dir), Store.scratch(spark))


def schema_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the malformed datasets by dropping leaked indexes and merge duplicates and restoring swapped labels."""
    return archive.repair(Market(spark, data_dir), Store.scratch(spark)).selectExpr(
        "file_path",
        "line",
        "dataset",
        "cutoff",
        "symbol",
        *csv.CORE_COLUMNS,
        *csv.LABEL_COLUMNS,
    )


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gainer, loser and volume alerts for each ticker list from all archived trend snapshots."""
    return archive.backfill_alerts(
        Market(spark, data_dir), Store.scratch(spark)
    ).selectExpr(
        "universe",
        "file_path",
        "line",
        "alert_type",
        "symbol",
        "cutoff",
        "alert_price",
        "cd_vol",
        "volume_14_56MA_diff",
    )


def enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the archived gainer and loser lists from the first feature set with a match."""
    return archive.enrich_alerts(Market(spark, data_dir), Store.scratch(spark))


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both archived feature sets into one snapshot per desk and slot, tagged by source."""
    return archive.consolidate(Market(spark, data_dir), Store.scratch(spark))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distributions of the archived alert features, overall and by hour, weekday, year and ticker list."""
    market = Market(spark, data_dir)
    return profiles.feature_profile(_read_trend_rows(market), market.table("universes"))


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated values in each archived column by month."""
    return profiles.column_coverage(
        _read_trend_rows(Market(spark, data_dir)), csv.VALUE_COLUMNS
    )


def universe_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols present in one ticker list but missing from another."""
    return profiles.universe_diff(Market(spark, data_dir).table("universes"))
