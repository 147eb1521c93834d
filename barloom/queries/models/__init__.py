"""Queries for point-in-time features, the training table, the live cycles and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.market import Market
from barloom.operators import alerts, features, profiles
from barloom.operators.point_in_time import LIVE_HISTORY, TRAINING_HISTORY
from barloom.plans import calibration
from barloom.sources.store import Store


def benchmark_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's hourly, daily, 5-day and 20-day moves with the benchmark's at every cutoff."""
    market = Market(spark, data_dir)
    return market.snapshots(
        market.calendar(),
        TRAINING_HISTORY,
        columns=list(features.BENCHMARK_COLUMNS),
        places=None,
    )


def threshold_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate thresholds weekly on the prior four weeks and compare alerts under the new and fixed thresholds."""
    return calibration.recalibrate(Market(spark, data_dir), Store.scratch(spark))
