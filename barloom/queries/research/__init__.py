"""Research queries: feature selection experiments and spectral analysis of volume and range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.series import Series
from barloom.market import Market
from barloom.operators import experiments, projection, spectral


def _read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Market(spark, data_dir).table("experiments")


def _series(spark: SparkSession, data_dir: str) -> Series:
    return Market(spark, data_dir).half_hours()


def composite_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feature selection runs on four metrics within each strategy, and average the ranks."""
    return experiments.composite_rank(_read_experiments(spark, data_dir))


def top_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the top ten runs for each strategy."""
    return experiments.top_experiments(_read_experiments(spark, data_dir))


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 features per strategy, scored by the ranks of the runs that used them."""
    return experiments.feature_ranking(_read_experiments(spark, data_dir))


def feature_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that are top-ranked for at least one strategy."""
    return experiments.feature_shortlist(
        experiments.feature_ranking(_read_experiments(spark, data_dir))
    )


def lowpass_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly detrend volume and apply a low-pass filter to remove cycles shorter than ten bars."""
    return spectral.lowpass_trend(_series(spark, data_dir))


def wavelet_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose volume and range into one wavelet approximation band and four detail bands."""
    return spectral.wavelet_bands(_series(spark, data_dir))


def wavelet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend, volatility, anomaly score and energy share of each wavelet band."""
    return spectral.wavelet_features(_series(spark, data_dir))


def abnormal_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all session bars, flagging those whose detrended range is abnormally volatile."""
    return spectral.flag_abnormal_volatility(_series(spark, data_dir))


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all bars onto three principal components and identify the one most correlated with time."""
    return projection.project(_series(spark, data_dir))
