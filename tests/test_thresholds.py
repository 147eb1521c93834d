"""Tests comparing weekly thresholds from stored quantile sketches with exact quantiles."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from barloom import Market
from barloom.operators import thresholds
from barloom.plans import calibration
from tests.support.compare import connect
from tests.support.made_up import parse_timestamp

RULES = {
    "cdvol_gainers": ("cd_vol", 0.6, 1, 0.36),
    "cdvol_losers": ("cd_vol", 0.4, -1, -0.21),
    "volume_diff": ("volume_14_56MA_diff", 0.6, 1, 0.078),
}


def assert_near_quantile(
    values: np.ndarray, probability: float, threshold: float
) -> None:
    rank_bounds = (
        math.floor((probability - 0.005) * len(values)),
        math.ceil((probability + 0.005) * len(values)) + 1,
    )
    low, high = np.sort(values)[np.clip(rank_bounds, 1, len(values)) - 1]
    assert low <= threshold <= high


def test_compact_sketches_approximate_quantiles_for_any_date_range(spark, store):
    values_df = spark.range(600_000).selectExpr(
        "timestampadd(DAY, int(pow(id / 6e5, 3) * 40), TIMESTAMP_NTZ '2024-01-01 10:00') AS cutoff",
        "'cd_vol' AS feature",
        "tan(id * 0.7D) + id / 1e5 AS value",
    )
    summaries_df = (
        store.table(calibration.SUMMARIES)
        .replace(thresholds.daily_summaries(values_df))
        .read()
    )
    assert summaries_df.selectExpr("max(length(sketch))").first()[0] < 50_000
    values_pdf = values_df.toPandas()
    start_date = date(2024, 1, 2)
    end_date = date(2024, 1, 20)
    values_in_range = values_pdf.value[
        values_pdf.cutoff.dt.date.between(start_date, end_date)
    ].to_numpy()
    quantile_rows = calibration.read_quantiles(
        store, start_date, end_date, [0.01, 0.4, 0.6, 0.99]
    ).collect()
    assert [row.n for row in quantile_rows] == [len(values_in_range)] * 4
    for row in quantile_rows:
        assert_near_quantile(values_in_range, row.share, row.threshold)

    week_range = {"first_week": date(2024, 1, 15), "last_week": date(2024, 1, 15)}
    threshold_rows = calibration.set_thresholds(
        Market(spark), store, **week_range, history_days=3
    ).collect()
    values_in_range = values_pdf.value[
        values_pdf.cutoff.dt.date.between(date(2024, 1, 12), date(2024, 1, 14))
    ].to_numpy()
    assert [row.history_values for row in threshold_rows] == [len(values_in_range)] * 2
    for row in threshold_rows:
        assert_near_quantile(values_in_range, RULES[row.alert_type][1], row.threshold)
    assert (
        calibration.load_active_rules(store, date(2024, 1, 17))["volume_diff"]
        == "volume_14_56MA_diff > 0.078D"
    )
    with pytest.raises(ValueError, match="shares"):
        calibration.read_quantiles(store, shares=[60])
