"""Shuffle volume, disk usage and per-task data size stay bounded. All prices are synthetic."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from barloom import Market, session
from barloom.functions import frames, signals
from barloom.functions.frames import array, explode
from barloom.operators import labels, spectral
from barloom.session import get_parallelism, materialize
from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.reads import capture_scan_metrics

SYMBOLS = [Market.BENCHMARK, *(f"S{i}" for i in range(39))]


@pytest.fixture(scope="module")
def walks_dir(tmp_path_factory) -> str:
    """Write four weeks of random-walk prices for 40 symbols and return the input directory."""
    rng = np.random.default_rng(7)
    starts = made_up.half_hours(20 * 13)
    bars = [
        made_up.make_bar(
            start,
            price,
            symbol=symbol,
            h=price * 1.01,
            l=price * 0.98,
            v=float(rng.integers(1, 10**5)),
        )
        for symbol in SYMBOLS
        for start, price in zip(
            starts, (50 * np.exp(rng.normal(0, 0.01, len(starts)).cumsum())).tolist()
        )
    ]
    universes = [
        {"universe": name, "symbol": symbol}
        for name in ("live", "trend")
        for symbol in SYMBOLS
    ]
    stump = [
        {"feature": "rsiH", "threshold": 50.0, "missing_left": True},
        {"leaf": -1.0},
        {"leaf": 1.0},
    ]
    configs = [
        {"strategy": "all_call_1d", "week_start": day, "trees": [stump]}
        for day in made_up.weekdays(20)[::5]
    ]
    tables = {
        "bars": bars,
        "universes": universes,
        "model_configs": configs,
        "holidays": [],
        "bar_responses": [],
    }
    return made_up.append_input_tables(tmp_path_factory.mktemp("walks"), **tables)


@pytest.fixture
def walks(spark, walks_dir) -> Market:
    return Market(spark, walks_dir)


def assert_partitions_scale_with_input(
    spark, compute, key: list[str], monkeypatch
) -> None:
    """Assert that a smaller target partition size spreads the input over more tasks without changing the result."""
    with capture_scan_metrics(spark) as baseline_metrics:
        expected = compute().toArrow()
    monkeypatch.setattr(frames, "PORTION_BYTES", 2**16 // get_parallelism(spark))
    with capture_scan_metrics(spark) as scaled_metrics:
        actual = compute().toArrow()
    assert_same_rows(actual, expected, key=key)
    assert len(expected) and len(scaled_metrics.tasks) > len(
        baseline_metrics.tasks
    ) + 2 * get_parallelism(spark)


@pytest.mark.parametrize("anchor", ["cutoff", "hour"])
def test_label_path_task_count_scales_with_input_size(
    spark, walks, anchor, monkeypatch
):
    alert_rows = [
        {
            "symbol": symbol,
            "cutoff": made_up.parse_timestamp("2024-01-10 11:30"),
            "alert_price": 50.0,
        }
        for symbol in SYMBOLS
    ]
    alerts_df = materialize(made_up.table(spark, "alert_log", alert_rows), "alerts")
    compute = partial(
        labels.with_labels, alerts_df, walks.session(), walks.span[1], anchor
    )
    assert_partitions_scale_with_input(spark, compute, ["alert_id"], monkeypatch)


def test_wavelet_features_shuffle_same_record_count_as_wavelet_bands(spark, walks):
    def count_shuffled_records(operator) -> int:
        with capture_scan_metrics(spark) as metrics:
            operator(walks.half_hours()).toArrow()
        return metrics.shuffled("Records")

    assert count_shuffled_records(spectral.wavelet_features) == count_shuffled_records(
        spectral.wavelet_bands
    )


def test_cutoffs_with_same_start_share_wavelet_transform(monkeypatch):
    def compute_expected(x: np.ndarray) -> list[float]:
        (_, coarse, *_, fine), _ = signals.wavelet_decompose(x, scaling_filter, 4)
        z_scores = [(band[-1] - band.mean()) / band.std() for band in (coarse, fine)]
        return [*z_scores, coarse[-20:].std() / fine[-20:].std()]

    def analyse_spy(windows: np.ndarray, *args: np.ndarray) -> np.ndarray:
        window_counts.append(len(windows))
        return original_analyse(windows, *args)

    scaling_filter = signals.daubechies(8)
    original_analyse = signals._analyse_windows
    window_counts = []
    monkeypatch.setattr(signals, "_analyse_windows", analyse_spy)
    values = np.append(np.random.default_rng(5).lognormal(9, 1, 1000), np.inf)
    lengths = np.arange(69, 1001)[:, None]
    actual = signals.WindowEndWaveletFeatures(scaling_filter).of(
        values[None], np.zeros_like(lengths), lengths
    )
    np.testing.assert_allclose(
        np.hstack(actual),
        [compute_expected(values[:length]) for length in lengths[:, 0]],
        atol=1e-9,
    )
    assert max(window_counts) < len(lengths) / 20
