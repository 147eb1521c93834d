"""Compare series analyses and rankings with reference implementations, using synthetic series of edge-case lengths."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from barloom.functions import ranking, signals
from barloom.functions.series import Series
from barloom.functions.signals import SiftingConfig
from barloom.operators import bars, experiments, projection, spectral
from barloom.session import scoped_defaults
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_bar, half_hours, table

RNG = np.random.default_rng(11)
DAILY_SEASONALITY = 1000 + 800 * np.cos(np.arange(803) * 2 * np.pi / 13)
VOLUMES = {
    "DAILY": np.rint(DAILY_SEASONALITY + RNG.uniform(0, 150, 803)),
    "NOISE": np.rint(RNG.uniform(0, 5000, 150)),
    "FLAT": np.full(80, 0.1),
    "ZERO": np.zeros(30),
    "SHORT": np.array([3.0, 1.0, 4.0, 1.0, 5.0]),
    "ONE": np.array([7.0]),
}
BANDS = ["smooth", "detail_1", "detail_2", "detail_3", "detail_4"]


@pytest.fixture(scope="module")
def session(spark):
    rows = [
        make_bar(start, 10.0 + k % 7, symbol=symbol, v=float(v), h=17.0 + float(v) % 3)
        for symbol, volume in VOLUMES.items()
        for k, (start, v) in enumerate(zip(half_hours(len(volume)), volume))
    ]
    return bars.session_bars(table(spark, "bars", rows[::-1]))


@pytest.fixture(params=[None, 48], ids=["whole", "split"])
def series(request, session) -> Series:
    return Series(session, segment_rows=request.param)


def group_by_symbol(df, order_by: str = "ts") -> dict[str, pd.DataFrame]:
    return dict(list(df.toArrow().to_pandas().sort_values(order_by).groupby("symbol")))


def assert_close(actual, expected, atol: float = 1e-7) -> None:
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=atol)


def test_lowpass_trend_matches_direct_fourier_sum(series):
    result = group_by_symbol(spectral.lowpass_trend(series))
    for symbol, volume in VOLUMES.items():
        n, k = len(volume), np.arange(len(volume))
        detrended = (
            volume - np.polyval(np.polyfit(k, volume, 1), k) if n > 1 else np.zeros(1)
        )
        basis = np.exp(-2j * np.pi * np.outer(k[10 * np.minimum(k, n - k) <= n], k) / n)
        assert_close(result[symbol].detrended, detrended)
        assert_close(
            result[symbol].smoothed, (basis.conj().T @ (basis @ detrended)).real / n
        )


def test_daubechies_filter_has_the_published_taps_and_is_orthonormal():
    taps = signals.daubechies(8)
    assert_close(
        taps[[0, 1, 2, 15]],
        [0.054415842243, 0.312871590914, 0.675630736297, -0.000117476784],
        atol=1e-11,
    )
    assert_close(np.correlate(taps, taps, "full")[15::2], np.eye(8)[0], atol=1e-13)


def reference_wavelets(x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Compute wavelet bands and their relative energies by direct convolution."""
    lowpass = signals.daubechies(8)
    highpass = [(-1) ** j * lowpass[15 - j] for j in range(16)]

    def decompose(y, taps):
        mirrored = [*y, *y[::-1]]
        size = (len(y) + 15) // 2
        return [
            sum(taps[j] * mirrored[(2 * k + j - 14) % len(mirrored)] for j in range(16))
            for k in range(size)
        ]

    def reconstruct(a, taps, size):
        return [
            sum(
                a[k] * taps[i + 14 - 2 * k]
                for k in range(i // 2, i // 2 + 8)
                if k < len(a)
            )
            for i in range(size)
        ]

    levels = [list(x)]
    for _ in range(4):
        levels.append(decompose(levels[-1], lowpass))
    bands, energies = [], []
    for depth, taps in (
        (3, lowpass),
        (3, highpass),
        (2, highpass),
        (1, highpass),
        (0, highpass),
    ):
        coefficients = decompose(levels[depth], taps)
        band = reconstruct(coefficients, taps, len(levels[depth]))
        for finer_level in reversed(levels[:depth]):
            band = reconstruct(band, lowpass, len(finer_level))
        bands.append(np.array(band))
        energies.append(np.square(coefficients).sum())
    return bands, np.array(energies) / (sum(energies) or np.nan)


def test_wavelet_bands_match_reference_and_sum_to_input(series):
    bands_df = spectral.wavelet_bands(series)
    bands_pdf = bands_df.toArrow().to_pandas()
    assert_close(bands_pdf[BANDS].sum(axis=1), bands_pdf.x)
    result = group_by_symbol(bands_df.where("measure = 'v'"))
    for symbol, volume in VOLUMES.items():
        assert_close(result[symbol][BANDS].T, reference_wavelets(volume)[0])


def test_wavelet_features(series):
    result = group_by_symbol(spectral.wavelet_features(series).where("measure = 'v'"))
    for symbol in ("DAILY", "SHORT"):
        pdf = result[symbol]
        for name, band, relative_energy in zip(
            BANDS, *reference_wavelets(VOLUMES[symbol])
        ):
            assert_close(pdf[f"{name}_trend"], pd.Series(band).diff())
            assert_close(pdf[f"{name}_volatility"], pd.Series(band).rolling(20).std())
            assert_close(pdf[f"{name}_anomaly"], (band - band.mean()) / band.std())
            assert_close(pdf[f"{name}_relative_strength"], relative_energy)
        assert_close(
            pdf.detail_2_to_4_ratio, pdf.detail_2_volatility / pdf.detail_4_volatility
        )
    assert result["FLAT"].filter(regex="anomaly|ratio").isna().all(axis=None)
    assert result["ZERO"].filter(like="strength").isna().all(axis=None)


def test_empirical_modes_separate_two_sinusoids_from_trend():
    k = np.arange(1200)
    fast = np.sin(k * 2 * np.pi / 10)
    slow = 2 * np.sin(k * 2 * np.pi / 110)
    modes = signals.empirical_modes(fast + slow + k / 100, SiftingConfig(max_modes=2))
    assert_close(
        np.array(modes)[:, 200:-200], np.array([fast, slow])[:, 200:-200], atol=0.15
    )
    assert (
        signals.empirical_modes(k / 100, SiftingConfig())
        == signals.empirical_modes(np.ones(1), SiftingConfig())
        == []
    )


def test_abnormal_volatility_of_long_series_is_independent_of_segmentation(spark):
    ts_expr = "timestampadd(MINUTE, 30 * id, TIMESTAMP_NTZ '2000-01-03') AS ts"
    bars_df = spark.range(20_000).selectExpr(
        "'AAA' AS symbol", ts_expr, "11 + sin(hash(id)) AS h", "10D AS l", "10D AS c"
    )
    assert_same_rows(
        *(
            spectral.flag_abnormal_volatility(Series(bars_df, segment_rows))
            for segment_rows in (None, 4096)
        ),
        key=["ts"],
    )


def reference_signals(history: pd.DataFrame) -> list:
    volume = history.v.to_numpy()
    daily, weekly = (
        np.array(
            [
                volume[max(i - window // 2, 0) : i + window // 2].sum() / window
                for i in range(len(volume))
            ]
        )
        for window in (14, 70)
    )
    recent = (daily - weekly)[-(len(volume) // 10) :]
    volume_std = volume.std() or np.nan
    values = [
        daily[-1],
        weekly[-1],
        recent[-1],
        (recent[-1] - recent.mean()) / (recent.std(ddof=1) + 1e-8),
    ]
    values += [daily[-1] / volume_std, weekly[-1] / volume_std]
    for x in (
        history.v,
        (history.h - history.l) / history.c,
        history.c.pct_change().iloc[1:],
    ):
        _, coarse, _, _, fine = reference_wavelets(x.to_numpy())[0]
        quotients = [(band[-1] - band.mean(), band.std()) for band in (coarse, fine)]
        quotients.append((coarse[-20:].std(ddof=1), fine[-20:].std(ddof=1)))
        values += [
            numer / denom if denom > 1e-6 * x.abs().max() else np.nan
            for numer, denom in quotients
        ]
    return values


@pytest.mark.parametrize("segment_rows", [None, 256])
def test_abnormal_volatility_flags_injected_burst_and_ignores_trend(
    spark, segment_rows
):
    k = np.arange(900)
    ranges = (
        0.05
        + k / 5000
        + np.random.default_rng(5).uniform(-1, 1, 900)
        * np.where(abs(k - 500) < 15, 0.04, 0.004)
    )
    rows = [
        make_bar(start, h=10 + 10 * float(bar_range))
        for start, bar_range in zip(half_hours(900), ranges)
    ]
    rows += [make_bar(start, symbol="FLAT") for start in half_hours(40)] + [
        make_bar("2024-01-02 10:00", symbol="ONE")
    ]
    series = Series(bars.session_bars(table(spark, "bars", rows)), segment_rows)
    result = group_by_symbol(spectral.flag_abnormal_volatility(series))
    flagged = np.flatnonzero(result["AAA"].abnormal)
    assert len(flagged) >= 25 and 485 <= flagged.min() and flagged.max() < 535
    assert abs(np.corrcoef(result["AAA"].detrended, k)[0, 1]) < 0.2
    assert_close(result["AAA"].rolling_std, result["AAA"].detrended.rolling(20).std())
    assert not result["FLAT"].abnormal.any() and not result["ONE"].abnormal.any()


def test_projection_matches_singular_value_decomposition(series):
    bars_pdf = series.bars.toArrow().to_pandas().sort_values(["symbol", "ts"])

    def standardize(x: pd.Series) -> pd.Series:
        return (x - x.mean()) / x.std(ddof=0) if np.ptp(x) else 0.0 * x

    z_scores = np.column_stack(
        [
            bars_pdf.groupby("symbol")[name].transform(standardize)
            for name in projection.FEATURES
        ]
    )
    axes = np.linalg.svd(z_scores, full_matrices=False)[2][:3]
    expected = np.column_stack(
        [z_scores @ axis * np.sign(axis[abs(axis).argmax()]) for axis in axes]
    )
    correlations = np.corrcoef(expected.T, z_scores[:, -1])[3, :3]

    result = (
        projection.project(series).toArrow().to_pandas().sort_values(["symbol", "ts"])
    )
    assert_close(result[["pc1", "pc2", "pc3"]], expected)
    assert set(result.time_component) == {abs(correlations).argmax() + 1}
    assert_close(result.time_correlation, max(correlations, key=abs))


def test_percentiles_are_exact_when_group_spans_multiple_range_partitions(spark):
    names = ["big"] * 3000 + ["small"] * 9 + ["one"]
    pdf = pd.DataFrame({"name": names, "value": RNG.normal(size=len(names)).round(2)})
    with scoped_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = spark.createDataFrame(pdf)
        assert (
            ranking.partition_by_range(df, ["name"], ["value"])
            .groupBy("_range")
            .count()
            .count()
            == 8
        )
        result = (
            ranking.describe(df, ["name"], [10, 50, 90])
            .toPandas()
            .set_index("name")
            .sort_index()
        )
    assert_close(
        result, pdf.groupby("name").value.describe([0.1, 0.5, 0.9]), atol=1e-12
    )


def test_feature_mentions_ignores_malformed_lists(spark):
    valid_lists = ["['a', 'b', 'a']", """ [ "it's" ,'x, y' ]\n""", str(["long"] * 5000)]
    invalid_lists = ["['a', 'b'", "['a' 'b']", "[a]", "['a'] x", "[]", "", None]
    metrics = dict.fromkeys(experiments.METRICS.values(), 1.0)
    runs_df = table(
        spark,
        "experiments",
        [{"features": text, **metrics} for text in valid_lists + invalid_lists],
    )
    counts = dict(
        experiments.feature_mentions(runs_df).groupBy("feature").count().collect()
    )
    assert counts == {"a": 2, "b": 1, "it's": 1, "x, y": 1, "long": 5000}
