"""Spectral analysis of half-hour volume and range: low-pass trend, wavelet bands and empirical modes.

Spark partitions the series and computes the statistics. Only the transforms, which have no SQL equivalent, run in NumPy.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.fourier import with_lowpass
from barloom.functions.frames import (
    array,
    with_columns,
    repartition_for_compute,
    inline,
    comma_join,
    select,
    struct,
)
from barloom.functions.numeric import double, price_range, safe_divide
from barloom.functions.series import Series
from barloom.functions.signals import (
    SiftingConfig,
    daubechies,
    empirical_modes,
    lowpass,
    rolling_stddev,
    wavelet_decompose,
)

MEASURES = {"v": "v", "range_volatility": price_range("h", "l", "c")}


def lowpass_trend(series: Series, shortest_cycle: int = 10) -> DataFrame:
    """Remove the linear trend from volume (``detrended``), then apply a low-pass filter (``smoothed``)."""
    segments = series.with_totals(
        series.segments("v"), level="avg(v)", slope="regr_slope(v, row)"
    )
    segments = with_columns(
        segments, detrended="v - level - coalesce(slope, 0D) * (row - (length - 1) / 2)"
    ).drop("level", "slope")
    columns = ("symbol", "ts", "v", "detrended", "smoothed")

    def smooth(x: np.ndarray) -> dict[str, np.ndarray]:
        return {"smoothed": lowpass(x, shortest_cycle)}

    fits_one_segment = (
        f"length <= {series.segment_rows}" if series.segment_rows else "true"
    )
    result = series.transform(
        segments.filter(fits_one_segment), "detrended", smooth, "smoothed double"
    ).select(*columns)
    if series.segment_rows:
        result = result.union(
            with_lowpass(
                segments.filter(f"NOT {fits_one_segment}"), "detrended", shortest_cycle
            ).select(*columns)
        )
    return result


def _band_names(levels: int) -> list[str]:
    return ["smooth", *(f"detail_{level}" for level in range(1, levels + 1))]


def _wavelet_segments(
    series: Series, levels: int, moments: int, extra_overlap_rows: int = 0
) -> DataFrame:
    """Unpivot bars into ``measure`` and value ``x``, in overlapping segments aligned to the coarsest band's stride."""
    stride = 2**levels
    if series.segment_rows and series.segment_rows % stride:
        raise ValueError(f"segments must be a multiple of {stride} rows long")
    overlap = stride * (2 * moments + math.ceil(extra_overlap_rows / stride))
    segments = series.segments("h", "l", "c", "v", before=overlap, after=overlap)
    unpivoted = inline(
        segments,
        array(struct(measure=repr(name), x=sql) for name, sql in MEASURES.items()),
    )
    return unpivoted.select(*series.keys, "ts", "owned", "measure", "x")


def wavelet_bands(series: Series, levels: int = 4, moments: int = 8) -> DataFrame:
    """Decompose each of the ``MEASURES`` into additive Daubechies bands: ``smooth``, then details, coarsest first."""
    band_names = _band_names(levels)
    scaling_filter = daubechies(moments)

    def decompose(x: np.ndarray) -> dict[str, np.ndarray]:
        return dict(zip(band_names, wavelet_decompose(x, scaling_filter, levels)[0]))

    schema = comma_join(f"{name} double" for name in band_names)
    bands = series.transform(
        _wavelet_segments(series, levels, moments), "x", decompose, schema, "measure"
    )
    return bands.filter("owned").select("symbol", "ts", "measure", "x", *band_names)


def wavelet_features(
    series: Series, levels: int = 4, moments: int = 8, rows: int = 20
) -> DataFrame:
    """Compute each wavelet band's trend, volatility, anomaly score and energy share, plus detail band volatility ratios.

    For an unsegmented series, band aggregates are computed inside the transform to avoid shuffling the wide rows.
    """
    band_names = _band_names(levels)
    scaling_filter = daubechies(moments)
    is_unsegmented = not series.segment_rows
    suffixes = (
        "",
        "_trend",
        "_volatility",
        *(("_mean", "_spread", "_power") if is_unsegmented else ("_energy",)),
    )
    band_columns = [f"{name}{suffix}" for name in band_names for suffix in suffixes]

    def decompose(x: np.ndarray) -> dict[str, np.ndarray]:
        values = []
        for band, energy in zip(*wavelet_decompose(x, scaling_filter, levels)):
            values += [band, np.diff(band, prepend=np.nan), rolling_stddev(band, rows)]
            if is_unsegmented:
                shifted = (
                    band - band[0]
                )  # Ensures a constant band has a standard deviation of exactly 0
                values += [
                    np.full(len(x), stat)
                    for stat in (band[0] + shifted.mean(), shifted.std(), energy.sum())
                ]
            else:
                values.append(energy)
        return dict(zip(band_columns, values))

    segments = _wavelet_segments(series, levels, moments, rows)
    bands = series.transform(
        segments,
        "x",
        decompose,
        comma_join(f"{name} double" for name in band_columns),
        "measure",
    ).filter("owned")
    aggregations, feature_exprs = {}, {}
    for name in band_names:
        aggregations |= {
            f"{name}_mean": f"avg({name})",
            f"{name}_spread": f"stddev_pop({name})",
        }
        aggregations |= {f"{name}_power": f"sum({name}_energy)"}
        feature_exprs |= {
            f"{name}_trend": f"{name}_trend",
            f"{name}_volatility": f"{name}_volatility",
            f"{name}_anomaly": safe_divide(f"{name} - {name}_mean", f"{name}_spread"),
            f"{name}_relative_strength": safe_divide(
                f"{name}_power", " + ".join(f"{band}_power" for band in band_names)
            ),
        }
    for i, j in combinations(range(1, levels + 1), 2):
        feature_exprs[f"detail_{i}_to_{j}_ratio"] = safe_divide(
            f"detail_{i}_volatility", f"detail_{j}_volatility"
        )
    bands_with_stats = (
        bands
        if is_unsegmented
        else series.with_totals(bands, ["measure"], **aggregations)
    )
    return select(bands_with_stats, "symbol", "ts", "measure", **feature_exprs)


def flag_abnormal_volatility(
    series: Series,
    sifting_config: SiftingConfig = SiftingConfig(),
    rows: int = 20,
    num_stddevs: float = 2.0,
) -> DataFrame:
    """Flag bars where a symbol's half-hour range is abnormally volatile.

    ``detrended`` is the sum of the range's empirical modes, excluding the residual trend. A bar is ``abnormal`` if its
    ``rolling_std`` exceeds ``threshold``: the mean of ``rolling_std`` plus ``num_stddevs`` standard deviations. The
    sifting stop criterion depends on the full series, so a symbol (3,300 values a year) is never split into segments.
    """

    def detrend(x: np.ndarray) -> dict[str, np.ndarray]:
        detrended = sum(empirical_modes(x, sifting_config), np.zeros(len(x)))
        return {"detrended": detrended, "rolling_std": rolling_stddev(detrended, rows)}

    unsegmented = Series(series.bars)
    ranges = repartition_for_compute(
        select(
            series.bars, "symbol", "ts", range_volatility=MEASURES["range_volatility"]
        ),
        "symbol",
    )
    bars = unsegmented.transform(
        ranges, "range_volatility", detrend, "detrended double, rolling_std double"
    )
    bars = unsegmented.with_totals(
        bars, usual="avg(rolling_std)", spread="stddev_samp(rolling_std)"
    )
    threshold = f"usual + {double(num_stddevs)} * spread"
    return select(
        bars,
        "symbol",
        "ts",
        "range_volatility",
        "detrended",
        "rolling_std",
        threshold=threshold,
        abnormal=f"coalesce(rolling_std > {threshold}, false)",
    )
