"""Signal transforms that have no built-in Spark expression.

Each operates on one segment of a series, or on many windows of it. Windows with the same start share a *run*: a matrix
row of which each window is a prefix.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from math import comb

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BAND_BLOCK_SIZE = (
    16  # Coefficients per row computed by each block of the banded matrix product
)
_MAX_MAGNITUDE = 1e300


def autocorrelation_peak_lags(
    x: np.ndarray, window_size: int, batch_size: int = 4096
) -> np.ndarray:
    """Return the lag of the highest autocorrelation peak in the window starting at each row, or 0 if there is none."""
    lags = np.zeros(len(x), dtype=np.int32)
    for start in range(0, len(x) - window_size + 1, batch_size):
        windows = sliding_window_view(
            x[start : start + batch_size + window_size - 1], window_size
        )
        shifted = windows - windows[:, :1]  # Makes a constant window exactly 0
        centred = shifted - shifted.mean(axis=1, keepdims=True)
        acf = np.column_stack(
            [
                np.einsum("wi,wi->w", centred[:, : window_size - k], centred[:, k:])
                for k in range(window_size)
            ]
        )
        is_peak = (acf[:, 1:-1] > acf[:, :-2]) & (acf[:, 1:-1] > acf[:, 2:])
        peak_lags = np.where(is_peak, acf[:, 1:-1], -np.inf).argmax(axis=1) + 1
        lags[start : start + len(acf)] = np.where(is_peak.any(axis=1), peak_lags, 0)
    return lags


def rolling_stddev(x: np.ndarray, rows: int) -> np.ndarray:
    """Return the rolling sample standard deviation over ``rows`` values, or NaN until the window is full."""
    result = np.full(len(x), np.nan)
    if len(x) >= rows:
        result[rows - 1 :] = sliding_window_view(x - x[0], rows).std(axis=1, ddof=1)
    return result


def lowpass(x: np.ndarray, shortest_cycle: int) -> np.ndarray:
    """Remove the Fourier components of ``x`` whose period is shorter than ``shortest_cycle`` rows."""
    return np.fft.irfft(np.fft.rfft(x)[: len(x) // shortest_cycle + 1], len(x))


def daubechies(moments: int) -> np.ndarray:
    """Return the extremal-phase scaling filter with the given number of vanishing moments (Daubechies, 1988)."""
    centres = 1 - 2 * np.roots(
        [comb(moments - 1 + k, k) for k in reversed(range(moments))]
    ).astype(complex)
    zeros = centres - np.sqrt(centres**2 - 1)
    taps = np.poly([*np.where(abs(zeros) < 1, zeros, 1 / zeros), *[-1] * moments]).real
    return taps * np.sqrt(2) / taps.sum()


def _wavelet_filter(scaling: np.ndarray) -> np.ndarray:
    return scaling[::-1] * (-1) ** np.arange(len(scaling))


def _dwt_step(x: np.ndarray, taps: np.ndarray) -> np.ndarray:
    """Filter ``x`` with symmetric padding and downsample by 2. Even and odd taps are applied separately."""
    pad_left = len(taps) - 2
    pad_right = pad_left + len(x) % 2
    if len(x) > pad_right:
        padded = np.concatenate([x[:pad_left][::-1], x, x[::-1][:pad_right]])
    else:
        padded = np.pad(x, (pad_left, pad_right), mode="symmetric")
    return np.correlate(padded[::2], taps[::2]) + np.correlate(padded[1::2], taps[1::2])


def _idwt_step(coeffs: np.ndarray, taps: np.ndarray, length: int) -> np.ndarray:
    """Reconstruct the contribution of ``_dwt_step`` coefficients to a series of ``length`` values."""
    x = np.empty(length + length % 2)
    x[::2], x[1::2] = np.correlate(coeffs, taps[-2::-2]), np.correlate(
        coeffs, taps[::-2]
    )
    return x[:length]


def wavelet_decompose(
    x: np.ndarray, scaling: np.ndarray, levels: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Decompose ``x``, symmetrically padded, into approximation and detail bands that sum to it, coarsest first.

    Also return each band's energy per row, with every squared coefficient assigned to the row at its position.
    """
    if levels == 0:
        return [x], [x**2]
    wavelet = _wavelet_filter(scaling)
    detail = _dwt_step(x, wavelet)
    coarser_bands, energies = wavelet_decompose(
        _dwt_step(x, scaling), scaling, levels - 1
    )
    if np.ptp(x) == 0:
        bands = [x, *[np.zeros(len(x))] * levels]
    else:
        bands = [
            *(_idwt_step(band, scaling, len(x)) for band in coarser_bands),
            _idwt_step(detail, wavelet, len(x)),
        ]
    row_indices = np.minimum(2 * np.arange(len(detail)), len(x) - 1)
    return bands, [
        np.bincount(row_indices, energy, len(x)) for energy in (*energies, detail**2)
    ]


def _banded_matmul(
    rows: np.ndarray, taps: np.ndarray, places: np.ndarray, stride: int
) -> np.ndarray:
    """Multiply by a banded matrix whose block, ``taps`` indexed by ``places``, repeats every ``stride`` columns."""
    block = np.where(
        (places >= 0) & (places < len(taps)), taps[places % len(taps)], 0.0
    )
    windows = sliding_window_view(rows, len(block), axis=1)[:, ::stride]
    return (windows.reshape(-1, len(block)) @ block).reshape(len(rows), -1)


def _analyse_windows(
    windows: np.ndarray, lengths: np.ndarray, taps: np.ndarray
) -> np.ndarray:
    """Apply a batched ``_dwt_step`` to windows no shorter than the filter, padding each at its own end."""
    (n_windows, width), pad, row_indices = (
        windows.shape,
        len(taps) - 2,
        np.arange(len(windows))[:, None],
    )
    n_coeffs = (width + pad + 1) // 2
    pad_offsets = np.arange(pad + 1)
    padded = np.zeros(
        (n_windows, 2 * (n_coeffs + -n_coeffs % _BAND_BLOCK_SIZE) + pad + 1)
    )
    padded[:, :pad], padded[:, pad : pad + width] = windows[:, pad - 1 :: -1], windows
    padded[row_indices, pad + lengths + pad_offsets] = windows[
        row_indices, lengths - 1 - pad_offsets
    ]
    return _banded_matmul(
        padded,
        taps,
        np.arange(2 * _BAND_BLOCK_SIZE + pad)[:, None]
        - 2 * np.arange(_BAND_BLOCK_SIZE),
        2 * _BAND_BLOCK_SIZE,
    )[:, :n_coeffs]


def _dwt_tail_coefficients(
    runs: np.ndarray,
    run_ids: np.ndarray,
    lengths: np.ndarray,
    tails: np.ndarray,
    taps: np.ndarray,
):
    """Return the last ``_dwt_step`` coefficients of windows that differ from their runs only in their ``tails``."""
    (n_windows, tail_size), pad = tails.shape, len(taps) - 2
    positions = lengths + lengths % 2 - 2 * tail_size + np.arange(2 * tail_size + pad)
    positions = np.minimum(
        np.maximum(positions, ~positions), 2 * lengths - 1 - positions
    )
    tail_offsets = (
        runs.size + tail_size * np.arange(1, n_windows + 1)[:, None] - lengths
    )
    values = np.append(runs, tails)[
        positions
        + np.where(
            positions < lengths - tail_size, run_ids * runs.shape[1], tail_offsets
        )
    ]
    return _banded_matmul(
        values,
        taps,
        np.arange(2 * tail_size + pad)[:, None] - 2 * np.arange(tail_size),
        1,
    )


def _detail_basis(scaling: np.ndarray, level: int, places: np.ndarray) -> np.ndarray:
    """Evaluate a level's first detail basis function at ``places``. Successive ones are shifted by ``2**level``."""
    basis = _wavelet_filter(scaling)
    for _ in range(level - 1):
        upsampled = np.zeros(2 * len(basis) - 1)
        upsampled[::2] = basis
        basis = np.convolve(upsampled, scaling)
    return np.concatenate([[0], basis, [0]]).take(
        places + len(basis) - 2**level + 1, mode="clip"
    )


@dataclass(frozen=True)
class _BoundaryContributions:
    """Contributions of a detail band's boundary coefficients to its ``recent`` rows and to positions outside a window.

    Contributions ``before`` and ``after`` the window are stored as a factor of their Gram matrix, with their sum in the
    last column. The right boundary depends on the window length modulo the band's stride, which is the first index of
    ``after`` and ``recent``.
    """

    before: np.ndarray
    after: np.ndarray
    recent: np.ndarray

    @classmethod
    def of(
        cls, scaling: np.ndarray, level: int, rows: int, size: int
    ) -> _BoundaryContributions:
        def factor_basis(places: np.ndarray) -> np.ndarray:
            basis = _detail_basis(scaling, level, places - shifts)
            return np.column_stack([np.linalg.qr(basis.T, "r").T, basis.sum(axis=1)])

        stride = 2**level
        pad = (2**level - 1) * (len(scaling) - 1)
        shifts = stride * np.arange(size)[:, None]
        offsets = np.arange(stride * size)
        ends = [
            length - stride * ((length + pad) // stride - size)
            for length in range(stride)
        ]
        recent = [
            _detail_basis(scaling, level, end - 1 - np.arange(rows) - shifts)
            for end in ends
        ]
        return cls(
            factor_basis(~offsets),
            np.stack([factor_basis(end + offsets) for end in ends]),
            np.stack(recent),
        )

    def band(
        self,
        runs: np.ndarray,
        run_ids: np.ndarray,
        counts: np.ndarray,
        tails: np.ndarray,
        lengths: np.ndarray,
    ):
        """Return the band's mean-centred recent rows and its standard deviation for each window.

        ``counts`` is the number of coefficients per window. The wavelets are orthonormal and sum to 0, so a band's
        energy is that of its coefficients minus the energy outside the window.
        """
        tail_size = tails.shape[1]
        residues = lengths[:, 0] % len(self.after)
        tail_indices = np.arange(tail_size) - (counts - tail_size)
        heads = np.where(
            tail_indices < 0,
            runs[run_ids[:, 0], :tail_size],
            np.take_along_axis(tails, tail_indices.clip(0), axis=1),
        )
        before = heads @ self.before
        after = np.empty_like(before)
        recent = np.empty((len(tails), self.recent.shape[2]))
        for residue in range(len(self.after)):
            indices = np.flatnonzero(residues == residue)
            after[indices], recent[indices] = (
                tails[indices] @ self.after[residue],
                tails[indices] @ self.recent[residue],
            )
        prefix_energy = np.where(
            counts > tail_size,
            np.cumsum(runs**2, axis=1)[run_ids, counts - tail_size - 1],
            0,
        )
        energy = (
            prefix_energy
            + _row_sum_of_squares(tails)
            - _row_sum_of_squares(before[:, :-1])
            - _row_sum_of_squares(after[:, :-1])
        )
        mean = -(before[:, -1:] + after[:, -1:]) / lengths
        return recent - mean, np.sqrt(np.maximum(energy / lengths - mean**2, 0))


def _row_sum_of_squares(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)[:, None]


def _centre_windows(
    windows: np.ndarray, lengths: np.ndarray, ddof: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred windows and their standard deviations."""
    in_window = np.arange(windows.shape[1]) < lengths
    centred = (
        windows - windows.sum(axis=1, where=in_window, keepdims=True) / lengths
    ) * in_window
    return centred, np.sqrt(_row_sum_of_squares(centred) / (lengths - ddof))


class WindowEndWaveletFeatures:
    """Window-end z-scores of the coarsest and finest detail bands, and the ratio of their recent standard deviations.

    The transform of a window differs from that of its run only in the last few coefficients of each level. A run is
    therefore transformed once, and the cost per window is independent of its length.
    """

    def __init__(self, scaling: np.ndarray, levels: int = 4, rows: int = 20):
        self.scaling, self.levels = scaling, levels
        self.size = max((rows + len(scaling)) // 2, len(scaling))
        self.edges = {
            level: _BoundaryContributions.of(scaling, level, rows, self.size)
            for level in (1, levels)
        }

    def of(self, runs: np.ndarray, run_ids: np.ndarray, lengths: np.ndarray) -> list:
        """Return the three features as column vectors with one row per window, like ``run_ids`` and ``lengths``.

        A feature is NaN where its denominator is at most 1e-6 times the window's largest absolute value, since the
        denominator could then be pure rounding error.
        """
        tolerance = (
            1e-6 * np.maximum.accumulate(abs(runs), axis=1)[run_ids, lengths - 1]
        )
        # Clip infinities, which a matrix product would propagate to earlier windows of the same run.
        runs, run_lengths, counts = (
            runs.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE),
            np.full((len(runs), 1), runs.shape[1]),
            lengths,
        )
        # In a short window the left padding affects the tail, so the window needs its own run.
        is_short = lengths < (len(self.scaling) - 2) * 2 ** (self.levels - 1)
        short_runs, run_ids = runs[run_ids[is_short]], np.where(
            is_short, len(runs) + is_short.cumsum(axis=0) - 1, run_ids
        )
        runs, run_lengths = np.vstack([runs, short_runs]), np.vstack(
            [run_lengths, lengths[is_short, None]]
        )
        tails, bands = runs[run_ids, lengths - self.size + np.arange(self.size)], {}

        def apply_filter(taps: np.ndarray) -> tuple[np.ndarray, ...]:
            tail_coeffs = _dwt_tail_coefficients(runs, run_ids, counts, tails, taps)
            return (
                _analyse_windows(runs, run_lengths, taps),
                run_ids,
                (counts + len(taps) - 1) // 2,
                tail_coeffs,
            )

        for level in range(1, self.levels + 1):
            if level in self.edges:
                bands[level] = self.edges[level].band(
                    *apply_filter(_wavelet_filter(self.scaling)), lengths
                )
            if level < self.levels:
                runs, _, counts, tails = apply_filter(self.scaling)
                run_lengths = (run_lengths + len(self.scaling) - 1) // 2
        detail_bands = bands[self.levels], bands[1]
        recent_stds = [
            rows.std(axis=1, ddof=1, keepdims=True) for rows, _ in detail_bands
        ]
        ratio_terms = [*((rows[:, :1], std) for rows, std in detail_bands), recent_stds]
        return [
            numerator / np.where(denominator > tolerance, denominator, np.nan)
            for numerator, denominator in ratio_terms
        ]


def window_end_cycle_features(
    runs: np.ndarray,
    run_ids: np.ndarray,
    lengths: np.ndarray,
    periods: tuple = (14, 70),
    epsilon: float = 1e-8,
) -> list:
    """Return the cycle features at the end of each window.

    These are the centred daily and weekly moving averages, their difference, its z-score, and the two strengths (each
    average divided by the window's standard deviation). Windows are zero-padded past their end. The z-score is computed
    over the last tenth of the window.
    """
    zscore_lengths = lengths // 10
    lookback = zscore_lengths.max() + max(periods) // 2
    reversed_windows = sliding_window_view(
        np.hstack([runs[:, ::-1], np.zeros((len(runs), lookback))]), lookback, axis=1
    )
    recent = reversed_windows[run_ids[:, 0], runs.shape[1] - lengths[:, 0]]
    lags = np.arange(recent.shape[1])[:, None] - np.arange(zscore_lengths.max())
    daily, weekly = (
        recent @ (1.0 * (abs(2 * lags - 1) < period)) / period for period in periods
    )
    centred_diff, diff_std = _centre_windows(daily - weekly, zscore_lengths, ddof=1)
    shifted = runs - runs[:, :1]
    mean, mean_square = (
        np.cumsum(x, axis=1)[run_ids, lengths - 1] / lengths
        for x in (shifted, shifted**2)
    )
    std = np.sqrt(np.maximum(mean_square - mean**2, 0))
    averages, std = [daily[:, :1], weekly[:, :1]], np.where(std > 0, std, np.nan)
    return [
        *averages,
        averages[0] - averages[1],
        centred_diff[:, :1] / (diff_std + epsilon),
        *(x / std for x in averages),
    ]


def natural_spline(
    knots: np.ndarray, values: np.ndarray, points: np.ndarray, n_iterations: int = 24
) -> np.ndarray:
    """Evaluate the natural cubic spline at ``points``. Each Jacobi iteration at least halves the curvature error."""
    width = np.diff(knots)
    slope = np.diff(values) / width
    diagonal = 2 * (width[:-1] + width[1:])
    lower = width[:-1] / diagonal
    upper = width[1:] / diagonal
    rhs = 6 * np.diff(slope) / diagonal
    curvature = np.zeros(len(knots))
    for _ in range(n_iterations):
        curvature[1:-1] = rhs - lower * curvature[:-2] - upper * curvature[2:]
    k = np.clip(np.searchsorted(knots, points) - 1, 0, len(width) - 1)
    left = points - knots[k]
    right = knots[k + 1] - points
    curvature_term = curvature[k] * (width[k] + right) + curvature[k + 1] * (
        width[k] + left
    )
    return values[k] + slope[k] * left - left * right * curvature_term / (6 * width[k])


def _upper_envelope(x: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    """Return the spline through the maxima of ``x``.

    Endpoints are linearly extrapolated from the nearest maxima, but never fall below ``x`` (Wu and Huang, 2009).
    """

    def extrapolate(end: int, nearest: np.ndarray) -> float:
        slope = (
            (x[nearest[1]] - x[nearest[0]]) / (nearest[1] - nearest[0])
            if len(nearest) > 1
            else 0.0
        )
        return max(x[end], x[nearest[0]] + slope * (end - nearest[0]))

    last = len(x) - 1
    values = np.concatenate(
        [[extrapolate(0, maxima)], x[maxima], [extrapolate(last, maxima[::-1])]]
    )
    return natural_spline(
        np.concatenate([[0], maxima, [last]]), values, np.arange(len(x))
    )


def _envelope_mean(x: np.ndarray) -> np.ndarray | None:
    """Return the mean of the upper and lower envelopes, or None if ``x`` has fewer than three extrema."""
    change_indices = np.flatnonzero(np.diff(x))
    sign_changes = np.diff(np.sign(np.diff(x)[change_indices]))
    if np.count_nonzero(sign_changes) < 3:
        return None
    positions = (change_indices[:-1] + 1 + change_indices[1:]) // 2
    return (
        _upper_envelope(x, positions[sign_changes < 0])
        - _upper_envelope(-x, positions[sign_changes > 0])
    ) / 2


@dataclass(frozen=True)
class SiftingConfig:
    """Stopping criteria for extracting up to ``max_modes`` modes, each from the residual of the previous ones.

    A sift subtracts the mean of the two envelopes. Sifting stops when a sift removes less than ``tolerance`` of the
    mode's energy, when fewer than three extrema remain, or after ``max_sifts`` sifts, beyond which sifting only
    flattens the mode's amplitude (Wu and Huang, 2009).
    """

    max_modes: int = 5
    tolerance: float = 0.02
    max_sifts: int = 20


def empirical_modes(x: np.ndarray, config: SiftingConfig) -> list[np.ndarray]:
    """Return the intrinsic mode functions of ``x``, highest frequency first (Huang et al., 1998)."""
    modes, residual = [], x
    while (
        len(modes) < config.max_modes and (mean := _envelope_mean(residual)) is not None
    ):
        mode = residual - mean
        for _ in range(config.max_sifts - 1):
            if (
                mean @ mean < config.tolerance * (mode @ mode)
                or (mean := _envelope_mean(mode)) is None
            ):
                break
            mode = mode - mean
        modes.append(mode)
        residual = residual - mode
    return modes
