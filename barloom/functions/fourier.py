"""An exact, distributed low-pass filter for series that are too long for one task.

Keeping the low-frequency Fourier components of a series is equivalent to convolving it with the Dirichlet kernel.
The series is reshaped into a zero-padded square matrix and convolved using the four-step FFT (Bailey, 1990):
transform the columns, then the rows, multiply the spectra, and apply the inverse transforms in reverse order.
A task holds only one row or column at a time, about sqrt(2 * length) values.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from barloom.functions.frames import with_columns, select

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MATRIX_KEYS = ("symbol", "length", "side")


@dataclass(frozen=True)
class _MatrixSlice:
    """The matrix row or column at index ``number``. ``pairs`` holds each cell's signal and kernel values."""

    length: int
    side: int
    number: int
    pairs: np.ndarray

    @property
    def twiddle(self) -> np.ndarray:
        return np.exp(
            -2j * np.pi * self.number * np.arange(self.side) / self.side**2
        )[:, None]


def with_lowpass(df: DataFrame, value: str, shortest_cycle: int) -> DataFrame:
    """Add a ``smoothed`` column: ``value`` low-pass filtered to remove periods shorter than ``shortest_cycle``.

    The input must have a zero-based ``row`` index per symbol and a ``length`` column with the length of the series.
    """
    matrix = with_columns(df, side="ceil(sqrt(2 * length - 1))")
    cells = select(
        matrix,
        *_MATRIX_KEYS,
        line="row % side",
        place="row div side",
        pair=f"array({value}, 0D, 0D, 0D)",
    )
    for step in (
        partial(_fft_column, shortest_cycle=shortest_cycle),
        _convolve_row,
        _ifft_column,
    ):
        cells = _apply_and_transpose(cells, step)
    return df.join(
        select(cells, "symbol", row="line * side + place", smoothed="pair[0]"),
        ["symbol", "row"],
    )


def _fft_column(column: _MatrixSlice, shortest_cycle: int) -> np.ndarray:
    index = column.number + column.side * np.arange(column.side)
    offset = (
        np.where(index < column.length, index, index - column.side**2) % column.length
    )
    phase = np.minimum(offset, column.length - offset) / column.length
    passband_bins = 2 * (column.length // shortest_cycle) + 1
    kernel = (
        passband_bins / column.length * np.sinc(passband_bins * phase) / np.sinc(phase)
    )
    return (
        np.fft.fft(np.column_stack([column.pairs[:, 0], kernel]), axis=0)
        * column.twiddle
    )


def _convolve_row(row: _MatrixSlice) -> np.ndarray:
    spectra = np.fft.fft(row.pairs, axis=0)
    return np.fft.ifft(spectra * spectra[:, ::-1], axis=0) / row.twiddle


def _ifft_column(column: _MatrixSlice) -> np.ndarray:
    return np.fft.ifft(column.pairs, axis=0)


def _apply_and_transpose(
    cells: DataFrame, step: Callable[[_MatrixSlice], np.ndarray]
) -> DataFrame:
    """Apply ``step`` to every matrix slice, then transpose. Each ``pair`` stores two complex numbers as doubles."""

    def transform_slice(group: pa.Table) -> pa.Table:
        length, side, slice_index = (
            group[name][0].as_py() for name in ("length", "side", "line")
        )
        pairs = np.zeros((side, 4))
        pairs[group["place"].to_numpy()] = (
            group["pair"].combine_chunks().flatten().to_numpy().reshape(-1, 4)
        )
        result = (
            step(_MatrixSlice(length, side, slice_index, pairs.view(complex)))
            .ravel()
            .view(float)
        )
        key_columns = {name: pa.repeat(group[name][0], side) for name in _MATRIX_KEYS}
        pair = pa.ListArray.from_arrays(4 * np.arange(side + 1), result)
        return pa.table(
            {
                **key_columns,
                "line": np.arange(side),
                "place": np.full(side, slice_index),
                "pair": pair,
            }
        )

    return cells.groupBy(*_MATRIX_KEYS, "line").applyInArrow(
        transform_slice, cells.schema.toNullable()
    )
