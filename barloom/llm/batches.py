"""Executor-side NumPy helpers for Arrow batches of text: size-bounded slicing, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 * 2**20
NEWLINE, SPACE = ord("\n"), ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``size`` bytes in ``column``, to bound task memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in iter_run_bounds(lengths_to_offsets(lengths)[:-1] // size):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from a partition sorted by the integer columns ``keys``.

    This is cheaper than Spark's grouped map operations for very small groups.
    """

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in iter_run_bounds(*columns):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        yield pa.Table.from_batches([batch for _, batch in group])


def iter_run_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` bounds of each run of consecutive rows that are equal in all ``columns``."""
    boundaries = (
        np.flatnonzero(
            np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
        + 1
    )
    return pairwise(
        [0, *boundaries.tolist(), len(columns[0])] if len(columns[0]) else []
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each position of a byte array, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


@dataclass(frozen=True)
class Spans:
    """Byte ranges of ``data``, such as words or lines. Text ``i`` has the spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes. Spans must be non-empty."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        positions = np.repeat(self.starts, chunk_counts) + 8 * positions_in_segments(
            chunk_counts
        )
        bytes_left = (np.repeat(self.ends, chunk_counts) - positions).view(np.uint64)
        chunks = sliding_uint64(self.data)[positions] << (
            64 - 8 * np.minimum(bytes_left, 8)
        )
        prefix_sums = np.cumsum(mix64(mix64(chunks) + bytes_left * GOLDEN))[
            np.cumsum(chunk_counts) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-gram starting at each span, and whether it fits fully within its text."""
        spans_left = np.repeat(self.counts, self.counts) - positions_in_segments(
            self.counts
        )
        hashes = np.concatenate([self.hashes(), np.zeros(width, np.uint64)])
        combined = np.zeros(len(spans_left), np.uint64)
        for offset in range(width):
            combined *= GOLDEN
            np.add(
                combined,
                hashes[offset : offset + len(combined)],
                out=combined,
                where=spans_left > offset,
            )
        return mix64(combined), spans_left >= width


@dataclass(frozen=True)
class TextBuffer:
    """A UTF-8 buffer of newline-terminated texts. Text ``i`` starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> TextBuffer:
        """Build a buffer from a string column without nulls, optionally lowercasing ASCII letters."""
        column = (pc.ascii_lower(column) if lower else column).cast(pa.large_binary())
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(column, empty, newline)
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8)[: offsets[-1]], offsets
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes between ``first`` and ``last``, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_space(self) -> np.ndarray:
        """Return a mask of whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
        return (self.data == SPACE) | self.between("\t", "\r")

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segment_sums(mask, self.offsets)

    def words(self) -> Spans:
        """Return the spans of whitespace-delimited words."""
        boundaries = np.flatnonzero(np.diff(self.is_space(), prepend=True))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return the span of each line, including its trailing line feed."""
        ends = np.flatnonzero(self.data == NEWLINE) + 1
        return self._spans(np.concatenate([[0], ends[:-1]]), ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def count_keys(key_arrays: Iterable[np.ndarray], max_keys: int = 2**21) -> Batches:
    """Pre-aggregate 64-bit keys within a task into ``key`` and ``count`` rows, flushing at ``max_keys`` entries."""

    def merge_counts(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = map(np.concatenate, zip(*buffer))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return pa.record_batch(
            {
                "key": keys[run_starts].view(np.int64),
                "count": np.add.reduceat(counts, run_starts),
            }
        )

    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for key_array in filter(len, key_arrays):
        buffer.append(np.unique(key_array, return_counts=True))
        if sum(len(keys) for keys, _ in buffer) >= max_keys:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)
