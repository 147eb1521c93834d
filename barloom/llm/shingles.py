"""Word shingle sets, MinHash signatures and exact Jaccard similarity checks."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from barloom.llm.batches import (
    GOLDEN,
    TextBuffer,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
    segment_sums,
)

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for a batch of texts. The hashes of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ``width``-word shingles, lowercasing ASCII. Shorter texts get one shingle, or none if wordless."""
        words = TextBuffer.of(texts, lower=True).words()
        hashes, is_shingle = words.windows(width)
        is_shingle[words.offsets[:-1][words.counts > 0]] = True
        hashes = hashes[is_shingle]
        offsets = lengths_to_offsets(segment_sums(is_shingle, words.offsets))
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[:-1][words.counts > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            lengths_to_offsets(segment_sums(is_first_occurrence, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        bounds = pairwise(self.offsets.tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in bounds],
            pa.binary(),
        )

    def signatures(self, num_permutations: int) -> pa.Array:
        """Return each set's MinHash signature, with one byte per permutation. Empty sets share the same signature."""
        multipliers = (
            mix64(np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN).astype(
                np.uint32
            )
            | 1
        )
        values = self.hashes.astype(np.uint32)
        is_nonempty = self.sizes > 0
        starts = self.offsets[:-1][is_nonempty]
        permuted = np.empty_like(values)
        minima = np.zeros((len(is_nonempty), num_permutations), np.uint64)
        for column, multiplier in enumerate(multipliers):
            minima[is_nonempty, column] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return pa.array(
            [row.tobytes() for row in mix64(minima).astype(np.uint8)], pa.binary()
        )

    def against(self, pivot: int) -> PivotDifferences:
        """Return each set's symmetric difference with the set at index ``pivot``."""
        sets = np.split(self.hashes, self.offsets[1:-1])
        diffs = [
            np.setxor1d(hashes, sets[pivot], assume_unique=True) for hashes in sets
        ]
        return PivotDifferences(
            np.concatenate(diffs), lengths_to_offsets(list(map(len, diffs))), self.sizes
        )


@dataclass(frozen=True)
class PivotDifferences:
    """Shingle sets stored as symmetric differences with a shared pivot: lossless, and compact for near-duplicates.

    Two sets match if the ``weighted_overlap`` of their differences is at least the sum of their ``required_overlap``.
    Only differences that also occur in another set can overlap, which gives each set an upper bound. That bound minus
    the set's own requirement is its *slack*. A pair is pruned without comparison if either set's slack is less than
    the other's requirement.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def connect(
        self, labels: np.ndarray, probes: np.ndarray, percent: int
    ) -> np.ndarray:
        """Merge each probe's cluster with those of all sets whose Jaccard similarity to it is at least ``percent``.

        Merged clusters take the smallest label.
        """
        labels = labels.copy()
        diff_sizes = np.diff(self.offsets)
        if not len(probes):
            return labels
        _, shingle_ids, posting_counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        postings = offsets_to_segment_ids(self.offsets)[np.argsort(shingle_ids)]
        posting_offsets = lengths_to_offsets(posting_counts)
        required = required_overlap(diff_sizes, self.sizes, percent)
        slack = (
            weighted_overlap(
                segment_sums(posting_counts[shingle_ids] > 1, self.offsets), percent
            )
            - required
        )
        for probe in probes:
            candidates = np.flatnonzero(
                (labels != labels[probe])
                & (required <= slack[probe])
                & (slack >= required[probe])
            )
            if not len(candidates):
                continue
            probe_diff = shingle_ids[self.offsets[probe] : self.offsets[probe + 1]]
            # Scan the candidates' differences or the probe's posting lists, whichever is smaller; the counts are equal.
            if diff_sizes[candidates].sum() < posting_counts[probe_diff].sum():
                is_shared = np.isin(
                    _gather_segments(shingle_ids, self.offsets, candidates), probe_diff
                )
                overlap = segment_sums(
                    is_shared, lengths_to_offsets(diff_sizes[candidates])
                )
            else:
                overlap = np.bincount(
                    _gather_segments(postings, posting_offsets, probe_diff),
                    minlength=len(labels),
                )[candidates]
            matched_labels = labels[
                np.append(
                    candidates[
                        weighted_overlap(overlap, percent)
                        >= required[candidates] + required[probe]
                    ],
                    probe,
                )
            ]
            if len(matched_labels) > 1:
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels


def required_overlap(diff_size: Counts, set_size: Counts, percent: int) -> Counts:
    """Return one set's contribution to the ``weighted_overlap`` threshold that a matching pair must reach.

    At Jaccard similarity ``s``, the symmetric difference of two sets is ``(1 - s) / (1 + s)`` of their summed sizes. It
    also equals the sum of their pivot difference sizes minus twice the overlap of those differences. Scaling by
    ``100 + percent`` keeps the comparison in integer arithmetic.
    """
    return (100 + percent) * diff_size - (100 - percent) * set_size


def weighted_overlap(overlap: Counts, percent: int) -> Counts:
    """Scale the number of shared pivot differences to the units of ``required_overlap``."""
    return 2 * (100 + percent) * overlap


def _gather_segments(
    values: np.ndarray, offsets: np.ndarray, segment_ids: np.ndarray
) -> np.ndarray:
    """Concatenate the segments of ``values`` selected by ``segment_ids``."""
    lengths = offsets[segment_ids + 1] - offsets[segment_ids]
    return values[
        np.repeat(offsets[segment_ids], lengths) + positions_in_segments(lengths)
    ]
