"""LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), with each tree stored as sorted rows.

Tree ``t`` sorts documents by their signature bytes starting at offset ``t * min_depth``, so a tree node is a run of
rows with a common prefix. A document's *region* is the shallowest such run that has a depth of at least ``min_depth``
and at most ``region_size`` rows. Regions are shallow where the corpus is sparse and deep where many documents share
boilerplate.

The sorted rows are range partitioned, so a run of any length is spread evenly across tasks and each row has a bounded
number of neighbours. A small second pass finds pairs that cross partition boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import Batches
from barloom.llm.tables import materialize_compacted

# Each row is either a neighbour pair or a partition boundary row with its path.
_CANDIDATE_SCHEMA = (
    "left long, right long, same_leaf boolean, crowded boolean, path binary"
)
_FLAG_COLUMNS = ("same_leaf", "crowded")


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest parameters.

    Two sets with similarity ``s`` share no root bucket with probability ``(1 - s**min_depth)**trees``. With the
    defaults, that is 3e-6 at 0.8 and 7e-9 at 0.85.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 23
    region_size: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.trees <= 256
            and 0 < self.min_depth <= self.max_depth <= self.signature_length
        ):
            raise ValueError(
                "a forest needs 1 to 256 trees, and min_depth <= max_depth <= trees * min_depth"
            )

    @property
    def signature_length(self) -> int:
        """Signature length in bytes. Root prefixes use disjoint bytes, which makes them independent across trees."""
        return self.trees * self.min_depth


def find_candidate_pairs(signatures: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return distinct candidate pairs (``left < right``) from rows of ``doc_id`` and ``signature``.

    Each document is paired with the other rows in its region and with its two adjacent rows, which share its longest
    prefix. Rows that match to the maximum depth cannot be split further, regardless of their number. Their pairs are
    flagged ``same_leaf`` and transitively connect the whole leaf.

    A root bucket with more than ``region_size`` rows is not paired exhaustively. Its pairs are flagged ``crowded``,
    and each of its rows appears in at least one of them.
    """
    paths = signatures.select(
        "doc_id",
        F.concat("signature", "signature").alias("cycle"),
        F.expr(f"explode(sequence(0, {forest.trees - 1}))"),
    ).selectExpr(
        "doc_id",
        f"concat(unhex(hex(col)), substring(cycle, col * {forest.min_depth} + 1, {forest.max_depth})) AS path",
    )
    sorted_paths = paths.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path", "doc_id"
    )
    first_pass = materialize_compacted(
        sorted_paths.mapInArrow(
            partial(_scan_partition, forest=forest), _CANDIDATE_SCHEMA
        ),
        "neighbours",
    )
    boundary_rows = first_pass.filter("path IS NOT NULL").selectExpr(
        "left AS doc_id", "path"
    )
    by_tree = boundary_rows.repartition(F.substring("path", 1, 1)).sortWithinPartitions(
        "path", "doc_id"
    )
    pairs = first_pass.union(
        by_tree.mapInArrow(partial(_scan_partition, forest=forest), _CANDIDATE_SCHEMA)
    ).filter("path IS NULL")
    return pairs.groupBy("left", "right").agg(
        *(F.max(flag).alias(flag) for flag in _FLAG_COLUMNS)
    )


def with_signature_agreement(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add ``agreement``, the fraction of matching signature bytes, as a similarity estimate for each candidate pair."""

    def compute_agreement(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            agreement = (
                _to_byte_matrix(batch["left_signature"])
                == _to_byte_matrix(batch["right_signature"])
            ).mean(axis=1)
            yield batch.select(["left", "right", "same_leaf"]).append_column(
                "agreement", pa.array(agreement)
            )

    for side in ("left", "right"):
        pairs = pairs.join(
            signatures.selectExpr(
                f"doc_id AS {side}", f"signature AS {side}_signature"
            ),
            side,
        )
    return pairs.mapInArrow(
        compute_agreement, "left long, right long, same_leaf boolean, agreement double"
    )


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    width = len(values[0].as_py())
    fixed = values.cast(pa.binary(width))
    return np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)


def _scan_partition(batches: Batches, forest: LshForestConfig) -> Batches:
    """Yield the candidate pairs in a sorted partition, followed by the boundary rows at its start and end."""
    window_size = forest.region_size
    row_count = 0
    tail_buffer = []
    head_batches = []
    for batch in filter(len, batches):
        if row_count < window_size:
            head_batches.append(batch[: window_size - row_count])
        row_count += len(batch)
        rows = pa.concat_batches([*tail_buffer, batch])
        yield _neighbour_pairs(
            rows["doc_id"].to_numpy(), _to_byte_matrix(rows["path"]), forest
        )
        tail_buffer = [rows[-window_size:]]
    tail_batches = (
        [tail_buffer[0][window_size - row_count :]] if row_count > window_size else []
    )
    for rows in head_batches + tail_batches:
        null_columns = {
            "right": pa.nulls(len(rows), pa.int64()),
            **dict.fromkeys(_FLAG_COLUMNS, pa.nulls(len(rows), pa.bool_())),
        }
        yield pa.record_batch(
            {
                "left": rows["doc_id"],
                **null_columns,
                "path": rows["path"].cast(pa.binary()),
            }
        )


def _neighbour_pairs(
    ids: np.ndarray, paths: np.ndarray, forest: LshForestConfig
) -> pa.RecordBatch:
    """Find neighbour pairs among consecutive rows. A path's first byte is the tree index and is excluded from depth."""
    window_size = forest.region_size
    mismatches = paths[1:] != paths[:-1]
    adjacent_depth = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1) - 1, forest.max_depth
    )
    # Find each row's longest prefix shared by more than region_size rows. Its region is one level deeper.
    run_depth = sliding_window_view(
        np.pad(adjacent_depth, window_size, constant_values=-1), window_size
    ).min(axis=1)
    region_depth = np.maximum(
        sliding_window_view(run_depth, window_size + 1).max(axis=1) + 1,
        forest.min_depth,
    )

    adjacent_depth = np.append(adjacent_depth, -1)
    indices = np.flatnonzero(adjacent_depth >= forest.min_depth)
    shared_depth, pair_chunks = adjacent_depth[indices], []
    for distance in range(1, window_size + 1):
        is_oversized = region_depth[indices] > forest.min_depth
        pair_chunks.append(
            (
                ids[indices],
                ids[indices + distance],
                shared_depth == forest.max_depth,
                is_oversized,
            )
        )
        shared_depth = np.minimum(shared_depth, adjacent_depth[indices + distance])
        indices, shared_depth = (
            values[shared_depth >= region_depth[indices]]
            for values in (indices, shared_depth)
        )
    source_ids, neighbour_ids, *flags = map(np.concatenate, zip(*pair_chunks))
    id_columns = {
        "left": np.minimum(source_ids, neighbour_ids),
        "right": np.maximum(source_ids, neighbour_ids),
    }
    return pa.record_batch(
        {
            **id_columns,
            **dict(zip(_FLAG_COLUMNS, flags)),
            "path": pa.nulls(len(source_ids), pa.binary()),
        }
    )
