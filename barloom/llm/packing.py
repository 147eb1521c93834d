"""Order-preserving packing of documents into training sequences.

Token ids are concatenated in ``doc_id`` order into one stream, which is then cut into context windows. A cut at a
document boundary has no penalty, a cut at a sentence boundary has a small one, and a cut inside a long sentence has a
large one. Dynamic programming finds the cuts that minimize total padding plus penalties.

The stream is processed in chunks of about two megabytes of text. Each chunk starts a new sequence and ends at a
document boundary. Chunks depend only on the documents, so the result is independent of files, partitions and retries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.frames import with_columns, repartition_for_compute
from barloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    positions_in_segments,
    iter_run_bounds,
    iter_sorted_groups,
)
from barloom.llm.ordering import RANGE_ROWS, IdRanges
from barloom.llm.tables import select_texts
from barloom.llm.word_tokens import TokenStream, WordEncoder, read_tokenizer

ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECE_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>"
_SEQUENCE_SCHEMA = (
    f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<{_PIECE_TYPE}>"
)
_ROW_BYTES = 16  # Per-row overhead, so empty documents also count toward the chunk size


@dataclass(frozen=True)
class PackingConfig:
    """Sequence layout and cut penalties, with penalties measured in padding tokens.

    A sentence longer than ``long_sentence`` tokens may also be cut mid-sentence, every ``long_sentence // 8`` tokens.
    """

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128
    long_sentence: int = 128
    range_rows: int = RANGE_ROWS
    stretch_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if not 0 < self.long_sentence <= self.window:
            raise ValueError("long_sentence must be positive and fit in the window")

    def allowed_cuts(self, stream: TokenStream) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate cut positions, including both ends of the stream, and their penalties."""
        boundaries = np.sort(np.concatenate([stream.offsets, stream.sentence_ends]))
        gaps = np.diff(boundaries)
        step = max(self.long_sentence // 8, 1)
        n_mid_cuts = np.where(gaps > self.long_sentence, (gaps - 1) // step, 0)
        cuts_by_kind = (
            stream.offsets,
            stream.sentence_ends,
            np.repeat(boundaries[:-1], n_mid_cuts)
            + step * (positions_in_segments(n_mid_cuts) + 1),
        )
        penalties = np.repeat(
            [0, self.sentence_penalty, self.mid_sentence_penalty],
            list(map(len, cuts_by_kind)),
        )
        positions = np.concatenate(cuts_by_kind)
        order = np.argsort(positions)
        return positions[order], penalties[order]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into one row per sequence, with ``sequence_id``, ``n_tokens``, ``ids`` and document ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers, padded to the window unless ``n_tokens`` is a power of two. Each
    piece has a ``doc_id``, a ``start`` within that document's ``doc_tokens``, a ``length`` and an ``offset`` in the
    sequence. Sequence ids increase in stream order but are not consecutive.

    Every token of every row belongs to exactly one piece. A null or empty text yields only the end id, and a long text
    spans multiple sequences; a task needs memory of about thirty times the size of its longest text. Null document ids
    sort first. Rows with duplicate ids are all packed, ordered by text. Extra columns are ignored, and empty input
    returns no rows.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)
    texts = select_texts(docs)

    def pack_partition(batches: Batches) -> Batches:
        encoder = WordEncoder(tokenizer_definition)
        for range_id, chunks in groupby(
            _iter_document_chunks(batches, config),
            key=lambda chunk: chunk["range"][0].as_py(),
        ):
            sequence_id = range_id << 32
            for chunk in chunks:
                stream = encoder.encode(chunk["text"].combine_chunks(), config.end_id)
                sequences = _build_sequences(
                    stream, chunk["doc_id"].combine_chunks(), sequence_id, config
                )
                sequence_id += len(sequences)
                yield sequences

    texts_with_range = texts.withColumn(
        "range", IdRanges.of(texts, config.range_rows).number(F.col("doc_id"))
    )
    return (
        repartition_for_compute(texts_with_range, "range")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    piece_token_ids = F.expr(
        f"substring(ids, int({ID_BYTES} * offset + 1), int({ID_BYTES} * length))"
    )
    return pieces.withColumn("ids", piece_token_ids)


def with_segments(sequences: DataFrame) -> DataFrame:
    """Add per-token ``segment_ids`` and ``position_ids`` for masking attention across documents.

    Each piece is a segment, numbered from 1, and positions restart at 0 in each segment. Both are 0 for padding.
    """
    padding = f"array_repeat(0, int(length(ids) div {ID_BYTES} - n_tokens))"
    piece_exprs = {
        "segment_ids": "array_repeat(at + 1, int(p.length))",
        "position_ids": "sequence(0, int(p.length) - 1)",
    }
    column_exprs = {
        name: f"flatten(transform(pieces, (p, at) -> {sql})) || {padding}"
        for name, sql in piece_exprs.items()
    }
    return with_columns(sequences, **column_exprs)


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select the ``positions``, including both ends and at most ``window`` apart, that minimize padding plus penalties.

    A sequence from cut i to cut j needs ``window - (positions[j] - positions[i])`` padding tokens. Adding each cut's
    position to its cost makes the transition cost ``window`` for every i. The best i is then the lowest-cost cut within
    the window, which a monotonic queue tracks in linear time overall. Ties are resolved in favor of the latest cut.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for cut in range(1, len(positions)):
        while positions[queue[0]] < positions[cut] - window:
            queue.popleft()
        cost = costs[queue[0]] + window + penalties[cut]
        predecessors.append(queue[0])
        while costs[queue[-1]] >= cost:
            queue.pop()
        costs.append(cost)
        queue.append(cut)
    selected_cuts = [len(positions) - 1]
    while selected_cuts[-1]:
        selected_cuts.append(predecessors[selected_cuts[-1]])
    return [positions[cut] for cut in reversed(selected_cuts)]


def _iter_document_chunks(
    batches: Batches, config: PackingConfig
) -> Iterator[pa.Table]:
    """Group each range's documents into ``stretch_bytes`` chunks by start offset, regardless of batch boundaries."""

    def assign_chunk_ids() -> Batches:
        current_range, bytes_seen = None, 0
        for batch in batches:
            range_ids = batch["range"].to_numpy()
            for start, end in iter_run_bounds(range_ids):
                rows = batch.slice(start, end - start)
                offsets = lengths_to_offsets(
                    pc.binary_length(rows["text"]).to_numpy() + _ROW_BYTES
                )
                offsets += bytes_seen if range_ids[start] == current_range else 0
                current_range = range_ids[start]
                bytes_seen = offsets[-1]
                yield rows.append_column(
                    "stretch", pa.array(offsets[:-1] // config.stretch_bytes)
                )

    return iter_sorted_groups(assign_chunk_ids(), ["range", "stretch"])


def _build_sequences(
    stream: TokenStream,
    doc_ids: pa.Array,
    first_sequence_id: int,
    config: PackingConfig,
) -> pa.RecordBatch:
    positions, penalties = config.allowed_cuts(stream)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.window)
    )
    piece_bounds = np.union1d(cuts, stream.offsets)
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, piece_bounds[:-1], "right") - 1
        for bounds in (stream.offsets, cuts)
    )
    starts = piece_bounds[:-1] - stream.offsets[doc_idx]
    offsets = piece_bounds[:-1] - cuts[sequence_idx]
    fields = [
        doc_ids.take(doc_idx),
        starts,
        np.diff(piece_bounds),
        np.diff(stream.offsets)[doc_idx],
        offsets,
    ]
    pieces = pa.StructArray.from_arrays(fields, names=_PIECE_FIELDS)

    lengths = np.diff(cuts)
    padded_lengths = np.where(lengths & (lengths - 1), config.window, lengths)
    padded_ids = np.insert(
        stream.ids, np.repeat(cuts[1:], padded_lengths - lengths), config.pad_id
    )
    buffers = [
        None,
        *map(pa.py_buffer, (lengths_to_offsets(ID_BYTES * padded_lengths), padded_ids)),
    ]
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(lengths)),
            "n_tokens": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            ),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_bounds, cuts), pieces
            ),
        }
    )
