"""SentencePiece encoding and decoding using an Aho-Corasick automaton and a single Viterbi pass.

The automaton scans each text once. At each position, its output links list the pieces that end there, and each one is
a candidate for that position's best score. Unigram models score a path by summing its piece scores. BPE scores are
merge ranks and cannot be summed, so BPE paths are constrained by their transitions instead. A sequence of pieces equals
the BPE output if and only if BPE would leave every adjacent pair unmerged, so allowing only those transitions leaves
exactly one valid path.

Token ids match the SentencePiece library with one exception: a literal U+2581 is preserved, whereas the library treats
it as a space. With byte fallback, every text therefore round-trips.
"""

from __future__ import annotations

import gc
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    positions_in_segments,
    segment_sums,
    slice_batches,
)
from barloom.llm.tables import select_texts

_SPACE_MARK = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHED_LENGTH = 64
_DECODE_ROWS = 256


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model: the id and score of each normal piece, and the decoded bytes of every id.

    ``byte_ids`` holds the 256 byte-fallback ids, if any. Without them, each run of unknown characters is encoded as a
    single ``unknown_id``.
    """

    pieces: dict[str, tuple[int, float]]
    surfaces: tuple[bytes, ...]
    is_bpe: bool
    byte_ids: tuple[int, ...] = ()
    unknown_id: int = 0
    adds_space: bool = True
    trims_spaces: bool = False

    def __post_init__(self) -> None:
        characters = {piece for piece in self.pieces if len(piece) == 1}
        if not characters.issuperset("".join(self.pieces)):
            raise ValueError("every character of a piece must be a piece itself")


def load_vocabulary(path: str) -> Vocabulary:
    """Load a unigram or BPE ``.model`` file. Normalisation rules and user-defined pieces are not supported."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    is_plain = not normalizer.precompiled_charsmap and all(
        piece.type != piece_types.USER_DEFINED for piece in model.pieces
    )
    if not is_plain or trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{path} is not a plain unigram or BPE model")
    pieces, byte_ids, surfaces = {}, {}, []
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(piece.piece[3:5]))
            byte_ids[surfaces[-1]] = piece_id
        elif piece.type == piece_types.NORMAL:
            text = piece.piece.replace(_SPACE_MARK, " ")
            surfaces.append(text.encode())
            pieces[text] = piece_id, piece.score
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    return Vocabulary(
        pieces,
        tuple(surfaces),
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        byte_ids=tuple(piece_id for _, piece_id in sorted(byte_ids.items())),
        unknown_id=trainer.unk_id,
        adds_space=normalizer.add_dummy_prefix,
        trims_spaces=normalizer.remove_extra_whitespaces,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, including duplicates, and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode back to the text. Null or empty text produces no ids. Score ties go to the
    path with the longer last piece. Extra columns are ignored, and empty input returns no rows. No shuffle is needed;
    the vocabulary is serialized in the task closure.
    """

    def encode_batches(batches: Batches) -> Batches:
        encoder = _Encoder(vocabulary)
        decoder = _Decoder(vocabulary)
        for batch in slice_batches(batches):
            ids = encoder.encode(batch["text"])
            lengths = ids.value_lengths().cast(pa.int64())
            round_trips = pc.equal(decoder.decode(ids), batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": lengths,
                    "round_trips": round_trips,
                }
            )
        # Free memory explicitly: the automaton has reference cycles, and the worker is reused for other tasks.
        del encoder
        gc.collect()
        pa.default_memory_pool().release_unused()

    return select_texts(docs).mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>, n_tokens long, round_trips boolean",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, and control ids produce no output. Null or out-of-range ids decode as the
    unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Batches) -> Batches:
        decoder = _Decoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_ROWS):
                chunk = batch.slice(start, _DECODE_ROWS)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": decoder.decode(chunk["ids"])}
                )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(CAST(ids AS array<int>), array()) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


class _Piece(dict):
    """A vocabulary piece and a memoized mapping from the preceding piece's text to whether that transition is valid."""

    __slots__ = ("text", "packed", "score", "_ranks")

    def __init__(
        self,
        text: str,
        ids: Sequence[int],
        score: float = 0.0,
        ranks: Mapping | None = None,
    ) -> None:
        self.text = text
        self.packed = array("i", ids).tobytes()
        self.score = score
        self._ranks = ranks

    def __missing__(self, left: str) -> bool:
        self[left] = self._ranks is None or _apply_bpe_merges(
            left + self.text, self._ranks
        ) == [*filter(None, [left]), self.text]
        return self[left]


def _apply_bpe_merges(text: str, ranks: Mapping[str, tuple[int, float]]) -> list[str]:
    """Apply BPE merges in rank order to the text of a pair of pieces, breaking ties by leftmost position."""
    symbols = list(text)
    while merges := [
        (-ranks[a + b][1], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        pos = min(merges)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


class _AutomatonState:
    """The state for one piece prefix. ``outputs`` lists the (piece, length) matches ending here, longest first."""

    __slots__ = ("moves", "failure", "outputs")

    def __init__(self, failure: _AutomatonState | None, piece: _Piece | None) -> None:
        self.moves: dict[str, _AutomatonState] = {}
        self.failure = failure
        self.outputs = (() if piece is None else ((piece, len(piece.text)),)) + (
            failure.outputs if failure else ()
        )


class _Encoder:
    """Splits texts at boundaries that no piece can span and runs the automaton once per distinct segment."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._root = _AutomatonState(None, None)
        self._empty_path = (0.0, _Piece("", []))
        self._joinable = np.zeros(2**16, bool)
        self._known = {}
        self._joinable.reshape(256, 256)[:, _CONTINUATION_BYTES] = True
        states = {"": self._root}
        for prefix in sorted(
            {text[: end + 1] for text in vocabulary.pieces for end in range(len(text))},
            key=len,
        ):
            failure = next(
                states[prefix[start:]]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in states
            )
            states[prefix] = states[prefix[:-1]].moves[prefix[-1]] = _AutomatonState(
                failure, self._piece(prefix)
            )
            if len(prefix) > 1:
                self._joinable[
                    prefix[-2].encode()[-1] << 8 | prefix[-1].encode()[0]
                ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        vocabulary = self._vocabulary
        if vocabulary.trims_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), "  +", " ")
        dummy_prefix = b" " if vocabulary.adds_space else b""
        texts = [
            text and dummy_prefix + text
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in texts])

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        packed = [
            self._known.get(segment) or self._learn(segment)
            for segment in segments.dictionary.to_pylist()
        ]
        packed = pa.array(packed, pa.large_binary()).take(segments.indices)

        offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy() // 4)[
            np.searchsorted(boundaries, offsets)
        ]
        ids = np.frombuffer(packed.buffers()[2], np.int32, offsets[-1])
        if not vocabulary.byte_ids:
            keep_mask = (
                (ids != vocabulary.unknown_id)
                | (ids != np.roll(ids, 1))
                | (positions_in_segments(np.diff(offsets)) == 0)
            )
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(segment_sums(keep_mask, offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def _piece(self, text: str) -> _Piece | None:
        pieces = self._vocabulary.pieces
        if text not in pieces:
            return None
        piece_id, score = pieces[text]
        return (
            _Piece(text, [piece_id], ranks=pieces)
            if self._vocabulary.is_bpe
            else _Piece(text, [piece_id], score)
        )

    def _add_unknown(self, character: str) -> None:
        """Add a transition for an out-of-vocabulary character, encoded with byte fallback or as the unknown id."""
        byte_ids = self._vocabulary.byte_ids
        ids = (
            [byte_ids[byte] for byte in character.encode()]
            if byte_ids
            else [self._vocabulary.unknown_id]
        )
        self._root.moves[character] = _AutomatonState(
            self._root, _Piece(character, ids)
        )

    def _learn(self, segment: bytes) -> bytes:
        packed = self._viterbi(segment.decode(errors="replace"))
        if len(self._known) >= _MAX_CACHE_ENTRIES:
            self._known.clear()
        if len(segment) <= _MAX_CACHED_LENGTH:
            self._known[segment] = packed
        return packed

    def _viterbi(self, segment: str) -> bytes:
        """Return the packed ids of the best path. ``paths`` stores the best score and last piece for each prefix."""
        state = self._root
        has_unique_path = self._vocabulary.is_bpe
        paths = [self._empty_path]
        for character in segment:
            while character not in state.moves:
                if state.failure:
                    state = state.failure
                else:
                    self._add_unknown(character)
            state, best = state.moves[character], None
            for piece, length in state.outputs:
                score, previous = paths[-length]
                if piece[previous.text] and (
                    best is None or score + piece.score > best[0]
                ):
                    best = score + piece.score, piece
                    if has_unique_path:
                        break
            paths.append(best)
        parts, end = [], len(segment)
        while end:
            piece = paths[end][1]
            parts.append(piece.packed)
            end -= len(piece.text)
        return b"".join(reversed(parts))


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._vocabulary.unknown_id,
        )
        parts = pa.ListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths().to_numpy()),
            self._surfaces.take(flat_ids),
        )
        dummy_prefix = b" " if self._vocabulary.adds_space else b""
        texts = pc.binary_join(parts, b"").to_pylist()
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )
