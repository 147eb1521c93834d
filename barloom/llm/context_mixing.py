"""A PAQ-style bitwise language model with logistic mixing of hashed contexts and online learning.

A text is normalized to its ASCII-lowercased words, each followed by a space, with a line feed as the end-of-text
marker. Every bit of those UTF-8 bytes is predicted in four steps:

1. One predictor per context order looks up, in a hash table, the counts of zeros and ones seen after the same bytes
   and bits.
2. Their logits are weighted. A gate selects the weight set by bit position, by how much rarer the longest context is
   than the next, and by its absolute count. Only the last of these loses its effect as the corpus grows.
3. An adaptive probability map corrects the mixed logit, given the preceding bits of the current byte.
4. During scoring, a match model predicts the byte that followed the same bytes earlier in the text. A final mixer
   updates its weights for this prediction and the inputs above after each block. Both are reset for every text, so
   scores are independent of row order and partitioning.

Counts are additive, so all training texts reduce to one table of byte n-grams. Steps 2 and 3 are trained by online
gradient descent on shards of that table, and the resulting parameters are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.frames import aggregate, with_columns
from barloom.llm.batches import (
    GOLDEN,
    NEWLINE,
    SPACE,
    Batches,
    TextBuffer,
    count_keys,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    slice_batches,
    iter_sorted_groups,
)
from barloom.llm.tables import select_texts
from barloom.session import materialize

_SLICE_BYTES = 3 * 2**20
_PRIOR_COUNT = np.float32(0.2)
_RARITY_LEVELS, _EVIDENCE_LEVELS = 4, 4
_NUM_GATES = 8 * _RARITY_LEVELS * _EVIDENCE_LEVELS
_MAP_BUCKETS = 24
_SHARD_GRAMS = 100_000
_STEP_GRAMS = 256
_TRAINING_RATE = 0.05
_LEARNING_RATE = 64
_MAX_LOGIT = 30

# The match model's logit for each true bit of a byte, indexed by the number of leading bits it predicted correctly.
# Logits are 0 after the first mismatched bit, and in the last row, which represents no prediction.
_MATCH_LOGITS = 2 * np.vstack([np.tri(9, 8, -1) - np.eye(9, 8), np.zeros(8)]).astype(
    np.float32
)


@dataclass(frozen=True)
class ContextConfig:
    """Ascending context ``orders`` in bytes (at most 7) and the hash table size (``2**table_bits`` slots)."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    table_bits: int = 22

    def __post_init__(self) -> None:
        if len(self.orders) < 2 or list(self.orders) != [
            order for order in range(8) if order in self.orders
        ]:
            raise ValueError("orders must be two or more ascending numbers from 0 to 7")

    def grams(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed byte n-grams and the offset at which each text's n-grams start.

        Each n-gram is a uint64 with the modelled byte in the highest position and its longest context below it.
        """
        texts = TextBuffer.of(column, lower=True)
        is_space = texts.is_space()
        keep_mask = ~(is_space & np.roll(is_space, 1))
        lengths = texts.count(keep_mask)
        max_order = self.orders[-1]
        stream = np.insert(
            np.where(is_space, SPACE, texts.data)[keep_mask],
            np.cumsum(lengths),
            NEWLINE,
        )
        offsets = lengths_to_offsets(lengths + 1)
        ngrams = sliding_uint64(np.pad(stream, (max_order, 0)))[
            : len(stream)
        ] << np.uint64(56 - 8 * max_order)
        for position in range(max_order):
            # Zero out context bytes that precede the start of the text.
            indices = offsets[:-1][lengths >= position] + position
            shift = np.uint64(56 - 8 * position)
            ngrams[indices] = ngrams[indices] >> shift << shift
        return ngrams, offsets

    def slots(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the hash table slot for each order, n-gram and bit."""
        prefix_hashes = _bit_prefixes(ngrams).astype(np.uint64) * GOLDEN
        context_hashes = [
            mix64((ngrams << 8 >> 8 >> 56 - 8 * order << 3) + np.uint64(order + 1))
            for order in self.orders
        ]
        return np.stack(
            [
                (hashes[:, None] + prefix_hashes >> 64 - self.table_bits).view(np.int64)
                for hashes in context_hashes
            ]
        )


@dataclass(frozen=True)
class Mixer:
    """Mixing ``weights`` by order and gate, and probability map ``corrections`` by bit prefix and logit bucket."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, contexts: ContextConfig) -> Mixer:
        """Return a mixer that averages the predictors with equal weights."""
        weights = np.full(
            (len(contexts.orders), _NUM_GATES), 1 / len(contexts.orders), np.float32
        )
        return cls(weights, np.zeros(256 * _MAP_BUCKETS, np.float32))


@dataclass(frozen=True)
class ContextModel:
    """A fitted model. ``counts`` holds each slot's zero and one counts; its size does not depend on the corpus."""

    contexts: ContextConfig
    counts: Broadcast
    mixer: Mixer


def fit_context_model(
    docs: DataFrame, contexts: ContextConfig = ContextConfig()
) -> ContextModel:
    """Fit a model on the full text of every row. With empty input, each bit starts at probability 0.5."""

    def count_ngrams(batches: Batches) -> Batches:
        return count_keys(
            contexts.grams(batch["text"])[0] for batch in slice_batches(batches)
        )

    partial_counts_df = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_ngrams, "key long, count long")
    )
    ngrams_df = materialize(
        aggregate(partial_counts_df, ["key"], count="sum(count)"), "byte-grams"
    )
    counts = docs.sparkSession.sparkContext.broadcast(_bit_counts(ngrams_df, contexts))
    return ContextModel(contexts, counts, _fit_mixer(ngrams_df, contexts, counts))


def score_texts(
    docs: DataFrame, model: ContextModel, adaptation: float = 0.002
) -> DataFrame:
    """Return the modelled ``n_bytes``, code length in ``bits`` and ``bits_per_byte`` per row, including duplicates.

    ``adaptation`` is the learning rate within a text; 0 freezes the model. A null or empty text consists only of the
    end-of-text marker. Texts are scored in full, extra columns are ignored, and empty input produces no rows.
    """
    contexts = model.contexts
    counts = model.counts
    mixer = model.mixer

    def score_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            yield _compute_code_lengths(
                batch, contexts, counts.value, mixer, adaptation
            )

    scores_df = select_texts(docs).mapInArrow(
        score_partition, "doc_id long, n_bytes long, bits double"
    )
    return with_columns(scores_df, bits_per_byte="bits / n_bytes")


def _last_byte_bits(ngrams: np.ndarray) -> np.ndarray:
    """Return the eight bits of each n-gram's last byte, most significant first."""
    return np.unpackbits((ngrams >> 56).astype(np.uint8)[:, None], axis=1)


def _bit_prefixes(ngrams: np.ndarray) -> np.ndarray:
    """Return the prefix of each bit in the last byte: a leading 1 followed by the byte's preceding bits."""
    return ((ngrams >> 56).astype(np.int64)[:, None] + 256) >> np.arange(8, 0, -1)


def _bit_counts(ngrams_df: DataFrame, contexts: ContextConfig) -> np.ndarray:
    """Aggregate n-grams into zero and one counts per slot. Only this fixed-size table is collected to the driver."""

    def count_bits(batches: Batches) -> Batches:
        table = np.zeros(2 << contexts.table_bits, np.int64)
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            cells = 2 * contexts.slots(keys) + _last_byte_bits(keys)
            np.add.at(
                table,
                cells.ravel(),
                np.broadcast_to(
                    batch["count"].to_numpy()[:, None], cells.shape
                ).ravel(),
            )
        nonzero_cells = np.flatnonzero(table)
        yield pa.record_batch({"cell": nonzero_cells, "count": table[nonzero_cells]})

    cell_counts = aggregate(
        ngrams_df.mapInArrow(count_bits, "cell long, count long"),
        ["cell"],
        count="float(sum(count))",
    ).toArrow()
    table = np.zeros(2 << contexts.table_bits, np.float32)
    table[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return table.reshape(-1, 2)


class _Prediction:
    """The forward pass from ``bit_counts`` for each order, n-gram and bit to the corrected logit of a 1 bit."""

    def __init__(
        self, ngrams: np.ndarray, bit_counts: np.ndarray, mixer: Mixer
    ) -> None:
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        self.logits = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        shorter_log_count, longest_log_count = np.log(zeros[-2:] + ones[-2:] + 1)
        rarity = np.clip(
            shorter_log_count - longest_log_count, 0, _RARITY_LEVELS - 1
        ).astype(np.intp)
        evidence = np.minimum(
            np.ceil(longest_log_count / 2), _EVIDENCE_LEVELS - 1
        ).astype(np.intp)
        self.gates = (rarity * _EVIDENCE_LEVELS + evidence) * 8 + np.arange(8)
        self.weighted = mixer.weights.take(self.gates, axis=1) * self.logits
        buckets = np.clip(
            self.weighted.sum(axis=0) + _MAP_BUCKETS / 2, 0, _MAP_BUCKETS - 1
        ).astype(np.intp)
        self.cells = _bit_prefixes(ngrams) * _MAP_BUCKETS + buckets
        self.correction = mixer.corrections[self.cells]


def _fit_mixer(
    ngrams_df: DataFrame, contexts: ContextConfig, counts: Broadcast
) -> Mixer:
    """Train a mixer on each n-gram shard in a deterministic pseudo-random order, then average the parameters."""
    ngram_count = ngrams_df.count()
    mixer = Mixer.untrained(contexts)
    if not ngram_count:
        return mixer
    sharded_df = with_columns(
        ngrams_df, shard=f"pmod(hash(key), {-(-ngram_count // _SHARD_GRAMS)})"
    )
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("key")
    )
    params_df = sorted_df.mapInArrow(
        partial(_train_mixer_shards, contexts=contexts, counts=counts),
        "place long, value float",
    )
    avg_params = (
        aggregate(params_df, ["place"], value="float(avg(value))")
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    return Mixer(
        avg_params[: mixer.weights.size].reshape(mixer.weights.shape),
        avg_params[mixer.weights.size :],
    )


def _train_mixer_shards(
    batches: Batches, contexts: ContextConfig, counts: Broadcast
) -> Batches:
    """Run online logistic regression with AdaGrad on each shard, predicting each bit from leave-one-out counts."""
    for shard in iter_sorted_groups(batches, ["shard"]):
        mixer = Mixer.untrained(contexts)
        params = [*mixer.weights, mixer.corrections]
        accumulators = [np.ones(len(param)) for param in params]
        for minibatch in shard.combine_chunks().to_batches(_STEP_GRAMS):
            ngrams = minibatch["key"].to_numpy().view(np.uint64)
            bits = _last_byte_bits(ngrams)
            bit_counts = counts.value.take(contexts.slots(ngrams), axis=0) - np.stack(
                [1 - bits, bits], axis=-1
            )
            prediction = _Prediction(ngrams, bit_counts, mixer)
            probs = 0.5 + 0.5 * np.tanh(
                (prediction.weighted.sum(axis=0) + prediction.correction) / 2
            )
            errors = (bits - probs) * minibatch["count"].to_numpy()[:, None]
            sparse_grads = [
                *((prediction.gates, errors * logits) for logits in prediction.logits),
                (prediction.cells, errors),
            ]
            for param, accumulator, (indices, grad_values) in zip(
                params, accumulators, sparse_grads
            ):
                gradient = np.bincount(indices.ravel(), grad_values.ravel(), len(param))
                accumulator += gradient**2
                param += _TRAINING_RATE * gradient / np.sqrt(accumulator)
        flat_params = np.concatenate(params)
        yield pa.record_batch(
            {"place": np.arange(len(flat_params)), "value": flat_params}
        )


def _compute_code_lengths(
    batch: pa.RecordBatch,
    contexts: ContextConfig,
    counts: np.ndarray,
    mixer: Mixer,
    rate: float,
) -> pa.RecordBatch:
    """Score one batch. The static part of the model is evaluated once per distinct n-gram."""
    ngrams, offsets = contexts.grams(batch["text"])
    ngrams = pa.array(ngrams).dictionary_encode()
    distinct_ngrams = ngrams.dictionary.to_numpy()
    ngram_ids = ngrams.indices.to_numpy()
    matched_bits = _matched_bits(distinct_ngrams, ngram_ids, offsets)
    bits = _adaptive_code_lengths(
        _true_bit_logits(distinct_ngrams, contexts, counts, mixer),
        ngram_ids,
        matched_bits,
        offsets,
        rate,
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_bytes": np.diff(offsets), "bits": bits}
    )


def _matched_bits(
    ngrams: np.ndarray, ngram_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the leading bits each byte shares with the byte that last followed the same n-gram in its text.

    The result is -1 where there is no previous occurrence.
    """
    sort_keys = ngram_ids[:-1].astype(np.int64) << 32
    sort_keys += np.arange(1, len(ngram_ids), dtype=np.int32)
    sort_keys.sort()
    positions, context_ids = sort_keys.view(np.int32).reshape(-1, 2).T
    match_positions = np.zeros(len(ngram_ids), np.int32)
    match_positions[positions[1:]] = positions[:-1] * (
        context_ids[1:] == context_ids[:-1]
    )
    del sort_keys, positions, context_ids
    data = (ngrams >> 56).astype(np.uint8)[ngram_ids]
    leading_zeros = np.array([8 - byte.bit_length() for byte in range(256)], np.int8)
    in_same_text = match_positions > np.repeat(
        offsets[:-1].astype(np.int32), np.diff(offsets)
    )
    return np.where(
        in_same_text, leading_zeros[data ^ data[match_positions]], np.int8(-1)
    )


def _true_bit_logits(
    ngrams: np.ndarray, contexts: ContextConfig, counts: np.ndarray, mixer: Mixer
) -> np.ndarray:
    """Return the true bit's logit, indexed by input, n-gram and bit. A final all-zero n-gram serves as padding."""
    logits = np.zeros((len(contexts.orders) + 1, len(ngrams) + 1, 8), np.float32)
    for start in range(0, len(ngrams), 4096):
        chunk = ngrams[start : start + 4096]
        prediction = _Prediction(
            chunk, counts.take(contexts.slots(chunk), axis=0), mixer
        )
        signs = 2 * _last_byte_bits(chunk).astype(np.float32) - 1
        logits[:, start : start + len(chunk)] = (
            np.concatenate([prediction.weighted, prediction.correction[None]]) * signs
        )
    return logits


def _adaptive_code_lengths(
    logits: np.ndarray,
    ngram_ids: np.ndarray,
    matched_bits: np.ndarray,
    offsets: np.ndarray,
    rate: float,
) -> np.ndarray:
    """Return the code length of each text in bits.

    All texts are processed together in blocks of ``_LEARNING_RATE`` bytes. Each block is scored before it is used to
    update the weights.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[:-1][order]
    lengths = np.diff(offsets)[order]
    weights = np.tile(np.float32([*[1] * len(logits), 0]), (len(order), 1, 1))
    nats = np.zeros(len(order))
    buffer = np.empty((len(logits) + 1, len(order), _LEARNING_RATE, 8), np.float32)
    ngram_ids, matched_bits = (
        np.concatenate([column, np.int8([-1])]) for column in (ngram_ids, matched_bits)
    )
    for block_start in range(0, lengths[0], _LEARNING_RATE):
        n_active = np.count_nonzero(lengths > block_start)
        block = np.arange(block_start, block_start + _LEARNING_RATE)
        positions = np.where(
            block < lengths[:n_active, None], starts[:n_active, None] + block, -1
        )
        inputs = buffer.ravel()[: buffer[:, :n_active].size].reshape(
            len(buffer), *positions.shape, 8
        )
        logits.take(ngram_ids[positions], axis=1, out=inputs[:-1], mode="wrap")
        _MATCH_LOGITS.take(matched_bits[positions], axis=0, out=inputs[-1], mode="wrap")
        inputs = inputs.reshape(len(buffer), n_active, -1).transpose(1, 0, 2)
        odds_against = np.exp(np.minimum(-weights[:n_active] @ inputs, _MAX_LOGIT))
        inverse_probs = odds_against + 1
        nats[:n_active] += np.log(inverse_probs).sum(axis=(1, 2))
        weights[:n_active] += np.clip(
            rate * (odds_against / inverse_probs) @ inputs.transpose(0, 2, 1), -0.1, 0.1
        )
    bits = np.empty(len(order))
    bits[order] = nats / np.log(2) - 8 * (-lengths % _LEARNING_RATE)
    return bits
