"""A unigram word model with add-one (Laplace) smoothing, used as a baseline for more complex language models.

Each text is tokenized into ASCII-lowercased words followed by one end token. Words are keyed by their 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.frames import aggregate, select
from barloom.llm.batches import (
    Batches,
    TextBuffer,
    count_keys,
    offsets_to_segment_ids,
    segment_sums,
    slice_batches,
)
from barloom.llm.tables import select_texts
from barloom.session import materialize


@dataclass(frozen=True)
class WordModel:
    """Training word ``counts`` (``key``, ``count``) and corpus totals. The totals include the end token."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct: int


def fit_word_model(docs: DataFrame) -> WordModel:
    """Fit the model by counting tokens across all rows. A null text contributes only the end token."""

    def count_words(batches: Batches) -> Batches:
        return count_keys(
            TextBuffer.of(batch["text"], lower=True).words().hashes()
            for batch in slice_batches(batches)
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_words, "key long, count long")
    )
    counts = materialize(
        aggregate(partial_counts, ["key"], count="sum(count)"), "word-counts"
    )
    num_words, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    num_texts = docs.count()
    return WordModel(
        counts, num_texts, num_words + num_texts, vocab_size + min(num_texts, 1)
    )


def score_words(
    docs: DataFrame, model: WordModel, frequent_share: float = 1e-6
) -> DataFrame:
    """Return ``n_tokens``, the in-vocabulary token count ``n_known`` and ``log10_probability`` for each ``doc_id``.

    Words that make up at least ``frequent_share`` of the training tokens (at most ``1 / frequent_share`` words) are
    broadcast and looked up map-side. The remaining words contain no hot keys and are joined. The split does not affect
    results and is largely independent of corpus size. Rows with the same id are summed.
    """
    frequent_counts = model.counts.where(
        F.col("count") >= frequent_share * model.tokens
    ).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_counts.columns]
    )

    def score_batches(batches: Batches) -> Batches:
        keys, counts = broadcast_counts.value
        index = pd.Index(keys)
        log_counts = np.append(np.log10(counts + 1.0), 0.0)
        for batch in slice_batches(batches):
            words = TextBuffer.of(batch["text"], lower=True).words()
            hashes = words.hashes().view(np.int64)
            positions = index.get_indexer(hashes)
            num_known = segment_sums(positions >= 0, words.offsets)
            log_sums = segment_sums(log_counts[positions], words.offsets, float)
            yield _partial_scores(
                batch["doc_id"],
                pa.nulls(len(batch), pa.int64()),
                1,
                words.counts,
                num_known,
                log_sums,
            )
            rare_indices = np.flatnonzero(positions < 0)
            yield _partial_scores(
                batch["doc_id"].take(
                    offsets_to_segment_ids(words.offsets)[rare_indices]
                ),
                hashes[rare_indices],
                0,
                0,
                0,
                0.0,
            )

    schema = (
        "doc_id long, key long, texts long, words long, known long, log_counts double"
    )
    partial_scores = materialize(
        select_texts(docs).mapInArrow(score_batches, schema), "word-scores"
    )
    rare_scores = partial_scores.join(model.counts, "key").selectExpr(
        "doc_id", "texts", "words", "1L", "log10(count + 1)"
    )
    scores = partial_scores.where("key IS NULL").drop("key").union(rare_scores)
    return select(
        aggregate(
            scores, ["doc_id"], **{name: f"sum({name})" for name in scores.columns[1:]}
        ),
        "doc_id",
        n_tokens="words + texts",
        n_known=f"known + {min(model.texts, 1)} * texts",
        log10_probability=f"log_counts + texts * {math.log10(model.texts + 1)}D"
        f" - (words + texts) * {math.log10(model.tokens + model.distinct + 1)}D",
    )


def _partial_scores(doc_ids: pa.Array, keys, *sums) -> pa.RecordBatch:
    """Build a batch whose rows hold either a text's partial sums over frequent words or a rare word's join key."""
    columns = [doc_ids, keys, *(np.full(len(doc_ids), values) for values in sums)]
    return pa.record_batch(
        columns, ["doc_id", "key", "texts", "words", "known", "log_counts"]
    )
