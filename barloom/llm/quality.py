"""Document quality scoring with weak supervision: heuristic rules vote, and a label model learns how to weight them.

No labels are needed. Expectation-maximization (Dawid and Skene, 1979) estimates each rule's accuracy on good and bad
documents from the agreement between rules across the corpus. Each document is then scored by its posterior probability
of being good, so a single failed rule does not reject it when other reliable rules vote in its favor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    GOLDEN,
    Batches,
    Spans,
    TextBuffer,
    offsets_to_segment_ids,
    segment_sums,
    slice_batches,
)
from barloom.llm.tables import select_texts
from barloom.session import materialize

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_exclamations",
    "n_sentences",
    "n_lettered_words",
    "n_stutters",
)
# Documents that are too short to score or too repetitive are rejected regardless of the votes.
FAILS_BASE_FILTER = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
MAX_RULES = 12

_SYMBOLS, _SENTENCE_ENDS = b"#*$%&|<>", b".!?"
_REPEAT_WINDOW = 8
# Prior accuracy of each rule on good and bad documents, and the prior's weight as a pseudo-count of votes.
# Each rule detects only one type of defect. With a higher prior, EM treats the most common defect as the only one.
_PRIOR_ACCURACY = np.array([[0.99], [0.3]])
_PRIOR_VOTES = 10
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """A labeling function: votes good if ``value`` is within ``good``, bad if outside ``tolerable``, else abstains.

    ``value`` is a SQL expression over the ``METRICS`` columns. The rule abstains when it is null.
    """

    name: str
    value: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return 1 (good), -1 (bad) or 0 (abstain)."""
        value = F.expr(self.value)
        return (
            F.when(value.between(*self.good), 1)
            .when(~value.between(*self.tolerable), -1)
            .otherwise(0)
        )


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", (4, 7), (3, 10)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.35)),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.3)),
    Rule("stutters", "try_divide(n_stutters, n_words)", (0, 0.05), (0, 0.2)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.93, 1), (0.75, 1)),
    Rule(
        "lettered_words", "try_divide(n_lettered_words, n_words)", (0.95, 1), (0.8, 1)
    ),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.1), (0, 0.3)),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", (0, 0.03), (0, 0.2)),
    Rule("sentences", "try_divide(n_sentences, n_words)", (0.03, 0.25), (0.01, 0.5)),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's accuracy on good and bad ones, excluding abstentions."""

    rules: tuple[Rule, ...]
    share_good: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metrics."""
        log_odds = F.lit(math.log(self.share_good / (1 - self.share_good)))
        for rule, good_accuracy, bad_accuracy in zip(
            self.rules, self.accuracy_on_good, self.accuracy_on_bad
        ):
            log_ratios = [
                math.log((1 - good_accuracy) / bad_accuracy),
                0.0,
                math.log(good_accuracy / (1 - bad_accuracy)),
            ]
            log_odds += F.lit(log_ratios)[rule.vote() + 1]
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the metrics, rule ``votes``, posterior ``quality`` and ``kept`` flag for every row, including duplicates.

    A document is kept if its quality is at least ``min_probability`` and it is not ``base_failed``. Null and empty
    texts always fail the base filter. Extra columns are ignored, and empty input returns no rows. Each text is read
    once, in full.
    """
    metrics = materialize(compute_text_metrics(docs), "text-measures")
    model = fit_label_model(metrics, rules)
    scored_docs = metrics.withColumns(
        {
            "base_failed": F.expr(FAILS_BASE_FILTER),
            "votes": _rule_votes(rules),
            "quality": model.probability(),
        }
    )
    return scored_docs.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``METRICS`` of its full text. All metrics are 0 for a null text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words inside a repeated
    8-gram, and ``n_stutters`` counts words equal to the previous word. Any non-ASCII code point counts as a letter.
    """

    def compute_partition_metrics(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=2**19):
            metrics = _compute_batch_metrics(TextBuffer.of(batch["text"]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **{name: metrics[name] for name in METRICS}}
            )

    return select_texts(docs).mapInArrow(
        compute_partition_metrics,
        ", ".join(f"{name} long" for name in ("doc_id", *METRICS)),
    )


def fit_label_model(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from all rows. Spark counts the distinct vote patterns, at most ``3**len(rules)``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    patterns = metrics.groupBy(_rule_votes(rules).alias("votes")).count().toArrow()
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules))
    )
    order = np.lexsort(votes.T)
    votes = votes[order]
    counts = patterns["count"].to_numpy()[order]

    # Axis 0 is the latent class: good or bad.
    is_correct = np.stack([votes > 0, votes < 0]).astype(float)
    class_priors, accuracy, max_delta = (
        np.array([0.8, 0.2]),
        np.repeat(_PRIOR_ACCURACY, len(rules), axis=1),
        1.0,
    )
    while max_delta > _TOLERANCE:
        log_likelihood = (
            is_correct * np.log(accuracy)[:, None]
            + is_correct[::-1] * np.log(1 - accuracy)[:, None]
        )
        joint = class_priors[:, None] * np.exp(log_likelihood.sum(axis=2))
        expected_counts = counts * joint / joint.sum(axis=0)
        correct_votes = np.einsum("hp,hpr->hr", expected_counts, is_correct)
        total_votes = expected_counts @ (votes != 0)
        previous_params = np.append(class_priors, accuracy)
        class_priors = (expected_counts.sum(axis=1) + 1) / (counts.sum() + 2)
        accuracy = (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            total_votes + _PRIOR_VOTES
        )
        max_delta = np.abs(np.append(class_priors, accuracy) - previous_params).max()
    return LabelModel(
        tuple(rules), float(class_priors[0]), *(tuple(row) for row in accuracy.tolist())
    )


def _rule_votes(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.vote() for rule in rules))


def _compute_batch_metrics(texts: TextBuffer) -> dict[str, np.ndarray]:
    data = texts.data
    words = texts.words()
    lines = texts.lines()
    is_uppercase = texts.between("A", "Z")
    is_continuation = texts.between("\x80", "\xbf")
    is_letter = is_uppercase | texts.between("a", "z") | texts.between("\xc0", "\xff")
    word_keys = _text_scoped_keys(words.hashes(), words)

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_first_occurrence = np.zeros(len(has_word), bool)
    is_first_occurrence[
        np.unique(_text_scoped_keys(lines.hashes(), lines), return_index=True)[1]
    ] = True
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.offsets)
        - texts.count(is_continuation),
        "n_symbols": texts.count(
            np.any([data == symbol for symbol in _SYMBOLS], axis=0)
        ),
        "n_dup_lines": segment_sums(has_word & ~is_first_occurrence, lines.offsets),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
        "n_lines": segment_sums(has_word, lines.offsets),
        "n_letters": texts.count(is_letter),
        "n_capitals": texts.count(is_uppercase),
        "n_exclamations": texts.count(data == ord("!")),
        "n_sentences": segment_sums(
            np.isin(data[words.ends - 1], list(_SENTENCE_ENDS)), words.offsets
        ),
        "n_lettered_words": segment_sums(
            np.logical_or.reduceat(is_letter, words.starts), words.offsets
        ),
        "n_stutters": segment_sums(
            np.diff(word_keys, prepend=np.uint64(0)) == 0, words.offsets
        ),
    }


def _text_scoped_keys(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    """Salt hashes with their text's index, so equal hashes only match within the same text."""
    return hashes + offsets_to_segment_ids(spans.offsets).view(np.uint64) * GOLDEN


def _in_repeated_window(words: Spans) -> np.ndarray:
    """Return a mask of the words inside an n-gram that occurs more than once in the same text."""
    hashes, is_full_window = words.windows(_REPEAT_WINDOW)
    codes = (
        pa.array(_text_scoped_keys(hashes, words))
        .dictionary_encode()
        .indices.to_numpy()
    )
    cumulative_repeats = np.cumsum(is_full_window & (np.bincount(codes)[codes] > 1))
    return (
        cumulative_repeats
        > np.pad(cumulative_repeats, (_REPEAT_WINDOW, 0))[: len(cumulative_repeats)]
    )
