"""Tests for the word model against reference counts, and for context-mixing invariants and held-out scores."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import context_mixing, queries
from barloom.llm.context_mixing import (
    ContextConfig,
    Mixer,
    fit_context_model,
    score_texts,
)
from barloom.llm.word_model import fit_word_model, score_words
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    generate_words,
    words,
)


def tokens(text: str | None) -> list:
    return [*words(text, lower=True), None]


def expected_laplace_score(text: str | None, counts: Counter, total: int) -> tuple:
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1))
        for token in tokens(text)
    )
    return (
        len(tokens(text)),
        sum(token in counts for token in tokens(text)),
        pytest.approx(score, rel=1e-9),
    )


@pytest.fixture(scope="module")
def model(sample_docs):
    return fit_context_model(
        sample_docs.filter("doc_id % 5 > 0"), ContextConfig(table_bits=20)
    )


def test_sample_scores(spark, medium_dir, sample_docs):
    texts = {doc: row["text"] for doc, row in index_by_key(sample_docs).items()}
    held_out = {doc for doc in texts if zlib.crc32(str(doc).encode()) % 7 == 2}
    counts = Counter(
        token for doc in texts.keys() - held_out for token in tokens(texts[doc])
    )
    scores = index_by_key(queries.language_model_scores(spark, medium_dir))
    total = counts.total()
    assert scores.keys() == texts.keys()
    for doc, row in scores.items():
        assert (row["held_out"], row["train_tokens"]) == (doc in held_out, total)
        assert (
            row["n_tokens"],
            row["n_known"],
            row["base_score"],
        ) == expected_laplace_score(texts[doc], counts, total)
        assert -math.inf < row["score"] < 0
    assert np.median([scores[doc]["bits_per_byte"] for doc in held_out]) < 2.6


@pytest.mark.parametrize("trained_on", [0, 16])
def test_word_model_handles_rare_words_edge_cases_and_empty_training_set(
    spark, trained_on
):
    texts = EDGE_CASE_TEXTS + [" ".join(generate_words(doc, 80)) for doc in range(12)]
    counts = Counter(token for text in texts[:trained_on] for token in tokens(text))
    word_model = fit_word_model(documents(spark, texts[:trained_on]))
    for doc, row in index_by_key(
        score_words(documents(spark, texts), word_model, frequent_share=1e-4)
    ).items():
        expected = expected_laplace_score(texts[doc], counts, counts.total())
        assert (row["n_tokens"], row["n_known"], row["log10_probability"]) == expected


def test_ngrams_match_normalised_text():
    ngrams, offsets = ContextConfig(orders=(1, 3)).grams(
        pa.array([text or "" for text in EDGE_CASE_TEXTS[:8]])
    )
    for doc, text in enumerate(EDGE_CASE_TEXTS[:8]):
        stream = (
            bytes(3)
            + "".join(f"{word} " for word in words(text, lower=True)).encode()
            + b"\n"
        )
        expected = [
            int.from_bytes(bytes(4) + stream[i : i + 4], "little")
            for i in range(len(stream) - 3)
        ]
        assert ngrams[offsets[doc] : offsets[doc + 1]].tolist() == expected


def test_next_byte_probabilities_sum_to_one_after_adaptation(model):
    ngrams = model.contexts.grams(pa.array([" ".join(generate_words(0, 30) * 2)]))[0]
    final_ngrams = (ngrams[-1] << 8 >> 8) + (np.arange(256, dtype=np.uint64) << 56)
    distinct, inverse = np.unique(
        np.append(ngrams[:-1], final_ngrams), return_inverse=True
    )
    logits = context_mixing._true_bit_logits(
        distinct, model.contexts, model.counts.value, model.mixer
    )
    sequences = [
        inverse[:-256],
        *([*inverse[:-256], final_code] for final_code in inverse[-256:]),
    ]
    codes = np.concatenate(sequences)
    offsets = np.cumsum([0, *map(len, sequences)])
    matched = context_mixing._matched_bits(distinct, codes, offsets)
    bits = context_mixing._adaptive_code_lengths(
        logits, codes, matched, offsets, rate=0.01
    )
    assert matched[-1] >= 0
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_trained_mixer_reduces_held_out_code_length(model, sample_docs):
    def total_bits(candidate) -> float:
        scores = score_texts(
            sample_docs.filter("doc_id % 5 = 0"), candidate, adaptation=0
        )
        return scores.selectExpr("sum(bits)").first()[0]

    assert total_bits(model) < 0.98 * total_bits(
        replace(model, mixer=Mixer.untrained(model.contexts))
    )


def test_adaptation_helps_on_foreign_text_and_is_isolated_per_document(spark, model):
    foreign_text = " ".join(generate_words(0, 500, "ka zu mi yo wa shi"))
    docs = documents(spark, [foreign_text, *EDGE_CASE_TEXTS, foreign_text])
    adapted, frozen = (
        index_by_key(score_texts(docs, model, rate)) for rate in (0.002, 0)
    )
    assert 3 < adapted[0]["bits_per_byte"] < frozen[0]["bits_per_byte"]
    assert adapted[0]["bits"] == pytest.approx(
        adapted[len(EDGE_CASE_TEXTS) + 1]["bits"], rel=1e-6
    )
    assert [adapted[doc]["n_bytes"] for doc in (1, 2, 3, 4)] == [1, 1, 1, 5]
    assert all(0 < row["bits"] < math.inf for row in adapted.values())


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = fit_context_model(documents(spark, []), ContextConfig(table_bits=8))
    scores = score_texts(documents(spark, ["some text", None]), untrained)
    assert [row.bits_per_byte for row in scores.collect()] == pytest.approx(
        [8, 8], abs=1e-3
    )


def reference_code_length(text: str | None, model, rate: float = 0.002) -> float:
    """Compute the code length of one text in pure Python, reusing only the library's hashing."""
    stream = "".join(f"{word} " for word in words(text, lower=True)).encode() + b"\n"
    slots = model.contexts.slots(model.contexts.grams(pa.array([text or ""]))[0])
    weights, gradients, match_table, bits = [1, 1, 1, 1, 1, 0], [0] * 6, {}, 0
    for byte_pos, byte in enumerate(stream):
        context = stream[max(byte_pos - 5, 0) : byte_pos]
        predicted, match_table[context] = match_table.get(context), f"{byte:08b}"
        for bit_pos, bit in enumerate(byte_bits := f"{byte:08b}"):
            bit_counts = model.counts.value[slots[:, byte_pos, bit_pos]].tolist()
            log_shorter, log_longest = (
                math.log(sum(counts) + 1) for counts in bit_counts[-2:]
            )
            gate = (
                int(min(max(log_shorter - log_longest, 0), 3)) * 4
                + min(math.ceil(log_longest / 2), 3)
            ) * 8 + bit_pos
            logits = [
                math.log((ones + 0.2) / (zeros + 0.2)) for zeros, ones in bit_counts
            ]
            inputs = [
                weight * logit
                for weight, logit in zip(model.mixer.weights[:, gate].tolist(), logits)
            ]
            correction_index = int("1" + byte_bits[:bit_pos], 2) * 24 + int(
                min(max(sum(inputs) + 12, 0), 23)
            )
            inputs.append(float(model.mixer.corrections[correction_index]))
            inputs.append(
                4 * int(predicted[bit_pos]) - 2
                if predicted and predicted[:bit_pos] == byte_bits[:bit_pos]
                else 0
            )
            prob_one = 1 / (
                1
                + math.exp(
                    -sum(weight * value for weight, value in zip(weights, inputs))
                )
            )
            bits -= math.log2(prob_one if bit == "1" else 1 - prob_one)
            gradients = [
                grad + (int(bit) - prob_one) * value
                for grad, value in zip(gradients, inputs)
            ]
        if byte_pos % 64 == 63:
            weights, gradients = [
                weight + min(max(rate * grad, -0.1), 0.1)
                for weight, grad in zip(weights, gradients)
            ], [0] * 6
    return bits


def test_scores_match_bitwise_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:8],
        *(" ".join(generate_words(seed % 3, 25 * seed) * 2) for seed in range(1, 7)),
    ]
    scores = index_by_key(score_texts(documents(spark, texts).coalesce(1), model))
    expected = [reference_code_length(text, model) for text in texts]
    assert [scores[doc]["bits"] for doc in range(len(texts))] == pytest.approx(
        expected, rel=1e-4
    )


def test_repeated_string_scores_under_one_bit_per_byte(spark, model):
    assert (
        score_texts(documents(spark, ["q7#zx!k9w&j " * 2000]), model)
        .first()
        .bits_per_byte
        < 1
    )


def test_gate_distribution_is_not_skewed_by_large_counts(model, sample_docs):
    ngrams = model.contexts.grams(
        pa.array([row.text for row in sample_docs.filter("doc_id % 5 = 0").take(30)])
    )[0]
    bit_counts = model.counts.value.take(model.contexts.slots(ngrams), axis=0)
    for scale in (1, 100, 10**6):
        gates = context_mixing._Prediction(
            ngrams, bit_counts * scale, model.mixer
        ).gates
        assert np.bincount(gates.ravel()).max() < 0.15 * gates.size
