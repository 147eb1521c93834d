"""Test SentencePiece encoding against the reference library, against brute-force segmentation, and by round trip."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from barloom.llm import queries
from barloom.llm.sentence_pieces import Vocabulary, decode, encode
from tests.llm.made_up import EDGE_CASE_TEXTS, index_by_key, documents


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_piece_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )


def test_sample_token_ids_match_reference_library(
    spark, medium_dir, sample_docs, library
):
    encoded = index_by_key(queries.piece_ids(spark, medium_dir))
    for doc_id, row in index_by_key(sample_docs).items():
        ids = library.encode(row["text"])
        assert encoded[doc_id] == {
            "doc_id": doc_id,
            "ids": ids,
            "n_tokens": len(ids),
            "round_trips": True,
        }


def test_edge_case_and_random_texts_match_reference_library_and_round_trip(
    spark, vocabulary, library
):
    rng = random.Random(0)
    pieces = list(vocabulary.pieces)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <0x41> <unk>",
        *(" " * count + "x" + "=" * count + " " * count for count in range(50)),
        *("".join(rng.choices(pieces, k=30)) for _ in range(300)),
        *("".join(rng.choices("aab  .-\n\r", k=60)) for _ in range(300)),
    ]
    encoded_df = encode(documents(spark, texts), vocabulary)
    encoded = index_by_key(encoded_df)
    decoded = index_by_key(decode(encoded_df, vocabulary))
    for doc_id, text in enumerate(texts):
        assert encoded[doc_id]["ids"] == library.encode(text or "") and decoded[doc_id][
            "text"
        ] == (text or "")


def test_literal_whitespace_marker_round_trips(spark, vocabulary):
    assert encode(documents(spark, ["a▁b ▁"]), vocabulary).first().round_trips


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(1)
    tokens = [" ", "a", "b", "ab", "ba", "aa", "aba", "bab", " a", " ab", "abab"]
    pieces = {
        token: (index + 1, -rng.uniform(1, 6)) for index, token in enumerate(tokens)
    }
    unigram = Vocabulary(pieces, (b"?", *map(str.encode, tokens)), is_bpe=False)

    def best_score(text: str) -> float:
        return (
            max(
                pieces[token][1] + best_score(text[len(token) :])
                for token in tokens
                if text.startswith(token)
            )
            if text
            else 0
        )

    texts = ["".join(rng.choices("aabb ", k=12)) for _ in range(50)]
    encoded = index_by_key(encode(documents(spark, [*texts, "bxyb"]), unigram))
    for doc_id, text in enumerate(texts):
        assert sum(
            pieces[tokens[token_id - 1]][1] for token_id in encoded[doc_id]["ids"]
        ) == pytest.approx(best_score(f" {text}"))
        assert encoded[doc_id]["round_trips"]
    assert (encoded[50]["ids"], encoded[50]["round_trips"]) == ([1, 3, 0, 3], False)


def test_decode_handles_control_out_of_vocabulary_and_null_ids(
    spark, vocabulary, library
):
    rows = [
        (0, [1, *library.encode("Hi"), 2]),
        (1, None),
        (2, [3 + 0xC3]),
        (3, [*library.encode("a"), None, 10**6]),
    ]
    decoded = index_by_key(
        decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary)
    )
    assert [decoded[doc_id]["text"] for doc_id in range(4)] == [
        "Hi",
        "",
        "�",
        "a ⁇  ⁇ ",
    ]
