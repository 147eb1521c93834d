"""Batch tokenization and sentence boundary detection for tokenizers that drop whitespace and encode word by word."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barloom.llm.batches import Spans, TextBuffer, lengths_to_offsets

_MAX_CACHED_WORDS = 2**21
_SLOT_BITS = 23
_WORDS_PER_CALL = 512
_SENTENCE_MARKS = list(b".!?")
_LINE_BREAKS = list(b"\r\n")


def read_tokenizer(path: str) -> str:
    """Read the definition from a ``tokenizers`` file. Raise if its token ids depend on the whitespace between words."""
    tokenizer = Tokenizer.from_file(path)
    words = ["Two", "words,", "apart."]
    tokenizer.no_truncation()
    tokenizer.no_padding()
    joined_ids, *per_word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [" \n ".join(words), *words]
    )
    if joined_ids != [token for ids in per_word_ids for token in ids]:
        raise ValueError(f"the tokenizer {path} does not encode each word on its own")
    return tokenizer.to_str()


def find_split_punctuation(tokenizer: Tokenizer) -> str:
    """Return the ASCII punctuation the tokenizer always splits from a preceding ASCII letter, even in added tokens."""
    added_tokens = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def is_always_split(char: str) -> bool:
        spaced_text = " ".join(
            f"{letter} {char}{letter} {char}" for letter in string.ascii_letters
        )
        in_added_token = re.search(f"[A-Za-z]{re.escape(char)}", added_tokens)
        return not in_added_token and pre_tokenize(
            spaced_text.replace(f" {char}", char)
        ) == pre_tokenize(spaced_text)

    return (
        "".join(filter(is_always_split, string.punctuation))
        if tokenizer.pre_tokenizer
        else ""
    )


@dataclass(frozen=True)
class TokenStream:
    """The concatenated token ``ids`` of a batch of documents. Document ``i`` starts at ``offsets[i]``.

    ``sentence_ends`` are the positions inside documents that immediately follow a sentence or a line.
    """

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class WordEncoder:
    """A tokenizer wrapper that caches token ids per word and clears the cache at about two million entries.

    The cache is direct-mapped by word hash. Every lookup compares the cached string, so a collision costs an extra
    tokenization but never returns a wrong id. Words are also split at the characters from ``find_split_punctuation``,
    so a word is not cached again for each trailing comma or period.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._is_parting = np.isin(
            np.arange(256), list(find_split_punctuation(self._tokenizer).encode())
        )
        self._forget()

    def encode(self, column: pa.Array, end_id: int) -> TokenStream:
        """Encode a column of non-null texts, appending ``end_id`` to each."""
        texts = TextBuffer.of(column)
        words = self._words(texts)
        buffers = map(
            pa.py_buffer,
            (
                lengths_to_offsets(words.ends - words.starts),
                texts.data[~texts.is_space()],
            ),
        )
        dict_encoded = pa.LargeStringArray.from_buffers(
            len(words.starts), *buffers
        ).dictionary_encode()
        cache_indices = self._numbers_of(dict_encoded.dictionary)
        dict_indices = dict_encoded.indices.to_numpy()

        cache_starts = self._starts[cache_indices]
        token_counts = (self._starts[cache_indices + 1] - cache_starts)[dict_indices]
        word_offsets = lengths_to_offsets(token_counts)
        ids = self._ids[
            np.repeat(cache_starts[dict_indices] - word_offsets[:-1], token_counts)
            + np.arange(word_offsets[-1])
        ]
        text_offsets = word_offsets[words.offsets]

        word_ends_sentence = np.isin(
            texts.data[words.ends - 1], _SENTENCE_MARKS
        ) | np.isin(texts.data[words.ends], _LINE_BREAKS)
        is_boundary = np.zeros(len(ids) + 1, bool)
        is_boundary[word_offsets[1:][word_ends_sentence]], is_boundary[text_offsets] = (
            True,
            False,
        )
        inner_boundaries = np.flatnonzero(is_boundary)
        return TokenStream(
            ids=np.insert(ids, text_offsets[1:], end_id),
            offsets=text_offsets + np.arange(len(text_offsets)),
            sentence_ends=inner_boundaries
            + np.searchsorted(text_offsets[1:], inner_boundaries),
        )

    def _words(self, texts: TextBuffer) -> Spans:
        is_space = texts.is_space()
        is_letter = texts.between("a", "z") | texts.between("A", "Z")
        after_space = np.roll(is_space, 1)
        is_start = after_space > is_space
        is_end = is_space > after_space
        split_candidates = np.flatnonzero(
            np.roll(is_letter, 1) > (is_letter | is_space)
        )
        is_start[split_candidates] = is_end[split_candidates] = self._is_parting[
            texts.data[split_candidates]
        ]
        starts = np.flatnonzero(is_start)
        return Spans(
            texts.data,
            starts,
            np.flatnonzero(is_end),
            np.searchsorted(starts, texts.offsets),
        )

    def _forget(self) -> None:
        """Reset the cache to just word 0, the empty string. The ids of word ``k`` start at ``_ids[_starts[k]]``."""
        self._slots, self._spellings = np.zeros(2**_SLOT_BITS, np.int32), pa.array(
            [""], pa.large_string()
        )
        self._ids, self._starts = np.zeros(0, "<u4"), np.zeros(2, np.int64)

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        if not len(words):
            return np.zeros(0, np.int32)
        if len(self._spellings) > _MAX_CACHED_WORDS:
            self._forget()
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        spans = Spans(
            np.frombuffer(words.buffers()[2], np.uint8),
            offsets[:-1],
            offsets[1:],
            np.array([0, len(words)]),
        )
        slots = spans.hashes() >> np.uint64(64 - _SLOT_BITS)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._spellings.take(cache_indices), words)
        )
        self._slots[slots[misses]] = cache_indices[misses] = len(
            self._spellings
        ) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        starts = [self._starts]
        separator = pa.scalar(" ", words.type)
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        widths = pc.utf8_length(words).to_numpy() + 1
        for batch_start, text in zip(
            batch_offsets,
            pc.binary_join(
                pa.ListArray.from_arrays(batch_offsets, words), separator
            ).to_pylist(),
        ):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            token_starts = np.fromiter(
                map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
            )
            starts.append(
                starts[-1][-1]
                + np.searchsorted(
                    token_starts, np.cumsum(widths[batch_start:][:_WORDS_PER_CALL])
                )
            )
            ids.append(np.array(encoding.ids, "<u4"))
        self._ids, self._starts = np.concatenate(ids), np.concatenate(starts)
        self._spellings = pa.concat_arrays([self._spellings, words])
