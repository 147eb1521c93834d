"""License detection by aligning documents against templates with the patience diff algorithm.

Words that are unique in both a text window and a template anchor the alignment. The longest increasing subsequence of
anchors is kept, and the process repeats on the gaps between them, where more words become unique. Reflowed lines,
comment markers, inserted names and small edits therefore affect only the changed words, unless one is a keyword, such
as the name or version that distinguishes a license. Because alignment skips unknown words, an unexpected word between
the keywords could be an additional condition, so it marks the match as uncertain.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.batches import Batches, slice_batches
from barloom.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    Template,
)
from barloom.llm.tables import select_texts

# A version number, or a run of letters and digits.
_WORD_PATTERN = re.compile(r"[vV]?(?P<version>\d+(?:\.\d+)*)(?![^\W_])|[^\W_]+")
# Maximum length of a match relative to its template.
_MAX_SPAN_RATIO = 1.5
# Words that can appear in a license name without changing its meaning.
_FILLER_WORDS = {
    "are",
    "international",
    "licence",
    "license",
    "software",
    "v",
    "ver",
    "version",
}
# A license name cannot cross a sentence boundary. Very short templates also reject any unexpected word in the name.
_SENTENCE_END = re.compile(r"(?<!ver)(?<!\bv)\.\s", re.IGNORECASE)
_VERY_SHORT = 3
_UNCERTAIN = {"license": "NOASSERTION", "category": CATEGORIES[-1]}

# Patterns for a compound SPDX expression, and for a single operand with its preceding operator.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_EXPRESSION_PATTERN = re.compile(
    rf"{_SPDX_TAG}([ \t(]*+[\w.+-]++(?:[ \t)]++(?:AND|OR|WITH)[ \t(]++[\w.+-]++)+)",
    re.IGNORECASE,
)
_SPDX_OPERAND_PATTERN = re.compile(
    r"(?:(?P<operator>AND|OR|WITH)[ \t(]+)?(?P<name>[\w.+-]+)", re.IGNORECASE
)

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "words": pa.int32(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_RESULT_SCHEMA = from_arrow_schema(
    pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return all ``matches`` in each row's full text, plus the best match's license, category and coverage.

    Each match has a ``license``, ``category``, number of aligned ``words``, ``coverage`` (the fraction of the template
    aligned), and ``start`` and ``end`` offsets in code points. Overlapping matches are ranked by aligned minus missing
    words, and the highest is kept. Each license in an SPDX expression is a separate match. Unknown licenses in an
    expression, and names containing an unexpected word, are reported as ``NOASSERTION`` with category ``uncertain``.

    The best match is the most restrictive grant, so permissions are never overstated. Ties are broken by coverage, then
    aligned words, then position. Null and empty texts have no matches and a null best match. A task needs memory of about
    30x its longest text. Duplicates are preserved, extra columns are ignored, and empty input returns no rows.
    No shuffle is required.
    """
    aligners = [_Aligner(template, min_coverage) for template in templates]
    seed_pattern = "|".join(
        sorted({re.escape(seed) for aligner in aligners for seed in aligner.seeds})
    )

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            has_seed = pc.match_substring_regex(
                batch["text"],
                f"(^|[^a-z])v?({seed_pattern})([^a-z]|$)",
                ignore_case=True,
            )
            texts = (
                pc.if_else(has_seed, batch["text"], "")
                .cast(pa.large_binary())
                .to_pylist()
            )
            matches = [
                _find_matches(text.decode(errors="replace"), aligners) if text else []
                for text in texts
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
                }
            )

    strictness_sql = f"if(m.license = '{ALL_RIGHTS_RESERVED}', -1, array_position(array{CATEGORIES}, m.category))"
    best_match_sql = f"array_max(transform(matches, m -> struct({strictness_sql}, m.coverage, m.words, -m.start, m AS best))).best"
    matches_df = (
        select_texts(docs)
        .mapInArrow(scan_batches, _RESULT_SCHEMA)
        .selectExpr("*", f"{best_match_sql} AS best")
    )
    return matches_df.select(
        "doc_id", "best.license", "best.category", "best.coverage", "matches"
    )


def patience_align(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the (text, template) index pairs of aligned words, increasing in both sequences."""
    aligned: list[tuple[int, int]] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        text_positions, template_positions = _unique_positions(
            text, text_span
        ), _unique_positions(template, template_span)
        anchors = _longest_increasing_subsequence(
            [
                (i, template_positions[word])
                for word, i in text_positions.items()
                if word in template_positions
            ]
        )
        # If there are no unique anchors, fall back to matching words at either end of the gap.
        endpoint_matches = [
            (text_span[i], template_span[i])
            for i in (0, -1)
            if text[text_span[i]] == template[template_span[i]]
        ]
        anchors = anchors or endpoint_matches[:1]
        if anchors:
            aligned += anchors
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(aligned)


def _unique_positions(words: Sequence[str], span: range) -> dict[str, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[i]: i for i in span if counts[words[i]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of ``pairs`` that increases in the second element, using patience sorting."""
    tails: list[tuple] = []
    for pair in pairs:
        index = bisect_left(tails, pair[1], key=lambda node: node[0][1])
        tails[index : index + 1] = [(pair, tails[index - 1] if index else None)]
    subsequence, node = [], tails[-1] if tails else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _normalise_tokens(tokens: Iterable[re.Match]) -> list[str]:
    """Lowercase words and normalise version numbers, so that v2, 2.0 and V2.0 all become 2."""
    return [
        token["version"].removesuffix(".0") if token.lastgroup else token[0].lower()
        for token in tokens
    ]


class _Aligner:
    """Aligns one template around each occurrence of its seed words. Every match contains at least one seed.

    The seed is the first keyword. Templates without keywords use one more seed than the number of words a match may omit.
    """

    def __init__(self, template: Template, min_coverage: float) -> None:
        self.template = template
        self.words, self.key_words = (
            _normalise_tokens(_WORD_PATTERN.finditer(text))
            for text in (template.text, template.key_words)
        )
        if not self.words or not set(self.key_words) <= set(self.words):
            raise ValueError(
                f"the template of {template.license} needs a text that holds all its key words"
            )
        self.counts, self.needed = Counter(self.words), max(
            math.ceil(min_coverage * len(self.words)), 1
        )
        # Break frequency ties by length, since longer words tend to be rarer.
        by_rarity = sorted(
            self.counts, key=lambda word: (self.counts[word], -len(word))
        )
        self.seeds = (
            self.key_words[:1] or by_rarity[: len(self.words) - self.needed + 1]
        )

    def matches(
        self, words: list[str], seed_positions: dict[str, list[int]]
    ) -> list[tuple[int, ...]]:
        """Return the word positions of each alignment that meets the minimum coverage, shortest span first."""
        alignments = {
            match
            for seed in self.seeds
            if seed_positions[seed]
            for match in self._around(words, seed, seed_positions[seed])
        }
        return sorted(
            alignments, key=lambda match: (match[-1] - match[0], len(match), match)
        )

    def _around(
        self, words: list[str], seed_word: str, positions: list[int]
    ) -> Iterator[tuple[int, ...]]:
        template_pos = self.words.index(seed_word)
        seed_count = self.counts[seed_word]
        lookback, lookahead = (
            int(_MAX_SPAN_RATIO * length) + 2
            for length in (template_pos, len(self.words) - template_pos)
        )
        # Exclude the seeds of adjacent copies of the license from the window, as repeats would leave no unique words.
        boundaries = [-1, *positions, *[len(words)] * seed_count]
        for i, seed_pos in enumerate(positions):
            start, end = max(seed_pos - lookback, boundaries[i] + 1), min(
                seed_pos + lookahead, boundaries[i + 1 + seed_count]
            )
            shared_words = [word for word in words[start:end] if word in self.counts]
            if len(shared_words) < self.needed or not set(shared_words).issuperset(
                self.key_words
            ):
                continue
            aligned = [
                start + offset
                for offset, _ in patience_align(words[start:end], self.words)
            ]
            has_key_words = {words[pos] for pos in aligned}.issuperset(self.key_words)
            if has_key_words and len(aligned) >= self.needed:
                yield tuple(aligned)


def _find_matches(text: str, aligners: list[_Aligner]) -> list[dict]:
    """Find all license matches in a text, aligning each license in an SPDX expression as if it had its own tag."""
    matches = _align_templates(
        _SPDX_EXPRESSION_PATTERN.sub(lambda tag: " " * len(tag[0]), text), aligners
    )
    for operand in (
        operand
        for tag in _SPDX_EXPRESSION_PATTERN.finditer(text)
        for operand in _SPDX_OPERAND_PATTERN.finditer(text, *tag.span(1))
    ):
        operand_matches = _align_templates(f"{_SPDX_TAG} {operand['name']}", aligners)
        if (operand["operator"] or "").upper() != "WITH" or "exception" not in operand[
            "name"
        ].lower():
            match = (
                operand_matches[0]
                if operand_matches
                else {**_UNCERTAIN, "words": 0, "coverage": 0.0}
            )
            matches.append(
                match | {"start": operand.start("name"), "end": operand.end()}
            )
    return sorted(matches, key=lambda match: match["start"])


def _align_templates(text: str, aligners: list[_Aligner]) -> list[dict]:
    tokens = list(_WORD_PATTERN.finditer(text))
    words = _normalise_tokens(tokens)
    seed_positions: dict[str, list[int]] = {
        seed: [] for aligner in aligners for seed in aligner.seeds
    }
    for pos, word in enumerate(words):
        if word in seed_positions:
            seed_positions[word].append(pos)

    active_aligners = [
        aligner for aligner in aligners if any(map(seed_positions.get, aligner.seeds))
    ]
    candidates = []
    for aligner, aligned in (
        (aligner, match)
        for aligner in active_aligners
        for match in aligner.matches(words, seed_positions)
    ):
        name_positions = [
            pos for pos in aligned if words[pos] in aligner.key_words
        ] or aligned[:1]
        has_unexpected_word = not _FILLER_WORDS.union(aligner.counts).issuperset(
            words[name_positions[0] : name_positions[-1]]
        )
        crosses_sentence = _SENTENCE_END.search(
            text, tokens[name_positions[0]].start(), tokens[name_positions[-1]].start()
        )
        if not (
            crosses_sentence
            or has_unexpected_word
            and len(aligner.words) <= _VERY_SHORT
        ):
            candidates.append(
                (
                    len(aligner.words) - 2 * len(aligned),
                    has_unexpected_word,
                    aligner,
                    aligned,
                )
            )
    matched_mask, matches = bytearray(len(words)), []
    for _, has_unexpected_word, aligner, aligned in sorted(
        candidates, key=lambda match: match[:2]
    ):
        start, end = aligned[0], aligned[-1] + 1
        if not any(matched_mask[start:end]):
            matched_mask[start:end] = b"\1" * (end - start)
            template = aligner.template
            license_info = (
                _UNCERTAIN
                if has_unexpected_word
                else {"license": template.license, "category": template.category}
            )
            span = {"start": tokens[start].start(), "end": tokens[end - 1].end()}
            matches.append(
                {
                    **license_info,
                    "words": len(aligned),
                    "coverage": len(aligned) / len(aligner.words),
                    **span,
                }
            )
    return matches
