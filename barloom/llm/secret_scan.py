"""Detect and redact credentials using only Spark's built-in functions, without a shuffle.

Three regex patterns match secrets with a recognizable format. Any other long token is flagged if the Markov models in
``randomness`` score it as much more likely to be a random string than an identifier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.expressions import let, find_regex_matches, index_range
from barloom.llm.randomness import TOKEN_CHARACTER, RandomnessModel
from barloom.llm.tables import select_texts

# Listed in tie-break order for spans with the same start. The last kind comes from the randomness model.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Patterns for a value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"
_MIN_VALUE_LENGTH = 8


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with regex patterns and a randomness model.

    The model flags tokens of at least ``min_length`` characters with a log-likelihood ratio of at least ``min_bits``.
    """

    model: RandomnessModel
    min_length: int = 16
    min_bits: float = 20.0

    def spans(self, text: Column) -> Column:
        """Return secret spans (``kind``, ``start``, ``end``, ``value_start``), sorted by start and then kind.

        Offsets are zero-based code point positions, and ends are exclusive. An assignment's span includes the name.
        Regex spans may overlap each other; the model only adds tokens that no regex span fully covers.
        """

        def build_assignment_span(match: Column) -> Column:
            return _span(
                "assign",
                match,
                match["end"]
                - F.length(F.regexp_extract(match["match"], _ASSIGNMENT_PATTERN, 2)),
            )

        def build_match_spans(kind: str, matches: Column) -> Column:
            return F.transform(
                matches, lambda match: _span(kind, match, match["start"])
            )

        assignments = F.transform(
            find_regex_matches(text, _ASSIGNMENT_PATTERN), build_assignment_span
        )
        tokens = find_regex_matches(
            text, f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{{self.min_length},}}"
        )
        candidate_spans = F.concat(
            F.filter(
                assignments,
                lambda span: span["end"] - span["value_start"] >= _MIN_VALUE_LENGTH,
            ),
            build_match_spans("access", find_regex_matches(text, _ACCESS_KEY_PATTERN)),
            build_match_spans("hex", find_regex_matches(text, _HEX_PATTERN)),
            build_match_spans(
                "random",
                F.filter(
                    tokens,
                    lambda token: self.model.bits(token["match"]) >= self.min_bits,
                ),
            ),
        )
        return let(F.sort_array(candidate_spans), _drop_covered_tokens)


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return the ``doc_id`` and secret ``spans`` for every row, including duplicates. Texts are never truncated.

    Null and empty texts have no spans. Extra columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    # Wrap the scan in a generator so Spark does not inline it into every expression that reads the result.
    return texts.select(
        "doc_id", F.explode(F.array(scanner.spans(texts["text"]))).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace secret values with ``placeholder``, merging overlaps. Null texts and other columns are unchanged."""
    text = F.col("text").cast("string")

    def redact_spans(spans: Column) -> Column:
        value_spans = F.sort_array(
            F.transform(spans, lambda span: F.struct(span["value_start"], span["end"]))
        )
        value_spans = value_spans.cast("array<struct<start: int, end: int>>")
        return F.when(
            F.size(spans) > 0,
            let(
                value_spans,
                lambda sorted_spans: _replace_spans(text, sorted_spans, placeholder),
            ),
        ).otherwise(text)

    return docs.withColumn(
        "text", let(scanner.spans(F.coalesce(text, F.lit(""))), redact_spans)
    )


def _span(kind: str, match: Column, value_start: Column) -> Column:
    """Build a span struct whose field order sorts it by start, then kind."""
    rank = F.lit(SECRET_KINDS.index(kind))
    fields = {
        "start": match["start"],
        "rank": rank,
        "end": match["end"],
        "value_start": value_start,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _running_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return index_range(spans["end"], lambda max_end, end: F.greatest(max_end, end))


def _drop_covered_tokens(spans: Column) -> Column:
    def to_output_span(span: Column, prev_max_end: Column) -> Column:
        kind = F.array(*map(F.lit, SECRET_KINDS))[span["rank"]]
        output_span = F.struct(
            kind.alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "value_start")),
        )
        return F.when((kind != "random") | (span["end"] > prev_max_end), output_span)

    return F.filter(
        F.zip_with(spans, _running_max_ends(spans), to_output_span),
        lambda span: span.isNotNull(),
    )


def _replace_spans(text: Column, value_spans: Column, placeholder: str) -> Column:
    """Replace sorted spans in ``text``. Slices a character array because each substring call would rescan the text."""

    def rebuild_text(characters: Column) -> Column:
        def build_segment(span: Column, prev_max_end: Column) -> Column:
            gap_length = F.coalesce(span["start"], F.size(characters)) - prev_max_end
            gap_text = F.array_join(
                F.slice(characters, prev_max_end + 1, gap_length), ""
            )
            return F.when(span.isNull(), gap_text).when(
                gap_length >= 0, F.concat(gap_text, F.lit(placeholder))
            )

        return F.array_join(
            F.zip_with(value_spans, _running_max_ends(value_spans), build_segment), ""
        )

    return let(F.split(text, ""), rebuild_text)
