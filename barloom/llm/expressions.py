"""Array expression helpers that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\x20\x09-\x0D"

_SCAN_CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it on each use."""
    return F.transform(F.array(value), body)[0]


def indexes(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive), which is empty if ``count`` is 0."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def index_range(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array under an associative ``combine``, with a leading zero.

    Appending to an array copies it, so long arrays are scanned in chunks, each seeded with the preceding chunks' total.
    """

    def append_total(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(items, F.array(initial).cast("array<int>"), append_total)

    def split_into_chunks(items: Column) -> Column:
        chunk_indices = indexes(F.ceil(F.size(items) / _SCAN_CHUNK).cast("int"))
        return F.transform(
            chunk_indices, lambda i: F.slice(items, i * _SCAN_CHUNK + 1, _SCAN_CHUNK)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = scan(
            F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)),
            F.lit(0),
        )
        offsets = F.slice(totals, 1, F.size(chunks))
        chunk_scans = F.zip_with(
            chunks,
            offsets,
            lambda chunk, offset: F.slice(scan(chunk, offset), 2, _SCAN_CHUNK),
        )
        return F.concat(F.array(F.lit(0)), F.flatten(chunk_scans))

    return let(let(values, split_into_chunks), scan_chunks)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` (exclusive) and ``match``.

    Offsets are zero-based code points. Spark only returns the matches and gaps, so offsets are their cumulative length.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(
            index_range(lengths, lambda acc, length: acc + length), 2, F.size(matches)
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(end - F.length(match), end, match),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    spans = let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
    return spans.cast("array<struct<start: int, end: int, match: string>>")
