"""FracMinHash document sketches, implemented with built-in Spark functions only.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a fixed-size sketch, it applies
the same threshold to every document. As a result, the sketch of a union is the union of the sketches, a sketch can be
downsampled to any coarser scale, and containment of a short passage in a long document or collection can be estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.expressions import WHITESPACE, indexes, let
from barloom.llm.ordering import RANGE_ROWS, with_next_row
from barloom.llm.tables import materialize_for_join, select_texts

SCALE = 8
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def fingerprint(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a struct with a ``digest`` of the lowercased words and a ``sketch`` of sorted, sampled shingle hashes.

    A text shorter than a shingle counts as one shingle. Null and blank texts have empty sketches, as may any text with
    fewer than a few times ``scale`` words. The digest still distinguishes such short texts.
    """

    def fingerprint_words(word_hashes: Column) -> Column:
        starts = indexes(
            F.greatest(
                F.size(word_hashes) - shingle_words + 1,
                F.least(F.size(word_hashes), F.lit(1)),
            )
        )

        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(
                    *(F.get(word_hashes, start + i) for i in range(shingle_words))
                ),
                1,
            )

        sampled_hashes = F.sort_array(
            F.array_distinct(
                downsample_sketch(F.transform(starts, hash_shingle), scale)
            )
        )
        return F.struct(
            F.xxhash64(word_hashes).alias("digest"), sampled_hashes.alias("sketch")
        )

    words = F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), f"[{WHITESPACE}]"), ""
    )
    return let(F.transform(words, lambda word: F.xxhash64(word)), fingerprint_words)


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the ``sketch`` field of a text's ``fingerprint``."""
    return fingerprint(text, scale, shingle_words)["sketch"]


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to ``scale``, which must be at least as coarse as its current scale."""
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; null if the ``query`` sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their fingerprints.

    Returns 1 for equal digests, and otherwise the intersection over union of the sketches, or 0 if both are empty.
    """
    intersection_size, union_size = (
        F.size(op(left["sketch"], right["sketch"]))
        for op in (F.array_intersect, F.array_union)
    )
    return F.when(left["digest"] == right["digest"], 1.0).otherwise(
        intersection_size / F.greatest(union_size, F.lit(1))
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint in hexadecimal as ``digest:hash,hash,...``."""
    hashes = F.array_join(
        F.transform(fingerprint_col["sketch"], lambda value: F.hex(value)), ","
    )
    return F.lower(F.concat_ws(":", F.hex(fingerprint_col["digest"]), hashes))


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and the ``sketch`` of the untruncated text for every row, including duplicates.

    Identical texts have identical sketches, and null texts have empty ones. Extra columns are ignored, and empty input
    returns no rows.
    """
    hashes = sketch(F.col("text"), scale, shingle_words)
    # Use a generator to stop Spark from inlining the sketch into every expression that references it.
    return select_texts(docs).select(
        "doc_id", F.explode(F.array(hashes)).alias("sketch")
    )


def compare_with_next(docs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Return ``doc_id``, ``text``, ``fingerprint``, ``next_text`` and the estimated Jaccard similarity ``near_next``.

    Rows are ordered by id (nulls first), then text. The order wraps around, so a single row is compared with itself.
    Duplicates are preserved, null text is treated as empty, extra columns are dropped, and empty input returns no rows.
    """
    paired_df = with_next_row(
        select_texts(docs), range_rows, fingerprint=fingerprint(F.col("text"))
    )
    similarity = estimate_jaccard(F.col("fingerprint"), F.col("next.fingerprint"))
    return paired_df.withColumns(
        {"next_text": F.col("next.text"), "near_next": similarity}
    ).drop("next")


def compare_with_version(df: DataFrame, version_col: str) -> DataFrame:
    """Compare each row's ``fingerprint`` with that of another version of its text, stored in ``version_col``.

    Adds ``<version_col>_fingerprint``, the Jaccard estimate ``near_<version_col>``, and ``contained_in_<version_col>``.
    """
    original = F.col("fingerprint")
    variant = F.col(f"{version_col}_fingerprint")
    return df.withColumn(
        f"{version_col}_fingerprint", fingerprint(F.col(version_col))
    ).withColumns(
        {
            f"near_{version_col}": estimate_jaccard(original, variant),
            f"contained_in_{version_col}": estimate_containment(
                original["sketch"], variant["sketch"]
            ),
        }
    )


def build_collection_sketch(fingerprints: DataFrame) -> DataFrame:
    """Build the sketch of a collection, with one row per distinct ``hash`` so that it scales to any size."""
    return fingerprints.select(F.explode("sketch").alias("hash")).distinct()


def estimate_collection_containment(
    fingerprints: DataFrame, collection: DataFrame
) -> DataFrame:
    """For each ``doc_id``, estimate the fraction of its shingles found anywhere in a ``collection`` of fingerprints.

    ``containment`` is null for an empty sketch. Rows with the same id are aggregated together.
    """
    lookup_df = materialize_for_join(
        build_collection_sketch(collection).withColumn("found", F.lit(True)),
        "collection-sketch",
    )
    hashes = fingerprints.select(
        "doc_id", F.explode_outer("sketch").alias("hash")
    ).join(lookup_df, "hash", "left")
    return hashes.groupBy("doc_id").agg(
        F.try_divide(F.count("found"), F.count("hash")).alias("containment")
    )
