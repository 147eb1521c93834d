"""Jaccard candidate generation with no false negatives, using prefix, length and positional filters (Xiao et al., 2008).

Each set's shingles are sorted by ascending document frequency. The overlap of two sets is bounded by the number of
shingles from their first shared one onward, so similar sets must share a shingle early in both lists. Boilerplate that
appears in thousands of documents sorts last, and only produces candidates among documents that contain little else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, select
from barloom.llm.batches import Batches, slice_batches
from barloom.llm.shingles import ShingleSets
from barloom.llm.tables import materialize_for_join, materialize_compacted
from barloom.session import materialize

# Buckets up to this size are expanded into all pairs. Larger buckets are represented as star graphs.
_MAX_PAIRWISE_BUCKET_SIZE = 16


def find_prefix_candidates(
    texts: DataFrame, percent: int, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and star edges, both with ``left < right``, from rows of unique ``doc_id`` and ``text``.

    Any two documents at least ``percent`` similar either form a candidate pair or belong to the same star, which links
    a hub to every other member of an oversized bucket. No document is dropped, and the output size is at most linear
    in the number of shingles.
    """
    members = _bucket_members(_prefix_shingles(texts, percent, shingle_size))
    small_buckets = aggregate(
        members.filter(f"entries <= {_MAX_PAIRWISE_BUCKET_SIZE}"),
        ["shingle"],
        ids="sort_array(collect_set(doc_id))",
    )
    pairs = (
        small_buckets.select("ids").distinct().selectExpr("explode(ids) AS left", "ids")
    )
    pairs = pairs.selectExpr("left", "explode(filter(ids, id -> id > left)) AS right")
    star_edges = members.filter(
        f"entries > {_MAX_PAIRWISE_BUCKET_SIZE} AND doc_id <> hub"
    )
    return (
        pairs,
        select(
            star_edges, left="least(doc_id, hub)", right="greatest(doc_id, hub)"
        ).distinct(),
    )


def _prefix_shingles(texts: DataFrame, percent: int, shingle_size: int) -> DataFrame:
    """Return each set's prefix: every ``shingle`` that could be the rarest one it shares with a similar set.

    ``room`` is the maximum size of that similar set.
    """

    def compute_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=2**20):
            shingle_sets = ShingleSets.of(batch["text"], shingle_size)
            shingles = pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": shingle_sets.sizes,
                    "shingles": shingles,
                }
            )

    shingle_sets = texts.select("doc_id", "text").mapInArrow(
        compute_shingles, "doc_id long, size long, shingles array<long>"
    )
    doc_shingles = materialize(shingle_sets, "crowded-sets").selectExpr(
        "doc_id", "size", "explode(shingles) AS shingle"
    )
    shared_shingles = materialize_for_join(
        aggregate(doc_shingles, ["shingle"], holders="count(*)").filter("holders > 1"),
        "shared-shingles",
    )
    frequency_sort_expr = "sort_array(collect_list(struct(holders, shingle))).shingle"
    sorted_sets = aggregate(
        doc_shingles.join(shared_shingles, "shingle"),
        ["doc_id", "size"],
        shingles=frequency_sort_expr,
    )
    # A match needs an overlap of at least percent / 100 of each set, and percent / (100 + percent) of their summed sizes.
    prefix_expr = f"slice(shingles, 1, int(greatest(size(shingles) + 1 - ({percent} * size + 99) div 100, 0)))"
    prefixes = sorted_sets.selectExpr(
        "doc_id",
        "size",
        "size(shingles) AS shared",
        f"posexplode({prefix_expr}) AS (at, shingle)",
    )
    max_match_size_expr = (
        f"({100 + percent}L * (shared - at) - {percent} * size) div {max(percent, 1)}"
    )
    return materialize_compacted(
        select(prefixes, "doc_id", "size", "shingle", room=max_match_size_expr),
        "prefixes",
    )


def _bucket_members(prefixes: DataFrame) -> DataFrame:
    """Return the candidate sets per ``shingle`` bucket, with its ``hub`` and an upper bound on its size, ``entries``.

    The smaller set in a match must satisfy ``size <= room``, and the larger must be size-compatible with such a set.
    """
    buckets = aggregate(
        prefixes,
        ["shingle"],
        entries="count(*)",
        hub="min(doc_id) FILTER (WHERE size <= room)",
        least_size="min(size) FILTER (WHERE size <= room)",
        most_room="max(room) FILTER (WHERE size <= room)",
    )
    buckets = materialize_for_join(
        buckets.filter("entries > 1 AND hub IS NOT NULL"), "prefix-buckets"
    )
    return prefixes.join(buckets, "shingle").filter(
        "room >= least_size AND size <= most_room"
    )
