"""Near-duplicate clustering, with candidates generated by an LSH forest and verified on full shingle sets.

1. Compute a shingle set digest and a MinHash signature for each document in one pass, and deduplicate identical sets.
2. Generate candidate pairs with the forest and merge those with similar signatures into candidate clusters
   (``family``). The threshold is loose so that clusters contain every match, even when many copies are more similar to
   one original than to each other. In an oversized root bucket, dissimilar documents can sort between two near
   duplicates, so all its documents also go through an exact prefix filter that adds the non-neighbouring candidates.
3. Re-read the texts of cluster members and verify matches on their full sets. Large clusters are split into blocks,
   and the most central member (``pivot``) is replicated to each block. Members connected to the pivot form one
   component and need no further comparison. Unmatched members (``stray``) are looked up in an index of each member's
   few differences from the pivot.

Cost is linear in corpus size except for the last step, where an unmatched member is compared only within its comparison
group (``circle``): the members connected to it through its rarest differences. Pages that share a template are
therefore compared only with their own near duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.frames import aggregate, with_columns, explode, select
from barloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    slice_batches,
    iter_sorted_groups,
)
from barloom.llm.components import connected_components
from barloom.llm.lsh_forest import (
    LshForestConfig,
    find_candidate_pairs,
    with_signature_agreement,
)
from barloom.llm.prefix_filter import find_prefix_candidates
from barloom.llm.shingles import (
    PivotDifferences,
    ShingleSets,
    required_overlap,
    weighted_overlap,
)
from barloom.llm.tables import (
    join_to_documents,
    materialize_for_join,
    select_texts,
    materialize_compacted,
)

_BLOCK_SHINGLES = 500_000
# Grid dimensions grow up to this size for parallelism, and exceed it only as needed to bound the tile size.
_GRID_SIDE = 16
# Four standard errors of the agreement between two signatures of the default length.
_ESTIMATE_MARGIN = 0.13
_RESOLVED_SCHEMA = """
    doc_id long, family long, pivot long, blocks long, label long, stray boolean, size long, differences array<long>
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Documents match if their word shingle sets have Jaccard similarity of at least ``percent``."""

    percent: int = 80
    shingle_words: int = 5

    @property
    def family_agreement(self) -> float:
        """Minimum signature agreement for clustering, allowing for matches via a third document or estimation error."""
        similarity = self.percent / 100
        return min(2 * similarity - 1, similarity - _ESTIMATE_MARGIN)


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    forest: LshForestConfig = LshForestConfig(),
    block_docs: int = 256,
) -> DataFrame:
    """Cluster near duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the document with that id.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    Null or blank texts have no shingles and no matches. Rows with the same ``doc_id`` produce one result, using the
    text with the most shingles; rows with a null id are dropped. Other columns are ignored, and empty input returns
    no rows. ``block_docs`` controls task size and does not affect the result.
    """
    texts = with_columns(
        select_texts(docs).filter("doc_id IS NOT NULL"), version="xxhash64(text)"
    )
    sketches = materialize_compacted(
        _compute_sketches(texts, likeness, forest), "sketches"
    )
    by_digest = aggregate(
        sketches.filter("n_shingles > 0"),
        ["digest"],
        first="min(struct(doc_id, version, n_shingles, signature))",
    )
    unique_sets = materialize_compacted(
        by_digest.select("digest", "first.*"), "shingle-sets"
    )

    members = materialize_for_join(
        _build_candidate_clusters(
            unique_sets,
            _find_candidate_edges(texts, unique_sets, likeness, forest),
            likeness,
            block_docs,
        ),
        "families",
    )
    components = _verify_clusters(
        texts.join(members, ["doc_id", "version"]), likeness, block_docs
    )
    set_components = unique_sets.join(components, "doc_id", "left").selectExpr(
        "digest", "coalesce(component, doc_id) AS component"
    )
    return sketches.join(
        materialize_compacted(set_components, "set-components"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )


def deduplicate(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Remove near duplicates from ``docs``, keeping the smallest id in each cluster and all rows with a null id."""
    duplicates = (
        find_near_duplicates(docs, likeness, forest)
        .filter("NOT kept")
        .select("doc_id", "kept")
    )
    return (
        join_to_documents(
            docs, materialize_for_join(duplicates, "duplicates"), "doc_id"
        )
        .filter("kept IS NULL")
        .select("doc.*")
    )


def _compute_sketches(
    texts: DataFrame, likeness: SimilarityConfig, forest: LshForestConfig
) -> DataFrame:
    """Return one row per id with its shingle set's size, digest and signature, and the source text's ``version``."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=2**20):
            shingle_sets = ShingleSets.of(batch["text"], likeness.shingle_words)
            columns = [
                batch["doc_id"],
                batch["version"],
                shingle_sets.sizes,
                shingle_sets.digests(),
            ]
            names = ["doc_id", "version", "n_shingles", "digest", "signature"]
            yield pa.record_batch(
                [*columns, shingle_sets.signatures(forest.signature_length)], names
            )

    sketches = texts.mapInArrow(
        sketch_batches,
        "doc_id long, version long, n_shingles long, digest binary, signature binary",
    )
    largest_by_id = aggregate(
        sketches,
        ["doc_id"],
        largest="max(struct(n_shingles, version, digest, signature))",
    )
    return largest_by_id.select("doc_id", "largest.*")


def _find_candidate_edges(
    texts: DataFrame,
    unique_sets: DataFrame,
    likeness: SimilarityConfig,
    forest: LshForestConfig,
) -> DataFrame:
    """Return the edges that define candidate clusters, with their ``agreement`` (null for unconditional edges)."""
    neighbour_pairs = materialize_compacted(
        find_candidate_pairs(unique_sets, forest), "neighbour-pairs"
    )
    hot_bucket_docs = (
        neighbour_pairs.filter("crowded")
        .selectExpr("explode(array(left, right)) AS doc_id")
        .distinct()
    )
    hot_bucket_docs = materialize_for_join(
        hot_bucket_docs.join(unique_sets, "doc_id").select("doc_id", "version"), "crowd"
    )
    candidates = neighbour_pairs.drop("crowded")
    edge_filter = f"same_leaf OR agreement >= {likeness.family_agreement}"
    if hot_bucket_docs.isEmpty():
        return materialize_compacted(
            with_signature_agreement(candidates, unique_sets).filter(edge_filter),
            "family-ties",
        )

    hot_bucket_texts = texts.join(
        hot_bucket_docs, ["doc_id", "version"]
    ).dropDuplicates(["doc_id"])
    prefix_pairs, star_edges = find_prefix_candidates(
        hot_bucket_texts, likeness.percent, likeness.shingle_words
    )
    candidates = candidates.unionByName(with_columns(prefix_pairs, same_leaf="false"))
    candidates = aggregate(candidates, ["left", "right"], same_leaf="max(same_leaf)")
    # Star edges bypass the agreement filter, since two members can match even if neither is similar to the hub.
    edges = (
        with_signature_agreement(candidates, unique_sets)
        .filter(edge_filter)
        .unionByName(star_edges, allowMissingColumns=True)
    )
    return materialize_compacted(edges, "family-ties")


def _build_candidate_clusters(
    unique_sets: DataFrame,
    edges: DataFrame,
    likeness: SimilarityConfig,
    block_docs: int,
) -> DataFrame:
    """Return candidate cluster members with their cluster id (``family``), its ``pivot`` and its number of ``blocks``."""
    endpoints = edges.selectExpr("explode(array(left, right)) AS doc_id", "agreement")
    members = (
        aggregate(
            endpoints,
            ["doc_id"],
            centrality=f"sum(agreement - {likeness.percent / 100})",
        )
        .join(
            connected_components(edges).withColumnRenamed("node", "doc_id"),
            "doc_id",
            "left",
        )
        .join(unique_sets, "doc_id")
        .selectExpr(
            "doc_id",
            "version",
            "centrality",
            "coalesce(component, doc_id) AS family",
            f"least(0.5D, greatest(1 / {block_docs}, n_shingles / {_BLOCK_SHINGLES})) AS load",
        )
    )
    members = materialize_compacted(members, "family-members")
    clusters = aggregate(
        members,
        ["family"],
        pivot="max(struct(centrality, doc_id)).doc_id",
        blocks="ceil(sum(load))",
    )
    return members.drop("centrality", "load").join(
        materialize_compacted(clusters, "family-sizes"), "family"
    )


def _verify_clusters(
    members: DataFrame, likeness: SimilarityConfig, block_docs: int
) -> DataFrame:
    """Return the exact ``component`` for each ``doc_id`` that is connected to a smaller id."""
    block_ids_expr = "if(doc_id = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    resolve = partial(_resolve_block, likeness=likeness)
    resolved = _in_groups(
        explode(members, "block", block_ids_expr),
        ["family", "block"],
        resolve,
        _RESOLVED_SCHEMA,
    )
    resolved = materialize_compacted(
        with_columns(resolved, differences="if(blocks > 1, differences, NULL)"),
        "family-blocks",
    )

    components = resolved.filter("blocks = 1 AND label < doc_id").selectExpr(
        "doc_id", "label AS component"
    )
    split = resolved.filter("blocks > 1")
    if split.isEmpty():
        return components
    edges = split.selectExpr("doc_id AS left", "label AS right").union(
        _link_unmatched_members(split, likeness, block_docs)
    )
    return components.union(connected_components(edges))


def _link_unmatched_members(
    split: DataFrame, likeness: SimilarityConfig, block_docs: int
) -> DataFrame:
    """Match members not connected to the pivot within their comparison groups, using bounded tiles for large groups."""

    def build_grid_size_expr(condition: str) -> str:
        min_for_memory = f"ceil(sum(size(differences) + 1) FILTER (WHERE {condition}) / {_BLOCK_SHINGLES})"
        return f"greatest({min_for_memory}, least(ceil(count_if({condition}) / {block_docs}), {_GRID_SIDE}))"

    members = materialize_compacted(
        _linkable(split, likeness.percent), "linkable-members"
    )
    grids = aggregate(
        members,
        ["circle"],
        grid_rows=build_grid_size_expr("stray"),
        grid_columns=build_grid_size_expr("target"),
    )
    members = members.join(
        materialize_compacted(
            grids.filter("grid_rows > 0 AND grid_columns > 0"), "grids"
        ),
        "circle",
    )
    probes = with_columns(
        members.filter("stray"), row="pmod(xxhash64(doc_id), grid_rows)"
    )
    targets = with_columns(
        members.filter("target"),
        column="pmod(xxhash64(doc_id), grid_columns)",
        stray="false",
    )
    tiles = explode(probes, "column", "sequence(0L, grid_columns - 1)")
    tiles = tiles.unionByName(explode(targets, "row", "sequence(0L, grid_rows - 1)"))
    resolve = partial(_resolve_tile, percent=likeness.percent)
    # The shuffle from distinct() also stops connected_components from needing a second Python worker in these tasks.
    return _in_groups(
        tiles, ["circle", "row", "column"], resolve, "left long, right long"
    ).distinct()


def _linkable(split: DataFrame, percent: int) -> DataFrame:
    """Return members that may still match, as a probe (``stray``) or ``target``, with their group (``circle``).

    This is a prefix filter. Each member's pivot differences that also occur in another member are sorted by ascending
    frequency, followed by a sentinel 0 for no shared difference. The overlap of two members is bounded by the remaining
    length of either list at their first common entry. An entry is retained only if that bound could meet the required
    overlap of another member with the same entry, so matching members always end up in the same comparison group.
    """

    def with_min_required_overlap(rows: DataFrame, *group_cols: str) -> DataFrame:
        min_exprs = {
            "any_need": "min(need)",
            "stray_need": "min(need) FILTER (WHERE stray)",
        }
        group_stats = aggregate(
            rows, group_cols, **min_exprs, hub="min(doc_id)", entries="count(*)"
        )
        return rows.join(
            materialize_compacted(
                group_stats.filter("entries > 1 AND stray_need IS NOT NULL"),
                "least-needs",
            ),
            list(group_cols),
        )

    def filter_by_overlap_bound(rows: DataFrame) -> DataFrame:
        return with_columns(
            rows, stray="stray AND offer >= any_need", target="offer >= stray_need"
        ).filter("stray OR target")

    split = with_columns(
        split.filter("doc_id <> pivot"), label="if(stray, label, pivot)"
    )
    split = split.withColumn(
        "need",
        required_overlap(F.size("differences").cast("long"), F.col("size"), percent),
    )
    members = with_min_required_overlap(split, "family")
    postings = members.selectExpr("family", "doc_id", "explode(differences) AS shingle")
    shared_shingles = aggregate(
        postings, ["family", "shingle"], holders="count(*)"
    ).filter("holders > 1")
    postings = postings.join(
        materialize_compacted(shared_shingles, "shared-differences"),
        ["family", "shingle"],
    )
    shingle_lists = aggregate(
        postings,
        ["doc_id"],
        shared="sort_array(collect_list(struct(holders, shingle))).shingle",
    )
    shingle_lists = with_columns(
        members.join(shingle_lists, "doc_id", "left"),
        shared="coalesce(shared, array())",
    )
    entries = shingle_lists.selectExpr(
        "*",
        "size(shared) AS length",
        "posexplode(array_append(shared, 0L)) AS (at, shingle)",
    )
    entries = filter_by_overlap_bound(
        entries.withColumn(
            "offer",
            weighted_overlap(F.expr("bigint(length - at)"), percent) - F.col("need"),
        )
    )
    entries = materialize_compacted(
        entries.select("family", "shingle", "doc_id", "need", "offer", "stray"),
        "rarest-differences",
    )

    entries = filter_by_overlap_bound(
        with_min_required_overlap(entries, "family", "shingle")
    )
    comparison_groups = connected_components(
        select(entries, left="doc_id", right="hub").distinct()
    )
    roles = aggregate(entries, ["doc_id"], stray="max(stray)", target="max(target)")
    roles = roles.join(
        comparison_groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return with_columns(
        split.drop("stray").join(roles, "doc_id"), circle="coalesce(component, doc_id)"
    )


def _in_groups(
    rows: DataFrame,
    keys: list[str],
    resolve: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group rows by ``keys`` and apply ``resolve`` to each group. Groups must be bounded in size."""

    def resolve_partition(batches: Batches) -> Batches:
        for group in iter_sorted_groups(batches, keys):
            yield from resolve(group).to_batches()

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(resolve_partition, schema)
    )


def _resolve_block(block: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Label members with the smallest connected id in the block, flagging those not connected to the pivot ``stray``."""
    ids = block["doc_id"].to_numpy()
    pivot_index = np.flatnonzero(ids == block["pivot"][0].as_py())[:1]
    pivot_diffs = ShingleSets.of(
        block["text"].combine_chunks(), likeness.shingle_words
    ).against(pivot_index[0])
    labels = pivot_diffs.connect(ids, pivot_index, likeness.percent)
    labels = pivot_diffs.connect(
        labels, np.flatnonzero(labels != labels[pivot_index]), likeness.percent
    )
    return pa.table(
        {
            **{name: block[name] for name in ("doc_id", "family", "pivot", "blocks")},
            "label": labels,
            "stray": labels != labels[pivot_index],
            "size": pivot_diffs.sizes,
            "differences": pa.ListArray.from_arrays(
                pivot_diffs.offsets, pivot_diffs.hashes.view(np.int64)
            ),
        }
    )


def _resolve_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compare a tile's unmatched members with all its rows and return the resulting edges between labels."""
    differences = tile["differences"].combine_chunks()
    old_labels = tile["label"].to_numpy()
    hashes = differences.flatten().to_numpy()
    offsets = lengths_to_offsets(differences.value_lengths().to_numpy())
    pivot_diffs = PivotDifferences(hashes, offsets, tile["size"].to_numpy())
    new_labels = pivot_diffs.connect(
        old_labels, np.flatnonzero(tile["stray"].to_numpy()), percent
    )
    left, right = np.unique(
        [old_labels[old_labels != new_labels], new_labels[old_labels != new_labels]],
        axis=1,
    )
    return pa.table({"left": left, "right": right})
