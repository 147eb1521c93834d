"""Binary SHA-256 Merkle trees of any size, persisted only every few levels.

A node is the hash of its two children's hex digests, or of a single unpaired child at the end of a level. The nodes
between two stored levels form small aligned subtrees. Each subtree is recomputed on demand within a single row, so a
tree needs little more storage than its leaves and no task holds more than one subtree at a time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame

from barloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    select,
    struct,
)
from barloom.sources.files import SharedPath

STRIDE = 6

_TREE_KEYS = ["tree", "width"]
_PARENTS_SQL = """transform(
    sequence(0, size(element_at(grown, -1)) - 1, 2),
    at -> sha2(concat_ws('', element_at(grown, -1)[at], get(element_at(grown, -1), at + 1)), 256)
)"""
# Siblings along the path from the node at index `at` in a subtree's lowest level up to, but excluding, the subtree root.
_SIBLINGS_SQL = """transform(slice(levels, 1, size(levels) - 1), (level, up) -> named_struct(
    'before', if(getbit(at, up) = 1, level[shiftright(at, up) - 1], ''),
    'after', if(getbit(at, up) = 0, coalesce(get(level, shiftright(at, up) + 1), ''), '')
))"""


def root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL computing the root from a leaf and proof. Each step has a sibling ``before``, ``after`` or neither."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees persisted in ``folder``, with one table per stored level.

    Each node row has a ``tree`` id, a zero-based index ``place``, its level's node count ``width``, and a ``digest``.
    Once a tree is reduced to its root, that node is repeated on higher levels, so the top level contains every root.
    """

    folder: SharedPath

    def write(self, leaves: DataFrame, stride: int = STRIDE) -> MerkleForest:
        """Write ``leaves``, including extra columns, and every ``stride``-th level above. Nothing is overwritten."""
        leaves.write.parquet(self._path(0))
        (max_width,) = self.level(0).selectExpr("coalesce(max(width), 1)").first()
        heights = [0]
        while len(heights) == 1 or max_width > 2 ** heights[-1]:
            _subtree_roots(self.level(heights[-1]), stride).write.parquet(
                self._path(heights[-1] + stride)
            )
            heights.append(heights[-1] + stride)
        (self.folder / "heights.json").write_text(json.dumps(heights))
        return self

    @property
    def heights(self) -> list[int]:
        """The heights of the stored levels, starting at 0 for the leaves."""
        return json.loads((self.folder / "heights.json").read_text())

    def level(self, height: int) -> DataFrame:
        """Read the nodes of a stored level."""
        return self.folder.spark.read.parquet(self._path(height))

    def roots(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree``."""
        return self.level(self.heights[-1]).select("tree", "digest")

    def proofs(
        self,
        leaves: DataFrame,
        root_proofs: DataFrame,
        leaf_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Add an inclusion ``proof`` to the stored ``leaves``, optionally filtered to ``leaf_keys`` (tree, place).

        ``root_proofs`` has one row per ``tree``, with the ``proof`` continuing from its root and any columns to pass on.
        Working top-down, each subtree is joined to its root's proof, so only one proof per subtree is shuffled.
        """
        *lower_heights, _ = heights = self.heights
        stride = heights[1]
        extra_cols = [
            name for name in root_proofs.columns if name not in ("tree", "proof")
        ]
        proofs_df = with_columns(root_proofs, place="0L")
        for height in reversed(lower_heights):
            nodes = self.level(height) if height else leaves
            if leaf_keys is not None:
                subtree_keys = select(
                    leaf_keys, "tree", _top=f"shiftright(place, {height + stride})"
                ).distinct()
                nodes = with_columns(nodes, _top=f"shiftright(place, {stride})").join(
                    subtree_keys, subtree_keys.columns, "left_semi"
                )
            subtree_proofs = proofs_df.select("tree", "place", "proof", *extra_cols)
            subtrees = _group_subtrees(nodes.drop("_top"), stride).join(
                subtree_proofs.hint("merge"), ["tree", "place"]
            )
            explode_sql = f"inline(transform(nodes, (node, at) -> {struct('node', steps=_SIBLINGS_SQL)}))"
            exploded_df = with_columns_no_pushdown(
                subtrees, levels=_subtree_levels_sql(stride)
            ).selectExpr("tree", "proof", *extra_cols, explode_sql)
            proofs_df = select(
                exploded_df, "tree", "node.*", *extra_cols, proof="concat(steps, proof)"
            )
        return (
            proofs_df
            if leaf_keys is None
            else proofs_df.join(leaf_keys, ["tree", "place"], "left_semi")
        )

    def damaged(self) -> DataFrame:
        """Return ``tree``, ``height`` and ``place`` of nodes that differ when recomputed from the level below."""

        def compare_levels(lower: int, upper: int) -> DataFrame:
            mismatched_df = find_mismatched_rows(
                _subtree_roots(self.level(lower), upper - lower), self.level(upper)
            )
            return select(
                mismatched_df, "tree", height=str(upper), place="place"
            ).distinct()

        return reduce(
            DataFrame.union,
            (compare_levels(*heights) for heights in pairwise(self.heights)),
        )

    def _path(self, height: int) -> str:
        return f"{self.folder}/level-{height}"


def find_mismatched_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two DataFrames."""
    union_df = with_columns(left_df, _side="1").unionByName(
        with_columns(right_df, _side="-1")
    )
    return (
        aggregate(union_df, left_df.columns, _excess="sum(_side)")
        .filter("_excess != 0")
        .drop("_excess")
    )


def _subtree_roots(nodes: DataFrame, stride: int) -> DataFrame:
    """Compute the next stored level above ``nodes``."""
    root_exprs = {
        "width": f"shiftright(width - 1, {stride}) + 1",
        "digest": f"element_at({_subtree_levels_sql(stride)}, -1)[0]",
    }
    return select(
        _group_subtrees(nodes.select(*_TREE_KEYS, "place", "digest"), stride),
        "tree",
        "place",
        **root_exprs,
    )


def _group_subtrees(nodes: DataFrame, stride: int) -> DataFrame:
    """Group ``nodes`` into sorted arrays by their ancestor's ``place`` in the next stored level."""
    node = struct(
        "place", *(name for name in nodes.columns if name not in (*_TREE_KEYS, "place"))
    )
    keyed_df = select(
        nodes, *_TREE_KEYS, node=node, place=f"shiftright(place, {stride})"
    )
    return aggregate(
        keyed_df, [*_TREE_KEYS, "place"], nodes="sort_array(collect_list(node))"
    )


def _subtree_levels_sql(stride: int) -> str:
    """Return SQL computing a subtree's digests by level, from ``nodes`` up ``stride`` levels or to the tree's root."""
    height = f"least({stride}, if(width = 1, 0, length(bin(width - 1))))"
    return f"aggregate(array_repeat(0, {height}), array(nodes.digest), (grown, _) -> array_append(grown, {_PARENTS_SQL}))"
