"""Merkle manifest for a dataset, with one root hash covering all rows and a short inclusion proof per row.

Each row is a leaf. A group's leaves, ordered by ``doc_id``, hash to its *subroot*, and the subroots, ordered by group,
hash to the *root*. Both kinds of tree are stored using ``hash_trees``. Leaves are ranked without collecting a group
into a single task, so there is no limit on group size or group count.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.frames import aggregate, with_columns, salted_lookup_join, select
from barloom.functions.ranking import partition_by_range, with_positions
from barloom.llm.hash_trees import (
    STRIDE,
    MerkleForest,
    root_from_proof,
    find_mismatched_rows,
)
from barloom.session import materialize
from barloom.sources.files import SharedPath

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 length>:<text>``, or ``-`` if null."""
    values = (F.col(f"`{name}`").cast("string") for name in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")
        )
        for x in values
    )
    return F.sha2(F.concat(*encoded), 256)


def verify_proof(
    root: str, proof_col: str = "proof", fields: Sequence[str] = FIELDS
) -> Column:
    """Check that a row's ``fields`` and the proof in ``proof_col`` hash to a trusted ``root``.

    The result is false if the proof is null. Verification requires neither the manifest nor a shuffle.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], node, step["after"]), 256)

    return F.coalesce(
        F.aggregate(F.col(f"`{proof_col}`"), leaf_digest(fields), hash_parent) == root,
        F.lit(False),
    )


class Manifest:
    """A Merkle manifest stored in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        path = SharedPath(spark, folder)
        self.documents = MerkleForest(path / "documents")
        self.groups = MerkleForest(path / "groups")
        self._fields = path / "fields.json"

    def write(
        self,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        group_col: str = "lang",
        stride: int = STRIDE,
    ) -> Manifest:
        """Hash each row's ``fields`` and store every ``stride``-th tree level. The folder must not contain a manifest.

        Texts of any length are hashed map-side, so only digests are shuffled. Null and empty values hash differently in
        every field. Groups are ordered by their UTF-8 bytes, and null groups and null ids sort first. Rows with the
        same id become separate leaves, ordered by digest. Other columns are ignored. Empty input produces a manifest
        with no root or proofs.
        """
        tree_key = F.coalesce(
            F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")
        )
        hashed = materialize(
            docs.select(
                tree_key.alias("tree"), "doc_id", leaf_digest(fields).alias("digest")
            ),
            "leaves",
        )
        subroots = self.documents.write(
            _with_leaf_positions(hashed, "doc_id", "digest"), stride
        ).roots()
        self.groups.write(
            _with_leaf_positions(
                select(subroots, "digest", member="tree", tree="''"), "member"
            ),
            stride,
        )
        self._fields.write_text(json.dumps(list(fields)))
        return self

    def root(self) -> str | None:
        """Return the root hash of the dataset."""
        return self.groups.roots().agg(F.min("digest")).first()[0]

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

        Proofs use the format expected by ``hash_trees.root_from_proof``. If ``ids`` is given, proofs are generated only
        for those ids, and only the subtrees containing their leaves are rebuilt.
        """
        leaves = self.documents.level(0)
        requested_leaves = (
            None
            if ids is None
            else materialize(leaves.join(ids, "doc_id", "left_semi"), "wanted-leaves")
        )
        return self._proven(leaves, requested_leaves)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with the root recomputed from each row in ``docs`` (``folded_root``) and ``verified``.

        Each leaf is matched to a row with the same digest, falling back to the row with the same id and the smallest
        digest. If no row matches, ``folded_root`` is null. Rows are joined to leaves before the proofs are built, so
        proofs are never shuffled.
        """
        row_digests = materialize(self._claims(docs), "claims")
        digests_by_id = aggregate(
            with_columns(row_digests, id="struct(doc_id)"),
            ["id"],
            smallest="min(digest)",
            largest="max(digest)",
        )
        digests_by_id = materialize(digests_by_id, "claims-by-id")
        conflicts = (
            with_columns(row_digests, id="struct(doc_id)")
            .distinct()
            .join(digests_by_id.filter("smallest < largest"), "id", "semi")
        )
        leaves = salted_lookup_join(
            with_columns(self.documents.level(0), id="struct(doc_id)"),
            digests_by_id.drop("largest"),
            ["id"],
        )
        leaves = leaves.join(
            materialize(select(conflicts, "digest", same="digest"), "contested"),
            "digest",
            "left",
        )
        leaves = select(
            leaves,
            "tree",
            "width",
            "place",
            "digest",
            "doc_id",
            claimed="coalesce(same, smallest)",
        )
        recomputed = with_columns(
            self._proven(leaves, None, "claimed"),
            folded_root=root_from_proof("claimed", "proof"),
        ).drop("claimed")
        return with_columns(recomputed, verified="folded_root <=> root")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``digest`` of rows added or changed since the manifest was written."""
        return (
            self._claims(docs)
            .distinct()
            .join(self.documents.level(0).select("digest").distinct(), "digest", "anti")
        )

    def damage(self) -> DataFrame:
        """Check the manifest for corruption, returning a row per subtree whose stored and recomputed roots differ.

        One corrupt leaf invalidates every proof in its subtree, which an audit cannot distinguish from changed
        documents. Each row identifies a subtree root by ``forest``, ``tree``, ``height`` and ``place``. Height 0 in the
        ``groups`` forest means the two forests disagree on a document tree's subroot. A valid manifest returns no rows.
        """
        mismatched_subroots = find_mismatched_rows(
            self.documents.roots(),
            select(self.groups.level(0), "digest", tree="member"),
        )
        group_errors = (
            select(mismatched_subroots, "tree", height="0", place="bigint(NULL)")
            .distinct()
            .union(self.groups.damaged())
        )
        return with_columns(self.documents.damaged(), forest="'documents'").union(
            with_columns(group_errors, forest="'groups'")
        )

    def _claims(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            "doc_id", leaf_digest(json.loads(self._fields.read_text())).alias("digest")
        )

    def _proven(
        self, leaves: DataFrame, requested_leaves: DataFrame | None, *extra_cols: str
    ) -> DataFrame:
        dataset_root = select(
            self.groups.roots(), "tree", root="digest", proof=_EMPTY_PROOF
        )
        group_proofs = self.groups.proofs(self.groups.level(0), dataset_root)
        subroot_proofs = select(
            group_proofs, "root", "proof", tree="member", subroot="digest"
        )
        leaf_proofs = self.documents.proofs(
            leaves, subroot_proofs, requested_leaves
        ).withColumnRenamed("digest", "leaf")
        return leaf_proofs.select(
            "doc_id", "leaf", "subroot", "root", "proof", *extra_cols
        )


def _with_leaf_positions(leaves: DataFrame, *order_cols: str) -> DataFrame:
    ranked = with_positions(
        partition_by_range(leaves, ["tree"], order_cols), ["tree"], order_cols
    )
    return select(ranked, *leaves.columns, place="position - 1", width="group_size")
