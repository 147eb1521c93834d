"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import Batches
from barloom.llm.tables import materialize_compacted


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest id reachable over the ``left``/``right`` edges.

    The smallest node of a component has no output row. Each iteration contracts the edges within each partition, before
    and after a shuffle, then points each node at its grandparent (pointer jumping). Edges are partitioned by their
    larger endpoint to avoid skew from the many edges to the root of a giant component. Each iteration is materialized
    to shared storage so that it survives executor loss.
    """
    edges_df = pairs_df.filter("left <> right").selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS parent"
    )
    edges_df = _contract_edges(edges_df)
    while True:
        edges_df = materialize_compacted(
            _contract_edges(edges_df.repartition("node")), "components"
        )
        if _is_star_forest(edges_df):
            return edges_df.selectExpr("node", "parent AS component")
        parents_df = edges_df.filter("at_home").selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        joined_df = _contract_edges(edges_df).join(parents_df, "parent", "left")
        edges_df = joined_df.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.mapInArrow(
        _contract_partition, "node long, parent long, at_home boolean"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(node AS id, 1 AS is_child), struct(parent AS id, 0 AS is_child)))"
    )
    return (
        endpoints_df.groupBy("id")
        .agg(F.expr("max(is_child) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _contract_partition(batches: Batches) -> Batches:
    """Point every node at the smallest id reachable within this partition.

    ``at_home`` marks ids found in the input's ``node`` column. When the input is partitioned by ``node``, it is true
    for at most one row per node.
    """
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list)
    ids, endpoint_indices = np.unique(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    children, parents = endpoint_indices.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[children] != root[parents]).any():
        np.minimum.at(
            root,
            np.maximum(root[children], root[parents]),
            np.minimum(root[children], root[parents]),
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = np.bincount(children, minlength=len(ids)) > 0
    yield pa.record_batch(
        {"node": ids, "parent": ids[root], "at_home": is_child}
    ).filter(pa.array(ids[root] != ids))
