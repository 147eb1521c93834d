"""Nearest-centroid assignment for a batch of integer points, using a dual-tree traversal of two k-d trees.

A (point node, centroid node) pair is pruned when the minimum distance between their bounding boxes exceeds the maximum
distance from the point node to another centroid node (Gray and Moore, 2001). A point node with one remaining candidate
is assigned in bulk using its cached sums (Pelleg and Moore, 1999). All arithmetic uses integers and pairs that could
tie are never pruned, so the result exactly matches a brute-force search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from barloom.llm.batches import positions_in_segments

LEAF_SIZE = 8

_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class KdTree:
    """A balanced k-d tree in which node k has children 2k + 1 and 2k + 2, and all leaves are at the same ``depth``.

    Each node covers ``counts`` points of ``order``, beginning at offset ``starts``. ``low`` and ``high`` define its
    bounding box, and ``sums`` caches the sum of its points.
    """

    depth: int
    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> KdTree:
        """Build a tree by median splits on each node's widest axis, never splitting below ``leaf_size`` points."""
        depth = max((len(points) // leaf_size).bit_length() - 1, 0)
        order = np.arange(len(points))
        levels = []
        for level in range(depth + 1):
            offsets, ordered_points = (
                np.arange(2**level + 1) * len(points) >> level,
                points[order],
            )
            starts, counts = offsets[:-1], np.diff(offsets)
            low, high, sums = (
                ufunc.reduceat(ordered_points, starts)
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            levels.append((starts, counts, low, high, sums))
            if level < depth:
                nodes = np.repeat(np.arange(2**level), counts)
                split_coords = ordered_points[
                    np.arange(len(ordered_points)), (high - low).argmax(axis=1)[nodes]
                ]
                order = order[
                    np.argsort(nodes * (np.ptp(split_coords) + 1) + split_coords)
                ]
        return cls(depth, order, *map(np.concatenate, zip(*levels)))

    def members(
        self, nodes: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the point indices in ``nodes``, and the per-node ``values`` repeated for each point."""
        counts = self.counts[nodes]
        return self.order[
            np.repeat(self.starts[nodes], counts) + positions_in_segments(counts)
        ], np.repeat(values, counts)


@dataclass(frozen=True)
class Assignment:
    """Nearest centroids of ``points``, stored per node for ``whole_nodes`` and per point for ``loose_points``."""

    points: np.ndarray
    tree: KdTree
    whole_nodes: np.ndarray
    node_entries: np.ndarray
    loose_points: np.ndarray
    point_entries: np.ndarray

    def nearest(self) -> np.ndarray:
        """Return the index of the nearest centroid for each point."""
        labels = np.empty(len(self.points), np.int64)
        member_ids, member_labels = self.tree.members(
            self.whole_nodes, self.node_entries
        )
        labels[member_ids], labels[self.loose_points] = (
            member_labels,
            self.point_entries,
        )
        return labels

    def add_to(self, counts: np.ndarray, sums: np.ndarray) -> None:
        """Accumulate per-centroid point counts and sums in place, using cached totals for bulk-assigned nodes."""
        np.add.at(counts, self.node_entries, self.tree.counts[self.whole_nodes])
        np.add.at(sums, self.node_entries, self.tree.sums[self.whole_nodes])
        np.add.at(counts, self.point_entries, 1)
        np.add.at(sums, self.point_entries, self.points[self.loose_points])


def assign(
    points: np.ndarray, centroids: np.ndarray, leaf_size: int = LEAF_SIZE
) -> Assignment:
    """Assign each point to its nearest centroid by squared Euclidean distance, breaking ties by lowest index."""
    unique_centroids, first_indices = np.unique(centroids, axis=0, return_index=True)
    tree = KdTree.of(points, leaf_size)
    centroid_tree = KdTree.of(unique_centroids, 1)
    nodes = centroid_nodes = np.zeros(1, np.int64)
    node_assignments = []
    for level in range(max(tree.depth, centroid_tree.depth) + 1):
        nodes, centroid_nodes = _prune_node_pairs(
            tree, nodes, centroid_tree, centroid_nodes
        )
        has_one_candidate = (
            np.bincount(nodes, centroid_tree.counts[centroid_nodes])[nodes] == 1
        )
        node_assignments.append(
            centroid_tree.members(
                centroid_nodes[has_one_candidate], nodes[has_one_candidate]
            )
        )
        nodes = nodes[~has_one_candidate]
        centroid_nodes = centroid_nodes[~has_one_candidate]
        if level < tree.depth:
            nodes = _children(nodes)
            centroid_nodes = np.repeat(centroid_nodes, 2)
        if level < centroid_tree.depth:
            nodes = np.repeat(nodes, 2)
            centroid_nodes = _children(centroid_nodes)
    node_centroids, assigned_nodes = map(np.concatenate, zip(*node_assignments))

    candidates, leaves = centroid_tree.members(centroid_nodes, nodes)
    point_ids, candidates = tree.members(leaves, first_indices[candidates])
    distances = squared_norms(points[point_ids] - centroids[candidates])
    is_nearest = distances == _group_min(point_ids, distances)
    point_ids = point_ids[is_nearest]
    candidates = candidates[is_nearest]
    is_first = candidates == _group_min(point_ids, candidates)
    return Assignment(
        points,
        tree,
        assigned_nodes,
        first_indices[node_centroids],
        point_ids[is_first],
        candidates[is_first],
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def _prune_node_pairs(
    tree: KdTree, nodes: np.ndarray, centroid_tree: KdTree, centroid_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the node pairs in which some centroid could be the nearest to some point."""
    gap_below = tree.low[nodes] - centroid_tree.high[centroid_nodes]
    gap_above = centroid_tree.low[centroid_nodes] - tree.high[nodes]
    min_dist = squared_norms(np.maximum(gap_below, gap_above).clip(0))
    max_dist = squared_norms(np.minimum(gap_below, gap_above))
    is_candidate = min_dist <= _group_min(nodes, max_dist)
    return nodes[is_candidate], centroid_nodes[is_candidate]


def _group_min(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element of ``values``."""
    minima = np.full(groups.max(initial=0) + 1, _MAX_DISTANCE)
    np.minimum.at(minima, groups, values)
    return minima[groups]


def _children(nodes: np.ndarray) -> np.ndarray:
    return (2 * nodes[:, None] + [1, 2]).ravel()
