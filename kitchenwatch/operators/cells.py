"""A k-d tree and the local search run by each task of the nearest-neighbour search."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_POINTS = 96
# Sized so that the differences between a query batch and a block fit in the CPU cache.
QUERY_BATCH_SIZE = 32


@dataclass
class KDNode:
    """A k-d tree node: either a leaf with a cell ID, or a threshold split with two children.

    Points have one more coordinate than the bounding box. The last one is a random salt that is
    excluded from distances and only serves to spread identical points over several cells.
    """

    low: np.ndarray
    high: np.ndarray
    cell: int = -1
    axis: int = -1
    threshold: float = 0.0
    halves: tuple[KDNode, ...] = ()

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell ID of each point."""
        axes, thresholds, left_children, cells = self._layout
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[cells[nodes[rows]] < 0]):
            node = nodes[rows]
            nodes[rows] = left_children[node] + ~(
                points[rows, axes[node]] <= thresholds[node]
            )
        return cells[nodes].astype(np.int32)

    @cached_property
    def _layout(self) -> list[np.ndarray]:
        """Arrays of each node's axis, threshold, left child and cell, for vectorized traversal."""
        nodes, rows = [self], []
        for node in nodes:
            rows.append((node.axis, node.threshold, len(nodes), node.cell))
            nodes.extend(node.halves)
        return [np.array(column) for column in zip(*rows)]

    def visits(
        self, points: np.ndarray, sq_radii: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the ``rows`` whose squared distance to it is below ``sq_radii``."""
        positions = points[rows, :-1]
        deltas = positions - np.minimum(np.maximum(positions, self.low), self.high)
        rows = rows[np.einsum("ij,ij->i", deltas, deltas) < sq_radii[rows]]
        if len(rows) and not self.halves:
            yield self.cell, rows
        elif len(rows):
            for child in self.halves:
                yield from child.visits(points, sq_radii, rows)


def build_kd_tree(points: np.ndarray, leaf_size: int, fill_space: bool) -> KDNode:
    """Split ``points`` along the highest-variance axis until no cell exceeds ``leaf_size``.

    With ``fill_space`` the cells cover the whole space, which is required if the points are a
    sample. Otherwise each node gets a tight bounding box, which improves pruning.
    """
    cell_ids = count()

    def build(subset: np.ndarray, low: np.ndarray, high: np.ndarray) -> KDNode:
        mins = subset.min(axis=0)
        maxes = subset.max(axis=0)
        node = (
            KDNode(low[:-1], high[:-1]) if fill_space else KDNode(mins[:-1], maxes[:-1])
        )
        varying_axes = np.flatnonzero(mins < maxes)
        if len(subset) <= leaf_size or not len(varying_axes):
            node.cell = next(cell_ids)
            return node
        stddevs = np.append(subset[:, :-1].std(axis=0), -1.0)
        node.axis = int(varying_axes[np.argmax(stddevs[varying_axes])])
        values = np.sort(subset[:, node.axis])
        splits = np.flatnonzero(values[:-1] < values[1:])
        below, above = values[
            splits[np.argmin(np.abs(2 * splits + 2 - len(values)))] :
        ][:2]
        node.threshold = min(below / 2 + above / 2, np.nextafter(above, below))
        is_left = subset[:, node.axis] <= node.threshold
        is_axis = np.arange(len(low)) == node.axis
        node.halves = (
            build(subset[is_left], low, np.where(is_axis, node.threshold, high)),
            build(subset[~is_left], np.where(is_axis, node.threshold, low), high),
        )
        return node

    unbounded = np.full(points.shape[1], np.inf)
    return build(points, -unbounded, unbounded)


def _squared_distances(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances from coordinate differences.

    The usual matrix product loses precision for small distances between large category codes.
    """
    queries, targets = (
        np.ascontiguousarray(points[:, :-1]) for points in (queries, targets)
    )
    distances = np.empty((len(queries), len(targets)))
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        differences = np.repeat(queries[batch, None], len(targets), axis=1)
        differences -= targets
        np.einsum("ijk,ijk->ij", differences, differences, out=distances[batch])
    return distances


def _k_smallest_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest distances, ordered by distance then index."""
    # Distances sort like their uint64 bit patterns, which leave room for a sentinel above infinity.
    remaining = distances.view(np.uint64).copy()
    rows = np.arange(len(distances))
    indices = np.empty((len(distances), k), np.int64)
    for rank_indices in indices.T:
        rank_indices[:] = remaining.argmin(axis=1)
        remaining[rows, rank_indices] = 2**64 - 1
    return indices


def search_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    sq_radii: np.ndarray,
    target_ids: np.ndarray,
    targets: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest targets within its squared radius, excluding self-matches.

    Returns their indices and squared distances, nearest first. Missing neighbours have index -1.
    """
    nearest = np.full((len(queries), k), -1)
    distances = np.repeat(sq_radii[:, None], k, axis=1)
    if not len(queries):
        return nearest, distances
    tree = build_kd_tree(targets, BLOCK_POINTS, fill_space=False)
    blocks = _group_rows_by_cell(tree.locate(targets))

    def search_block(block: int, query_rows: np.ndarray) -> None:
        for start in range(0, len(query_rows), 8 * BLOCK_POINTS):
            rows = query_rows[start : start + 8 * BLOCK_POINTS]
            target_rows = blocks[block]
            pairwise = _squared_distances(queries[rows], targets[target_rows])
            pairwise[query_ids[rows, None] == target_ids[target_rows]] = np.inf
            merged_distances = np.hstack([distances[rows], pairwise])
            candidates = np.hstack(
                [nearest[rows], np.broadcast_to(target_rows, pairwise.shape)]
            )
            top_k = _k_smallest_indices(merged_distances, k)
            distances[rows] = np.take_along_axis(merged_distances, top_k, axis=1)
            nearest[rows] = np.take_along_axis(candidates, top_k, axis=1)

    # Search each query's own block first, since the neighbours found there prune most other blocks.
    query_blocks = tree.locate(queries)
    for block, rows in _group_rows_by_cell(query_blocks).items():
        search_block(block, rows)
    for block, rows in tree.visits(queries, distances[:, -1], np.arange(len(queries))):
        search_block(block, rows[query_blocks[rows] != block])
    return nearest, distances


def _group_rows_by_cell(cells: np.ndarray) -> dict[int, np.ndarray]:
    rows = np.argsort(cells, kind="stable")
    cell_ids, offsets = np.unique(cells[rows], return_index=True)
    return dict(zip(cell_ids.tolist(), np.split(rows, offsets[1:])))
