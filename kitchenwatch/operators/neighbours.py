"""Exact k-nearest neighbours by Euclidean distance, without comparing all pairs.

1. A k-d tree built from a sample partitions space into cells with similar point counts, regardless
   of density. If one level cannot make the cells small enough, the executors subdivide each one.
2. Points are shuffled by cell, and each finds its nearest neighbours within its own cell.
3. A point also queries every other cell that is closer than its k-th neighbour. A cell with many
   queries is salted: its points are replicated, and the queries are spread across the replicas.
4. Each point's candidates are merged, and the k nearest are its exact neighbours.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from kitchenwatch.functions.numeric import deterministic_uniform
from kitchenwatch.operators.cells import KDNode, build_kd_tree, search_nearest
from kitchenwatch.operators.skew import lookup_join
from kitchenwatch.runtime import stage, task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_POINTS = 4_096
SAMPLED_POINTS_PER_CELL = 16
# Approximate maximum number of cells per tree, which bounds the size of the tree and its sample.
MAX_SPLIT = 4_096
MAX_QUERIES_PER_TASK = 32_768

_RESULT_SCHEMA = "id bigint, found array<struct<distance double, neighbour_id bigint>>"
_LOCAL_RESULT_SCHEMA = f"{_RESULT_SCHEMA}, point array<double>, cell bigint, reach double, near array<bigint>"
# Child cell IDs start at the parent ID times this multiplier, which spreads them over all 64 bits.
_PART_HASH_MULTIPLIER = 6_364_136_223_846_793_005

# Maps a partition tree and a table to parallel arrays of row indices and cell IDs in that tree.
_Router = Callable[[KDNode, pa.Table], tuple[np.ndarray, np.ndarray]]


def nearest_neighbours(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    k: int,
    wanted: Column | None = None,
    cell_points: int = CELL_POINTS,
    max_split: int = MAX_SPLIT,
    max_visitors: int = MAX_QUERIES_PER_TASK,
) -> DataFrame:
    """Explode `neighbour_lists` into rows of ``(id_col, nearness, neighbour_id, distance)``."""
    lists_df = neighbour_lists(
        df, id_col, columns, k, wanted, cell_points, max_split, max_visitors
    )
    return lists_df.select(
        id_col, posexplode("neighbours").alias("_place", "_found")
    ).select(
        id_col,
        (col("_place") + 1).alias("nearness"),
        "_found.neighbour_id",
        "_found.distance",
    )


def neighbour_lists(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    k: int,
    wanted: Column | None = None,
    cell_points: int = CELL_POINTS,
    max_split: int = MAX_SPLIT,
    max_visitors: int = MAX_QUERIES_PER_TASK,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each row, excluding the row itself.

    The ``neighbours`` column is an array of ``(distance, neighbour_id)`` in ascending order.

    ``id_col`` is a unique integer column. Only rows matching ``wanted`` get neighbours, though any
    row can be one. ``df`` is read several times, so it should be materialized. The result does not
    depend on row order or partitioning. At any input size, a task holds about ``cell_points``
    candidate points and ``max_visitors`` queries from other cells at a time.
    """
    axes = [f"axis_{i}" for i in range(len(columns))]
    tiebreak = deterministic_uniform(
        col("id").cast(df.select(id_col).schema[0].dataType), 0, "tie"
    )

    def pack_point(rows: DataFrame) -> DataFrame:
        return rows.withColumn("point", array(*axes, tiebreak)).drop(*axes)

    def unpack_point(rows: DataFrame) -> DataFrame:
        # Columns compress better than an array, and the tiebreak can be recomputed from the ID.
        coordinates = {axis: col("point")[i] for i, axis in enumerate(axes)}
        return rows.withColumns(coordinates).drop("point")

    points_df = df.select(
        col(id_col).cast("bigint").alias("id"),
        *[col(name).cast("double").alias(axis) for name, axis in zip(columns, axes)],
        (lit(True) if wanted is None else wanted).alias("wanted"),
    ).transform(pack_point)
    rows = points_df.count()
    partitioner = _SpatialPartitioner.of(
        points_df, rows, len(columns), cell_points, max_split, max_visitors
    )
    grid = partitioner.grid
    num_tasks = min(task_count(df.sparkSession), 1 + 2 * rows // cell_points)

    def repartition_and_group(located_df: DataFrame, *keys: str) -> GroupedData:
        # The search is CPU-heavy for its input size, so small partitions must not be coalesced.
        shuffled_df = unpack_point(located_df.toDF(*located_df.columns)).repartition(
            num_tasks, *keys
        )
        return pack_point(shuffled_df).groupBy(*keys)

    searched_df = repartition_and_group(
        partitioner.locate(points_df), "cell"
    ).applyInArrow(
        lambda members: _search_own_cell(members, grid, k), _LOCAL_RESULT_SCHEMA
    )
    local_df = pack_point(stage(unpack_point(searched_df)))
    nearby_df = local_df.select(
        "id", "point", "reach", col("cell").alias("home"), explode("near").alias("cell")
    )
    queries_df = partitioner.descend(nearby_df, _route_to_nearby_cells).where(
        col("cell") != col("home")
    )
    queries_df, candidates_df = _salt_hot_cells(
        queries_df, local_df.select("id", "point", "cell"), max_visitors
    )
    cross_cell_df = (
        repartition_and_group(queries_df, "cell", "copy")
        .cogroup(repartition_and_group(candidates_df, "cell", "copy"))
        .applyInArrow(
            lambda seekers, members: _search_abroad(seekers, members, k), _RESULT_SCHEMA
        )
    )
    nearest = F.slice(sort_array(flatten(collect_list("found"))), 1, k)
    return (
        cross_cell_df.unionByName(local_df.select("id", "found"))
        .where(F.size("found") > 0)
        .groupBy(col("id").alias(id_col))
        .agg(nearest.alias("neighbours"))
    )


@dataclass(frozen=True)
class _SpatialPartitioner:
    """A top-level k-d tree that partitions space, with optional levels of refinement.

    Each refinement pairs a table of pickled subtrees (``division``), one per ``cell`` of the
    previous level, with the number of salt buckets that such a cell's rows are spread across.
    """

    grid: KDNode
    refinements: tuple[tuple[DataFrame, int], ...] = ()

    @classmethod
    def of(
        cls,
        points_df: DataFrame,
        rows: int,
        dimensions: int,
        cell_points: int,
        max_split: int,
        rows_per_group: int,
    ) -> _SpatialPartitioner:
        cell_sizes = [cell_points]
        while rows > cell_sizes[0] * max_split:
            cell_sizes.insert(0, cell_sizes[0] * max_split)

        def sample_points(size: int) -> DataFrame:
            # Each sample is a superset of the previous one, so no cell is empty.
            return points_df.where(
                deterministic_uniform("id", 0, "grid") < SAMPLED_POINTS_PER_CELL / size
            )

        def build_subtree(members: pa.Table) -> pa.Table:
            pickled_tree = cloudpickle.dumps(_build_partition_tree(members, dimensions))
            return pa.table({"cell": members["cell"][:1], "division": [pickled_tree]})

        partitioner = cls(
            _build_partition_tree(sample_points(cell_sizes[0]).toArrow(), dimensions)
        )
        for coarse_size, fine_size in zip(cell_sizes, cell_sizes[1:]):
            by_cell = partitioner.locate(sample_points(fine_size)).groupBy("cell")
            subtrees_df = stage(
                by_cell.applyInArrow(build_subtree, "cell bigint, division binary")
            )
            refinement = subtrees_df, math.ceil(coarse_size / rows_per_group)
            partitioner = replace(
                partitioner, refinements=(*partitioner.refinements, refinement)
            )
        return partitioner

    def locate(self, points_df: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each point."""
        grid = self.grid

        @arrow_udf("bigint")
        def find_cell(point: pa.Array) -> pa.Array:
            return pa.array(grid.locate(_to_matrix(point)), pa.int64())

        return self.descend(
            points_df.withColumn("cell", find_cell("point")), _route_to_own_cells
        )

    def descend(self, rows: DataFrame, router: _Router) -> DataFrame:
        """Route rows from their top-level ``cell`` to cells of the finest level."""

        def route_group(group: pa.Table, cell: pa.Table) -> pa.Table:
            if not len(group):
                return group
            row_indices, subcells = router(
                cloudpickle.loads(cell["division"][0].as_py()), group
            )
            cell_ids = cell["cell"].to_numpy() * _PART_HASH_MULTIPLIER + subcells
            return (
                group.take(row_indices)
                .drop_columns("cell")
                .append_column("cell", [cell_ids])
            )

        for subtrees_df, copies in self.refinements:
            salted_df = _assign_salt(rows, lit(copies))
            replicated_df = _replicate_rows(subtrees_df, lit(copies))
            cogrouped = salted_df.groupBy("cell", "copy").cogroup(
                replicated_df.groupBy("cell", "copy")
            )
            rows = stage(
                cogrouped.applyInArrow(route_group, salted_df.schema.toNullable()).drop(
                    "copy"
                )
            )
        return rows


def _salt_hot_cells(
    queries_df: DataFrame, candidates_df: DataFrame, max_visitors: int
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``copy``: one bucket per query, with candidates replicated to all."""
    copies = ceil(count("*") / max_visitors).alias("copies")
    hot_cells_df = queries_df.groupBy("cell").agg(copies).where(col("copies") > 1)
    if not hot_cells_df.count():
        return _assign_salt(queries_df, lit(1)), _replicate_rows(candidates_df, lit(1))
    hot_cells_df, copies = stage(hot_cells_df), coalesce("copies", lit(1))
    queries_df, candidates_df = (
        lookup_join(df, hot_cells_df, "cell") for df in (queries_df, candidates_df)
    )
    return _assign_salt(queries_df, copies), _replicate_rows(candidates_df, copies)


def _assign_salt(rows: DataFrame, copies: Column) -> DataFrame:
    return rows.withColumn("copy", pmod(xxhash64("id"), copies))


def _replicate_rows(rows: DataFrame, copies: Column) -> DataFrame:
    return rows.withColumn("copy", explode(sequence(lit(0).cast("bigint"), copies - 1)))


def _build_partition_tree(sample: pa.Table, dimensions: int) -> KDNode:
    coordinates = (
        _unpack_sorted(sample)[2] if len(sample) else np.zeros((1, dimensions + 1))
    )
    return build_kd_tree(coordinates, SAMPLED_POINTS_PER_CELL, fill_space=True)


def _route_to_own_cells(
    division: KDNode, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(rows)), division.locate(
        _to_matrix(rows["point"].combine_chunks())
    )


def _route_to_nearby_cells(
    division: KDNode, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    points = _to_matrix(rows["point"].combine_chunks())
    sq_radii = rows["reach"].to_numpy()
    rows_by_cell = dict(division.visits(points, sq_radii, np.arange(len(rows))))
    cell_ids = np.repeat(
        np.fromiter(rows_by_cell, np.int64),
        np.fromiter(map(len, rows_by_cell.values()), np.int64),
    )
    return np.concatenate([np.zeros(0, np.int64), *rows_by_cell.values()]), cell_ids


def _search_own_cell(members: pa.Table, grid: KDNode, k: int) -> pa.Table:
    members, ids, points = _unpack_sorted(members)
    query_idx = np.flatnonzero(members["wanted"].to_numpy())
    nearest = np.full((len(ids), k), -1)
    sq_distances = np.zeros((len(ids), k))
    nearest[query_idx], sq_distances[query_idx] = search_nearest(
        ids[query_idx],
        points[query_idx],
        np.full(len(query_idx), np.inf),
        ids,
        points,
        k,
    )
    result = members.select(["id", "point", "cell"]).append_column(
        "reach", [sq_distances[:, -1]]
    )
    row_indices, cell_ids = _route_to_nearby_cells(grid, result)
    offsets = np.append(0, np.bincount(row_indices, minlength=len(ids)).cumsum())
    nearby_cells = pa.ListArray.from_arrays(
        offsets, cell_ids[np.argsort(row_indices, kind="stable")]
    )
    neighbours = _to_neighbour_lists(ids, nearest, sq_distances)
    return result.append_column("near", nearby_cells).append_column("found", neighbours)


def _search_abroad(seekers: pa.Table, members: pa.Table, k: int) -> pa.Table:
    seekers, query_ids, query_points = _unpack_sorted(seekers)
    _, ids, points = _unpack_sorted(members)
    sq_radii = seekers["reach"].to_numpy()
    nearest, sq_distances = search_nearest(
        query_ids, query_points, sq_radii, ids, points, k
    )
    return pa.table(
        {"id": query_ids, "found": _to_neighbour_lists(ids, nearest, sq_distances)}
    )


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1 if len(points) else 0)


def _unpack_sorted(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the table, its IDs and its points, sorted by ID for deterministic tie-breaking."""
    table = table.sort_by("id")
    return table, table["id"].to_numpy(), _to_matrix(table["point"].combine_chunks())


def _to_neighbour_lists(
    member_ids: np.ndarray, nearest: np.ndarray, sq_distances: np.ndarray
) -> pa.Array:
    is_valid = nearest >= 0
    pairs = pa.StructArray.from_arrays(
        [np.sqrt(sq_distances[is_valid]), member_ids[nearest[is_valid]]],
        ["distance", "neighbour_id"],
    )
    return pa.ListArray.from_arrays(np.append(0, is_valid.sum(axis=1).cumsum()), pairs)
