"""Partition a mixed numeric and categorical feature space into any number of cells with similar point counts.

The splits form a k-d tree stored in tables, one per layer of a few levels (``Cells.storeys``). Each
row holds the subtree that subdivides one cell. Points traverse the tree with one join per layer, or
in a single step if the whole tree is small enough to broadcast.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    row_number,
    size,
    zeroifnull,
)

from aftercare.functions.randomness import seeded_uniform
from aftercare.operators.blocks import to_matrix
from aftercare.operators.joins import lookup_join_materialised
from aftercare.sources.storage import materialise

MISMATCH_COST = 2.0
POINTS_PER_CELL = 512
SAMPLE_PER_CELL = 32
LEVELS_PER_STOREY = 6
MAX_BROADCAST_CUTS = 2_000_000


@dataclass(frozen=True)
class Cells:
    """A k-d tree with cells numbered in heap order from 1. Subtree node n tests ``vector[axis[n]] <= cut[n]``."""

    storeys: list[DataFrame]
    n_numbers: int

    @classmethod
    def around(cls, points: DataFrame, n_numbers: int) -> "Cells":
        """Build the tree from points with ``id`` and ``vector``. Each subtree is fitted on a sample of its own cell."""
        n_points = max(points.count(), 1)
        tree = cls([], n_numbers)
        depth = (max(n_points // POINTS_PER_CELL, 1) - 1).bit_length()
        for levels in batched(range(1, depth + 1), LEVELS_PER_STOREY):
            sample = tree.locate(
                points.filter(
                    seeded_uniform("id", "cells")
                    < (SAMPLE_PER_CELL << levels[-1]) / n_points
                )
            )
            tree = cls(
                [*tree.storeys, _build_subtrees(sample, n_numbers, len(levels))],
                n_numbers,
            )
        return tree

    def locate(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column identifying the cell that contains each point."""
        # Every other cell is at a distance of at least 1, so only the containing cell matches.
        radius = lit(0.5)
        if self._broadcast is None:
            return self._descend(points.withColumn("radius", radius), None).drop(
                "radius", "gap"
            )
        return points.withColumn("cell", self._closest_cells(radius, range(1))[0])

    def nearby(self, points: DataFrame, n_cells: int) -> DataFrame:
        """Return points that have other cells within their ``radius``, listing the ``n_cells`` closest in ``cells``."""
        passthrough_cols = [
            name for name in points.columns if name not in ("cell", "radius")
        ]
        if self._broadcast is None:
            matches = self._descend(points, n_cells + 1).filter("gap > 0")
            return matches.groupBy(*passthrough_cols).agg(
                collect_list("cell").alias("cells")
            )
        neighbour_cells = self._closest_cells(col("radius"), range(1, n_cells + 1))
        return points.select(*passthrough_cols, neighbour_cells.alias("cells")).filter(
            size("cells") > 0
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        """A broadcast of each layer's sorted cell IDs, axes and thresholds, or None if there are no splits or too many."""
        n_splits = sum(
            layer.agg(zeroifnull(F.sum(size("cut")))).first()[0]
            for layer in self.storeys
        )
        if not 0 < n_splits <= MAX_BROADCAST_CUTS:
            return None
        tables = [layer.toArrow().sort_by("cell") for layer in self.storeys]
        arrays = [
            (
                np.asarray(table["cell"]),
                to_matrix(table["axis"]),
                to_matrix(table["cut"]),
            )
            for table in tables
        ]
        return self.storeys[0].sparkSession.sparkContext.broadcast(arrays)

    def _closest_cells(self, radius: Column, ranks: range) -> Column:
        """Return the cells within ``radius`` whose distance rank is in ``ranks``. The containing cell has rank 0."""
        broadcast_layers = self._broadcast
        n_numbers = self.n_numbers

        @arrow_udf("array<bigint>")
        def closest_cells(vector: pa.Array, radius: pa.Array) -> pa.Array:
            vectors = to_matrix(vector)
            radius = np.asarray(radius)
            row = np.arange(len(radius))
            cell = np.ones(len(radius), np.int64)
            distance = np.zeros(len(radius))
            for cell_ids, axes, thresholds in broadcast_layers.value:
                parent_index, leaf, leaf_distance = _find_leaves_within_radius(
                    vectors[row],
                    radius[row],
                    cell_ids.searchsorted(cell),
                    axes,
                    thresholds,
                    n_numbers,
                )
                row = row[parent_index]
                cell = cell[parent_index] * axes.shape[1] + leaf
                distance = np.maximum(distance[parent_index], leaf_distance)
                rank = np.arange(len(row)) - row.searchsorted(row)
                closest = np.lexsort([cell, distance, row])[rank < ranks.stop]
                row = row[closest]
                cell = cell[closest]
                distance = distance[closest]
            in_rank_range = np.arange(len(row)) - row.searchsorted(row) >= ranks.start
            return pa.ListArray.from_arrays(
                row[in_rank_range].searchsorted(np.arange(len(radius) + 1)),
                cell[in_rank_range],
            )

        return closest_cells.asNondeterministic()("vector", radius)

    def _descend(self, points: DataFrame, n_closest: int | None) -> DataFrame:
        n_numbers = self.n_numbers

        @arrow_udf("array<struct<leaf: bigint, gap: double>>")
        def leaves_within(
            vector: pa.Array, radius: pa.Array, axis: pa.Array, threshold: pa.Array
        ) -> pa.Array:
            subtrees = np.arange(len(radius)), to_matrix(axis), to_matrix(threshold)
            row, leaf, distance = _find_leaves_within_radius(
                to_matrix(vector), np.asarray(radius), *subtrees, n_numbers
            )
            leaves = pa.StructArray.from_arrays([leaf, distance], ["leaf", "gap"])
            return pa.ListArray.from_arrays(
                np.searchsorted(row, np.arange(len(radius) + 1)), leaves
            )

        points = points.withColumns({"cell": lit(1).cast("bigint"), "gap": lit(0.0)})
        child_cell_cols = {
            "cell": col("cell") * size("axis") + col("found.leaf"),
            "gap": greatest("gap", "found.gap"),
        }
        distance_rank = row_number().over(
            Window.partitionBy("id").orderBy("gap", "cell")
        )
        for layer in self.storeys:
            matched_leaf = explode(
                leaves_within.asNondeterministic()("vector", "radius", "axis", "cut")
            )
            matches = lookup_join_materialised(points, layer, ["cell"]).withColumn(
                "found", matched_leaf
            )
            points = matches.withColumns(child_cell_cols).select(*points.columns)
            if n_closest:
                points = (
                    points.withColumn("rank", distance_rank)
                    .filter(col("rank") <= n_closest)
                    .drop("rank")
                )
        return points


def _build_subtrees(sample: DataFrame, n_numbers: int, depth: int) -> DataFrame:
    def fit_subtree(points: pa.Table) -> pa.Table:
        axes, thresholds = _fit_kd_splits(to_matrix(points["vector"]), n_numbers, depth)
        return pa.table(
            {"cell": points["cell"][:1], "axis": [axes], "cut": [thresholds]}
        )

    return materialise(
        sample.groupBy("cell").applyInArrow(
            fit_subtree, "cell long, axis array<short>, cut array<double>"
        )
    )


def _fit_kd_splits(
    sample: np.ndarray, n_numbers: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``depth`` levels of median splits, each along the axis that contributes most to the distance."""
    axes = np.zeros(1 << depth, np.int16)
    thresholds = np.full(1 << depth, np.inf)
    points_by_node = {1: sample}
    for node in range(1, 1 << depth):
        points = points_by_node.pop(node)
        if len(points) >= SAMPLE_PER_CELL:
            sorted_values = np.sort(points, axis=0)
            median = sorted_values[len(points) // 2]
            # Measure spread over the interquartile range so that outliers cannot determine the split axis.
            interquartile = sorted_values[len(points) // 4 : -(len(points) // 4)]
            spread = _squared_axis_distance(
                np.abs(interquartile - median), np.arange(len(median)) < n_numbers
            ).mean(axis=0)
            if spread.any():
                axes[node] = split_axis = spread.argmax()
                thresholds[node] = min(
                    median[split_axis], interquartile[-1, split_axis] - 1
                )
        goes_left = points[:, axes[node]] <= thresholds[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[goes_left],
            points[~goes_left],
        )
    return axes, thresholds


def _find_leaves_within_radius(
    vectors, radius, tree_index, axes, thresholds, n_numbers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, leaf and squared distance of each subtree leaf within its row's radius, in row order."""
    row = np.arange(len(vectors))
    node = np.ones(len(vectors), int)
    axis_distances = np.zeros(vectors.shape, np.float32)
    while len(node) and node[0] < axes.shape[1]:
        axis = axes[tree_index[row], node]
        threshold = thresholds[tree_index[row], node]
        value = vectors[row, axis]
        gaps = np.maximum(
            np.column_stack([value - threshold, threshold + 1 - value]), 0
        ).ravel()
        row = row.repeat(2)
        axis = axis.repeat(2)
        axis_distances = axis_distances.repeat(2, axis=0)
        node = np.column_stack([2 * node, 2 * node + 1]).ravel()
        pair_index = np.arange(len(row))
        axis_distances[pair_index, axis] = np.maximum(
            axis_distances[pair_index, axis],
            _squared_axis_distance(gaps, axis < n_numbers),
        )
        in_radius = (axis_distances.sum(axis=1) < radius[row]) & np.isfinite(gaps)
        row = row[in_radius]
        node = node[in_radius]
        axis_distances = axis_distances[in_radius]
    return row, node - axes.shape[1], axis_distances.sum(axis=1, dtype=float)


def _squared_axis_distance(gaps: np.ndarray, is_numeric: np.ndarray) -> np.ndarray:
    return np.where(is_numeric, gaps**2, MISMATCH_COST * (gaps > 0))
