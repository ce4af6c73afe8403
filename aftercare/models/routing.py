"""Tree traversal for binned rows within a task, using bitsets for the top levels and per-node lookups below them."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from math import ceil

import numpy as np

from aftercare.models.binning import Bins

LEAF = -1
# Bitsets process 64 rows at a time but their cost doubles with each level, so they are used only for the top levels.
_BIT_LEVELS = 7
_STEPS_PER_SWEEP = 3


def failed_split_bitsets(bins: Bins, values: np.ndarray) -> np.ndarray:
    """For each bin of each column, return a bitset of the rows that fail the split condition on that bin."""
    bitsets = np.zeros((bins.sizes.sum(), ceil(len(values) / 64) * 8), np.uint8)
    for column, column_bitsets in enumerate(np.split(bitsets, bins.starts[1:])):
        fails_split = np.greater if column < bins.n_numbers else np.not_equal
        column_values = values[:, column].copy()
        for cut in range(len(column_bitsets)):
            column_bitsets[cut, : ceil(len(values) / 8)] = np.packbits(
                fails_split(column_values, cut)
            )
    return bitsets.view(np.uint64)


def iter_tiles(
    n_trees: int, n_rows: int, max_traversals: int
) -> Iterator[tuple[slice, slice]]:
    """Yield (tree slice, row slice) tiles covering all trees and rows, each with up to about ``max_traversals`` traversals."""
    trees_per_tile = max(max_traversals // n_rows, 1)
    rows_per_tile = ceil(n_rows / ceil(n_rows / max_traversals) / 64) * 64
    for first_tree, first_row in product(
        range(0, n_trees, trees_per_tile), range(0, n_rows, rows_per_tile)
    ):
        yield slice(first_tree, first_tree + trees_per_tile), slice(
            first_row, first_row + rows_per_tile
        )


@dataclass(frozen=True)
class TreeRouter:
    """Routes rows through trees of up to ``depth`` split levels. Each node has a ``column``, a ``cut`` bin and a left ``child``.

    A leaf has the column LEAF and is its own child. ``kind`` is the unsigned dtype of the binned rows.
    """

    bins: Bins
    kind: np.dtype
    roots: np.ndarray
    column: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    depth: int

    def descend(
        self,
        trees: slice,
        tile: np.ndarray,
        failed_bitsets: np.ndarray | None,
        row_indices,
        traversal_indices=None,
    ) -> np.ndarray:
        """Return the final node of each traversal, where ``row_indices`` gives each traversal's row in the tile.

        There is one traversal per (tree, row) pair in tree-major order; ``traversal_indices`` optionally selects a subset.
        """
        if failed_bitsets is None or not self.depth:
            start_level = 0
            node = self.roots[trees].repeat(len(tile))
            node = node if traversal_indices is None else node.take(traversal_indices)
        else:
            split_bins, frontier = self._top
            start_level = len(split_bins)
            paths = _encode_decision_paths(
                failed_bitsets, [level[:, trees] for level in split_bins], len(tile)
            )
            node = frontier[trees].take(
                paths.ravel()
                if traversal_indices is None
                else paths.take(traversal_indices)
            )
        node = node.astype(np.intp)
        row_offsets = row_indices.astype(np.intp) * tile.shape[1]
        values = tile.ravel()
        compaction_stack = []
        for level in range(start_level, self.depth):
            node, previous_node = self._step(node, row_offsets, values), node
            if level % _STEPS_PER_SWEEP == 0 and 2 * np.count_nonzero(
                moved := node != previous_node
            ) < len(node):
                compaction_stack.append((node, active := np.flatnonzero(moved)))
                node = node[active]
                row_offsets = row_offsets[active]
        for saved_nodes, active in reversed(compaction_stack):
            saved_nodes[active], node = node, saved_nodes
        return node

    def _step(
        self, node: np.ndarray, row_offsets: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Advance each traversal by one level. Indices are always in range; "wrap" is just the fastest mode of ``take``."""
        splits = self._tests.take(node, mode="wrap")
        # Copying a field to a contiguous array first is cheaper than computing on the strided view.
        child = splits["child"].astype(np.intp)
        flat_indices = splits["column"].astype(np.intp)
        flat_indices += row_offsets
        value = values.take(flat_indices, mode="wrap")
        value -= splits["low"].copy()
        child += value > splits["span"].copy()
        return child

    @cached_property
    def _tests(self) -> np.ndarray:
        """A structured array with one record per node, so that a single lookup fetches the whole split."""
        fields = [
            ("child", np.int32),
            ("column", np.uint16),
            ("low", self.kind),
            ("span", self.kind),
        ]
        splits = np.empty(len(self.child), np.dtype(fields, align=True))
        cut = self.cut.astype(self.kind)
        splits["child"], splits["column"] = self.child, np.maximum(self.column, 0)
        # Unsigned subtraction wraps around for bins below ``low``, so one comparison checks both bounds. Leaves always pass.
        splits["low"] = low = cut * (self.column >= self.bins.n_numbers)
        splits["span"] = np.where(
            self.column != LEAF, cut - low, np.iinfo(self.kind).max
        )
        return splits

    @cached_property
    def _top(self) -> tuple[list[np.ndarray], np.ndarray]:
        """The split bins of each top level, indexed by path and tree, and the nodes below those levels, by tree and path."""
        frontier = self.roots[None]
        split_bins = []
        bin_offsets = self.bins.starts
        for _ in range(min(self.depth, _BIT_LEVELS)):
            split_bins.append(bin_offsets[self.column[frontier]] + self.cut[frontier])
            frontier = np.vstack(
                [
                    self.child[frontier],
                    self.child[frontier] + (self.column[frontier] != LEAF),
                ]
            )
        return split_bins, np.ascontiguousarray(frontier.T, np.intp)


def _encode_decision_paths(
    failed_bitsets: np.ndarray, split_bins: list[np.ndarray], n_rows: int
) -> np.ndarray:
    """Encode each (tree, row) path with one bit per level, set if the row goes right, and the tree index in the high bits."""
    n_trees = split_bins[0].shape[1]
    n_paths = 1 << len(split_bins)
    node_bitsets = np.empty((n_paths, n_trees, failed_bitsets.shape[1]), np.uint64)
    node_bitsets[0], went_right = ~np.uint64(0), np.empty(
        (len(split_bins), *node_bitsets.shape[1:]), np.uint64
    )
    for level, level_bins in enumerate(split_bins):
        left = node_bitsets[: len(level_bins)]
        right = node_bitsets[len(level_bins) : 2 * len(level_bins)]
        np.bitwise_or.reduce(
            np.bitwise_and(left, failed_bitsets[level_bins], out=right),
            out=went_right[level],
        )
        if level + 1 < len(split_bins):
            left ^= right
    paths, *remaining_bits = np.unpackbits(
        went_right.view(np.uint8), axis=2, count=n_rows
    )[::-1]
    for bit in remaining_bits:
        paths += paths
        paths += bit
    if n_trees == 1:
        return paths
    return (
        paths
        + np.arange(
            0, n_trees * n_paths, n_paths, np.min_scalar_type(n_trees * n_paths)
        )[:, None]
    )
