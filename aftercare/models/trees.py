"""Decision trees stored as table rows, with vectorised traversal for blocks of feature vectors.

A tree is one row of equal-length arrays with an entry per node, in level order. The children of its
i-th internal node are therefore entries 2i+1 (split condition is true) and 2i+2. Numeric splits test
``value <= cut`` and categorical splits test ``code == cut``. Leaf nodes have ``column`` set to LEAF.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aftercare.models.binning import Bins
from aftercare.models.routing import LEAF, TreeRouter, failed_split_bitsets, iter_tiles

NODE_ARRAYS = (
    "column array<smallint>, cut array<float>, n_train array<bigint>, p array<float>"
)
_ROWS_PER_TILE = 1 << 12
_WALKS_PER_TILE = 1 << 14
_STEPS_PER_SWEEP = 4
# Ranks among the split thresholds are faster to test than raw values, but need enough rows to amortise the conversion.
_MIN_RANKED_ROWS, _MAX_RANKED_ROWS = 256, 1 << 17
_RANKED_WALKS_PER_TILE = 1 << 15
_MAX_BIT_SETS = 4096


def node_arrays(
    end_offsets: np.ndarray, column, cut, n_train, p
) -> dict[str, pa.Array]:
    """Split flat node arrays into one row per tree, matching the ``NODE_ARRAYS`` schema.

    Probabilities are rounded to multiples of 2^-24 so that their sums are exact. This makes a
    forest's score independent of the order in which Spark aggregates its trees.
    """
    flat_arrays = {
        "column": np.asarray(column, np.int16),
        "cut": np.asarray(cut, np.float32),
        "n_train": np.asarray(n_train, np.int64),
        "p": (np.rint(np.asarray(p) * 2**24) / 2**24).astype(np.float32),
    }
    return {
        name: pa.ListArray.from_arrays(np.append(0, end_offsets), values)
        for name, values in flat_arrays.items()
    }


class Trees:
    """Concatenated node arrays for a set of trees. The first ``n_numbers`` feature columns are numeric."""

    def __init__(self, table: pa.Table, n_numbers: int) -> None:
        column, self.cut, self.n_train, self.p = (
            np.asarray(pc.list_flatten(table[name]))
            for name in ("column", "cut", "n_train", "p")
        )
        tree_sizes = np.asarray(pc.list_value_length(table["column"]), np.intp)
        self.roots = np.cumsum(tree_sizes) - tree_sizes
        self._n_numbers = n_numbers
        self.inner = column != LEAF
        self.column = np.maximum(column, 0).astype(np.intp)
        # A split condition is true within [low, high]. For a leaf it is always true and loops back to the leaf.
        self.low = np.where(column >= n_numbers, self.cut, -np.inf).astype(
            self.cut.dtype
        )
        self.high = np.where(self.inner, self.cut, np.inf).astype(self.cut.dtype)
        first_child = (
            2 * np.cumsum(self.inner)
            - 1
            + np.arange(len(tree_sizes)).repeat(tree_sizes)
        )
        self.child = np.where(self.inner, first_child, np.arange(len(column)))

    def fails(self, node, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values that fail their node's split condition."""
        return (values < self.low.take(node)) | (values > self.high.take(node))

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes at each depth, starting from the roots."""
        nodes = self.roots
        while len(nodes := nodes[self.inner[nodes]]):
            yield nodes
            nodes = np.concatenate([self.child[nodes], self.child[nodes] + 1])

    def pruned_p(self, max_depth: int, min_split: int) -> np.ndarray:
        """Return node probabilities after pruning to these limits. Pruned nodes inherit from their nearest kept ancestor."""
        p = self.p.astype(np.float64)
        for depth, nodes in enumerate(self.levels()):
            pruned = nodes[(depth >= max_depth) | (self.n_train[nodes] < min_split)]
            p[self.child[pruned]] = p[self.child[pruned] + 1] = p[pruned]
        return p

    def leaves(self, features: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield the tree index, the row slice and each row's leaf, for every tree and batch of rows."""
        # NaN passes every split condition, which cannot be represented as a rank.
        if (
            len(features) >= _MIN_RANKED_ROWS
            and self.inner.any()
            and not np.isnan(features).any()
        ):
            yield from self._ranked_leaves(features)
            return
        for rows, block, first_tree, roots in self._tiles(features):
            for offset, leaf_ids in enumerate(
                self._walk(block, *_init_traversals(block, roots)).reshape(
                    len(roots), -1
                )
            ):
                yield first_tree + offset, rows, leaf_ids

    def _ranked_leaves(
        self, features: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        router, bins = self._routes, self._routes.bins
        for start in range(0, len(features), _MAX_RANKED_ROWS):
            ranks = self._ranks(features[start : start + _MAX_RANKED_ROWS])
            bitsets = (
                failed_split_bitsets(bins, ranks)
                if bins.sizes.sum() <= _MAX_BIT_SETS
                else None
            )
            for trees, batch in iter_tiles(
                len(self.roots), len(ranks), _RANKED_WALKS_PER_TILE
            ):
                tile = ranks[batch]
                bits = (
                    None
                    if bitsets is None
                    else bitsets[:, batch.start // 64 : batch.stop // 64]
                )
                row_ids = np.tile(
                    np.arange(len(tile), dtype=np.int32), len(self.roots[trees])
                )
                rows = slice(start + batch.start, start + batch.start + len(tile))
                for offset, leaf_ids in enumerate(
                    router.descend(trees, tile, bits, row_ids).reshape(-1, len(tile))
                ):
                    yield trees.start + offset, rows, leaf_ids

    @cached_property
    def _routes(self) -> TreeRouter:
        """Build a router over binned features. Each split column has one bin per cut, plus a final catch-all bin."""
        split_nodes = np.flatnonzero(self.inner)
        split_nodes = split_nodes[
            np.argsort(self.column[split_nodes].astype(np.uint16), kind="stable")
        ]
        n_splits = np.bincount(self.column[split_nodes])
        columns, bin_edges = np.flatnonzero(n_splits), []
        column = np.full(len(self.inner), LEAF, np.int32)
        cut = np.zeros(len(self.inner), np.int32)
        for position, nodes in enumerate(
            np.split(split_nodes, np.cumsum(n_splits[columns])[:-1])
        ):
            cuts = np.sort(pc.unique(self.cut[nodes]))
            column[nodes], cut[nodes] = position, cuts.searchsorted(self.cut[nodes])
            bin_edges.append(np.append(cuts, cuts.dtype.type(np.inf)))
        bins = Bins(columns, bin_edges, np.count_nonzero(columns < self._n_numbers))
        depth = sum(1 for _ in self.levels())
        return TreeRouter(
            bins,
            np.min_scalar_type(bins.sizes.max()),
            self.roots,
            column,
            cut,
            self.child,
            depth,
        )

    def _ranks(self, features: np.ndarray) -> np.ndarray:
        bins = self._routes.bins
        ranks = np.empty((len(features), len(bins.columns)), self._routes.kind)
        for start in range(0, len(features), _ROWS_PER_TILE):
            rows = slice(start, start + _ROWS_PER_TILE)
            for position, (column, edges) in enumerate(zip(bins.columns, bins.ends)):
                rank = edges[:-1].searchsorted(values := features[rows, column].copy())
                if position >= bins.n_numbers:
                    rank[edges.take(rank) != values] = len(edges) - 1
                ranks[rows, position] = rank
        return ranks

    def swap_sums(
        self, p: np.ndarray, original: np.ndarray, replacement: np.ndarray
    ) -> np.ndarray:
        """Return each row's sum of leaf ``p``, followed by that sum with each column in turn taken from ``replacement``.

        A swap cannot change the path above the first split that separates the two values, so traversal resumes there.
        """
        n_rows, n_features = original.shape
        sums = np.zeros((n_rows, 1))
        deltas = np.zeros((n_rows, n_features))
        for rows, block, _, roots in self._tiles(
            np.dstack([original, replacement]).reshape(n_rows, 2 * n_features)
        ):
            node, row_start = _init_traversals(block, roots)
            leaf_ids, (path_ids, swap_column, branch_node) = self._forks(
                block, node, row_start
            )
            baseline_p = p.take(leaf_ids)
            row_start = row_start.take(path_ids)
            sums[rows, 0] += baseline_p.reshape(len(roots), -1).sum(axis=0)
            delta = p.take(
                self._walk(block, branch_node, row_start, swap_column)
            ) - baseline_p.take(path_ids)
            np.add.at(deltas[rows].ravel(), (row_start >> 1) + swap_column, delta)
        return np.hstack([sums, sums + deltas])

    def _tiles(
        self, features: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, int, np.ndarray]]:
        """Yield the row slice, feature block, first tree index and root nodes for each tile of rows and trees."""
        for start in range(0, len(features), _ROWS_PER_TILE):
            rows = slice(start, start + _ROWS_PER_TILE)
            block = features[rows]
            n_trees = _WALKS_PER_TILE // len(block)
            for first_tree in range(0, len(self.roots), n_trees):
                yield rows, block, first_tree, self.roots[
                    first_tree : first_tree + n_trees
                ]

    def _walk(
        self, block: np.ndarray, node, row_start, swap_column: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each traversal's leaf. With ``swap_column``, values are paired and that column uses the second value."""
        values = block.ravel()
        leaf_ids = node.copy()
        path_ids = np.arange(len(node))
        while len(path_ids):
            for _ in range(_STEPS_PER_SWEEP):
                offset = self.column.take(node)
                if swap_column is not None:
                    offset += offset + (offset == swap_column)
                node = self.child.take(node) + self.fails(
                    node, values.take(row_start + offset)
                )
            leaf_ids[path_ids] = node
            active = np.flatnonzero(self.inner.take(node))
            path_ids = path_ids.take(active)
            node = node.take(active)
            row_start = row_start.take(active)
            swap_column = None if swap_column is None else swap_column.take(active)
        return leaf_ids

    def _forks(
        self, pairs: np.ndarray, node, row_start
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the leaves reached by the first value of each pair, and where each second value first diverges.

        Each divergence is described by its traversal index, its column and the child node it branches to.
        """
        values = pairs.ravel()
        n_features = pairs.shape[1] // 2
        leaf_ids = node.copy()
        path_ids = np.arange(len(node))
        not_diverged = np.ones(len(node) * n_features, bool)
        divergences = []
        while len(path_ids):
            for _ in range(_STEPS_PER_SWEEP):
                column = self.column.take(node)
                child = self.child.take(node)
                offset = row_start + column + column
                fails, swap_fails = self.fails(
                    node, np.stack([values.take(offset), values[1:].take(offset)])
                )
                diverging = np.flatnonzero(fails != swap_fails)
                swap_ids = path_ids.take(diverging) * n_features + column.take(
                    diverging
                )
                first = diverging.compress(not_diverged.take(swap_ids))
                not_diverged[swap_ids] = False
                divergences.append(
                    (
                        path_ids.take(first),
                        column.take(first),
                        child.take(first) + swap_fails.take(first),
                    )
                )
                node = child + fails
            leaf_ids[path_ids] = node
            active = np.flatnonzero(self.inner.take(node))
            path_ids = path_ids.take(active)
            node = node.take(active)
            row_start = row_start.take(active)
        return leaf_ids, list(map(np.concatenate, zip(*divergences)))


def _init_traversals(
    block: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start node and the row's offset in the flattened block for each (tree, row) traversal."""
    return roots.repeat(len(block)), np.tile(
        np.arange(0, block.size, block.shape[1]), len(roots)
    )
