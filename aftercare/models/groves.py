"""Executor-side tree training: compute block histograms, split nodes on the merged histograms and grow subtrees.

A tree group stores the nodes of several trees in one array, in level order. All randomness comes from hashing
the row, tree and node, so the result does not depend on how rows and trees are partitioned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, product
from math import ceil, factorial

import numpy as np

from aftercare.functions.randomness import mix_bits
from aftercare.models.binning import Bins
from aftercare.models.node_rows import NodeRows, NodeSlices, RowLayout
from aftercare.models.routing import TreeRouter, failed_split_bitsets, iter_tiles
from aftercare.models.search_space import ForestSettings
from aftercare.models.trees import LEAF, node_arrays
from aftercare.operators.resampling import ClassSizes

_WALKS_PER_TILE = 1 << 16
_KEYS_PER_RUN = 1 << 13
_ROWS_PER_POOL = 1 << 17
_MAX_TEST_BITS = 1 << 29
# Selecting a node's rows scans its whole bitset, so tree traversal is cheaper above this many nodes per tree.
_MAX_PICKED_NODES = 256
# Bitset counting has a fixed cost per cell, so it only pays off up to this many cells per tree and sampled feature.
_MAX_BIT_CELLS = 64
_WORDS_PER_RUN = 512
# Looking up a node's sampled feature costs more than counting this many columns directly.
_COLUMNS_PER_LOOKUP = 2
_MAX_COLUMN_CELLS = 1 << 24
# Poisson(1) quantile table that maps the top 16 bits of a row's hash to its bootstrap count.
_POISSON_STEPS = np.cumsum(
    [np.exp(-1) / factorial(n_draws) for n_draws in range(10)]
) * (1 << 16)
_DRAWS = np.searchsorted(_POISSON_STEPS, np.arange(1 << 16)).astype(np.uint8)


@dataclass(frozen=True)
class RowBlock:
    """A block of rows from one sample: binned feature ``values``, labels and random keys."""

    bins: Bins
    values: np.ndarray
    y: np.ndarray
    keys: np.ndarray

    @cached_property
    def failing(self) -> np.ndarray | None:
        """Bitsets of the rows that fail the split condition of each column and bin, or None if too large."""
        within_limit = self.bins.sizes.sum() * len(self.keys) <= _MAX_TEST_BITS
        return failed_split_bitsets(self.bins, self.values) if within_limit else None

    @cached_property
    def label_runs(self) -> list[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Cache-sized chunks of bitset words, as tuples of label, word slice, label mask and ``failing`` slice.

        When the rows are sorted by label, chunks barely overlap.
        """
        chunks = []
        for label in np.unique(self.y).tolist():
            label_mask = _to_bitset(self.y == label)
            first, last = np.flatnonzero(label_mask)[[0, -1]]
            for start in range(first, last + 1, _WORDS_PER_RUN):
                chunk = slice(start, min(start + _WORDS_PER_RUN, last + 1))
                chunks.append((label, chunk, label_mask[chunk], self.failing[:, chunk]))
        return chunks

    @cached_property
    def packing(self) -> RowLayout:
        """The layout of the packed rows."""
        return RowLayout(self.bins)

    @cached_property
    def words(self) -> np.ndarray:
        """The packed rows."""
        return self.packing.pack(self.values)


@dataclass(frozen=True)
class TreeGroup:
    """Configuration for a group of trees trained together. Three arrays carry the state between levels:

    ``tests`` holds each node's split column and bin; the column is 1-based, with 0 marking a leaf.
    ``frontier`` has one row per node that may split next: its position, followed by its sampled features.
    ``paths`` identifies those nodes by their tree and their location within it.
    """

    sample: int
    growth_no: int
    trees: range
    settings: ForestSettings
    sizes: ClassSizes
    bins: Bins
    seed: int

    def roots(self) -> dict[str, np.ndarray]:
        """Return the initial state, containing only the root nodes."""
        paths = np.uint64(self.trees) << 32 | 1
        tests = np.zeros((2, len(paths)), int)
        positions = np.arange(len(paths))
        return {
            "tests": tests,
            "frontier": self._frontier(positions, paths),
            "paths": paths,
        }

    def cell_starts(self, frontier: np.ndarray) -> np.ndarray:
        """Return the histogram offset of each sampled feature, followed by the total number of cells."""
        return _prefix_sums(self._features[2].take(frontier[:, 1:].ravel()))

    def histogram(self, tests, frontier, depth: int, block: RowBlock) -> np.ndarray:
        """Compute the same histogram as ``count``, working node by node when the frontier is small."""
        if not self._can_pick(len(frontier), block):
            return self.count(tests, frontier, depth, block)
        if self.cell_starts(frontier)[-1] <= _MAX_BIT_CELLS * len(self.trees) * (
            frontier.shape[1] - 1
        ):
            return self._count_bits(tests, frontier, block)
        rows_by_node = self.rows_at(tests, frontier[:, 0], depth, block)
        rows = NodeRows(
            block.packing,
            np.concatenate(rows_by_node),
            np.array(list(map(len, rows_by_node))),
        )
        return self._count_sorted(frontier, rows)

    def rows_at(
        self, tests, nodes: np.ndarray, depth: int, block: RowBlock
    ) -> list[np.ndarray]:
        """Return the block's packed in-bag rows at each of the given leaves, which must be no deeper than ``depth``."""
        if self._can_pick(len(nodes), block):
            return self._picked_rows(tests, nodes, block)
        row_chunks, node_chunks = [], []
        for chunk, row, node, y, bag_counts in self._arrivals(
            tests, nodes[:, None], depth, block
        ):
            row_chunks.append(block.words[chunk].take(row, axis=0))
            row_chunks[-1][:, -1] = 2 * bag_counts + y
            node_chunks.append(node.astype(np.min_scalar_type(len(nodes))))
        node_index = np.concatenate(node_chunks)
        sorted_rows = np.concatenate(row_chunks).take(
            np.argsort(node_index, kind="stable"), axis=0
        )
        return np.split(
            sorted_rows, np.cumsum(np.bincount(node_index, minlength=len(nodes)))[:-1]
        )

    def _can_pick(self, n_nodes: int, block: RowBlock) -> bool:
        return (
            n_nodes <= _MAX_PICKED_NODES * len(self.trees) and block.failing is not None
        )

    def _picked_rows(
        self, tests, nodes: np.ndarray, block: RowBlock
    ) -> list[np.ndarray]:
        """Select each node's packed rows using its membership bitset."""
        rows_by_node = [None] * len(nodes)
        for bag_counts, node_masks in self._reached_sets(tests, nodes, block):
            count_and_label = bag_counts + bag_counts + block.y
            for position, node_mask in node_masks.items():
                [row] = np.unpackbits(node_mask.view(np.uint8)).view(bool).nonzero()
                rows_by_node[position] = block.words.take(row, axis=0, mode="wrap")
                rows_by_node[position][:, -1] = count_and_label.take(row, mode="wrap")
        return rows_by_node

    def _reached_sets(
        self, tests, nodes: np.ndarray, block: RowBlock
    ) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield each tree's bootstrap counts and its nodes' in-bag row bitsets, keyed by position in ``nodes``."""
        internal = np.flatnonzero(tests[0])
        n_trees = len(self.trees)
        parents = internal.tolist()
        split_bins = (
            self.bins.starts[tests[0, internal] - 1] + tests[1, internal]
        ).tolist()
        routes_by_tree = {}
        for position, node in enumerate(nodes.tolist()):
            route = []
            while node >= n_trees:
                route.append(node - n_trees)
                node = parents[route[-1] // 2]
            routes_by_tree.setdefault(node, []).append((route[::-1], position))

        multipliers = self._multipliers(np.uint64(self.trees), 0)
        for tree, routes in routes_by_tree.items():
            bag_counts = _bootstrap_counts(multipliers[tree], block.keys)
            node_masks = {}
            mask_stack = [(None, _to_bitset(bag_counts))]
            for route, position in sorted(routes):
                for level, edge in enumerate(route, 1):
                    if level == len(mask_stack) or mask_stack[level][0] != edge:
                        failing = block.failing[split_bins[edge // 2]]
                        mask_stack[level:] = [
                            (
                                edge,
                                mask_stack[level - 1][1]
                                & (failing if edge % 2 else ~failing),
                            )
                        ]
                node_masks[position] = mask_stack[-1][1]
            yield bag_counts, node_masks

    def _count_bits(self, tests, frontier: np.ndarray, block: RowBlock) -> np.ndarray:
        """Compute the histogram 64 rows at a time by intersecting bootstrap count bit planes with split bitsets."""
        starts = self.cell_starts(frontier)
        n_sampled = frontier.shape[1] - 1
        columns, first_bins, n_cells = self._features.take(
            frontier[:, 1:].ravel(), axis=1
        )
        candidate = np.arange(len(columns)).repeat(n_cells)
        offset = np.arange(len(candidate)) - starts[candidate]
        is_numeric = columns[candidate] < self.bins.n_numbers
        is_complement = self.settings.one_hot & ~is_numeric & (offset == 1)
        split_bins = (
            (self.bins.starts[columns] + first_bins)[candidate] + offset - is_complement
        )

        n_failed = np.zeros((2, len(split_bins)), np.int64)
        totals = np.zeros((2, len(frontier)), np.int64)
        for bag_counts, node_masks in self._reached_sets(tests, frontier[:, 0], block):
            bit_weights = 1 << np.arange(int(bag_counts.max(initial=1)).bit_length())
            bit_planes = np.array(
                [_to_bitset(bag_counts & weight) for weight in bit_weights.tolist()]
            )
            for (label, chunk, label_mask, failing), (node, node_mask) in product(
                block.label_runs, node_masks.items()
            ):
                node_planes = bit_planes[:, chunk] & (node_mask[chunk] & label_mask)
                n_rows = _bitset_counts(node_planes)
                cells = slice(starts[node * n_sampled], starts[(node + 1) * n_sampled])
                [nonempty] = n_rows.nonzero()
                n_failed[label, cells] += bit_weights[nonempty] @ _bitset_counts(
                    failing[split_bins[cells]] & node_planes[nonempty, None]
                )
                totals[label, node] += bit_weights @ n_rows
        # A numeric bin holds the rows that fail the previous bin's split condition and pass its own.
        n_eligible = np.where(
            is_numeric & (offset > 0),
            np.roll(n_failed, 1, axis=1),
            totals[:, candidate // n_sampled],
        )
        return np.where(is_complement, n_failed, n_eligible - n_failed).ravel()

    def _count_sorted(
        self, frontier: np.ndarray, rows: NodeRows | NodeSlices
    ) -> np.ndarray:
        columns, first_bins = self._features[:2].take(frontier[:, 1:], axis=1)
        return rows.count(
            columns,
            self.cell_starts(frontier),
            first_bins if self.settings.one_hot else None,
        )

    def count(self, tests, frontier, depth: int, block: RowBlock) -> np.ndarray:
        """Route each tree's bootstrap sample of the block to the frontier and count the rows by label and cell."""
        is_narrow = len(self.bins.columns) <= _COLUMNS_PER_LOOKUP * (
            frontier.shape[1] - 1
        )
        n_cells = 2 * len(frontier) * self.bins.sizes.sum()
        n_traversals = len(self.trees) * len(block.keys)
        count_fn = (
            self._count_columns
            if is_narrow and n_cells <= min(n_traversals, _MAX_COLUMN_CELLS)
            else self._count_drawn
        )
        return count_fn(frontier, block, self._arrivals(tests, frontier, depth, block))

    def _arrivals(
        self, tests, frontier, depth: int, block: RowBlock
    ) -> Iterator[tuple]:
        """Per tile, yield its row slice and the index, node, label and bootstrap count of rows reaching the frontier."""
        column, split_bin = tests.astype(np.intp) - [[1], [0]]
        is_internal = column != LEAF
        roots = np.arange(len(self.trees))
        child = np.where(
            is_internal,
            len(roots) + 2 * np.cumsum(is_internal) - 2,
            np.arange(len(is_internal)),
        )
        router = TreeRouter(
            self.bins, block.values.dtype, roots, column, split_bin, child, depth
        )
        frontier_index = np.full(len(is_internal), -1)
        frontier_index[frontier[:, 0]] = np.arange(len(frontier))

        multipliers = self._multipliers(np.uint64(self.trees), 0)
        for trees, chunk in iter_tiles(len(roots), len(block.keys), _WALKS_PER_TILE):
            tile = np.ascontiguousarray(block.values[chunk])
            bag_counts = _bootstrap_counts(multipliers[trees, None], block.keys[chunk])
            in_bag = np.flatnonzero(bag_counts > 0)
            row = in_bag % len(tile) if len(bag_counts) > 1 else in_bag
            bag_counts = bag_counts.take(in_bag)
            failing = (
                None
                if block.failing is None
                else block.failing[:, chunk.start // 64 : chunk.stop // 64]
            )
            node = frontier_index.take(
                router.descend(trees, tile, failing, row, in_bag)
            )
            if len(in_frontier := np.flatnonzero(node >= 0)) < len(node):
                node = node.take(in_frontier)
                row = row.take(in_frontier)
                bag_counts = bag_counts.take(in_frontier)
            yield chunk, row, node, block.y[chunk].take(row), bag_counts.astype(
                np.uint32
            )

    def _count_drawn(
        self, frontier: np.ndarray, block: RowBlock, routed_rows: Iterator[tuple]
    ) -> np.ndarray:
        """Compute the histogram by looking up the sampled features of each row's node."""
        starts = self.cell_starts(frontier)
        bin_dtype = np.min_scalar_type(self.bins.sizes.max())
        columns, first_bins, n_cells = self._features.take(frontier[:, 1:].T, axis=1)
        first_bins = first_bins.astype(bin_dtype)
        last_cells = (n_cells - 1).astype(bin_dtype)
        first_cells = np.ascontiguousarray(starts[:-1].reshape(len(frontier), -1).T)
        histogram = np.zeros(2 * starts[-1], np.uint32)
        for chunk, row, node, y, bag_counts in routed_rows:
            tile = np.ascontiguousarray(block.values[chunk])
            row_offset = row * tile.shape[1]
            label_offset = y * starts[-1]
            for slot in range(len(columns)):
                cell = tile.take(columns[slot].take(node) + row_offset)
                if self.settings.one_hot:
                    cell = np.minimum(
                        cell ^ first_bins[slot].take(node), last_cells[slot].take(node)
                    )
                np.add.at(
                    histogram,
                    first_cells[slot].take(node) + label_offset + cell,
                    bag_counts,
                )
        return histogram

    def _count_columns(
        self, frontier: np.ndarray, block: RowBlock, routed_rows: Iterator[tuple]
    ) -> np.ndarray:
        """Compute the histogram by counting every column at every node, then selecting the sampled features."""
        n_bins = self.bins.sizes.sum()
        column_starts = self.bins.starts
        counts = np.zeros((len(frontier), 2, n_bins), np.uint32)
        for chunk, row, node, y, bag_counts in routed_rows:
            base_offset = (node + node + y) * n_bins
            for start, values in zip(
                column_starts, block.values[chunk].take(row, axis=0).T
            ):
                np.add.at(counts.ravel()[start:], base_offset + values, bag_counts)

        columns, first_bins, n_cells = self._features.take(
            frontier[:, 1:].ravel(), axis=1
        )
        candidate = np.arange(len(columns)).repeat(n_cells)
        node = candidate // (frontier.shape[1] - 1)
        offset = np.arange(len(candidate)) - self.cell_starts(frontier)[candidate]
        is_complement = (
            self.settings.one_hot
            & (columns[candidate] >= self.bins.n_numbers)
            & (offset == 1)
        )
        bin_counts = counts[
            node,
            :,
            (column_starts[columns] + first_bins)[candidate] + offset - is_complement,
        ]
        totals = counts[:, :, : self.bins.sizes[0]].sum(axis=2, dtype=np.uint32)
        return np.where(
            is_complement[:, None], totals[node] - bin_counts, bin_counts
        ).T.ravel()

    def split(
        self, tests, frontier, paths, depth: int, histogram: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Apply the best valid split to each frontier node. Return the next state and the new nodes' ``counts``."""
        n_sampled, min_leaf, (negative, positive) = (
            frontier.shape[1] - 1,
            self.settings.min_leaf,
            np.split(histogram, 2),
        )
        columns, first_bins, n_cells = self._features.take(
            frontier[:, 1:].ravel(), axis=1
        )
        starts = _prefix_sums(n_cells)
        is_numeric = columns < self.bins.n_numbers
        cell_totals = negative + positive
        cum_rows = _prefix_sums(cell_totals)
        cum_positive = _prefix_sums(positive)
        first = starts[:-1:n_sampled]
        end = starts[1::n_sampled]
        n_rows = cum_rows[end] - cum_rows[first]
        n_positive = cum_positive[end] - cum_positive[first]
        totals = np.array([n_rows - n_positive, n_positive])

        # Row counts alone rule out most cells of a small node, so label counts are only read for the rest.
        [cell] = (cell_totals > 0).nonzero()
        candidate = np.arange(len(columns)).repeat(n_cells)[cell]
        left_start = np.minimum(
            np.where(is_numeric, starts[:-1], starts[-1])[candidate], cell
        )
        n_left = cum_rows[1:][cell] - cum_rows[left_start]
        max_left = np.where(self._may_split(totals), n_rows - min_leaf, 0)
        [valid] = (
            (n_left >= min_leaf) & (n_left <= max_left.repeat(n_sampled)[candidate])
        ).nonzero()
        cell, candidate = cell[valid], candidate[valid]
        node = candidate // n_sampled
        left_positive = cum_positive[1:][cell] - cum_positive[left_start[valid]]
        left = np.array([n_left[valid] - left_positive, left_positive])
        right = totals.take(node, 1) - left

        impurity = self._impurity(left) + self._impurity(right)
        np.minimum.at(min_impurity := np.full(len(frontier), np.inf), node, impurity)
        [tied] = (impurity == min_impurity[node]).nonzero()
        best = tied[np.diff(node[tied], prepend=-1) > 0]
        node, candidate = node[best], candidate[best]

        next_tests = np.hstack([tests, np.zeros((2, 2 * len(best)), int)])
        next_tests[:, frontier[node, 0]] = (
            columns[candidate] + 1,
            cell[best] + first_bins[candidate] - starts[candidate],
        )
        counts = np.stack([left.take(best, 1), right.take(best, 1)], axis=2).reshape(
            2, -1
        )
        paths = _child_paths(paths[node])
        open_children = np.flatnonzero(self._is_open(paths, counts))
        paths = paths[open_children]
        state = {
            "tests": next_tests,
            "frontier": self._frontier(tests.shape[1] + open_children, paths),
            "paths": paths,
        }
        return state | {"counts": counts if depth else np.hstack([totals, counts])}

    def paths(self, tests: np.ndarray) -> np.ndarray:
        """Return node paths: the tree in the upper 32 bits, the heap index (root 1, children 2n, 2n+1) in the lower."""
        parents = np.flatnonzero(tests[0])
        paths = np.uint64(self.trees) << 32 | 1
        while len(paths) < tests.shape[1]:
            paths = np.append(
                paths[: len(self.trees)],
                _child_paths(paths[parents[parents < len(paths)]]),
            )
        return paths

    def stems(self, tests, paths, counts, max_rows: int) -> np.ndarray:
        """Return the subtree roots: non-root leaves that have at most ``max_rows`` rows and can still split."""
        is_subtree_root = (
            (tests[0] == 0) & (sum(counts) <= max_rows) & self._is_open(paths, counts)
        )
        return len(self.trees) + np.flatnonzero(is_subtree_root[len(self.trees) :])

    def branches(self, paths: np.ndarray, rows: NodeRows) -> dict[str, np.ndarray]:
        """Grow the complete subtree under each node, given all of its rows.

        Returns the ``paths`` and ``tests`` of the nodes that split, and the ``counts`` of their children.
        Large nodes are split first, which reorders their rows. Small nodes are deferred and then grown in batches.
        """
        frontier = self._frontier(np.arange(len(paths)), paths)
        nodes = rows.slices()
        levels = []
        deferred = []
        while len(paths):
            is_large = nodes.is_long
            deferred.append(
                (frontier[~is_large], paths[~is_large], nodes.chosen(~is_large).parts)
            )
            if not is_large.any():
                break
            frontier, paths, nodes = self._grow_level(
                frontier[is_large], paths[is_large], nodes.chosen(is_large), levels
            )

        small_frontiers, small_paths, row_slices = zip(*deferred)
        small_frontiers = np.vstack(small_frontiers)
        small_paths = np.hstack(small_paths)
        small_nodes = NodeSlices(rows.packing, list(chain(*row_slices)))
        ends = np.cumsum(small_nodes.lengths)
        batch_ids = (ends - 1) * (ends[-1:] // _ROWS_PER_POOL + 1) // ends[-1:]
        for in_batch in np.unique(batch_ids)[:, None] == batch_ids:
            frontier = small_frontiers[in_batch]
            paths = small_paths[in_batch]
            rows = small_nodes.chosen(in_batch).joined()
            while len(paths):
                frontier, paths, rows = self._grow_level(frontier, paths, rows, levels)
        return dict(zip(("paths", "tests", "counts"), map(np.hstack, zip(*levels))))

    def _grow_level(
        self,
        frontier: np.ndarray,
        paths: np.ndarray,
        rows: NodeRows | NodeSlices,
        levels: list,
    ) -> tuple:
        """Split the nodes and append the result to ``levels``. Return the open children's frontier, paths and rows."""
        frontier[:, 0] = np.arange(n_open := len(paths))
        next_state = self.split(
            np.zeros((2, n_open), int),
            frontier,
            paths,
            1,
            self._count_sorted(frontier, rows),
        )
        tests = next_state["tests"][:, :n_open]
        internal = np.flatnonzero(tests[0])
        levels.append((paths[internal], tests[:, internal], next_state["counts"]))

        parent, side = np.divmod(next_state["frontier"][:, 0] - n_open, 2)
        is_child_open = np.zeros((2, n_open), bool)
        order = np.argsort(side.astype(bool), kind="stable")
        is_child_open[side, internal[parent]] = True
        if len(order):
            column, split_bin = tests[0] - 1, tests[1]
            rows = rows.divided(
                column,
                np.where(column < self.bins.n_numbers, 0, split_bin),
                split_bin,
                is_child_open,
            )
        return (
            next_state["frontier"].take(order, axis=0),
            next_state["paths"][order],
            rows,
        )

    def tree_columns(
        self, tests: np.ndarray, counts: np.ndarray, subtrees: Sequence[Sequence] = ()
    ) -> dict:
        """Return the columns of a table with one row per tree, with the ``subtrees`` attached.

        A tree with an empty bootstrap sample predicts the class-weighted positive rate of the full sample.
        """
        paths = self.paths(tests)
        split_paths = np.hstack(
            [paths, *(subtree_paths for subtree_paths, _, _ in subtrees)]
        )
        tests = np.hstack([tests, *(subtree_tests for _, subtree_tests, _ in subtrees)])
        paths = np.hstack([paths, _child_paths(split_paths[len(paths) :])])
        order = np.argsort(paths)
        paths = paths[order]
        counts = np.hstack(
            [counts, *(subtree_counts for _, _, subtree_counts in subtrees)]
        )[:, order].astype(np.int64)
        column, split_bin = np.full((2, len(paths)), [[LEAF], [0]])
        internal = paths.searchsorted(split_paths[tests[0] > 0])
        column[internal], split_bin[internal] = tests[:, tests[0] > 0].astype(int) - [
            [1],
            [0],
        ]
        sample_counts = [[self.sizes.negative], [self.sizes.positive]]
        weighted_counts = (
            np.where(counts.any(axis=0), counts, sample_counts) * self._weights
        )
        split_value = np.concatenate(self.bins.ends)[
            self.bins.starts[column] + split_bin
        ]
        nodes = (
            np.where(column != LEAF, self.bins.columns[column], LEAF),
            split_value,
            sum(counts),
            weighted_counts[1] / sum(weighted_counts),
        )
        id_columns = {"sample": self.sample, "growth_no": self.growth_no}
        id_columns = {
            name: np.full(len(self.trees), value, np.int32)
            for name, value in id_columns.items()
        }
        node_columns = node_arrays(
            paths.searchsorted((np.uint64(self.trees) + 1) << 32), *nodes
        )
        return {**id_columns, "tree_no": np.int32(self.trees), **node_columns}

    @cached_property
    def _features(self) -> np.ndarray:
        return self.bins.features(self.settings.one_hot)

    @property
    def _weights(self) -> np.ndarray:
        return np.array(self.sizes.weights(self.settings.positive_weight))[:, None]

    def _may_split(self, counts: np.ndarray) -> np.ndarray:
        return (sum(counts) >= self.settings.min_split) & counts.all(axis=0)

    def _is_open(self, paths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._may_split(counts) & (
            paths.astype(np.uint32) < 1 << self.settings.max_depth
        )

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return the impurity of each candidate child, scaled by its total weight."""
        negative, positive = weighted_counts = counts * self._weights
        if self.settings.criterion == "gini":
            return negative * positive / (negative + positive)
        return -sum(
            weighted_counts
            * np.log(np.maximum(weighted_counts / (negative + positive), 1e-300))
        )

    def _multipliers(self, numbers: np.ndarray, salt: int) -> np.ndarray:
        return mix_bits(numbers + mix_bits(np.uint64([3 * self.seed + salt + 1]))) | 1

    def _frontier(self, positions: np.ndarray, paths: np.ndarray) -> np.ndarray:
        feature_hashes = self._multipliers(
            np.arange(self._features.shape[1], dtype=np.uint64), 2
        )
        node_hash_chunks = np.array_split(
            self._multipliers(paths, 1),
            len(paths) * len(feature_hashes) // _WALKS_PER_TILE + 1,
        )
        slots = range(self.settings.n_tried(len(feature_hashes)))
        sampled_features = [
            np.argsort(chunk[:, None] * feature_hashes).take(slots, axis=1)
            for chunk in node_hash_chunks
        ]
        return np.column_stack([positions, np.vstack(sampled_features)])


def _child_paths(paths: np.ndarray) -> np.ndarray:
    left = paths.astype(np.uint64) + paths.astype(np.uint32)
    return np.column_stack([left, left + 1]).ravel()


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.add.accumulate(values.astype(np.int64, copy=False), out=sums[1:])
    return sums


def _to_bitset(flags: np.ndarray) -> np.ndarray:
    """Pack flags into a bitset of 64-bit words, setting the bit of each nonzero flag."""
    bits = np.zeros(ceil(len(flags) / 64), np.uint64)
    bits.view(np.uint8)[: ceil(len(flags) / 8)] = np.packbits(flags)
    return bits


def _bitset_counts(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(
        axis=-1, dtype=np.min_scalar_type(64 * _WORDS_PER_RUN)
    )


def _bootstrap_counts(multipliers: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each row's bootstrap count, given one tree's hash multiplier or a column vector of them."""
    key_chunks = (
        keys[start : start + _KEYS_PER_RUN]
        for start in range(0, len(keys), _KEYS_PER_RUN)
    )
    return np.hstack(
        [
            _DRAWS.take((chunk * multipliers >> 48).view(np.intp), mode="wrap")
            for chunk in key_chunks
        ]
    )
