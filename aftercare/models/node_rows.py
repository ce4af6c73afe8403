"""Bootstrap sample rows, bit-packed into a few bytes each and ordered by tree node.

Each node's rows form one contiguous slice, so building histograms and partitioning need no per-row lookup.
Indices are always in range: ``take`` uses ``mode="wrap"`` only because that is its fastest mode.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np

from aftercare.models.binning import Bins

_ROWS_PER_TILE = 1 << 15
# Minimum average rows per node at which slicing per node is cheaper than indexing per row.
_MIN_SLICE = 512
# Long nodes are counted by byte value, with both labels' counts packed in one double: label 1 from bit _LABEL_SHIFT up.
# Up to _MAX_LONG rows, label 0 cannot overflow into label 1: each row has under 16 draws, or ``merged`` checks the total.
_LABEL_SHIFT = 26
_MIN_LONG, _MAX_LONG = 1024, 1 << _LABEL_SHIFT - 4
_MAX_DRAWS = 127
_BYTES = np.arange(256, dtype=np.uint8)
_WEIGHTS = (_BYTES >> 1) * np.where(_BYTES & 1, 2.0**_LABEL_SHIFT, 1)


class RowLayout:
    """The bit position of each column's bin in a packed row. The last word holds the draw count, with the label in bit 0."""

    def __init__(self, bins: Bins) -> None:
        self.kind = np.min_scalar_type(2 * int(bins.sizes.max()) - 1)
        bit_widths = np.array([(int(size) - 1).bit_length() for size in bins.sizes])
        self.word, self.shift = np.zeros(len(bit_widths), np.intp), np.zeros(
            len(bit_widths), self.kind
        )
        self.mask = ((1 << bit_widths) - 1).astype(self.kind)
        used_bits = np.zeros(len(bit_widths), int)
        for column in np.argsort(-bit_widths, kind="stable"):
            word = np.argmax(used_bits + bit_widths[column] <= 8 * self.kind.itemsize)
            self.word[column], self.shift[column] = word, used_bits[word]
            used_bits[word] += bit_widths[column]
        # NumPy copies rows fastest when their size is a power of two, which is worth a little padding.
        min_words = int(self.word.max()) + 2
        padded_words = 1 << (min_words - 1).bit_length()
        self.n_words = padded_words if 3 * padded_words <= 4 * min_words else min_words

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Pack binned rows into words, leaving the last word of each row zero."""
        words = np.zeros((len(values), self.n_words), self.kind)
        for start in range(0, len(values), _ROWS_PER_TILE):
            tile = values[start : start + _ROWS_PER_TILE]
            tile_words = np.zeros((self.n_words, len(tile)), self.kind)
            for word, shift, column_bins in zip(self.word, self.shift, tile.T):
                tile_words[word] |= column_bins.astype(self.kind) << shift
            words[start : start + _ROWS_PER_TILE] = tile_words.T
        return words


@dataclass(frozen=True)
class NodeRows:
    """Packed rows stored contiguously by node in ``words``, with each node's row count in ``lengths``."""

    packing: RowLayout
    words: np.ndarray
    lengths: np.ndarray

    def count(
        self,
        columns: np.ndarray,
        starts: np.ndarray,
        first_bins: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build a histogram of draws by label and cell. ``columns`` has a row per node; ``starts`` holds the cell offsets.

        Each feature has one cell per bin of its column. If ``first_bins`` is given, that bin maps to the first
        cell, and all bins without a cell of their own map to the last.
        """
        lookups, histogram = _histogram_lookup_tables(
            columns, starts, first_bins
        ), np.zeros((starts[-1], 2), np.uint32)
        short_nodes = self
        is_long = _is_long_node(self.packing, self.lengths)
        if is_long.any():
            slices = self.slices()
            slices.chosen(is_long).count_into(
                histogram.T, *(table[is_long] for table in lookups)
            )
            short_nodes, lookups = slices.chosen(~is_long).joined(), [
                table[~is_long] for table in lookups
            ]
        short_nodes._count_bins(histogram.ravel(), *lookups)
        return histogram.T.ravel()

    def merged(self) -> "NodeRows":
        """Deduplicate each node's rows and sum their draws, emitting several rows where the sum would overflow its byte.

        Intended for forests with few predictors, whose rows have few distinct bin combinations.
        Rows that do not fit in a 64-bit integer are returned unchanged.
        """
        n_words = self.packing.n_words
        if (
            n_words > 8
            or self.packing.kind != np.uint8
            or (self.words[:, -1] >> 1).sum() >> _LABEL_SHIFT
        ):
            return self
        merged_parts = []
        for part in self.slices().parts:
            # Order the bits as bins, label, draws (most significant first), so sorting makes duplicates adjacent.
            padded = np.zeros((len(part), 8), np.uint8)
            padded[:, 0] = part[:, -1] << 7 | part[:, -1] >> 1
            for word in range(1, n_words):
                padded[:, word] = part[:, word - 1]
            sorted_rows = np.sort(padded.view("<u8")[:, 0])
            keys = sorted_rows >> 7
            is_group_start = np.ones(len(part), bool)
            is_group_start[1:] = keys[1:] != keys[:-1]
            [group_starts] = is_group_start.nonzero()
            n_full, remainder = np.divmod(
                np.add.reduceat((sorted_rows & _MAX_DRAWS).view(np.int64), group_starts)
                - 1,
                _MAX_DRAWS,
            )
            merged_rows = (
                sorted_rows[group_starts]
                .repeat(n_full + 1)
                .view(np.uint8)
                .reshape(-1, 8)
            )
            draws = np.full(len(merged_rows), _MAX_DRAWS, np.uint8)
            draws[np.cumsum(n_full + 1) - 1] = remainder + 1
            merged_parts.append(
                np.column_stack(
                    [*merged_rows.T[1:n_words], draws << 1 | merged_rows[:, 0] >> 7]
                )
            )
        return NodeSlices(self.packing, merged_parts).joined()

    def slices(self) -> "NodeSlices":
        """Return a zero-copy view of the rows with one slice per node."""
        ends = np.cumsum(self.lengths).tolist()
        return NodeSlices(
            self.packing,
            [self.words[start:end] for start, end in zip([0, *ends], ends)],
        )

    def _count_bins(
        self, histogram, columns, first_cells, last_cells, first_bins=None
    ) -> None:
        """Accumulate the histogram for all nodes at once, one feature slot at a time."""
        for nodes, tile in self._tiles():
            last_words = tile.words[:, -1].copy()
            y = last_words & 1
            draws = (last_words >> 1).astype(np.uint32)
            for slot, cell in enumerate(tile._bins(columns[nodes].T)):
                if first_bins is not None:
                    cell ^= tile._by_row(first_bins[nodes, slot])
                    np.minimum(cell, tile._by_row(last_cells[nodes, slot]), out=cell)
                cell += cell
                cell += y
                indices = (2 * first_cells[nodes, slot]).repeat(tile.lengths)
                indices += cell
                np.add.at(histogram, indices, draws)

    def divided(
        self, column: np.ndarray, low: np.ndarray, high: np.ndarray, kept: np.ndarray
    ) -> "NodeRows":
        """Partition each node's rows, returning all left children (bin from ``low`` to ``high``), then all right children.

        ``kept`` is a boolean mask, indexed by side and node, of the children to return.
        """
        side_masks = np.empty((2, len(self.words)), bool)
        for (nodes, tile), start in zip(
            self._tiles(), range(0, len(self.words), _ROWS_PER_TILE)
        ):
            [row_bins] = tile._bins(column[None, nodes])
            # Unsigned subtraction wraps around for bins below ``low``, so one comparison checks both bounds.
            goes_right = row_bins - tile._by_row(low[nodes]) > tile._by_row(
                high[nodes] - low[nodes]
            )
            for side, is_on_side in enumerate([~goes_right, goes_right]):
                side_masks[side, start : start + len(goes_right)] = is_on_side & kept[
                    side, nodes
                ].repeat(tile.lengths)
        side_indices = list(map(np.flatnonzero, side_masks))
        offsets = np.append(0, np.cumsum(self.lengths))
        lengths = np.diff([indices.searchsorted(offsets) for indices in side_indices])[
            kept
        ]
        return NodeRows(
            self.packing,
            self.words.take(np.concatenate(side_indices), axis=0, mode="wrap"),
            lengths,
        )

    def _tiles(self) -> Iterator[tuple[slice, "NodeRows"]]:
        """Yield tiles of rows that fit in the CPU cache, each with the slice of nodes it overlaps."""
        offsets = np.append(0, np.cumsum(self.lengths))
        for start in range(0, len(self.words), _ROWS_PER_TILE):
            words = self.words[start : start + _ROWS_PER_TILE]
            first_node, last_node = (
                offsets.searchsorted([start, start + len(words) - 1], "right") - 1
            )
            lengths = np.diff(
                offsets[first_node : last_node + 2].clip(start, start + len(words))
            )
            yield slice(first_node, last_node + 1), NodeRows(
                self.packing, words, lengths
            )

    def _by_row(self, node_values: np.ndarray) -> np.ndarray:
        return node_values.astype(self.packing.kind, copy=False).repeat(self.lengths)

    def _bins(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """For each row of ``columns`` (one column index per node), yield every packed row's bin in its node's column."""
        if use_slices := len(self.words) >= _MIN_SLICE * len(self.lengths):
            words_by_node = [part.T for part in self.slices().parts]
        else:
            row_offsets = np.arange(0, self.words.size, self.packing.n_words)
        for column in columns:
            word_indices = self.packing.word.take(column)
            if use_slices:
                row_bins = np.concatenate(
                    [
                        node_words[word]
                        for node_words, word in zip(
                            words_by_node, word_indices.tolist()
                        )
                    ]
                )
            else:
                flat_indices = word_indices.repeat(self.lengths)
                flat_indices += row_offsets
                row_bins = self.words.take(flat_indices, mode="wrap")
            row_bins >>= self._by_row(self.packing.shift.take(column))
            row_bins &= self._by_row(self.packing.mask.take(column))
            yield row_bins


@dataclass(frozen=True)
class NodeSlices:
    """Packed rows stored as one array per node, which makes counting and partitioning faster for long nodes."""

    packing: RowLayout
    parts: Sequence[np.ndarray]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The row count of each node."""
        return np.array(list(map(len, self.parts)), np.intp)

    @property
    def is_long(self) -> np.ndarray:
        """A boolean mask of the long nodes, which ``count`` and ``divided`` are designed for."""
        return _is_long_node(self.packing, self.lengths)

    def chosen(self, mask: np.ndarray) -> "NodeSlices":
        """Filter the nodes by a boolean mask."""
        return NodeSlices(self.packing, list(compress(self.parts, mask.tolist())))

    def joined(self) -> NodeRows:
        """Concatenate the rows into a new contiguous array, in node order."""
        empty = np.empty((0, self.packing.n_words), self.packing.kind)
        return NodeRows(
            self.packing, np.concatenate([empty, *self.parts]), self.lengths
        )

    def count(
        self,
        columns: np.ndarray,
        starts: np.ndarray,
        first_bins: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build the same histogram as ``NodeRows.count``."""
        histogram = np.empty((2, starts[-1]), np.uint32)
        self.count_into(
            histogram, *_histogram_lookup_tables(columns, starts, first_bins)
        )
        return histogram.ravel()

    def count_into(
        self, histogram, columns, first_cells, last_cells, first_bins=None
    ) -> None:
        """Fill ``histogram`` for each label from byte-value counts, computed once for all features that share a byte."""
        byte_counts = []
        for part, word_indices in zip(self.parts, self.packing.word[columns].tolist()):
            counts_by_word = {}
            for start in range(0, len(part), _ROWS_PER_TILE // 4):
                tile_words = part[start : start + _ROWS_PER_TILE // 4].T
                weights = _WEIGHTS.take(tile_words[-1], mode="wrap")
                for word in set(word_indices):
                    tile_counts = np.bincount(tile_words[word], weights, len(_BYTES))
                    counts_by_word[word] = (
                        counts_by_word[word] + tile_counts if start else tile_counts
                    )
            byte_counts += map(counts_by_word.get, word_indices)
        cell = (
            _BYTES >> self.packing.shift[columns, None]
            & self.packing.mask[columns, None]
        )
        if first_bins is not None:
            cell ^= first_bins[..., None].astype(np.uint8)
        cell = first_cells[..., None] + np.minimum(
            cell, last_cells[..., None].astype(np.uint8)
        )
        packed_counts = np.bincount(
            cell.ravel(), np.concatenate(byte_counts), histogram.shape[1]
        ).astype(np.int64)
        histogram[0], histogram[1] = (
            packed_counts & (1 << _LABEL_SHIFT) - 1,
            packed_counts >> _LABEL_SHIFT,
        )

    def divided(
        self, column: np.ndarray, low: np.ndarray, high: np.ndarray, kept: np.ndarray
    ) -> "NodeSlices":
        """Partition the rows in place into the same child nodes as ``NodeRows.divided``.

        Only rows on the wrong side of the split point are swapped. Most splits are unbalanced, so few rows move.
        """
        shift = self.packing.shift[column]
        row_dtype = np.dtype(f"V{self.packing.n_words}")
        children = ([], [])
        splits = (
            self.packing.word[column],
            self.packing.mask[column] << shift,
            low << shift,
            high - low << shift,
        )
        for part, keep_sides, word, mask, lower_bound, span in zip(
            self.parts, kept.T.tolist(), *map(np.ndarray.tolist, splits)
        ):
            if not any(keep_sides):
                continue
            goes_right = (part[:, word].copy() & mask) - lower_bound > span
            n_left = len(part) - np.count_nonzero(goes_right)
            rows = part.view(row_dtype)[:, 0]
            [left_swaps], [right_swaps], right_rows = (
                goes_right[:n_left].nonzero(),
                (~goes_right[n_left:]).nonzero(),
                rows[n_left:],
            )
            rows[left_swaps], right_rows[right_swaps] = right_rows.take(
                right_swaps, mode="wrap"
            ), rows.take(left_swaps, mode="wrap")
            for side, child_rows in compress(
                zip(children, (part[:n_left], part[n_left:])), keep_sides
            ):
                side.append(child_rows)
        return NodeSlices(self.packing, children[0] + children[1])


def _is_long_node(layout: RowLayout, lengths: np.ndarray) -> np.ndarray:
    return (lengths >= _MIN_LONG) & (lengths <= _MAX_LONG) & (layout.kind == np.uint8)


def _histogram_lookup_tables(
    columns: np.ndarray, starts: np.ndarray, first_bins: np.ndarray | None
) -> list[np.ndarray]:
    """Return tables indexed by node and feature: column, first cell, offset of the last cell and, if given, first bin."""
    first_cells = starts[:-1].reshape(columns.shape)
    last_cells = (np.diff(starts) - 1).reshape(columns.shape)
    return [
        columns,
        first_cells,
        last_cells,
        *([] if first_bins is None else [first_bins]),
    ]
