"""Word-level sparse suffix array: select the suffixes to index, and sort blocks of them to find duplicate windows.

A *window* is a word n-gram of the minimum passage length. Its *seed* is its minimiser: the n-gram of
``seed_words`` words inside it with the smallest hash. Identical windows have the same seed at the same
offset, so it is enough to index one suffix per seed, a small fraction of all suffixes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aftercare.functions.randomness import mix_bits
from aftercare.llm.batches import (
    flatten_bytes,
    is_run_start,
    concat_ranges,
    run_offsets,
)
from aftercare.llm.text import GOLDEN_RATIO_64, Words, window_hashes

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class PassageConfig:
    """Settings for finding all repeated passages of at least ``min_words`` words, using seeds of ``seed_words`` words."""

    min_words: int = 50
    seed_words: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("a seed must be shorter than a passage")

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its seed."""
        return self.min_words - self.seed_words


class Seeds:
    """The seeds of a batch of texts, each with the number of left and right context words its windows cover."""

    def __init__(self, texts: pa.Array, passages: PassageConfig) -> None:
        words = Words(texts)
        self.word_hashes = words.hashes()
        ngram_hashes = window_hashes(self.word_hashes, passages.seed_words)
        window_starts = concat_ranges(
            np.maximum(words.counts - passages.min_words + 1, 0), words.bounds[:-1]
        )
        minimisers = _leftmost_minima(ngram_hashes, passages.reach + 1)[window_starts]
        offsets = run_offsets(minimisers)
        self.word_no = minimisers[offsets[:-1]]
        self.hash = ngram_hashes[self.word_no].view(np.int64)
        self.n_left = self.word_no - window_starts[offsets[:-1]]
        self.n_right = passages.reach - (self.word_no - window_starts[offsets[1:] - 1])
        self.owner = np.searchsorted(words.bounds, self.word_no, "right") - 1
        self.position = self.word_no - words.bounds[self.owner]


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, doubling the width each pass."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & _POSITION_MASK).view(np.int64)


class Contexts:
    """The context words on one side of each seed, nearest first, as a zero-padded matrix of 32-bit hashes."""

    def __init__(self, column: pa.Array, max_words: int) -> None:
        data, offsets = flatten_bytes(column)
        self.n_words = np.diff(offsets) // 4
        self.words = np.zeros((len(column), max_words + 1), np.uint32)
        self.words[np.arange(max_words + 1) < self.n_words[:, None]] = data.view(
            np.uint32
        )

    def sort(self, block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's rank when sorted by block and words, and the longest common prefix (LCP) array.

        The LCP is the number of leading words shared with the previous rank, or -1 at the start of a block.
        """
        keys = np.column_stack([block_ids.astype(np.uint32), self.words])
        order = np.argsort(keys.view(f"S{keys.shape[1] * 4}").ravel())
        is_mismatch = np.diff(keys[order], axis=0) != 0
        is_mismatch[:, -1] = True
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return ranks, np.append(-1, is_mismatch.argmax(axis=1) - 1)

    def prefix_hashes(self, rows: np.ndarray, side: int) -> np.ndarray:
        """Return a matrix in which column n holds the hash of the first n words of each given row."""
        position_salts = mix_bits(
            np.arange(side, 2 * self.words.shape[1] + side, 2, dtype=np.uint64)
            + GOLDEN_RATIO_64
        )
        terms = mix_bits(self.words[rows] + position_salts)
        return np.cumsum(terms, axis=1) - terms


def classify_windows(
    blocks: np.ndarray,
    corpus_order: np.ndarray,
    left: Contexts,
    right: Contexts,
    n_context_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: windows that are the first occurrence in their block, and windows that repeat an earlier one.

    Entry (i, n) of either mask is the window of seed i with n words to its left. Adjacent entries in the
    suffix array give the match length to the right, and those in the array of reversed prefixes give the
    match length to the left. Two windows are equal if they match far enough in both directions.
    ``corpus_order`` lists the row indices from earliest to latest occurrence.
    """
    block_ids = np.cumsum(is_run_start(blocks))
    (left_rank, left_lcp), (right_rank, right_lcp) = left.sort(block_ids), right.sort(
        block_ids
    )
    max_left = left.n_words[corpus_order]
    min_left = n_context_words - right.n_words[corpus_order]
    first_mask, repeat_mask = np.zeros((2, len(blocks), n_context_words + 1), bool)
    for n_left in range(n_context_words + 1):
        rows = corpus_order[(min_left <= n_left) & (n_left <= max_left)]
        left_group = np.cumsum(left_lcp < n_left)[left_rank[rows]]
        right_group = np.cumsum(right_lcp < n_context_words - n_left)[right_rank[rows]]
        window_keys = left_group * (len(blocks) + 1) + right_group
        order = np.argsort(window_keys, kind="stable")
        is_first = is_run_start(window_keys[order])
        first_mask[rows[order], n_left], repeat_mask[rows[order], n_left] = (
            is_first,
            ~is_first,
        )
    return first_mask, repeat_mask
