"""Word splitting and hashing, as Spark expressions and as NumPy operations within a task.

A word is a run of characters other than ASCII whitespace. A null text has no words.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

from aftercare.functions.randomness import mix_bits
from aftercare.llm.batches import flatten_bytes, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio: an odd multiplier that distributes hashes evenly.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split a text into an array of words."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words in a text as a bigint."""
    return size(split_words(text)).cast("bigint")


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + n_windows]
    return mix_bits(combined)


class Words:
    """Flattened word offsets for a batch of texts. Text i spans word indices ``bounds[i]`` to ``bounds[i + 1]``.

    Any ASCII character in ``punctuation`` also starts a new word if it follows an ASCII letter.
    """

    def __init__(self, texts: pa.Array, punctuation: bytes = b"") -> None:
        self.data, self.text_bounds = flatten_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_bounds] = False
        for char in punctuation:
            positions = np.flatnonzero(self.data == char)
            continues_word[
                positions[(self.data[positions - 1] | 0x20) - ord("a") < 26]
            ] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.arange(len(self.counts)).repeat(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = concat_ranges(n_blocks) << 3
        remaining = lengths.repeat(n_blocks) - block_offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        blocks = (
            uint64_view[self.starts.repeat(n_blocks) + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix_bits(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64),
            np.cumsum(n_blocks) - n_blocks,
        )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, and the text index of each code point."""
    text_indices = np.arange(len(texts), dtype=np.int32).repeat(list(map(len, texts)))
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), text_indices
