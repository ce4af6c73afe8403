"""Tokenize documents and split the token ids into chunks that fit a training context window."""

from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from aftercare.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    map_in_chunks,
    cache_per_worker,
    concat_ranges,
)
from aftercare.llm.text import Words

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# Maps texts to their concatenated token ids and the token count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_PUNCTUATION = b".,!?"
_PROBE_TEXT = "It's one\tof  these,\r\nor 12 more... Or? No!! "


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, window_size: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into full windows plus a shorter chunk for any remainder.

    Each chunk has ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and its ``ids`` as
    little-endian uint32 values. A null or empty text yields only ``end_id``. Duplicate rows are not
    removed, so each produces its own chunks. Executors do not need a copy of the tokenizer file.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        partial(_build_encoder, Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = get_encoder()(batch["text"])
        return _split_into_chunks(
            batch["doc_id"],
            np.insert(ids, np.cumsum(counts), end_id),
            counts + 1,
            window_size,
        )

    return map_in_chunks(
        docs.select(col("doc_id").cast("bigint"), "text"), tokenize_batch, CHUNK_SCHEMA
    )


class WordCache:
    """An encoder that caches token ids per word and calls the tokenizer only on cache misses.

    Words are keyed by 64-bit hash in a fixed-size table, which is cleared once ``max_ids`` token ids are stored.
    """

    def __init__(
        self, tokenizer: Tokenizer, slot_bits: int = 21, max_ids: int = 1 << 23
    ) -> None:
        self._tokenizer = tokenizer
        self._shift = 64 - slot_bits
        self._max_ids = max_ids
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("first", "i4"), ("count", "i4")]
        )
        self._ids = np.zeros(max_ids, TOKEN_ID_DTYPE)
        self._n_stored = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._n_stored >= self._max_ids:
            self._slots["hash"], self._n_stored = 0, 0
        words = Words(texts, _PUNCTUATION)
        hashes = words.hashes()
        entries = self._slots.take((hashes >> self._shift).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        data = words.data.tobytes()
        spans = (
            offsets[misses[first_indices]].tolist()
            for offsets in (words.starts, words.ends)
        )
        entries[misses] = self._learn(
            new_hashes, [data[start:end].decode() for start, end in zip(*spans)]
        )[inverse]
        return self._ids[concat_ranges(entries["count"], entries["first"])], np.diff(
            sizes_to_offsets(entries["count"])[words.bounds]
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        entries = np.zeros(len(words), self._slots.dtype)
        counts = np.bincount(encoding.word_ids, minlength=len(words))
        entries["hash"], entries["first"], entries["count"] = (
            hashes,
            self._n_stored + sizes_to_offsets(counts)[:-1],
            counts,
        )
        offset, self._n_stored = self._n_stored, self._n_stored + len(encoding)
        if self._n_stored > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._n_stored - len(self._ids)))
        self._ids[offset : self._n_stored], self._slots[hashes >> self._shift] = (
            encoding.ids,
            entries,
        )
        return entries


def _build_encoder(definition: str) -> Encoder:
    """Return a ``WordCache`` if the tokenizer drops whitespace and splits off punctuation, else an uncached encoder."""
    tokenizer = Tokenizer.from_str(definition)
    cached = WordCache(tokenizer)
    uncached = partial(_encode_uncached, tokenizer)
    probe = pa.array(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    return cached if np.array_equal(cached(probe)[0], uncached(probe)[0]) else uncached


def _encode_uncached(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), np.fromiter(
        map(len, ids), np.int64
    )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, window_size: int
) -> pa.RecordBatch:
    n_chunks = -(-counts // window_size)
    doc_indices = np.arange(len(counts)).repeat(n_chunks)
    start = concat_ranges(n_chunks) * window_size
    length = np.minimum(counts[doc_indices] - start, window_size)
    columns = {
        "start": start,
        "length": length,
        "doc_tokens": counts[doc_indices],
        "ids": to_binary_array(ids, length),
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})
