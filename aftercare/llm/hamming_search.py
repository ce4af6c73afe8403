"""Exact top-k search over binary codes using incremental multi-index hashing.

Implements Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index
Hashing" (2014). Rows and queries are partitioned into blocks of bounded size. Each task indexes one block
of rows and searches it with one block of queries. The per-block results are then merged for each query.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, row_number, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from aftercare.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from aftercare.operators.blocks import (
    cogroup_by_task,
    replicate_to_blocks,
    assign_block,
)
from aftercare.sources.storage import materialise

ROWS_PER_BLOCK = 1_000_000
QUERIES_PER_BLOCK = 100_000

_CANDIDATES_PER_STEP = 1 << 18
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("neighbour_id", pa.int64()), ("distance", pa.int32())]
)


def binary_quantize(vector: Column | str) -> Column:
    """Quantize a vector to one bit per element, set if the element is positive. Null and NaN elements give 0."""

    @arrow_udf("binary")
    def pack_sign_bits(vectors: pa.Array) -> pa.Array:
        n_bits = np.asarray(vectors.value_lengths().fill_null(0), np.int64)
        n_bytes = -(-n_bits // 8)
        bits = np.zeros(8 * n_bytes.sum(), bool)
        bits[concat_ranges(n_bits, 8 * sizes_to_offsets(n_bytes)[:-1])] = (
            vectors.flatten().to_numpy(zero_copy_only=False) > 0
        )
        return pc.if_else(
            vectors.is_valid(), to_binary_array(np.packbits(bits), n_bytes), None
        )

    return pack_sign_bits(vector)


def hamming_knn(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find each query's ``k`` nearest rows: ``query_id``, ``neighbour_id``, Hamming ``distance``, 1-based ``rank``.

    Both inputs have a bigint ``id`` and a binary ``code``. Ties are broken by smallest id, and a query that
    is also a row matches itself. Only codes of equal length are compared, so a query may have fewer than
    ``k`` results. Rows with a null id or a null or empty code are dropped, and both inputs are deduplicated.
    """

    def clean_input(df: DataFrame) -> DataFrame:
        valid_df = df.where("id IS NOT NULL AND length(code) > 0")
        return materialise(valid_df.select(col("id").cast("bigint"), "code").distinct())

    rows = clean_input(rows)
    queries = clean_input(queries)
    n_row_blocks = max(ceil(rows.count() / rows_per_block), 1)
    cores_per_row_block = (
        rows.sparkSession.sparkContext.defaultParallelism / n_row_blocks
    )
    n_query_blocks = ceil(max(queries.count() / queries_per_block, cores_per_row_block))

    def assign_tasks(
        df: DataFrame, row_block: Column, query_block: Column
    ) -> DataFrame:
        with_blocks = df.withColumn("down", row_block).withColumn("across", query_block)
        return with_blocks.select(
            "id", "code", (col("down") * n_query_blocks + col("across")).alias("task")
        )

    blocks = cogroup_by_task(
        assign_tasks(
            rows,
            assign_block(xxhash64("id", "code"), n_row_blocks),
            replicate_to_blocks(n_query_blocks),
        ),
        assign_tasks(
            queries,
            replicate_to_blocks(n_row_blocks),
            assign_block(xxhash64("id", "code"), n_query_blocks),
        ),
        n_row_blocks * n_query_blocks,
    )
    matches = blocks.applyInArrow(
        lambda left, right: _search_block(k, left, right),
        from_arrow_schema(_MATCH_SCHEMA),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= k)


def _search_block(k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    def select_by_width(table: pa.Table, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        table = table.filter(
            pc.equal(pc.binary_length(table["code"]), n_bytes)
        ).sort_by("id")
        return np.asarray(table["id"]), flatten_bytes(table["code"].combine_chunks())[
            0
        ].reshape(-1, n_bytes)

    results = [_MATCH_SCHEMA.empty_table()]
    for n_bytes in np.intersect1d(
        *(pc.unique(pc.binary_length(table["code"])) for table in (rows, queries))
    ):
        (ids, codes), (query_ids, query_codes) = select_by_width(
            rows, n_bytes
        ), select_by_width(queries, n_bytes)
        candidates = _first_k_per_code(codes, k)
        distances, neighbours = MultiIndex(codes[candidates]).search(
            query_codes, min(k, len(candidates))
        )
        columns = (
            query_ids.repeat(distances.shape[1]),
            ids[candidates][neighbours].ravel(),
            distances.ravel(),
        )
        results.append(pa.table(columns, schema=_MATCH_SCHEMA))
    return pa.concat_tables(results)


def _first_k_per_code(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` rows per code. Later duplicates lose ties, so never reach the top k."""
    keys = codes.view(f"V{codes.shape[1]}").ravel()
    order = np.argsort(keys, kind="stable")
    return np.sort(order[concat_ranges(np.diff(run_offsets(keys[order]))) < k])


class _SegmentIndex:
    """Hash table that buckets rows by the value of one segment of their code's bits."""

    def __init__(self, codes: np.ndarray, bits: np.ndarray) -> None:
        self._bits = bits
        values = self.values(codes)
        self._rows = np.argsort(values)
        self._bounds = sizes_to_offsets(np.bincount(values, minlength=1 << len(bits)))
        self._n_flipped = np.bitwise_count(np.arange(1 << len(bits)))

    def values(self, codes: np.ndarray) -> np.ndarray:
        return sum(
            ((codes[:, bit // 8] >> bit % 8) & 1).astype(np.int64) << i
            for i, bit in enumerate(self._bits)
        )

    def probe(
        self, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (indices into ``values``, row indices) that differ in exactly ``radius`` bits."""
        flip_masks = np.flatnonzero(self._n_flipped == radius)
        batch_size = max(_CANDIDATES_PER_STEP // max(len(flip_masks), 1), 1)
        for offset in range(0, len(values), batch_size):
            buckets = (values[offset : offset + batch_size, None] ^ flip_masks).ravel()
            starts = self._bounds[buckets]
            sizes = self._bounds[buckets + 1] - starts
            for start, end in pairwise(
                run_offsets(np.cumsum(sizes) // _CANDIDATES_PER_STEP)
            ):
                query_idx = (offset + np.arange(start, end) // len(flip_masks)).repeat(
                    sizes[start:end]
                )
                yield query_idx, self._rows[
                    concat_ranges(sizes[start:end], starts[start:end])
                ]


class MultiIndex:
    """Index over a byte matrix of codes, with one hash table per disjoint segment of about log2(rows) bits."""

    def __init__(self, codes: np.ndarray) -> None:
        self._n_bits = 8 * codes.shape[1]
        self._words = _to_uint64_words(codes)
        n_segments = ceil(self._n_bits / (log2(len(codes)) + 1))
        self._segments = [
            _SegmentIndex(codes, bits)
            for bits in np.array_split(np.arange(self._n_bits), n_segments)
        ]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and indices of each query's ``k`` nearest rows. Requires at least ``k`` rows.

        Each step increases the search radius of one segment by one bit. A row not seen after step d
        (zero-based) is outside every segment's radius, so it differs in more than d bits. A query is complete
        once its kth distance is at most d.
        """
        n_rows = len(self._words)
        query_words = _to_uint64_words(queries)
        segment_values = [segment.values(queries) for segment in self._segments]
        # Matches are encoded as distance * n_rows + row index, so they sort by both. Empty slots hold the sentinel.
        sentinel = (self._n_bits + 1) * n_rows
        top_k = np.full((len(queries), k), sentinel)
        pending = np.arange(len(queries))
        for step in count():
            radius, segment_idx = divmod(step, len(self._segments))
            for query_idx, row_idx in self._segments[segment_idx].probe(
                segment_values[segment_idx][pending], radius
            ):
                query_idx = pending[query_idx]
                distances = np.bitwise_count(
                    query_words[query_idx] ^ self._words[row_idx]
                ).sum(axis=1, dtype=np.int64)
                matches = distances * n_rows + row_idx
                is_better = matches < top_k[query_idx, -1]
                _merge_top_k(top_k, query_idx[is_better], matches[is_better], sentinel)
            pending = pending[top_k[pending, -1] // n_rows > step]
            if not len(pending):
                return np.divmod(top_k, n_rows)


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, matches: np.ndarray, sentinel: int
) -> None:
    """Merge new matches into each query's sorted top k in place, deduplicating rows found via multiple segments."""
    affected = sorted_distinct(query_idx)
    merged = sorted_distinct(
        np.append(
            affected[:, None] * (sentinel + 1) + top_k[affected],
            query_idx * (sentinel + 1) + matches,
        )
    )
    query_idx, matches = np.divmod(merged, sentinel + 1)
    ranks = concat_ranges(np.diff(run_offsets(query_idx)))
    in_top_k = ranks < top_k.shape[1]
    top_k[query_idx[in_top_k], ranks[in_top_k]] = matches[in_top_k]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)
