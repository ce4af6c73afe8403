"""Tests for multi-index hashing against a brute-force Hamming search."""

import numpy as np
import pytest

from aftercare.llm.hamming_search import MultiIndex, hamming_knn, binary_quantize
from aftercare.sources.tables import create_small_dataframe

CODES_SCHEMA = "id bigint, code binary"


@pytest.mark.parametrize(("n_rows", "n_bytes"), [(1, 1), (7, 3), (3000, 8), (500, 20)])
def test_index_search_matches_brute_force(n_rows, n_bytes):
    rng = np.random.default_rng(n_rows)
    codes = rng.integers(0, 256, (n_rows, n_bytes), np.uint8)
    queries = np.vstack(
        [rng.integers(0, 256, (40, n_bytes), np.uint8), codes[:5], ~codes[:5]]
    )
    k = min(n_rows, 10)
    distance_matrix = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    distances, indices = MultiIndex(codes).search(queries, k)
    assert (indices == np.argsort(distance_matrix, axis=1, kind="stable")[:, :k]).all()
    assert (distances == np.sort(distance_matrix, axis=1)[:, :k]).all()


def test_knn_is_exact_across_blocks_with_duplicate_and_invalid_rows(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    valid_rows = list(
        enumerate([rng.bytes(4) for _ in range(400)] + [b"same"] * 200 + [b"xy", b"xz"])
    )
    codes_df = create_small_dataframe(
        spark,
        [*valid_rows, *valid_rows[:9], (None, b"same"), (700, None), (720, b"")],
        CODES_SCHEMA,
    )
    actual = hamming_knn(
        codes_df.withColumn("task", codes_df.id),
        codes_df.filter("id % 20 = 0"),
        5,
        150,
        8,
    ).collect()

    def brute_force_knn(query: bytes) -> list[tuple[int, int]]:
        candidates = [
            (code_id, code) for code_id, code in valid_rows if len(code) == len(query)
        ]
        return sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), code_id)
            for code_id, code in candidates
        )[:5]

    assert sorted(map(tuple, actual)) == sorted(
        (query_id, neighbor_id, distance, rank)
        for query_id, query in valid_rows[::20]
        for rank, (distance, neighbor_id) in enumerate(brute_force_knn(query), 1)
    )


def test_knn_returns_no_rows_when_either_input_is_empty(spark):
    codes_df = create_small_dataframe(spark, [(1, b"a")], CODES_SCHEMA)
    empty_df = create_small_dataframe(spark, [], CODES_SCHEMA)
    assert (
        hamming_knn(codes_df, empty_df).count()
        == hamming_knn(empty_df, codes_df).count()
        == 0
    )


def test_binary_quantize_handles_edge_case_vectors(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0], None, [], [1.0] * 9]
    codes_df = create_small_dataframe(
        spark, zip(vectors), "vector array<float>"
    ).select(binary_quantize("vector"))
    assert [code for (code,) in codes_df.collect()] == [b"\x84", None, b"", b"\xff\x80"]
