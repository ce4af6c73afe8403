"""Tests for counting duplicate IDs and rows without shuffling the whole table."""

from aftercare.operators.profiling import count_duplicates
from tests.shuffles import measure_shuffle_write_bytes


def test_shuffles_full_rows_only_for_duplicate_keys(spark):
    note_exprs = [f"sha2(string(id * 8 + {i}), 512) AS note_{i}" for i in range(8)]
    duplicates_df = spark.sql(
        "VALUES (1, 1), (1, 1), (2, -2), (NULL, 3), (NULL, 3), (NULL, 4)"
    ).toDF("key", "id")
    df = (
        spark.range(5000)
        .selectExpr("id AS key", "id")
        .union(duplicates_df)
        .selectExpr("key", *note_exprs)
    )
    actual, shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: count_duplicates(df, "key").first().asDict()
    )
    assert actual == {
        "n_rows": 5006,
        "n_identical": 3,
        "n_null_ids": 3,
        "n_repeated_ids": 3,
        "n_conflicting_ids": 1,
    }
    assert shuffle_bytes < 100 * 5000
