"""Tests that a row count hint bounds the number of rows each lookup join task sorts."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from aftercare.operators import blocks, joins


def test_shuffle_lookup_join_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 1000)
    df = spark.range(20_000).selectExpr("id % 5000 AS key", "id")
    joined_df = joins.lookup_join(
        df,
        spark.range(4000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        n_rows=20_000,
    )
    actual = joined_df.select(
        "id", "value", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, -(n % 5000) if n % 5000 < 4000 else None) for n in range(20_000)
    ]
    assert max(Counter(row.task for row in actual).values()) < 1300
