"""Tests that deduplication keeps partition sizes bounded for both uniform and skewed keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from aftercare.operators import blocks, copies


@pytest.fixture(
    params=["id % 30000", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"],
    ids=["even", "crowded"],
)
def rows(spark, monkeypatch, request):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(copies, "ROWS_PER_PROBE", 20)
    monkeypatch.setattr(copies, "CROWDING_COPIES", 1000)
    return spark.range(36_000, numPartitions=16).selectExpr(
        f"{request.param} AS key", "string(key % 7) AS ward"
    )


def count_rows_and_max_task_size(df):
    rows_with_partition = df.withColumn("task", spark_partition_id()).collect()
    return Counter(row[:-1] for row in rows_with_partition), max(
        Counter(row.task for row in rows_with_partition).values()
    )


def test_collapse_duplicates_counts_rows_in_bounded_partitions(rows):
    actual, max_partition_size = count_rows_and_max_task_size(
        copies.collapse_duplicates(rows)
    )
    assert actual == {
        (*row, n_copies): 1 for row, n_copies in Counter(rows.collect()).items()
    }
    assert max_partition_size <= 2000


def test_deduplicate_by_key_drops_duplicates_in_bounded_partitions(rows):
    actual, max_partition_size = count_rows_and_max_task_size(
        copies.deduplicate_by_key(rows, "key")
    )
    assert actual == dict.fromkeys(rows.collect(), 1)
    assert max_partition_size <= 2000
