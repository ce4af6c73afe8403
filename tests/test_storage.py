"""Tests that a rerun replaces the previous output without data loss."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from aftercare.sources.storage import Output


@pytest.fixture
def output(spark, tmp_path) -> Output:
    writer = Output(spark, str(tmp_path))
    writer.table("numbers", spark.range(3))
    return writer


def read_sorted_ids(spark, path) -> list[int]:
    return sorted(row.id for row in spark.read.parquet(str(path)).collect())


def test_rerun_can_read_and_archives_previous_output(spark, output, tmp_path):
    output.table(
        "numbers",
        spark.read.parquet(output.path("numbers")).withColumn("id", col("id") + 10),
    )
    [archived_path] = tmp_path.glob("history/*/numbers")
    assert read_sorted_ids(spark, tmp_path / "numbers") == [
        10,
        11,
        12,
    ] and read_sorted_ids(spark, archived_path) == [0, 1, 2]


def test_failed_rerun_leaves_previous_output_intact(spark, output, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        output.table(
            "numbers", spark.range(3).filter("if(id = 2, raise_error('stopped'), true)")
        )
    assert (
        read_sorted_ids(spark, tmp_path / "numbers") == [0, 1, 2]
        and not (tmp_path / "history").exists()
    )


def test_table_supports_special_characters_and_keywords_in_column_names(spark, output):
    column_names = ["a.b", "two words", "select"]
    assert (
        output.table(
            "odd", spark.range(1).select("id", "id", "id").toDF(*column_names)
        ).columns
        == column_names
    )


def test_rerun_preserves_unrelated_files_in_output_directory(spark, output, tmp_path):
    (tmp_path / "numbers/notes.txt").write_text("mine")
    output.table("numbers", spark.range(1))
    assert [path.read_text() for path in tmp_path.rglob("notes.txt")] == ["mine"]
