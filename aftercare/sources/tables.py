"""Helpers for reading the Parquet input tables and creating small DataFrames from driver-side data."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftercare.errors import DataCheckError
from aftercare.schema import ENCOUNTER_COLUMNS


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw encounter table, raising ``DataCheckError`` if any of its 50 columns is missing."""
    return require_columns(
        read_table(spark, data_dir, "encounters"),
        ENCOUNTER_COLUMNS,
        "the encounter table",
    )


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the discharge forms. Retried submissions are exact duplicates."""
    return read_table(spark, data_dir, "shift_rows").distinct()


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``DataCheckError`` listing its missing columns."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise DataCheckError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a table or checkpoint scan to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or run records from tuples or mappings. Missing keys become null.

    The data is converted with Arrow, so reading it does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
