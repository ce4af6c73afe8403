"""Helpers for processing bounded blocks of rows with NumPy inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 250_000


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that bounds the rows sorted or hashed per task, rounded up to a multiple of the core count.

    By default Spark sizes a shuffle by compressed bytes, which is a poor estimate for wide categorical rows.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return max(ceil(n_rows / ROWS_PER_TASK / n_cores), 1) * n_cores


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by the keys for a join, window or aggregation over ``n_rows``. Small inputs are returned unchanged."""
    return (
        rows.repartition(estimate_task_count(rows.sparkSession, n_rows), *keys)
        if n_rows > ROWS_PER_TASK
        else rows
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(
        len(list_array), -1 if len(list_array) else 0
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def serialise_rows(rows: pa.RecordBatch) -> bytes:
    """Serialise a record batch to one compressed binary value, which Spark transfers far faster than individual rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def from_bytes(payload: bytes, positions: list[int] | None = None) -> pa.RecordBatch:
    """Deserialise the output of ``serialise_rows``, optionally reading only the columns at ``positions``."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(included_fields=positions)
    ).read_next_batch()


def assign_block(key: Column, n_blocks: Column | int) -> Column:
    """Map an integer key to a block ID in ``[0, n_blocks)``."""
    return pmod(key, lit(n_blocks))


def replicate_to_blocks(n_blocks: Column | int) -> Column:
    """Replicate each row once per block ID on the other side of a join or cogroup."""
    return explode(sequence(lit(0), lit(n_blocks) - 1))


def cogroup_by_task(
    left: DataFrame, right: DataFrame, n_tasks: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by their ``task`` column, with one Spark task per task ID.

    Blocks are compute-bound, so Spark must not coalesce their partitions by byte size.
    """

    def group_by_task(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased_df = df.withColumn("task", col("task").cast("int")).toDF(*df.columns)
        return aliased_df.repartitionById(max(n_tasks, 1), "task").groupBy("task")

    return group_by_task(left).cogroup(group_by_task(right))


def cogroup_streaming(
    lead_df: DataFrame,
    other_df: DataFrame,
    key: Column,
    n_tasks: int,
    process_group: Callable,
    schema: str,
    task: Column | str = "group",
) -> DataFrame:
    """Call ``process_group(lead_row, other_rows)`` for each integer key in ``lead_df``, streaming the other rows.

    The callback yields single rows as dictionaries, or record batches. The key is the task ID unless ``task`` is given.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("group")
        ):
            if (lead_row := next(group))["is_lead"]:
                for result in process_group(lead_row, group):
                    yield (
                        pa.RecordBatch.from_pylist([result], arrow_schema)
                        if isinstance(result, dict)
                        else result
                    )

    combined_df = lead_df.withColumn("is_lead", lit(True)).unionByName(
        other_df, allowMissingColumns=True
    )
    combined_df = combined_df.withColumn("group", key).repartitionById(n_tasks, task)
    return combined_df.sortWithinPartitions(
        "group", asc_nulls_last("is_lead")
    ).mapInArrow(process_partition, schema)
