"""Represent duplicate rows as one row with an ``n_copies`` count, so that duplicates cannot cause partition skew."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from aftercare.operators.blocks import repartition_by_row_count
from aftercare.operators.ordering import with_running_totals
from aftercare.schema import SEED
from aftercare.sources.storage import materialise

COPIES_PER_CHUNK = 10_000
COPIES_PER_TASK = 1_000_000
CROWDING_COPIES = 100_000
ROWS_PER_PROBE = 1000
MAX_BROADCAST_KEYS = 2_000_000


def row_multiplicity(rows: DataFrame) -> Column:
    """Return each row's weight: ``n_copies`` if the table is collapsed, otherwise 1."""
    return col("n_copies") if "n_copies" in rows.columns else lit(1).cast("bigint")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are identical. Cheaper than ``distinct`` on wide rows."""

    def keep_first(salted_df: DataFrame) -> DataFrame:
        copy_no = row_number().over(Window.partitionBy(key, "_salt").orderBy(key))
        return (
            salted_df.withColumn("_copy_no", copy_no)
            .filter(col("_copy_no") == 1)
            .drop("_copy_no")
        )

    return _merge_duplicates(rows, key, keep_first)


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in ``n_copies``. The first column is the partition key."""

    def sum_copies(salted_df: DataFrame) -> DataFrame:
        return salted_df.groupBy(*rows.columns, "_salt").agg(
            zeroifnull(F.sum("n_copies")).alias("n_copies")
        )

    return _merge_duplicates(
        rows.withColumn("n_copies", lit(1)), rows.columns[0], sum_copies
    )


def collapse_rare_duplicates(rows: DataFrame) -> DataFrame:
    """Like ``collapse_duplicates``, but for a wide table that is cheap to scan and whose first column is nearly unique.

    Only rows with a duplicate key are shuffled, unless there are too many such keys to broadcast.
    """
    keyed_df = rows.withColumn("_key", xxhash64(rows.columns[0]))
    keys_df = repartition_by_row_count(keyed_df.select("_key"), rows.count(), "_key")
    dup_keys_df = materialise(
        keys_df.groupBy("_key").count().filter(col("count") > 1).select("_key")
    )
    if dup_keys_df.count() > MAX_BROADCAST_KEYS:
        return collapse_duplicates(rows)
    unique_df, dup_df = (
        keyed_df.join(broadcast(dup_keys_df), "_key", how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.withColumn("n_copies", lit(1).cast("bigint")).unionByName(
        collapse_duplicates(dup_df)
    )


def _merge_duplicates(
    rows: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``merge``, which combines duplicates with the same ``_salt``, with a bounded number of rows per task.

    Map-side aggregation would hold a whole input split in memory for very little reduction.
    Instead, a sample is used to size the shuffle and detect hot keys, which are salted and then
    merged in a second pass. Sampling affects only the partitioning, never the result.
    """
    key_hash = xxhash64(key)
    sample_count = col("count")
    sample_counts_df = (
        rows.select(key_hash.alias("key"))
        .sample(1 / ROWS_PER_PROBE, SEED)
        .groupBy("key")
        .count()
    )
    hot_keys_agg = collect_list(
        when(sample_count * ROWS_PER_PROBE >= CROWDING_COPIES, col("key"))
    )
    n_rows, hot_keys = sample_counts_df.agg(
        zeroifnull(F.sum(sample_count)) * ROWS_PER_PROBE, hot_keys_agg
    ).first()
    if not hot_keys:
        return merge(
            repartition_by_row_count(rows, n_rows, key).withColumn("_salt", lit(0))
        ).drop("_salt")

    is_hot_key = key_hash.isin(hot_keys)
    salted_df = rows.withColumn(
        "_salt", when(is_hot_key, spark_partition_id()).otherwise(0)
    )
    merged_df = merge(repartition_by_row_count(salted_df, n_rows, key, "_salt"))
    merged_hot_df = merge(merged_df.filter(is_hot_key).withColumn("_salt", lit(0)))
    return merged_df.filter(~is_hot_key).unionByName(merged_hot_df).drop("_salt")


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Explode to one row per copy, with a zero-based ``copy_no``. Large counts are split across partitions."""
    n_copies = col("n_copies")
    start = col("_start")
    chunk_starts = sequence(lit(0), n_copies - 1, lit(COPIES_PER_CHUNK))
    chunks_df = rows.filter(n_copies > 0).withColumn("_start", explode(chunk_starts))
    # Size partitions by the exploded row count. Spark would use the much smaller size before the explode.
    n_rows = rows.agg(zeroifnull(F.sum(n_copies))).first()[0]
    n_partitions = max(
        n_rows // COPIES_PER_TASK, rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        chunks_df.repartition(n_partitions)
        .withColumn(
            "copy_no",
            explode(sequence(start, least(start + COPIES_PER_CHUNK, n_copies) - 1)),
        )
        .drop("_start", "n_copies")
    )


def number_copies(rows: DataFrame, key: str) -> DataFrame:
    """Explode to one row per copy, with a contiguous zero-based ``row_no`` ordered by the unique ``key``."""
    cumulative_df = with_running_totals(rows, [], [key], row_no=col("n_copies")).drop(
        "row_no_total"
    )
    return (
        expand_duplicates(cumulative_df)
        .withColumn("row_no", col("row_no") - 1 - col("copy_no"))
        .drop("copy_no")
    )
