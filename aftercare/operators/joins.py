"""Join and union helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from aftercare.operators.blocks import repartition_by_row_count
from aftercare.sources.storage import materialise

BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 100_000

# One salt per bit of a bigint, so that a single bitmask can record which salts a group uses.
_SALTS_PER_GROUP = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Spark cannot split a skewed join that reads an aggregate on the same keys. The rows are therefore salted
    by ``salt_by``, and each group's aggregates are replicated to the salts it uses. Both sides are then
    shuffled for the join, which lets Spark split it further. Rows with a null key are dropped.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(_SALTS_PER_GROUP)))
    salt_bitmask = expr("bit_or(shiftleft(1L, _salt))").alias("_used")
    aggregated_df = salted_df.groupBy(*keys).agg(
        salt_bitmask, *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    replicated_df = aggregated_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALTS_PER_GROUP - 1)))
    )
    return salted_df.join(
        replicated_df.filter("getbit(_used, _salt) = 1"), [*keys, "_salt"]
    ).drop("_salt", "_used")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_rows: int = 0,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if its estimated size is small. Otherwise the hot keys of ``rows``
    are salted in proportion to their row counts. Pass ``n_rows`` for wide rows to limit
    how many of them each task has to sort.
    """
    return lookup_join_materialised(rows, materialise(lookup_df), keys, how, n_rows)


def lookup_join_materialised(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_rows: int = 0,
) -> DataFrame:
    """Like ``lookup_join``, but skip materialising a ``lookup_df`` that is read directly from a table or checkpoint."""
    if _estimate_size_in_bytes(lookup_df) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), how)

    salt_counts_df = rows.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    top_keys_df = (
        salt_counts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_df = broadcast(
        materialise(top_keys_df.select(struct(*keys).alias("_key"), "_salts"))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", struct(*keys))
            .join(hot_keys_df, "_key", "left")
            .fillna({"_salts": 1})
        )

    # Salting by input partition ID also distributes rows that are exact duplicates.
    salted_df = with_salt_count(rows).withColumn(
        "_salt", spark_partition_id() % col("_salts")
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    left, right = (
        repartition_by_row_count(df.drop("_key", "_salts"), n_rows, *keys, "_salt")
        for df in (salted_df, replicated_df)
    )
    return left.join(
        right.hint("merge") if n_rows else right, [*keys, "_salt"], how
    ).drop("_salt")


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate the size of flat columns and numeric arrays: 8 bytes per field and element, plus string and binary data."""
    string_sizes = [
        octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        8 * array_size(name).cast("bigint")
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    return (
        rows.agg(
            F.sum(
                sum(
                    map(zeroifnull, string_sizes + array_sizes),
                    lit(8 * (len(rows.columns) + 1)),
                )
            )
        ).first()[0]
        or 0
    )
