"""Skew-tolerant row numbers and running totals within groups of any size.

A window partitioned by group processes each group in a single task, and one model, unit or
experiment may account for a third of all rows. This module instead range-partitions by the group and
sort columns, so a large group spans many partitions (slices). Each slice is summed independently
and then offset by the total of the group's preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from aftercare.operators.joins import lookup_join_materialised
from aftercare.sources.storage import materialise

SLICE = "_slice"
ROWS_PER_WINDOW = 200_000


def assign_range_slices(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n_slices: int | None = None,
) -> DataFrame:
    """Range-partition the rows into evenly sized, sorted slices and store the partition ID in ``SLICE``.

    Spark samples the data to choose range boundaries, so the result is checkpointed to keep them stable.
    """
    keys = *group_cols, *order
    partitioned_df = (
        rows.repartitionByRange(n_slices, *keys)
        if n_slices
        else rows.repartitionByRange(*keys)
    )
    return materialise(
        partitioned_df.sortWithinPartitions(*keys).withColumn(
            SLICE, spark_partition_id()
        )
    )


def get_slice_partition_count(sliced_df: DataFrame) -> int:
    """Return the partition count that gives each slice its own task; hash partitioning could make slices collide."""
    return max(sliced_df.rdd.getNumPartitions(), 1)


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its group total as ``<name>_total``.

    Measures must not be null, and ``order`` must be unique within each group, so aggregate duplicates first.
    """
    sliced_df = assign_range_slices(rows, group_cols, order)
    slice_window = Window.partitionBy(SLICE, *group_cols).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums, adjusted_sums = {}, {}
    for name, measure in measures.items():
        total_col = f"{name}_total"
        slice_sums |= {
            name: F.sum(measure).over(running_window),
            total_col: F.sum(measure).over(full_window),
        }
        adjusted_sums |= {
            name: zeroifnull(f"_shift.{name}") + col(name),
            total_col: coalesce(f"_shift.{total_col}", total_col),
        }

    n_slices = get_slice_partition_count(sliced_df)
    totals_df = sliced_df.repartitionById(n_slices, SLICE).withColumns(slice_sums)
    if n_slices > 1:
        offsets_df = broadcast(_compute_slice_offsets(sliced_df, group_cols, measures))
        totals_df = (
            totals_df.withColumn("_part", struct(SLICE, *group_cols))
            .join(offsets_df, "_part", "left")
            .withColumns(adjusted_sums)
        )
    return totals_df.drop(SLICE, "_part", "_shift")


def _compute_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """For groups that span multiple slices, return the sums over the preceding slices and over the whole group.

    Only the first and last group of a slice can cross its boundaries, so the result has at most two rows per slice.
    """
    subtotals_df = sliced_df.groupBy(SLICE, *group_cols).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in measures],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in measures],
    )
    spans_slices = (count("*").over(full_window) > 1).alias("spans_slices")
    offsets_df = subtotals_df.select(
        struct(SLICE, *group_cols).alias("_part"), offset.alias("_shift"), spans_slices
    )
    return offsets_df.filter("spans_slices").drop("spans_slices")


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    name: str = "place",
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_running_totals(rows, group_cols, order, **{name: lit(1)}).drop(
        f"{name}_total"
    )


def with_row_numbers_for_small_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **subgroup_keys: Sequence[str],
) -> DataFrame:
    """Like ``with_row_number``, for materialised input whose groups are mostly small.

    Each keyword argument adds a row number further partitioned by the given keys. Small groups use window
    functions over a single shuffle; only groups with more than ``ROWS_PER_WINDOW`` rows are range-partitioned.
    """
    partition_keys = {"place": [*group_cols]} | {
        name: [*group_cols, *keys] for name, keys in subgroup_keys.items()
    }

    def with_window_row_numbers(df: DataFrame) -> DataFrame:
        for name, keys in partition_keys.items():
            df = df.withColumn(
                name,
                row_number()
                .over(Window.partitionBy(*keys).orderBy(*order))
                .cast("long"),
            )
        return df

    keyed_df = rows.withColumn("_group", xxhash64(*group_cols))
    large_keys_df = (
        keyed_df.groupBy("_group")
        .count()
        .filter(col("count") > ROWS_PER_WINDOW)
        .select("_group")
    )
    if large_keys_df.isEmpty():
        return with_window_row_numbers(rows)
    large_keys_df = materialise(large_keys_df)
    large_groups_df = lookup_join_materialised(
        keyed_df, large_keys_df, ["_group"], "left_semi"
    )
    for name, keys in partition_keys.items():
        large_groups_df = with_row_number(
            materialise(large_groups_df), keys, order, name
        )
    small_groups_df = with_window_row_numbers(
        lookup_join_materialised(keyed_df, large_keys_df, ["_group"], "left_anti")
    )
    return small_groups_df.unionByName(large_groups_df).drop("_group")


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the latest record per key by ``order``, with any ``extra_aggs`` computed over all of the key's rows.

    Using an aggregation reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    return _select_row_per_key(max_by, rows, keys, order, extra_aggs)


def get_earliest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the earliest record per key by ``order``; the counterpart of ``get_latest_records``."""
    return _select_row_per_key(min_by, rows, keys, order, extra_aggs)


def _select_row_per_key(
    agg_func,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    values = struct(*[name for name in rows.columns if name not in keys])
    aggregated_df = rows.groupBy(*keys).agg(
        agg_func(values, struct(*order)).alias("_row"), *extra_aggs
    )
    return aggregated_df.select(
        *["_row.*" if name == "_row" else name for name in aggregated_df.columns]
    )
