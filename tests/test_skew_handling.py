"""Tests that ranking, joins, sampling and deduplication stay exact under key skew."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from aftercare.operators import copies, features, joins, ordering, sampling
from aftercare.operators.ordering import (
    SLICE,
    get_earliest_records,
    get_latest_records,
    assign_range_slices,
    with_row_number,
    with_row_numbers_for_small_groups,
    with_running_totals,
)
from tests.executor_loss import assert_recovers_from_shuffle_loss
from tests.support import assert_same_rows, collect_as_dicts

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, a sixth on the null key and the rest in small groups."""
    group_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN NULL ELSE string(id % 50) END AS g"
    return spark.range(3000, numPartitions=6).selectExpr(
        "id", group_expr, "id * 7 % 11 AS amount"
    )


@pytest.fixture
def salting(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)


def test_hot_key_is_spread_across_range_slices(skewed):
    slice_sizes = Counter(
        row[SLICE]
        for row in collect_as_dicts(assign_range_slices(skewed, ["g"], ["id"]))
    )
    assert max(slice_sizes.values()) < 3000 / 4


@pytest.mark.parametrize("groups", [["g"], []])
def test_running_totals_match_cumulative_sum(skewed, groups):
    by_group = {}
    for row in sorted(collect_as_dicts(skewed), key=lambda row: -row["id"]):
        by_group.setdefault(row["g"] if groups else None, []).append(row)
    expected = []
    for rows in by_group.values():
        sums = list(accumulate(row["amount"] for row in rows))
        expected += [
            row | {"sum": running_total, "sum_total": sums[-1]}
            for row, running_total in zip(rows, sums)
        ]
    assert_same_rows(
        collect_as_dicts(
            with_running_totals(skewed, groups, [desc("id")], sum=col("amount"))
        ),
        expected,
    )


def test_row_number_handles_empty_input(skewed):
    assert with_row_number(skewed.filter("id < 0"), ["g"], ["id"]).isEmpty()


@pytest.mark.parametrize(
    "rows_per_window",
    [0, 100, 3000],
    ids=["all sliced", "long ones sliced", "none sliced"],
)
def test_row_numbers_match_between_windows_and_range_slices(
    skewed, monkeypatch, rows_per_window
):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", rows_per_window)
    counts, expected = Counter(), []
    for row in sorted(collect_as_dicts(skewed), key=lambda row: -row["id"]):
        counts.update([row["g"], (row["g"], row["amount"])])
        expected.append(
            row
            | {
                "place": counts[row["g"]],
                "inner_place": counts[row["g"], row["amount"]],
            }
        )
    assert_same_rows(
        collect_as_dicts(
            with_row_numbers_for_small_groups(
                skewed, ["g"], [desc("id")], inner_place=["amount"]
            )
        ),
        expected,
    )


def test_row_numbers_for_small_groups_use_single_shuffle(skewed, capsys):
    with_row_numbers_for_small_groups(
        skewed, ["g"], ["id"], inner_place=["amount"]
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_latest_and_earliest_records_return_whole_rows(skewed):
    hot_key_df = skewed.filter("g = 'hot'")
    assert get_latest_records(
        hot_key_df, ["g"], ["id"], count("*").alias("n")
    ).collect() == [("hot", 2998, 9, 1500)]
    assert get_earliest_records(
        hot_key_df, ["g"], [-col("amount"), "id"]
    ).collect() == [("hot", 14, 10)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_join_matches_plain_join(skewed, salting, how):
    lookup_df = skewed.filter("g != '1'").groupBy("g").count()
    assert_same_rows(
        collect_as_dicts(joins.lookup_join(skewed, lookup_df, ["g"], how)),
        collect_as_dicts(skewed.join(lookup_df, "g", how)),
    )


def test_salted_lookup_join_spreads_hot_key_across_partitions(skewed, salting):
    joined_df = joins.lookup_join(
        skewed, skewed.groupBy("g").count(), ["g"]
    ).withColumn("task", spark_partition_id())
    assert (
        len({row["task"] for row in collect_as_dicts(joined_df) if row["g"] == "hot"})
        > 2
    )


def test_materialised_lookup_table_is_not_materialised_again(skewed, monkeypatch):
    lookup_df = joins.materialise(skewed.groupBy("g").count())
    monkeypatch.setattr(
        joins, "materialise", lambda _: pytest.fail("stored attributes were copied")
    )
    actual_df = joins.lookup_join_materialised(skewed, lookup_df, ["g"])
    assert_same_rows(
        collect_as_dicts(actual_df),
        collect_as_dicts(skewed.join(lookup_df, "g", "left")),
    )


def test_group_aggregates_match_window_and_spread_hot_key(skewed):
    aggregates = {"n": count("*"), "least": F.min("amount")}
    actual_df = joins.with_group_aggregates(skewed, ["g"], "id", **aggregates)
    window_aggregates = {
        name: aggregate.over(Window.partitionBy("g"))
        for name, aggregate in aggregates.items()
    }
    assert_same_rows(
        collect_as_dicts(actual_df),
        collect_as_dicts(skewed.dropna().withColumns(window_aggregates)),
    )
    partition_sizes = Counter(
        row["task"]
        for row in collect_as_dicts(actual_df.withColumn("task", spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 3000 / 4
    assert joins.with_group_aggregates(
        skewed.filter("id < 0"), ["g"], "id", **aggregates
    ).isEmpty()


def test_row_numbers_and_salted_joins_recover_from_shuffle_loss(spark, skewed, salting):
    def run_job():
        return with_row_number(
            joins.lookup_join(
                with_row_number(skewed, ["g"], ["id"]),
                skewed.groupBy("g").count(),
                ["g"],
            ),
            [],
            ["id"],
            "no",
        )

    assert_recovers_from_shuffle_loss(
        spark, lambda: run_job().select("id", "place", "count", "no"), every_seconds=0.5
    )


def test_rare_category_pooling_by_join_matches_pooling_by_list(skewed, monkeypatch):
    df = skewed.dropna()
    common_categories = features.common_categories(df, ["g"], min_rows=41)
    pooled_by_list = collect_as_dicts(
        features.pool_rare_categories(df, ["g"], common_categories)
    )
    assert {row["g"] for row in pooled_by_list} == {"hot", "Otras"}
    monkeypatch.setattr(features, "MAX_LISTED_CATEGORIES", 0)
    assert_same_rows(
        collect_as_dicts(features.pool_rare_categories(df, ["g"], common_categories)),
        pooled_by_list,
    )


@pytest.mark.parametrize("size", [0, 1, 1234, 2999, 3000])
def test_sample_size_is_exact_with_single_or_multiple_passes(skewed, monkeypatch, size):
    def collect_sample(keys_df):
        return collect_as_dicts(
            skewed.filter(
                sampling.build_exact_sample_filter(
                    keys_df, "id", lambda _: size, "test"
                )
            )
        )

    single_pass_sample = collect_sample(skewed)
    assert len(single_pass_sample) == size
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "SORTABLE_KEYS", 10)
    assert_same_rows(collect_sample(skewed.repartition(3)), single_pass_sample)


def test_collapsing_and_expanding_duplicates_round_trips(skewed, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_CHUNK", 64)
    df = skewed.select("g")
    numbered_rows = collect_as_dicts(
        copies.number_copies(copies.collapse_duplicates(df), "g")
    )
    assert sorted(row.pop("row_no") for row in numbered_rows) == list(range(3000))
    assert_same_rows(numbered_rows, collect_as_dicts(df))
