"""Streaming upserts of encounters and daily unit indicators, handling late and out-of-order corrections.

Encounters are stored in ``n_buckets`` hash buckets. The bucket count must not change for a given output directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from aftercare.models.package import load_served_forest
from aftercare.models.served import ServedForest
from aftercare.operators import worklists
from aftercare.operators.forms import valid_forms
from aftercare.operators.joins import lookup_join
from aftercare.operators.worklists import WORKLIST_COLUMNS, UNIT_DAY_KEY
from aftercare.sources.keyed_table import KeyedTable
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import read_table
from aftercare.streaming.inbox import (
    FILES_PER_BATCH,
    build_foreach_batch_writer,
    read_submission_stream,
    run,
)

N_BUCKETS = 16
FIGURE_FIELDS = (
    "unit_id bigint, discharge_date date, n_discharges bigint, capacity int, n_covered bigint, "
    "risk_covered double, n_high_uncovered bigint"
)


def stream_discharge_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    package_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    continuous: bool = False,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Upsert the latest scored record for each encounter. An older form never overwrites a newer one."""
    output = Output.at(spark, output_dir, "stream_discharge_upsert")
    model = load_served_forest(spark, data_dir, package_dir)
    updates_df = _get_latest_scored_records(
        read_submission_stream(spark, data_dir, inbox_dir, files_per_batch), model
    )
    table = KeyedTable(
        output,
        "current_discharges",
        ["encounter_id"],
        updates_df.schema,
        _encounter_hash_bucket(n_buckets),
    )
    run(
        build_foreach_batch_writer(
            updates_df, lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
        ),
        output,
        table.name,
        continuous,
    )
    return table.read()


def stream_daily_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    package_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    continuous: bool = False,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Incrementally update each unit's daily indicators, re-ranking only the unit-days affected by a batch.

    A correction that moves an encounter affects both its old and new unit-day. A narrow index table maps
    each encounter to its last unit-day, and a copy partitioned by date holds each day's discharges.
    """
    output = Output.at(spark, output_dir, "stream_daily_indicators")
    model = load_served_forest(spark, data_dir, package_dir)
    updates_df = _get_latest_scored_records(
        read_submission_stream(spark, data_dir, inbox_dir, files_per_batch), model
    )
    capacities_df = materialise(
        worklists.get_latest_capacities(read_table(spark, data_dir, "unit_capacity"))
    )
    discharge_key = ["encounter_id", *UNIT_DAY_KEY]
    date_partition = col("discharge_date")
    index_table = KeyedTable(
        output,
        "encounter_days",
        ["encounter_id"],
        updates_df.select(*discharge_key).schema,
        _encounter_hash_bucket(n_buckets),
    )
    discharges_table = KeyedTable(
        output, "listed_discharges", discharge_key, updates_df.schema, date_partition
    )
    indicators_table = KeyedTable(
        output,
        "daily_indicators",
        UNIT_DAY_KEY,
        StructType.fromDDL(FIGURE_FIELDS),
        date_partition,
    )

    def update_indicators(batch_df: DataFrame, batch_id: int) -> None:
        index_df = index_table.read(
            index_table.parts_of(batch_df), before_batch=batch_id
        )
        previous_keys_df = lookup_join(
            index_df, batch_df.select("encounter_id"), ["encounter_id"], "left_semi"
        )
        # Write null-valued tombstones for a moved encounter's old key and for any unit-day left with no discharges.
        changes_df = materialise(
            batch_df.unionByName(
                previous_keys_df.join(batch_df, discharge_key, "left_anti"),
                allowMissingColumns=True,
            )
        )
        index_table.upsert(batch_id, batch_df)
        discharges_table.upsert(batch_id, changes_df)

        affected_days_df = materialise(changes_df.select(*UNIT_DAY_KEY).distinct())
        discharges_df = lookup_join(
            discharges_table.read(discharges_table.parts_of(affected_days_df)).dropna(
                subset="p"
            ),
            affected_days_df,
            UNIT_DAY_KEY,
            "left_semi",
        )
        worklists_df = worklists.build_daily_worklists(
            discharges_df,
            capacities_df.join(affected_days_df, list(UNIT_DAY_KEY), "left_semi"),
        )
        indicators_table.upsert(
            batch_id,
            affected_days_df.join(
                worklists.summarise_worklists(worklists_df, UNIT_DAY_KEY),
                list(UNIT_DAY_KEY),
                "left",
            ),
        )

    run(
        build_foreach_batch_writer(updates_df, update_indicators),
        output,
        indicators_table.name,
        continuous,
    )
    return indicators_table.read().filter(isnotnull("n_discharges"))


def _get_latest_scored_records(
    submissions_df: DataFrame, model: ServedForest
) -> DataFrame:
    scored_df = model.score(valid_forms(submissions_df)).select(
        *WORKLIST_COLUMNS, "submitted_at"
    )
    return worklists.get_latest_discharges(scored_df, count("*").alias("n_versions"))


def _encounter_hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("encounter_id"), lit(n_buckets))
