"""Streaming validation, scoring and quarantine of individual forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from aftercare.models.package import load_served_forest
from aftercare.operators.forms import valid_forms, validate_forms
from aftercare.operators.worklists import UNIT_DAY_KEY
from aftercare.schema import FORM_PREDICTORS
from aftercare.sources.keyed_table import KeyedTable
from aftercare.sources.storage import Output
from aftercare.streaming.inbox import (
    FILES_PER_BATCH,
    build_foreach_batch_writer,
    read_submission_stream,
    run,
)

COUNT_KEY = (*UNIT_DAY_KEY, "reason")


def stream_form_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    package_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    continuous: bool = False,
) -> DataFrame:
    """Validate and score incoming forms, appending each valid submission exactly once."""
    output = Output.at(spark, output_dir, "stream_form_scoring")
    model = load_served_forest(spark, data_dir, package_dir)
    scored_df = model.score(
        valid_forms(read_submission_stream(spark, data_dir, inbox_dir, files_per_batch))
    ).select(
        "submission_id",
        "encounter_id",
        *UNIT_DAY_KEY,
        "p",
        "risk_level",
        "model_version",
    )
    path = output.path("scored_forms")
    run(
        scored_df.writeStream.format("parquet").option("path", path),
        output,
        "scored_forms",
        continuous,
    )
    return spark.read.schema(scored_df.schema).parquet(path)


def stream_form_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    continuous: bool = False,
) -> DataFrame:
    """Quarantine invalid forms, and maintain submission counts by unit, day and first invalid field (or 'valid')."""
    output = Output.at(spark, output_dir, "stream_form_rejects")
    forms_df = validate_forms(
        read_submission_stream(spark, data_dir, inbox_dir, files_per_batch)
    ).drop(*FORM_PREDICTORS)
    counts_table = KeyedTable(
        output,
        "form_counts",
        COUNT_KEY,
        _to_submission_counts(forms_df).schema,
        col("discharge_date"),
    )

    def quarantine_and_count(batch_df: DataFrame, batch_id: int) -> None:
        output.table(
            f"form_quarantine/batch={batch_id}",
            batch_df.filter("NOT valid").drop("valid"),
        )
        batch_counts_df = _aggregate_counts(_to_submission_counts(batch_df))
        existing_counts_df = counts_table.read(counts_table.parts_of(batch_df)).join(
            batch_counts_df, list(COUNT_KEY), "left_semi"
        )
        counts_table.upsert(
            batch_id, _aggregate_counts(batch_counts_df.unionByName(existing_counts_df))
        )

    run(
        build_foreach_batch_writer(forms_df, quarantine_and_count),
        output,
        counts_table.name,
        continuous,
    )
    return counts_table.read()


def _to_submission_counts(forms_df: DataFrame) -> DataFrame:
    return forms_df.select(
        *UNIT_DAY_KEY,
        coalesce(get("bad_fields", 0), lit("valid")).alias("reason"),
        lit(1).cast("bigint").alias("n_submissions"),
        col("submission_id").alias("first_submission_id"),
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNT_KEY).agg(
        F.sum("n_submissions").alias("n_submissions"),
        F.min("first_submission_id").alias("first_submission_id"),
    )
