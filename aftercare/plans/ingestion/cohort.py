"""The job that builds the typed working table."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.operators.cohort import (
    validate_load,
    validate_working_table,
    build_cohort,
    typed_columns,
)
from aftercare.schema import ENCOUNTER_COLUMNS
from aftercare.sources.extracts import read_encounter_csv
from aftercare.sources.storage import Output
from aftercare.sources.tables import read_encounters, ensure_min_partitions


def working_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_csv: str | None = None,
) -> DataFrame:
    """Build the working table: exclude deaths and hospice stays, cast counts, convert '?' to null and add the label.

    Validates both the input and the written table, and reports the number of rows read, excluded and kept.
    If given, the bulk export at ``export_csv`` is read instead of the ``encounters`` table.
    """
    output = Output.at(spark, output_dir, "working_cohort")
    encounters = (
        read_encounter_csv(spark, export_csv)
        if export_csv
        else read_encounters(spark, data_dir)
    )
    load_report = validate_load(encounters)
    typed_df = build_cohort(ensure_min_partitions(encounters)).withColumns(
        typed_columns()
    )
    working_df = output.table(
        "working_cohort", typed_df.select(*ENCOUNTER_COLUMNS, "y")
    )
    validate_working_table(working_df, load_report)
    output.document("working_cohort_report", load_report)
    return working_df
