"""Follow-up worklists built from the discharge files uploaded by each shift.

Uploads are read from the CSV files under ``files_dir``, which all use the same ``capacity``, falling
back to the ``shift_files`` table. The model is loaded from the current release in ``package_dir``,
falling back to the ``forest_nodes`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, lit, xxhash64

from aftercare.functions.csv_text import csv_record_count
from aftercare.models.package import load_served_forest
from aftercare.models.served import ServedForest
from aftercare.operators.ordering import with_row_numbers_for_small_groups
from aftercare.operators.worklists import (
    DEFAULT_CAPACITY,
    apply_capacity_cutoff,
    summarise_worklists,
)
from aftercare.sources.files import read_folder
from aftercare.sources.shift_files import (
    LABEL_FIELD,
    validate_uploads,
    parse_upload_records,
)
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import read_table

SHOWN_FIELDS = (
    LABEL_FIELD,
    "rango_edad",
    "servicio_alta",
    "dias_estancia",
    "ingresos_previos",
    "resultado_a1c",
)
LIST_COLUMNS = (
    "file_id",
    "row_no",
    "place",
    *SHOWN_FIELDS,
    "p",
    "risk_level",
    "covered",
)


def shift_file_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    package_dir: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Build a risk-ranked worklist with a capacity cutoff for each uploaded file, and write it as CSV.

    Rejected files are recorded with their missing columns, and invalid records with their failure reason.
    """
    output = Output.at(spark, output_dir, "shift_file_worklist")
    model = load_served_forest(spark, data_dir, package_dir)
    uploads_df = _read_uploads(spark, data_dir, files_dir, capacity)
    output.table(
        "uploads", uploads_df.drop("content", "header"), partition_by=["accepted"]
    )

    records_df = materialise(parse_upload_records(uploads_df))
    failed_df = records_df.filter(isnotnull("reason")).select(
        "file_id", "row_no", "line", "reason"
    )
    failed_df = output.table("failed_records", failed_df)
    output.csv(
        "failed_record_counts",
        failed_df.groupBy("file_id").agg(count("*").alias("n_failed")),
    )

    return output.report(
        "shift_lists",
        _build_file_worklists(records_df, model).select(*LIST_COLUMNS),
        order=["file_id", "place"],
    )


def shift_file_indicators(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    package_dir: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Compute summary indicators for every uploaded file, including rejected and empty files."""
    uploads_df = _read_uploads(spark, data_dir, files_dir, capacity)
    worklists_df = _build_file_worklists(
        parse_upload_records(uploads_df),
        load_served_forest(spark, data_dir, package_dir),
    )
    files_df = uploads_df.select(
        "file_id",
        "accepted",
        "capacity",
        csv_record_count("content").alias("n_records"),
    )
    indicators_df = files_df.join(
        summarise_worklists(worklists_df, ["file_id"]).drop("capacity"),
        "file_id",
        "left",
    )
    defaults = {
        "capacity": DEFAULT_CAPACITY,
        "n_discharges": 0,
        "n_covered": 0,
        "n_high_uncovered": 0,
    }
    return indicators_df.fillna(defaults).select(
        "file_id",
        "accepted",
        "n_records",
        col("n_discharges").alias("n_scored"),
        (col("n_records") - col("n_discharges")).alias("n_failed"),
        "capacity",
        "n_covered",
        "risk_covered",
        "n_high_uncovered",
    )


def _read_uploads(
    spark: SparkSession, data_dir: str, files_dir: str | None, capacity: int
) -> DataFrame:
    if not files_dir:
        return validate_uploads(read_table(spark, data_dir, "shift_files"))
    files_df = read_folder(spark, files_dir).select("path", "content")
    return validate_uploads(
        files_df.withColumns({"file_id": xxhash64("path"), "capacity": lit(capacity)})
    )


def _build_file_worklists(records_df: DataFrame, model: ServedForest) -> DataFrame:
    scored_df = (
        model.score(records_df.filter(isnull("reason")))
        .withColumns(
            {
                "dias_estancia": col("time_in_hospital"),
                "ingresos_previos": col("number_inpatient"),
            }
        )
        .select("file_id", "row_no", "capacity", *SHOWN_FIELDS, "p", "risk_level")
    )
    ranked_df = with_row_numbers_for_small_groups(
        materialise(scored_df), ["file_id"], [desc("p"), "row_no"]
    )
    return apply_capacity_cutoff(ranked_df).withColumn(
        "place", col("place").cast("int")
    )
