"""Shift files: uploaded CSV files containing the ten form fields in any order, possibly with extra columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    col,
    concat,
    lit,
    size,
    when,
)

from aftercare.functions.cells import prevent_inlining
from aftercare.functions.csv_text import csv_header
from aftercare.operators.forms import FORM_FIELDS, validate_forms
from aftercare.sources.files import split_records

LABEL_FIELD = "encuentro"


def validate_uploads(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header``, its missing and duplicate form fields, and an ``accepted`` flag."""
    required_fields = lit(list(FORM_FIELDS))
    duplicate_fields = F.filter(
        required_fields,
        lambda field: size("header") - size(array_remove("header", field)) > 1,
    )
    return (
        files_df.withColumn("header", prevent_inlining(csv_header("content")))
        .withColumns(
            {
                "missing_columns": array_except(required_fields, "header"),
                "repeated_columns": duplicate_fields,
            }
        )
        .withColumn("accepted", size("missing_columns") + size("repeated_columns") == 0)
    )


def parse_upload_records(uploads_df: DataFrame) -> DataFrame:
    """Parse and validate the records in accepted files, setting ``reason`` on those that cannot be scored."""
    records_df = split_records(
        uploads_df.filter("accepted"),
        "file_id",
        [LABEL_FIELD, *FORM_FIELDS],
        carry=["capacity"],
    )
    reason = when(~col("full_width"), "wrong number of fields").when(
        ~col("valid"), concat(lit("bad fields: "), array_join("bad_fields", ", "))
    )
    return validate_forms(records_df).withColumn("reason", reason)
