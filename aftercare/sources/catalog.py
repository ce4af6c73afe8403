"""Parsing for the code catalog, a CSV file of several concatenated lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnotnull, trim, zeroifnull

from aftercare.functions.clinical import is_excluded
from aftercare.functions.csv_text import csv_fields
from aftercare.operators.ordering import with_running_totals
from aftercare.schema import CODED_COLUMNS


def parse_catalog_entries(lines_df: DataFrame) -> DataFrame:
    """Return ``line_no``, ``id_column``, ``code`` and ``description`` for every entry, keeping duplicate codes.

    Each block starts with a ``<id_column>,description`` header line. A running count of headers assigns
    each entry to its block; entries before the first header are dropped.
    """
    fields = csv_fields("line")
    records_df = lines_df.select(
        "line_no",
        trim(get(fields, 0)).alias("code"),
        trim(get(fields, 1)).alias("description"),
    ).filter((col("code") != "") & isnotnull("description"))
    is_header = col("description") == "description"
    numbered_df = with_running_totals(
        records_df, [], ["line_no"], block_no=is_header.cast("int")
    )
    headers_df = numbered_df.filter(is_header).select(
        "block_no", col("code").alias("id_column")
    )
    return (
        numbered_df.filter(~is_header)
        .join(headers_df, "block_no")
        .select("line_no", "id_column", "code", "description")
    )


def with_code_usage(entries_df: DataFrame, value_counts_df: DataFrame) -> DataFrame:
    """Add each code's usage count (``n_rows``) and a flag for whether it is ``excluded`` from the cohort."""
    coded_values_df = value_counts_df.filter(col("column_name").isin(*CODED_COLUMNS))
    code_counts_df = coded_values_df.selectExpr(
        "column_name AS id_column", "raw_value AS code", "n_rows"
    )
    return entries_df.join(code_counts_df, ["id_column", "code"], "left").select(
        *entries_df.columns,
        zeroifnull("n_rows").alias("n_rows"),
        ((col("id_column") == "discharge_disposition_id") & is_excluded("code")).alias(
            "excluded"
        ),
    )
