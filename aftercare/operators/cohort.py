"""Build and validate the cohort shared by all studies: encounters that are eligible for follow-up."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from aftercare.errors import DataCheckError
from aftercare.functions.cells import missing_marker_to_null, parse_whole_number
from aftercare.functions.clinical import early_readmission_label, is_excluded
from aftercare.operators.copies import row_multiplicity
from aftercare.schema import (
    COUNT_COLUMNS,
    LAB_TEST_COLUMNS,
    MISSING_MARKER,
    NOT_MEASURED,
    TEXT_COLUMNS,
)


def add_label(encounters: DataFrame) -> DataFrame:
    """Add the early readmission label ``y`` to every encounter."""
    return encounters.withColumn("y", early_readmission_label())


def build_cohort(encounters: DataFrame) -> DataFrame:
    """Return labelled encounters, excluding deaths and hospice discharges. Raw values are left unparsed."""
    return add_label(encounters.filter(~is_excluded()))


def typed_columns(columns: Sequence[str] = TEXT_COLUMNS) -> dict[str, Column]:
    """Return expressions that parse count columns as numbers and replace the missing marker with null."""
    return {
        name: (
            parse_whole_number(name)
            if name in COUNT_COLUMNS
            else missing_marker_to_null(name)
        )
        for name in columns
    }


def aggregate_by_patient(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``n_rows`` and ``n_positive`` per patient and any additional grouping keys."""
    totals = F.sum(row_multiplicity(df)).alias("n_rows"), F.sum(
        row_multiplicity(df) * col("y")
    ).alias("n_positive")
    return df.groupBy("patient_nbr", *extra_keys).agg(*totals)


def validate_load(encounters: DataFrame) -> dict[str, int]:
    """Count the rows read, excluded and kept, and the not-measured and null lab tests among the kept rows.

    Many readers parse the string 'None' as null. Raise ``DataCheckError`` if a lab test column
    appears to be affected, meaning it is mostly null and contains no 'None' values.
    """
    is_kept = ~is_excluded()
    row_counts = (
        count("*").alias("n_read"),
        count_if(~is_kept).alias("n_excluded"),
        count_if(is_kept).alias("n_kept"),
    )
    unmeasured = [
        count_if(is_kept & (col(lab) == NOT_MEASURED)).alias(f"n_unordered_{lab}")
        for lab in LAB_TEST_COLUMNS
    ]
    nulls = [
        count_if(is_kept & isnull(lab)).alias(f"n_null_{lab}")
        for lab in LAB_TEST_COLUMNS
    ]
    stats = encounters.agg(*row_counts, *unmeasured, *nulls).first().asDict()
    for lab in LAB_TEST_COLUMNS:
        if (
            not stats[f"n_unordered_{lab}"]
            and 2 * stats[f"n_null_{lab}"] > stats["n_kept"]
        ):
            raise DataCheckError(
                f"{lab} is mostly null and never '{NOT_MEASURED}': the load lost the unordered tests"
            )
    return stats


def validate_working_table(
    working_df: DataFrame, load_stats: Mapping[str, int]
) -> None:
    """Raise if the stored table contains missing markers or its row or not-measured counts differ from ``load_stats``."""
    text_cols = [col(name) for name in TEXT_COLUMNS if name not in COUNT_COLUMNS]
    actual = working_df.agg(
        count("*").alias("n_kept"),
        count_if(lit(MISSING_MARKER).isin(*text_cols)).alias("n_with_marker"),
        *[
            count_if(col(lab) == NOT_MEASURED).alias(f"n_unordered_{lab}")
            for lab in LAB_TEST_COLUMNS
        ],
    ).first()
    expected = {**load_stats, "n_with_marker": 0}
    if mismatches := [
        f"{name} is {n}, not {expected[name]}"
        for name, n in actual.asDict().items()
        if n != expected[name]
    ]:
        raise DataCheckError(
            f"the working table failed its checks: {'; '.join(mismatches)}"
        )
