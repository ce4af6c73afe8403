"""Profiling jobs for the encounter columns: frequencies, missing values, distributions and suitability as predictors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aftercare.operators import distributions, profiling
from aftercare.operators.cohort import build_cohort
from aftercare.schema import (
    COUNT_COLUMNS,
    DRUG_COLUMNS,
    ENCOUNTER_COLUMNS,
    TEXT_COLUMNS,
)
from aftercare.sources.storage import Output
from aftercare.sources.tables import read_encounters, read_table, ensure_min_partitions


def _compute_table_value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return profiling.compute_value_counts(
        ensure_min_partitions(read_encounters(spark, data_dir)), columns
    )


def _compute_cohort_value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return profiling.compute_value_counts(
        build_cohort(ensure_min_partitions(read_encounters(spark, data_dir))), columns
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the data dictionary: each column's description, availability at discharge, values and missingness."""
    value_counts = _compute_table_value_counts(spark, data_dir, ENCOUNTER_COLUMNS)
    dictionary_df = profiling.build_data_dictionary(
        value_counts, read_table(spark, data_dir, "variable_notes")
    )
    return Output.at(spark, output_dir, "data_dictionary").table(
        "data_dictionary", dictionary_df
    )


def column_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all values of every text column in order of frequency."""
    return profiling.compute_value_frequencies(
        _compute_table_value_counts(spark, data_dir, TEXT_COLUMNS)
    )


def cardinality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns by cardinality to find constant columns and columns that need grouping."""
    return profiling.compute_cardinalities(
        _compute_table_value_counts(spark, data_dir, ENCOUNTER_COLUMNS),
        ENCOUNTER_COLUMNS,
    )


def cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts and medians with sketches, for tables too large to profile exactly."""
    return profiling.estimate_cardinalities(
        ensure_min_partitions(read_encounters(spark, data_dir)), ENCOUNTER_COLUMNS
    )


def read_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a reader's default null markers would null out valid values or fail to detect missing ones."""
    return profiling.compare_null_policies(
        _compute_table_value_counts(spark, data_dir, TEXT_COLUMNS)
    )


def missingness_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's missingness and its association with early readmission."""
    return profiling.summarise_missing_values(
        _compute_table_value_counts(spark, data_dir, TEXT_COLUMNS)
    )


def count_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, maximum and skewness of the cohort's eight count columns."""
    return distributions.descriptives(
        distributions.number_frequencies(
            _compute_cohort_value_counts(spark, data_dir, COUNT_COLUMNS)
        )
    )


def count_histograms(spark: SparkSession, data_dir: str, n_bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram for each of the cohort's eight count columns."""
    return distributions.histograms(
        distributions.number_frequencies(
            _compute_cohort_value_counts(spark, data_dir, COUNT_COLUMNS)
        ),
        n_bins,
    )


def drug_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the drug columns from their values alone, and count each drug's prescriptions in the cohort."""
    return profiling.profile_drug_columns(
        _compute_cohort_value_counts(spark, data_dir, TEXT_COLUMNS)
    )


def discarded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are excluded from the models and why."""
    return profiling.find_columns_to_drop(
        _compute_cohort_value_counts(
            spark, data_dir, ["weight", "readmitted", *DRUG_COLUMNS]
        )
    )


def target_leak_scan(
    spark: SparkSession, data_dir: str, min_rows: int = profiling.MIN_SUPPORT
) -> DataFrame:
    """Detect target leakage: values that perfectly predict the label may have been recorded after the outcome."""
    return profiling.find_perfect_predictor_values(
        _compute_cohort_value_counts(spark, data_dir, TEXT_COLUMNS), min_rows
    )
