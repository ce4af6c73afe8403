"""A single job that runs the full exploratory analysis."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aftercare.functions.clinical import is_excluded
from aftercare.operators import distributions, profiling, rates
from aftercare.operators.cohort import validate_load, build_cohort
from aftercare.plans.ingestion.extracts import extract_load_checks
from aftercare.plans.ingestion.manifests import manifest_verify
from aftercare.plans.preparation.splits import split_leakage_report
from aftercare.schema import ENCOUNTER_COLUMNS, ID_COLUMNS
from aftercare.session import map_concurrently
from aftercare.sources.catalog import parse_catalog_entries, with_code_usage
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import (
    read_encounters,
    read_table,
    create_small_dataframe,
    ensure_min_partitions,
)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every load, profile, rate, exclusion and leakage table to one directory, and return their index.

    The index lists each table's section, name and row count. All column profiles and rates
    are derived from a single value-count aggregation of the encounters.
    """
    output = Output.at(spark, output_dir, "exploration_report")
    encounters = read_encounters(spark, data_dir)
    output.document("load_report", validate_load(encounters))
    sections = _get_section_builders(spark, data_dir, encounters)

    def write_table(table_key: tuple[str, str]) -> tuple[str, str, int]:
        section, name = table_key
        return section, name, output.table(name, sections[section][name]()).count()

    index_rows = map_concurrently(
        spark,
        write_table,
        [(section, name) for section in sections for name in sections[section]],
    )
    return output.table(
        "index",
        create_small_dataframe(
            spark, index_rows, "section string, table_name string, n_rows bigint"
        ),
    )


def _get_section_builders(
    spark: SparkSession, data_dir: str, encounters: DataFrame
) -> dict[str, dict[str, Callable]]:
    """Return the table builders, keyed by section and table name. Tables are named after their standalone jobs."""
    flagged_df = ensure_min_partitions(encounters).withColumn(
        "in_cohort", ~is_excluded()
    )
    value_counts = materialise(
        profiling.compute_value_counts(flagged_df, ENCOUNTER_COLUMNS, by=["in_cohort"])
    )
    counts_with_ids = profiling.roll_up_counts(value_counts, "column_name", "raw_value")
    text_counts = materialise(
        value_counts.filter(~value_counts.column_name.isin(*ID_COLUMNS))
    )
    table_counts = profiling.roll_up_counts(text_counts, "column_name", "raw_value")
    cohort_counts = text_counts.filter("in_cohort").drop("in_cohort")
    stays_per_patient = materialise(rates.count_stays_per_patient(encounters))
    catalog = parse_catalog_entries(read_table(spark, data_dir, "code_lines"))
    return {
        "load": {
            "manifest_verify": lambda: manifest_verify(spark, data_dir),
            "extract_load_checks": lambda: extract_load_checks(spark, data_dir),
            "read_policy_comparison": lambda: profiling.compare_null_policies(
                table_counts
            ),
            "code_catalog": lambda: with_code_usage(catalog, table_counts),
        },
        "leakage": {
            "split_leakage_report": lambda: split_leakage_report(spark, data_dir),
            "repeat_patient_rates": lambda: rates.compute_returning_patient_rates(
                rates.count_stays_per_patient(build_cohort(encounters))
            ),
            "target_leak_scan": lambda: profiling.find_perfect_predictor_values(
                cohort_counts
            ),
        },
        "structure": {
            "patient_summary": lambda: rates.summarise_stay_distribution(
                stays_per_patient
            ),
            "patient_encounter_histogram": lambda: rates.compute_stay_histogram(
                stays_per_patient
            ),
            "encounter_duplicates": lambda: profiling.count_duplicates(
                encounters, "encounter_id"
            ),
        },
        "profile": {
            "data_dictionary": lambda: profiling.build_data_dictionary(
                counts_with_ids, read_table(spark, data_dir, "variable_notes")
            ),
            "cardinality_ranking": lambda: profiling.compute_cardinalities(
                counts_with_ids, ENCOUNTER_COLUMNS
            ),
            "column_value_frequencies": lambda: profiling.compute_value_frequencies(
                table_counts
            ),
            "missingness_vs_target": lambda: profiling.summarise_missing_values(
                table_counts
            ),
            "count_descriptives": lambda: distributions.descriptives(
                distributions.number_frequencies(cohort_counts)
            ),
            "count_histograms": lambda: distributions.histograms(
                distributions.number_frequencies(cohort_counts)
            ),
            "drug_usage": lambda: profiling.profile_drug_columns(cohort_counts),
            "discarded_columns": lambda: profiling.find_columns_to_drop(cohort_counts),
        },
        "exclusions": {
            "disposition_rates": lambda: rates.compute_disposition_rates(
                table_counts, catalog
            ),
            "exclusion_audit": lambda: rates.summarise_exclusion_segments(encounters),
        },
        "rates": {
            "base_rate_reference": lambda: rates.compute_chance_baselines(encounters),
            "category_distribution": lambda: rates.compute_category_rates(table_counts),
            "context_rates": lambda: rates.compute_panel_rates(cohort_counts),
            "banded_count_rates": lambda: rates.compute_band_rates(cohort_counts),
            "diagnosis_group_rates": lambda: rates.compute_diagnosis_rates(
                cohort_counts
            ),
            "variable_amplitude": lambda: rates.compute_rate_ranges(cohort_counts),
        },
    }
