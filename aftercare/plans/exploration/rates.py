"""Historical early readmission rates. These are descriptive statistics, not predictions."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.operators import rates
from aftercare.operators.cohort import build_cohort
from aftercare.operators.profiling import compute_value_counts
from aftercare.sources.catalog import parse_catalog_entries
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import read_encounters, read_table


def context_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the dashboard's three panels: the readmission rate by prior admissions, by specialty and by age."""
    value_counts = materialise(
        compute_value_counts(
            build_cohort(read_encounters(spark, data_dir)),
            list(rates.PANEL_NAMES_BY_COLUMN),
        )
    )
    output = Output.at(spark, output_dir, "context_rates")
    return output.table(
        "context_rates", rates.compute_panel_rates(value_counts), partition_by=["panel"]
    )


def banded_count_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate by bands of prior admissions, prior emergencies, length of stay and medications."""
    return rates.compute_band_rates(
        compute_value_counts(
            build_cohort(read_encounters(spark, data_dir)), list(rates.REPORT_BANDS)
        )
    )


def diagnosis_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate by clinical group of the primary diagnosis."""
    return rates.compute_diagnosis_rates(
        compute_value_counts(build_cohort(read_encounters(spark, data_dir)), ["diag_1"])
    )


def variable_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seven variables by the range between their highest and lowest group readmission rates."""
    value_counts = compute_value_counts(
        build_cohort(read_encounters(spark, data_dir)), rates.RATE_RANGE_COLUMNS
    )
    return rates.compute_rate_ranges(materialise(value_counts))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of both lab results and of the outcome, with the readmission rate per value."""
    value_counts = compute_value_counts(
        read_encounters(spark, data_dir), rates.DISTRIBUTION_COLUMNS
    )
    return rates.compute_category_rates(materialise(value_counts))


def disposition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate per discharge disposition with enough rows, including deaths and hospice."""
    value_counts = compute_value_counts(
        read_encounters(spark, data_dir), [rates.DISPOSITION_COLUMN]
    )
    return rates.compute_disposition_rates(
        value_counts, parse_catalog_entries(read_table(spark, data_dir, "code_lines"))
    )


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by the death and hospice exclusions, with the readmission rate before and after."""
    return rates.summarise_exclusion_segments(read_encounters(spark, data_dir))


def base_rate_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-level baseline metrics to compare models against."""
    return rates.compute_chance_baselines(read_encounters(spark, data_dir))
