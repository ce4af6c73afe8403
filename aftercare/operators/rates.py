"""Early readmission rates by category, band, patient history and exclusion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from aftercare import schema
from aftercare.functions.cells import (
    case_when,
    is_missing,
    is_one_of,
    null_to_missing_marker,
    safe_divide,
    sum_where,
    translate,
    parse_whole_number,
)
from aftercare.functions.clinical import (
    Bands,
    early_readmission_label,
    forest_diagnosis_group,
    is_excluded,
)
from aftercare.operators.joins import union_all
from aftercare.operators.ordering import get_latest_records
from aftercare.operators.profiling import (
    MIN_SUPPORT,
    rank_profile_columns,
    roll_up_counts,
)
from aftercare.sources.tables import create_small_dataframe

# Reporting bands for count columns. Values above the last upper bound are treated as data entry errors.
REPORT_BANDS = {
    "number_inpatient": Bands(0, (0, 1, 2, 4, 1000), ("0", "1", "2", "3-4", "5 o mas")),
    "number_emergency": Bands(0, (0, 1, 2, 1000), ("0", "1", "2", "3 o mas")),
    "time_in_hospital": Bands(1, (2, 4, 7, 14), ("1-2", "3-4", "5-7", "8-14")),
    "num_medications": Bands(
        1, (10, 15, 20, 81), ("1-10", "11-15", "16-20", "21 o mas")
    ),
}
PANEL_NAMES_BY_COLUMN = {
    "number_inpatient": "prior_admissions",
    "medical_specialty": "specialty",
    "age": "age",
}
RATE_RANGE_COLUMNS = (*REPORT_BANDS, "medical_specialty", "age", "diag_1")
DISTRIBUTION_COLUMNS = (*schema.LAB_TEST_COLUMNS, "readmitted")
DISPOSITION_COLUMN = "discharge_disposition_id"

MIN_SPECIALTY_ROWS = 500
MIN_DISPOSITION_ROWS = 350
OLDER_DECADES = schema.AGE_DECADES[5:]
SEGMENTS = ("all", "deceased", "hospice", "excluded", "kept")


def _positive_rate() -> Column:
    return safe_divide("n_positive", "n_rows").alias("rate")


def _filter_by_column_names(value_counts: DataFrame, *columns: str) -> DataFrame:
    return value_counts.filter(col("column_name").isin(*columns))


def compute_category_rates(
    value_counts: DataFrame, columns: Sequence[str] = DISTRIBUTION_COLUMNS
) -> DataFrame:
    """Compute the row share and readmission rate for each value of ``columns``. Nulls are counted as '?'."""
    total_rows = (
        _filter_by_column_names(value_counts, columns[0]).agg(F.sum("n_rows")).scalar()
    )
    category_counts = roll_up_counts(
        _filter_by_column_names(value_counts, *columns),
        "column_name",
        null_to_missing_marker("raw_value").alias("raw_value"),
    )
    return category_counts.select(
        "*", _positive_rate(), safe_divide("n_rows", total_rows).alias("share")
    )


def compute_band_rates(value_counts: DataFrame) -> DataFrame:
    """Compute the readmission rate for each reporting band and its difference from the overall rate."""
    number = col("number")
    parsed_counts = _filter_by_column_names(value_counts, *REPORT_BANDS).withColumn(
        "number", parse_whole_number("raw_value")
    )
    band = translate(
        "column_name",
        {name: bands.label(number) for name, bands in REPORT_BANDS.items()},
    )
    band_no = translate(
        "column_name",
        {name: bands.position(number) for name, bands in REPORT_BANDS.items()},
    )

    # Out-of-range values fall into a null band, so summing a column's few bands still covers all rows.
    column_window = Window.partitionBy("column_name")
    overall_rate = safe_divide(
        F.sum("n_positive").over(column_window), F.sum("n_rows").over(column_window)
    )
    return (
        roll_up_counts(
            parsed_counts, "column_name", band.alias("band"), band_no.alias("band_no")
        )
        .select("*", _positive_rate())
        .withColumn("difference", col("rate") - overall_rate)
        .filter(isnotnull("band"))
    )


def compute_panel_rates(value_counts: DataFrame) -> DataFrame:
    """Compute readmission rates by prior admissions, specialty (subject to minimum support) and age decade."""
    value = col("raw_value")
    labels_by_column = {
        "number_inpatient": REPORT_BANDS["number_inpatient"].label(
            parse_whole_number(value)
        ),
        "medical_specialty": when(
            ~is_missing(value) & (col("n_rows") >= MIN_SPECIALTY_ROWS), value
        ),
        "age": when(value.isin(*schema.AGE_DECADES), value),
    }
    panel = translate("column_name", PANEL_NAMES_BY_COLUMN)
    label = translate("column_name", labels_by_column)
    base_rate = (
        roll_up_counts(_filter_by_column_names(value_counts, "age"))
        .select(_positive_rate())
        .scalar()
    )
    return (
        roll_up_counts(
            _filter_by_column_names(value_counts, *PANEL_NAMES_BY_COLUMN),
            panel.alias("panel"),
            label.alias("label"),
        )
        .filter(isnotnull("label"))
        .select("*", _positive_rate(), base_rate.alias("base_rate"))
    )


def compute_diagnosis_rates(value_counts: DataFrame) -> DataFrame:
    """Compute the readmission rate for each primary diagnosis group with at least ``MIN_SUPPORT`` rows."""
    return (
        _filter_by_column_names(value_counts, "diag_1")
        .groupBy(forest_diagnosis_group("raw_value").alias("diagnosis_group"))
        .agg(
            count_if(~is_missing("raw_value")).alias("n_codes"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_positive").alias("n_positive"),
        )
        .filter(col("n_rows") >= MIN_SUPPORT)
        .select("*", _positive_rate())
    )


def compute_disposition_rates(value_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the rate for each discharge disposition with enough rows, labelled from its last catalog entry."""
    latest_entries = get_latest_records(
        catalog.filter(col("id_column") == DISPOSITION_COLUMN), ["code"], ["line_no"]
    )
    descriptions = latest_entries.filter(~col("description").isin("", "NULL"))
    frequent_dispositions = _filter_by_column_names(
        value_counts, DISPOSITION_COLUMN
    ).filter(~is_missing("raw_value") & (col("n_rows") >= MIN_DISPOSITION_ROWS))
    return frequent_dispositions.join(
        descriptions, col("raw_value") == col("code"), "left"
    ).select(
        col("raw_value").alias(DISPOSITION_COLUMN),
        coalesce("description", lit("Sin descripcion")).alias("description"),
        "n_rows",
        "n_positive",
        _positive_rate(),
        is_excluded("raw_value").alias("excluded"),
    )


def compute_rate_ranges(value_counts: DataFrame) -> DataFrame:
    """Rank variables by the difference between their highest and lowest group rate."""
    panel = col("panel")
    source_column = case_when(
        [
            (panel == "specialty", "medical_specialty"),
            ((panel == "age") & col("label").isin(*OLDER_DECADES), "age"),
        ]
    )
    rate_dfs = [
        compute_band_rates(value_counts),
        compute_panel_rates(value_counts)
        .withColumn("column_name", source_column)
        .filter(isnotnull("column_name")),
        compute_diagnosis_rates(value_counts).withColumn("column_name", lit("diag_1")),
    ]
    return (
        union_all(rates.select("column_name", "rate") for rates in rate_dfs)
        .groupBy("column_name")
        .agg(
            count("*").alias("n_groups"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .withColumn("amplitude", col("max_rate") - col("min_rate"))
        .withColumn("place", rank_profile_columns(desc("amplitude"), "column_name"))
    )


def compute_chance_baselines(
    encounters: DataFrame, sample_sizes: Sequence[int] = (50, 100, 200)
) -> DataFrame:
    """Compute the base rate, the accuracy of always predicting negative, and the expected positives per random sample."""
    class_counts = encounters.agg(
        count_if(early_readmission_label() == 1).alias("n_positive"),
        count_if(early_readmission_label() == 0).alias("n_negative"),
    )
    base_rate = safe_divide("n_positive", col("n_positive") + col("n_negative"))
    return class_counts.select(
        explode(lit(list(sample_sizes))).alias("n_picks"), "*"
    ).withColumns(
        {
            "base_rate": base_rate,
            "trivial_accuracy": 1 - base_rate,
            "expected_hits": col("n_picks") * base_rate,
        }
    )


def summarise_exclusion_segments(encounters: DataFrame) -> DataFrame:
    """Count rows, patients and outcomes for all stays, excluded stays (also by cause) and retained stays."""
    outcome = col("readmitted")
    outcome_conditions = {
        "n_early": outcome == schema.EARLY_READMISSION_LABEL,
        "n_late": outcome == ">30",
        "n_none": outcome == "NO",
        "n_other": ~is_one_of(outcome, (schema.EARLY_READMISSION_LABEL, ">30", "NO")),
    }
    segments = (
        when(
            col(DISPOSITION_COLUMN).isin(*schema.DECEASED_CODES),
            lit(["all", "excluded", "deceased"]),
        )
        .when(
            col(DISPOSITION_COLUMN).isin(*schema.HOSPICE_CODES),
            lit(["all", "excluded", "hospice"]),
        )
        .otherwise(lit(["all", "kept"]))
    )
    counts = (
        encounters.withColumn("segment", explode(segments))
        .groupBy("segment")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("patient_nbr").alias("n_patients"),
            *[
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ],
        )
    )
    all_segments = create_small_dataframe(
        encounters.sparkSession, [(name,) for name in SEGMENTS], "segment string"
    )
    total_rows = F.max("n_rows").over(Window.partitionBy())
    return (
        all_segments.join(counts, "segment", "left")
        .fillna(0)
        .withColumns(
            {
                "share": safe_divide("n_rows", total_rows),
                "rate": safe_divide("n_early", "n_rows"),
            }
        )
    )


def count_stays_per_patient(encounters: DataFrame) -> DataFrame:
    """Count the distinct stays and early readmissions of each patient."""
    stays = encounters.select(
        "patient_nbr", "encounter_id", early_readmission_label().alias("y")
    ).distinct()
    return stays.groupBy("patient_nbr").agg(
        count("*").alias("n_stays"), F.sum("y").alias("n_positive")
    )


def summarise_stay_distribution(patients: DataFrame) -> DataFrame:
    """Summarise the output of ``count_stays_per_patient`` in a single row."""
    has_multiple_stays = col("n_stays") > 1
    return patients.agg(
        zeroifnull(F.sum("n_stays")).alias("n_encounters"),
        count("*").alias("n_patients"),
        count_if(~has_multiple_stays).alias("n_single"),
        count_if(has_multiple_stays).alias("n_multiple"),
        F.max("n_stays").alias("max_encounters"),
        sum_where("n_stays", has_multiple_stays).alias("n_repeat_encounters"),
    ).withColumn("repeat_share", safe_divide("n_repeat_encounters", "n_encounters"))


def compute_stay_histogram(patients: DataFrame, last_bucket: int = 5) -> DataFrame:
    """Count patients by number of stays. The last bucket includes everyone with ``last_bucket`` stays or more."""
    bucket = least("n_stays", lit(last_bucket)).cast("int").alias("bucket")
    return patients.groupBy(bucket).agg(
        count("*").alias("n_patients"), F.sum("n_stays").alias("n_encounters")
    )


def compute_returning_patient_rates(patients: DataFrame) -> DataFrame:
    """Compute readmission rates for single-stay and multiple-stay patients."""
    patient_kind = (
        when(col("n_stays") > 1, "multiple").otherwise("single").alias("patient_kind")
    )
    return patients.groupBy(patient_kind).agg(
        count("*").alias("n_patients"),
        F.sum("n_stays").alias("n_encounters"),
        F.sum("n_positive").alias("n_positive"),
        safe_divide(F.sum("n_positive"), F.sum("n_stays")).alias("rate"),
    )
