"""Jobs that split the cohort by patient and measure the patient leakage of row-level splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from aftercare.operators import splitting
from aftercare.operators.cohort import build_cohort, add_label, aggregate_by_patient
from aftercare.operators.joins import lookup_join
from aftercare.schema import SEED
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import read_encounters, read_table, ensure_min_partitions

SPLIT_METHODS = ("row", "patient")


def _load_cohort_patient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(
        aggregate_by_patient(build_cohort(read_encounters(spark, data_dir)))
    )


def patient_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Hold out 20% of the patients for testing, and write the cohort partitioned by split."""
    patients = _load_cohort_patient_totals(spark, data_dir)
    split_expr = splitting.holdout_split(patients, seed)
    cohort_df = build_cohort(
        ensure_min_partitions(read_encounters(spark, data_dir))
    ).withColumn("split", split_expr)
    written_df = Output.at(spark, output_dir, "patient_holdout_split").table(
        "cohort_by_split", cohort_df, ["split"]
    )
    splitting.assert_no_patient_overlap(written_df, "split")
    return patients.withColumn("split", split_expr)


def nested_patient_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the patients into train, validation and test (64%, 16%, 20%), and write each split's size."""
    patients = _load_cohort_patient_totals(spark, data_dir)
    patients = patients.withColumn("split", splitting.nested_split(patients, seed=seed))
    splitting.assert_no_patient_overlap(patients, "split")
    Output.at(spark, output_dir, "nested_patient_split").csv(
        "split_summary", splitting.summarise_splits(patients, "split")
    )
    return patients


def stratified_patient_folds(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = splitting.N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each patient to one cross-validation fold, keeping fold sizes and positive rates nearly equal."""
    return splitting.assign_stratified_folds(
        _load_cohort_patient_totals(spark, data_dir), n_folds, seed
    )


def _assign_row_and_patient_splits(
    spark: SparkSession, data_dir: str, seed: int
) -> DataFrame:
    cohort_df = materialise(
        build_cohort(read_encounters(spark, data_dir))
        .select("encounter_id", "patient_nbr", "y")
        .distinct()
    )
    return cohort_df.withColumns(
        {
            "row_split": splitting.stratified_row_split(cohort_df, seed),
            "patient_split": splitting.holdout_split(
                cohort_df.select("patient_nbr").distinct(), seed
            ),
        }
    )


def _compute_leakage_by_method(rows: DataFrame) -> DataFrame:
    split_columns = [col(f"{method}_split").alias(method) for method in SPLIT_METHODS]
    return splitting.compute_patient_overlap(
        rows.unpivot(["patient_nbr", "y"], split_columns, "method", "split"),
        "method",
        "split",
    )


def split_leakage_report(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Report the positive rate and patient overlap of the train and test sets under row- and patient-level splits."""
    return _compute_leakage_by_method(
        _assign_row_and_patient_splits(spark, data_dir, seed)
    )


def split_leakage_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Flag the test encounters whose patient is also in the training set, under row- and patient-level splits."""
    splits_df = _assign_row_and_patient_splits(spark, data_dir, seed)
    Output.at(spark, output_dir, "split_leakage_comparison").csv(
        "split_leakage_report", _compute_leakage_by_method(splits_df)
    )
    split_columns = {method: col(f"{method}_split") for method in SPLIT_METHODS}
    train_membership = splits_df.groupBy("patient_nbr").agg(
        *[
            bool_or(split_columns[method] == "train").alias(method)
            for method in split_columns
        ]
    )
    leakage_flags = [
        ((split_columns[method] == "test") & col(method)).alias(f"{method}_leaked")
        for method in split_columns
    ]
    return lookup_join(splits_df, train_membership, ["patient_nbr"]).select(
        *splits_df.columns, *leakage_flags
    )


def fold_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cross-validation folds of the stored scores, and detect patients who appear in more than one."""
    fold_assignments = read_table(spark, data_dir, "model_scores").select(
        "model_name", "fold", "encounter_id"
    )
    labelled_encounters = add_label(read_encounters(spark, data_dir)).select(
        "encounter_id", "patient_nbr", "y"
    )
    joined_df = (
        fold_assignments.dropna(subset="fold")
        .distinct()
        .join(labelled_encounters.distinct(), "encounter_id")
    )
    return splitting.compute_patient_overlap(joined_df, "model_name", "fold")
