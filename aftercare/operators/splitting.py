"""Train/test splits and cross-validation folds grouped by patient.

Returning patients are readmitted far more often than others, so having a patient on both sides
of a split leaks information and inflates model metrics.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, greatest, lit, when

from aftercare.errors import LeakageError
from aftercare.functions.cells import case_when, safe_divide, sum_where, translate
from aftercare.functions.randomness import ticket
from aftercare.operators.cohort import aggregate_by_patient
from aftercare.operators.fold_balance import (
    rebalance_folds,
    fold_loads,
    assign_folds_greedily,
)
from aftercare.operators.ordering import with_row_number
from aftercare.operators.sampling import build_exact_sample_filter, make_percent_size_fn
from aftercare.schema import SEED
from aftercare.sources.storage import materialise
from aftercare.sources.tables import create_small_dataframe

TEST_PERCENT = 20
VALIDATION_PERCENT = 20
N_FOLDS = 5
N_HEAVY_PATIENTS = 1000
_GOLDEN_RATIO_STEP = (5**0.5 - 1) / 2


def holdout_split(patients: DataFrame, seed: int = SEED) -> Column:
    """Label ``TEST_PERCENT`` of the distinct ``patients`` as 'test' and the rest as 'train', by ``patient_nbr``."""
    is_test = build_exact_sample_filter(
        patients, "patient_nbr", make_percent_size_fn(TEST_PERCENT), "test", seed
    )
    return when(is_test, "test").otherwise("train")


def nested_split(
    patients: DataFrame,
    reserved_label: str = "validation",
    percent: int = VALIDATION_PERCENT,
    remainder_label: str = "train",
    seed: int = SEED,
) -> Column:
    """Return the holdout split with ``percent`` of its training patients reserved for tuning."""
    is_test = holdout_split(patients, seed) == "test"
    is_reserved = build_exact_sample_filter(
        patients.filter(~is_test),
        "patient_nbr",
        make_percent_size_fn(percent),
        reserved_label,
        seed,
    )
    return (
        when(is_test, "test")
        .when(is_reserved, reserved_label)
        .otherwise(remainder_label)
    )


def stratified_row_split(df: DataFrame, seed: int = SEED) -> Column:
    """Label ``TEST_PERCENT`` of the distinct encounters as 'test', stratified by class and not grouped by patient."""
    class_sizes = {0: 0, 1: 0} | dict(df.groupBy("y").count().collect())
    quotas = {y: size * TEST_PERCENT // 100 for y, size in class_sizes.items()}
    shortfall = make_percent_size_fn(TEST_PERCENT)(sum(class_sizes.values())) - sum(
        quotas.values()
    )
    for y in sorted(class_sizes, key=lambda y: -(class_sizes[y] * TEST_PERCENT % 100))[
        :shortfall
    ]:
        quotas[y] += 1

    def build_test_filter(y: int) -> Column:
        return build_exact_sample_filter(
            df.filter(col("y") == y),
            "encounter_id",
            lambda _: quotas[y],
            "row-test",
            seed,
        )

    return when(
        translate("y", {y: build_test_filter(y) for y in quotas}), "test"
    ).otherwise("train")


def assign_stratified_folds(
    patients: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column to per-patient totals, balancing the rows of both classes across folds.

    The ``N_HEAVY_PATIENTS`` with the largest share of a class are assigned greedily. The rest are
    distributed in proportions that fill each fold's deficit. The heavy patients are then reassigned to
    reduce any remaining imbalance, with a warning if a fold is still 10% off its target share.
    """
    patients = patients.withColumn("n_negative", col("n_rows") - col("n_positive"))
    count_cols = ("n_positive", "n_negative")
    class_totals = patients.agg(
        *[greatest(F.sum(name), lit(1)) for name in count_cols]
    ).first()
    positive_share, negative_share = (
        col(name) / total for name, total in zip(count_cols, class_totals)
    )
    weight = greatest(positive_share, negative_share)
    tiebreaker = ticket("patient_nbr", "fold", seed)

    heavy_patients = patients.orderBy(weight.desc(), tiebreaker).take(N_HEAVY_PATIENTS)
    heavy_shares = (
        np.reshape(
            [(row.n_positive, row.n_negative) for row in heavy_patients], (-1, 2)
        )
        / class_totals
    )
    heavy_folds = assign_folds_greedily(heavy_shares, n_folds)
    heavy_loads = fold_loads(heavy_shares, heavy_folds, n_folds)

    # Two strata (high and low positive rate) give each fold two degrees of freedom to meet its two class targets.
    light_positive_share, light_negative_share = (1 - heavy_loads.sum(axis=0)).tolist()
    heavy_ids = create_small_dataframe(
        patients.sparkSession,
        [(row.patient_nbr,) for row in heavy_patients],
        "patient_nbr bigint",
    )
    light_patients = patients.join(
        broadcast(heavy_ids), "patient_nbr", "left_anti"
    ).withColumn(
        "stratum",
        (
            positive_share * light_negative_share
            > negative_share * light_positive_share
        ).cast("int"),
    )
    stratum_loads = np.zeros((2, 2))
    for stratum, *sums in light_patients.groupBy("stratum").sum(*count_cols).collect():
        stratum_loads[stratum] = np.divide(sums, class_totals)
    upper_bounds = np.cumsum(
        _compute_balancing_shares(heavy_loads, stratum_loads), axis=0
    )

    # A golden-ratio low-discrepancy sequence over patients sorted by size keeps the fold proportions at every size.
    position = col("place") * _GOLDEN_RATIO_STEP % 1
    fold_by_stratum = {
        stratum: case_when(
            (position < float(bound), fold) for fold, bound in enumerate(bounds)
        ).otherwise(n_folds - 1)
        for stratum, bounds in enumerate(upper_bounds.T)
    }
    light_assignments = with_row_number(
        light_patients, ["stratum"], [*count_cols, tiebreaker]
    ).withColumn("fold", translate("stratum", fold_by_stratum))
    light_assignments = materialise(light_assignments)
    light_loads = np.zeros((n_folds, 2))
    for fold, *sums in light_assignments.groupBy("fold").sum(*count_cols).collect():
        light_loads[fold] = np.divide(sums, class_totals)

    heavy_folds = rebalance_folds(heavy_shares, heavy_folds, light_loads, seed).tolist()
    heavy_assignments = create_small_dataframe(
        patients.sparkSession,
        [
            (row.patient_nbr, row.n_rows, row.n_positive, fold)
            for row, fold in zip(heavy_patients, heavy_folds)
        ],
        "patient_nbr bigint, n_rows bigint, n_positive bigint, fold int",
    )
    return light_assignments.select(*heavy_assignments.columns).unionByName(
        heavy_assignments
    )


def _compute_balancing_shares(
    loads: np.ndarray, stratum_loads: np.ndarray
) -> np.ndarray:
    """Compute the share of each stratum (columns) that brings each fold (rows) closest to the mean load."""
    corrections = np.linalg.lstsq(
        stratum_loads.T, (loads.mean(axis=0) - loads).T, rcond=0.05
    )[0].T
    shares = np.maximum(1 / len(loads) + corrections, 0)
    return shares / shares.sum(axis=0)


def count_shared_patients(df: DataFrame, *split_cols: str) -> int:
    """Count the patients that appear in more than one split or fold."""
    memberships = df.select("patient_nbr", *split_cols).distinct()
    return memberships.groupBy("patient_nbr").count().filter(col("count") > 1).count()


def assert_no_patient_overlap(df: DataFrame, *split_cols: str) -> None:
    """Raise ``LeakageError`` if any patient appears in more than one split or fold."""
    if n_shared := count_shared_patients(df, *split_cols):
        raise LeakageError(
            f"{n_shared} patients have rows in more than one {' or '.join(split_cols)}"
        )


def summarise_splits(patients: DataFrame, *split_cols: str) -> DataFrame:
    """Aggregate per-patient totals into row, patient and positive counts and the positive rate per split or fold."""
    return patients.groupBy(*split_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_patients"),
        F.sum("n_positive").alias("n_positive"),
        safe_divide(F.sum("n_positive"), F.sum("n_rows")).alias("rate"),
    )


def compute_patient_overlap(
    df: DataFrame, scheme_col: str, split_col: str
) -> DataFrame:
    """Compute each split's size and its patient overlap with other splits of the same splitting scheme."""
    patient_totals = aggregate_by_patient(df, scheme_col, split_col)
    is_shared = count("*").over(Window.partitionBy(scheme_col, "patient_nbr")) > 1
    return (
        patient_totals.withColumn("shared", is_shared)
        .groupBy(scheme_col, split_col)
        .agg(
            F.sum("n_rows").alias("n_encounters"),
            count("*").alias("n_patients"),
            F.sum("n_positive").alias("n_positive"),
            safe_divide(F.sum("n_positive"), F.sum("n_rows")).alias("rate"),
            count_if("shared").alias("n_shared_patients"),
            sum_where("n_rows", col("shared")).alias("n_affected"),
        )
        .withColumn("affected_share", safe_divide("n_affected", "n_encounters"))
    )
