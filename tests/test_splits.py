"""Tests for patient splits and folds: exact sizes, unbiased assignment, balance and row order independence."""

import numpy as np
import pytest

from aftercare.errors import LeakageError
from aftercare.operators.fold_balance import (
    rebalance_folds,
    fold_loads,
    assign_folds_greedily,
)
from aftercare.operators.splitting import (
    assert_no_patient_overlap,
    assign_stratified_folds,
)
from aftercare.plans.preparation import splits
from aftercare.sources.tables import create_small_dataframe
from tests.support import (
    MEDIUM,
    SMALL,
    assert_same_rows,
    read_csv_rows,
    make_data_dir,
    collect_as_dicts,
    read_table_rows,
)


def ceil_one_fifth(count):
    return -(-count // 5)


def test_holdout_and_nested_splits_agree_and_have_exact_sizes(spark, tmp_path):
    holdout = splits.patient_holdout_split(spark, MEDIUM, str(tmp_path)).toPandas()
    nested = splits.nested_patient_split(spark, MEDIUM, str(tmp_path)).toPandas()
    test_patients = set(holdout.patient_nbr[holdout.split == "test"])
    assert len(test_patients) == ceil_one_fifth(len(holdout))
    assert set(nested.patient_nbr[nested.split == "test"]) == test_patients
    assert (nested.split == "validation").sum() == ceil_one_fifth(
        len(nested) - len(test_patients)
    )
    assert (
        (nested.patient_nbr < nested.patient_nbr.median())
        .groupby(nested.split)
        .mean()
        .between(0.45, 0.55)
        .all()
    )

    test_partition = spark.read.parquet(
        str(tmp_path / "cohort_by_split/split=test")
    ).toPandas()
    assert (
        set(test_partition.patient_nbr) == test_patients
        and len(test_partition) == holdout.n_rows[holdout.split == "test"].sum()
    )
    summary = {
        row["split"]: int(row["n_rows"])
        for row in read_csv_rows(tmp_path / "split_summary")
    }
    assert summary == nested.groupby("split").n_rows.sum().to_dict()


@pytest.mark.parametrize(
    "job",
    [
        splits.nested_patient_split,
        splits.stratified_patient_folds,
        splits.split_leakage_comparison,
    ],
)
def test_splits_are_independent_of_row_order(spark, tmp_path, job):
    reversed_dir = make_data_dir(
        tmp_path, encounters=read_table_rows(SMALL, "encounters")[::-1]
    )
    assert_same_rows(
        collect_as_dicts(job(spark, reversed_dir)), collect_as_dicts(job(spark, SMALL))
    )


def assert_folds_balanced(folds):
    for class_counts in (folds.n_positive, folds.n_rows - folds.n_positive):
        shares = class_counts.groupby(folds.fold).sum() / class_counts.sum()
        assert (
            list(shares.index) == [0, 1, 2, 3, 4] and shares.between(0.18, 0.22).all()
        )


def make_folds(spark, class_counts):
    rows = [
        (patient_nbr, int(n_positive + n_negative), int(n_positive))
        for patient_nbr, (n_positive, n_negative) in enumerate(class_counts)
    ]
    patients_df = create_small_dataframe(
        spark, rows, "patient_nbr bigint, n_rows bigint, n_positive bigint"
    )
    folds = assign_stratified_folds(patients_df).toPandas()
    assert sorted(folds.patient_nbr) == list(range(len(rows)))
    return folds


def test_folds_are_balanced_despite_placeholder_patient(spark):
    assert_folds_balanced(splits.stratified_patient_folds(spark, MEDIUM).toPandas())


@pytest.mark.parametrize(
    "sizes",
    [
        [(450, 0)] + [(1, 0)] * 2550 + [(0, 1)] * 9000,
        [(0, 3000)] + [(1, 1)] * 3000 + [(1, 7)] * 1000 + [(0, 2)] * 3500,
        [(600, 2400)] + [(1, 4)] * 3400,
        [(150, 150)] + list(np.random.default_rng(1).integers(1, 21, (90, 2))),
        [(150, 90)] + [(17, 17)] * 32 + [(10, 20)] * 32,
        [(4500, 2700)] + [(510, 510)] * 32 + [(300, 600)] * 32 + [(0, 1), (1, 1)] * 600,
    ],
    ids=[
        "positive giant",
        "negative giant",
        "one ratio",
        "few and heavy",
        "tight fit",
        "tight fit among many",
    ],
)
def test_folds_are_balanced_for_skewed_patient_sizes(spark, like_a_cluster, sizes):
    assert_folds_balanced(make_folds(spark, sizes))


@pytest.mark.parametrize("seed", range(60))
def test_finds_balanced_assignment_when_one_exists(seed):
    rng = np.random.default_rng(seed)
    while True:
        size_choices, folds = rng.integers(0, 21, (rng.integers(2, 5), 2)) + [0, 1], [
            [],
            [],
            [],
            [],
            [],
        ]
        folds[0].append(rng.permutation([150, rng.integers(60, 151)]))
        for fold in folds:
            while np.sum(fold) < 440:
                fold.append(rng.choice(size_choices))
        sizes = np.concatenate(folds)
        totals = sizes.sum(axis=0)
        fold_totals = np.array([np.sum(fold, axis=0) for fold in folds])
        if totals.min() >= 1000 and np.abs(fold_totals / totals - 0.2).max() <= 0.02:
            break
    shares = sizes[np.argsort(-(sizes / totals).max(axis=1))] / totals
    assignments = rebalance_folds(
        shares, assign_folds_greedily(shares, 5), np.zeros((5, 2)), seed=1
    )
    assert np.abs(fold_loads(shares, assignments, 5) - 0.2).max() <= 0.02


@pytest.mark.parametrize(
    "sizes", [[(0, 1)] * 5, [(0, 10**6), (1, 0), (0, 1), (3, 0), (1, 1)]]
)
def test_five_patients_are_assigned_to_distinct_folds(spark, sizes):
    assert sorted(make_folds(spark, sizes).fold) == [0, 1, 2, 3, 4]


def test_patient_overlap_raises_leakage_error(spark):
    rows = [(1, "train"), (1, "train"), (2, "validation"), (2, "test")]
    with pytest.raises(LeakageError, match="^1 patients"):
        assert_no_patient_overlap(
            create_small_dataframe(spark, rows, "patient_nbr int, split string"),
            "split",
        )
