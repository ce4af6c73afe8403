"""Tests for logistic regression against an independent solver, and for the studies that use it."""

import numpy as np
import pandas as pd
import pytest

from aftercare.errors import DataCheckError, MissingArtifactError
from aftercare.plans.experiments.runs import run_leaderboard, run_threshold_curve
from aftercare.plans.preparation.features import logistic_feature_matrix
from aftercare.plans.training import logistic
from aftercare.plans.training.logistic_log import logistic_experiment_log
from aftercare.schema import CATEGORICAL_PREDICTORS, COUNT_COLUMNS
from tests.support import (
    MEDIUM,
    SMALL,
    read_csv_rows,
    make_data_dir,
    encounter,
    run_reference_sql,
)


def newton_probabilities(x, y, weights, c):
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.append(np.full(x.shape[1] - 1, 1 / c), 0)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weights * p * (1 - p)) @ x + np.diag(ridge)
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + ridge * beta)
    return p


def compute_expected_final_probabilities(data_dir):
    matrix = pd.DataFrame(run_reference_sql("logistic_feature_matrix", data_dir))
    counts = matrix[list(COUNT_COLUMNS)].fillna(matrix[list(COUNT_COLUMNS)].median())
    x = np.hstack(
        [
            (counts - counts.mean()) / counts.std(ddof=0),
            pd.get_dummies(matrix[list(CATEGORICAL_PREDICTORS)]),
        ]
    )
    y = matrix.y.to_numpy()
    return dict(zip(matrix.encounter_id, newton_probabilities(x, y, 1 + 4 * y, 0.5)))


def test_risk_factor_contributions_sum_to_final_model_log_odds(spark):
    factors = (
        logistic.logistic_risk_factors(spark, SMALL, n_factors=32)
        .toPandas()
        .sort_values("place")
    )
    by_encounter = factors.groupby("encounter_id")
    log_odds = by_encounter.log_odds.first()
    assert np.ptp(log_odds - by_encounter.contribution.sum()) < 1e-9
    assert by_encounter.contribution.agg(
        lambda contributions: contributions.abs().is_monotonic_decreasing
    ).all()
    assert (1 / (1 + np.exp(-log_odds))).to_dict() == pytest.approx(
        compute_expected_final_probabilities(SMALL), rel=0.02
    )


@pytest.mark.parametrize(("outcome", "p"), [("<30", 1.0), ("NO", 0.0)])
def test_single_class_input_predicts_zero_or_one(spark, tmp_path, outcome, p):
    rows = [
        encounter(number, readmitted=outcome, num_procedures="?")
        for number in (1, 2, 3)
    ]
    scores_df = logistic.logistic_fit_scores(
        spark, make_data_dir(tmp_path, encounters=rows)
    )
    assert {row.p for row in scores_df.collect()} == {p}


def test_downstream_studies_use_upstream_results(spark, tmp_path):
    study = logistic.logistic_study(spark, MEDIUM, str(tmp_path)).toPandas()
    c_sweep = study[study.version == "V3"]
    [c] = study.c[study.selected]
    assert (
        len(study) == 7
        and c == c_sweep.c[c_sweep.pr_auc.idxmax()]
        and study.roc_auc.min() > 0.6
    )
    assert (
        study.recall[0] < 0.1 < study.recall[1] == c_sweep.recall[c_sweep.c == 1].item()
    )
    validation = next(
        row
        for row in read_csv_rows(tmp_path / "split_summary")
        if row["split"] == "validation"
    )
    assert set(study.tp + study.fn) == {int(validation["n_positive"])}

    tuning = logistic.logistic_recall_tuning(
        spark, MEDIUM, str(tmp_path), study_dir=str(tmp_path)
    ).toPandas()
    weights, thresholds, test = (
        tuning[tuning.stage == stage] for stage in ("weight", "threshold", "test")
    )
    assert (len(weights), len(thresholds), len(test)) == (4, 7, 1) and set(
        tuning.c
    ) == {c}
    assert (
        weights.selected[weights.f2.idxmax()]
        and thresholds.selected[thresholds.f2.idxmax()]
        and tuning.selected.sum() == 3
    )
    assert (
        thresholds.tp.is_monotonic_decreasing
        and thresholds.f2.iloc[-1] == weights.f2.max()
    )
    assert (
        test.threshold.item() == thresholds.threshold[thresholds.selected].item()
        and test.roc_auc.item() > 0.6
    )
    assert len(read_csv_rows(tmp_path / "recall_tuning_lift")) == 5

    lifts = (
        logistic.logistic_prioritisation(spark, MEDIUM, study_dir=str(tmp_path))
        .toPandas()
        .sort_values("top_pct")
    )
    assert (
        set(lifts.n_positive) == set(test.tp + test.fn)
        and lifts.n_caught.is_monotonic_increasing
    )
    assert lifts.lift.iloc[0] > 1.5


def test_downstream_studies_raise_on_missing_inputs(spark, tmp_path):
    with pytest.raises(MissingArtifactError, match="logistic_study"):
        logistic.logistic_recall_tuning(spark, SMALL, study_dir=str(tmp_path))
    with pytest.raises(DataCheckError, match="no early readmission"):
        logistic.logistic_prioritisation(
            spark, make_data_dir(tmp_path, encounters=map(encounter, range(1, 20)))
        )


def test_best_elastic_net_beats_chance_on_held_out_patients(spark):
    assert (
        logistic.elastic_net_search(spark, MEDIUM)
        .where("selected")
        .first()
        .test_roc_auc
        > 0.6
    )
