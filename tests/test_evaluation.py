"""Tests for evaluation metrics, isotonic recalibration, cost sweeps and lift reporting."""

import numpy as np
import pandas as pd
import pytest

from aftercare.functions.class_metrics import class_metrics
from aftercare.operators import evaluation, isotonic
from aftercare.plans.evaluation.calibration import score_recalibration
from aftercare.plans.evaluation.metrics import ranking_metrics_estimate
from aftercare.plans.evaluation.prioritisation import prioritisation_lift
from aftercare.plans.evaluation.thresholds import cost_sweep
from aftercare.sources.tables import create_small_dataframe
from tests.support import SMALL, assert_same_rows, read_csv_rows, collect_as_dicts


def test_class_metrics_of_a_known_confusion_matrix(spark):
    counts_df = create_small_dataframe(
        spark, [(30, 70, 10, 90)], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    metrics = counts_df.withColumns(class_metrics()).first()
    assert (metrics.precision, metrics.recall, metrics.accuracy) == (0.3, 0.75, 0.6)
    assert metrics.f2 == pytest.approx(5 * 0.3 * 0.75 / (4 * 0.3 + 0.75))


@pytest.mark.parametrize(
    "operator", [evaluation.evaluate, evaluation.calibration, evaluation.lift_table]
)
def test_weighted_rows_match_duplicated_rows(spark, operator):
    schema = "encounter_id bigint, y int, p double"
    rows = [(i, i % 3 // 2, i * 7 % 10 / 10, 1 + i % 4) for i in range(30)]
    weighted_df = create_small_dataframe(spark, rows, f"{schema}, n_copies bigint")
    duplicated_df = create_small_dataframe(
        spark, [row[:3] for row in rows for _ in range(row[3])], schema
    )
    assert_same_rows(
        collect_as_dicts(operator(weighted_df, [])),
        collect_as_dicts(operator(duplicated_df, [])),
    )


def test_isotonic_steps_calibrate_new_scores(spark):
    steps_df = create_small_dataframe(
        spark,
        [("m", 0.2, 0.1), ("m", 0.6, 0.4)],
        "model string, from_p double, calibrated_p double",
    )
    scores = [("m", 0.0), ("m", 0.59), ("m", 0.6), ("m", 1.0), ("new", 0.5)]
    calibrated_df = isotonic.apply_isotonic_steps(
        create_small_dataframe(spark, scores, "model string, p double"),
        steps_df,
        ["model"],
    )
    assert dict(calibrated_df.select("p", "calibrated_p").collect()) == {
        0.0: 0.1,
        0.59: 0.1,
        0.6: 0.4,
        1.0: 0.4,
        0.5: None,
    }


def test_zero_false_positive_cost_selects_lowest_threshold(spark):
    min_cost_rows = (
        cost_sweep(spark, SMALL, false_alarm_cost=0, miss_cost=3)
        .where("is_cheapest")
        .collect()
    )
    assert min_cost_rows and all(
        row.threshold_pct == 5 and row.total_cost == 3 * row.fn for row in min_cost_rows
    )


def test_models_without_positives_are_reported(spark, tmp_path):
    prioritisation_lift(spark, SMALL, str(tmp_path))
    assert [
        row["model_name"]
        for row in read_csv_rows(tmp_path / "models_without_positives")
    ] == ["pilot"]
