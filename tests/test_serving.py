"""Tests for the served forest, its feature attributions and the worklists built from its scores."""

import json
from datetime import timedelta

import numpy as np
import pytest

from aftercare.errors import DataCheckError, MissingArtifactError
from aftercare.models.served import ServedForest
from aftercare.operators.forms import FORM_FIELDS
from aftercare.plans.serving.daily import daily_worklist
from aftercare.plans.serving.forms import (
    calibrated_form_scoring,
    form_scoring,
    form_validation,
    risk_factor_contributions,
    served_model_guard,
)
from aftercare.plans.serving.shifts import shift_file_worklist
from aftercare.schema import FORM_PREDICTORS
from tests.odd_tables import to_csv_text
from tests.support import (
    FIRST_DAY,
    SMALL,
    read_csv_rows,
    make_data_dir,
    run_reference_sql,
    make_form,
    collect_as_dicts,
    compute_expected_cohort_scores,
    read_table_rows,
    read_part_files,
)

COALITIONS = np.arange(1 << len(FORM_PREDICTORS))


def compute_coalition_values(nodes, features, tree_no, node_no=1):
    """Return the node's expected prediction for every coalition (subset of known features)."""
    node = nodes[tree_no, node_no]
    if node["node_kind"] == "leaf":
        return np.full(len(COALITIONS), node["p"])
    value = features[node["feature"]]
    goes_left = (
        value <= node["cut"]
        if node["node_kind"] == "at_most"
        else value == node["category"]
    )
    children = [
        compute_coalition_values(nodes, features, tree_no, 2 * node_no + side)
        for side in (0, 1)
    ]
    left_fraction = nodes[tree_no, 2 * node_no]["n_train"] / node["n_train"]
    weighted_mean = left_fraction * children[0] + (1 - left_fraction) * children[1]
    return np.where(
        COALITIONS >> FORM_PREDICTORS.index(node["feature"]) & 1,
        children[not goes_left],
        weighted_mean,
    )


def test_leaf_only_forest_has_zero_contributions(spark, tmp_path):
    leaf = read_table_rows(SMALL, "forest_nodes")[0] | {
        "node_no": 1,
        "node_kind": "leaf",
        "feature": "",
        "p": 0.25,
    }
    data_dir = make_data_dir(
        tmp_path,
        forest_nodes=[leaf | {"threshold": 0.25}],
        shift_rows=[make_form(1, 1)],
    )
    assert set(
        risk_factor_contributions(spark, data_dir)
        .select("contribution", "base_value")
        .collect()
    ) == {(0, 0.25)}
    assert form_scoring(spark, data_dir).first().risk_level == "alto"


def test_missing_empty_or_corrupt_model_package_raises(spark, tmp_path):
    with pytest.raises(MissingArtifactError):
        form_scoring(spark, SMALL, package_dir=str(tmp_path / "absent"))
    with pytest.raises(MissingArtifactError):
        form_scoring(spark, make_data_dir(tmp_path / "empty", forest_nodes=[]))
    with pytest.raises(DataCheckError):
        form_scoring(
            spark,
            make_data_dir(
                tmp_path / "broken",
                forest_nodes=read_table_rows(SMALL, "forest_nodes")[1:],
            ),
        )


def test_guard_reports_swapped_model_without_raising(spark, tmp_path):
    inverted_nodes = [
        node | {"p": 1 - node["p"]} for node in read_table_rows(SMALL, "forest_nodes")
    ]
    for data_dir, is_swapped in [
        (SMALL, False),
        (make_data_dir(tmp_path / "in", forest_nodes=inverted_nodes), True),
    ]:
        check_results = served_model_guard(spark, data_dir, str(tmp_path)).collect()
        assert any(row.passed for row in check_results) != is_swapped
        assert (
            json.loads(read_part_files(tmp_path / "anchor_check"))["changed"]
            == is_swapped
        )


def test_rejected_forms_are_written_with_raw_fields(spark, tmp_path):
    forms = [make_form(1, 1), make_form(2, 2, dias_estancia="long", rango_edad=None)]
    form_validation(
        spark, make_data_dir(tmp_path / "in", shift_rows=forms), str(tmp_path)
    )
    assert [
        row.submission_id
        for row in spark.read.parquet(str(tmp_path / "valid_forms")).collect()
    ] == [1]
    rejected = collect_as_dicts(spark.read.parquet(str(tmp_path / "rejected_forms")))
    assert rejected == [forms[1] | {"bad_fields": ["rango_edad", "dias_estancia"]}]


def test_uploaded_files_produce_ranked_worklists(spark, tmp_path):
    records = [
        make_form(1, 1, ingresos_previos=visits) for visits in ("0", "x", "6", "2")
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/morning.csv").write_text(to_csv_text(list(FORM_FIELDS), records))
    (tmp_path / "in/night.csv").write_text(to_csv_text(list(FORM_FIELDS[1:]), records))
    shift_file_worklist(
        spark, SMALL, str(tmp_path), files_dir=str(tmp_path / "in"), capacity=2
    )

    worklist = [
        (row["ingresos_previos"], row["covered"])
        for row in read_csv_rows(tmp_path / "shift_lists")
    ]
    assert worklist == [("6", "true"), ("2", "true"), ("0", "false")]
    assert [
        row["n_failed"] for row in read_csv_rows(tmp_path / "failed_record_counts")
    ] == ["1"]
    [rejected_upload] = spark.read.parquet(
        str(tmp_path / "uploads/accepted=false")
    ).collect()
    assert (rejected_upload.path, rejected_upload.missing_columns) == (
        "night.csv",
        ["rango_edad"],
    )


def test_single_date_rerun_overwrites_only_that_date(spark, tmp_path):
    next_day = FIRST_DAY + timedelta(1)
    initial_forms = [make_form(1, 1), make_form(2, 2, discharge_date=next_day)]
    rerun_forms = [
        make_form(3, 3, servicio_alta="a/b=c"),
        make_form(4, 4),
        make_form(5, 5, servicio_alta="a/b=c", ingresos_previos="6"),
    ]
    daily_worklist(
        spark,
        make_data_dir(tmp_path / "before", shift_rows=initial_forms),
        str(tmp_path),
    )
    daily_worklist(
        spark,
        make_data_dir(tmp_path / "after", shift_rows=rerun_forms),
        str(tmp_path),
        None,
        FIRST_DAY,
        "a/b=c",
    )

    stored_df = spark.read.parquet(str(tmp_path / "daily_lists")).select(
        "encounter_id", "discharge_date"
    )
    assert dict(stored_df.collect()) == {
        2: next_day,
        3: FIRST_DAY,
        4: FIRST_DAY,
        5: FIRST_DAY,
    }
    assert [
        row["encounter_id"] for row in read_csv_rows(tmp_path / "daily_export")
    ] == ["5", "3"]


def test_single_date_run_scores_only_latest_forms_for_that_date(
    spark, tmp_path, monkeypatch
):
    next_day_fields = {"discharge_date": FIRST_DAY + timedelta(1)}
    scored_ids = []
    original_score = ServedForest.score
    redated_forms = [
        make_form(3, 2),
        make_form(4, 2, **next_day_fields),
        make_form(5, 3, **next_day_fields),
        make_form(6, 3),
    ]
    forms = [
        make_form(1, 1),
        make_form(2, 1),
        *redated_forms,
        make_form(7, 4, **next_day_fields),
    ]

    def record_and_score(model, df):
        scored_ids.extend(row.submission_id for row in df.collect())
        return original_score(model, df)

    monkeypatch.setattr(ServedForest, "score", record_and_score)
    worklist_df = daily_worklist(
        spark, make_data_dir(tmp_path, shift_rows=forms), discharge_date=FIRST_DAY
    )
    assert (
        sorted(scored_ids)
        == sorted(row.submission_id for row in worklist_df.collect())
        == [2, 6]
    )


def test_calibrated_risks_interpolate_isotonic_fit_on_other_encounters(spark, tmp_path):
    history = compute_expected_cohort_scores(SMALL)
    history = history[
        ~history.encounter_id.isin(
            [row["encounter_id"] for row in read_table_rows(SMALL, "shift_rows")]
        )
    ]
    counts = history.groupby("p").y.agg(["size", "sum"])
    cum_rows, cum_positives = (
        np.append(0, counts[column].cumsum()) for column in counts
    )
    interval_means = (
        (cum_positives[i:] - cum_positives[:i, None])
        / (cum_rows[i:] - cum_rows[:i, None])
        for i in range(1, len(cum_rows))
    )
    isotonic_fit = [means.min(axis=1).max() for means in interval_means]

    actual = (
        calibrated_form_scoring(spark, SMALL, str(tmp_path)).toPandas().sort_values("p")
    )
    assert (
        len(actual) == len(run_reference_sql("form_scoring", SMALL))
        and actual.calibrated_p.is_monotonic_increasing
    )
    assert actual.calibrated_p.tolist() == pytest.approx(
        np.interp(actual.p, counts.index, isotonic_fit), abs=1e-12
    )
    assert (
        actual.risk_band
        == np.array(["bajo", "medio", "alto"])[np.digitize(actual.times_base, [1, 2])]
    ).all()

    no_history_dir = make_data_dir(tmp_path / "in", encounters=[])
    uncalibrated_df = calibrated_form_scoring(spark, no_history_dir).select(
        "calibrated_p", "risk_band", "times_base"
    )
    assert set(uncalibrated_df.collect()) == {(None, None, None)}
    with_saved_calibration = calibrated_form_scoring(
        spark, no_history_dir, calibration_dir=str(tmp_path)
    ).toPandas()
    assert sorted(with_saved_calibration.calibrated_p) == actual.calibrated_p.tolist()
