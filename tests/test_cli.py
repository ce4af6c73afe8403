"""Tests for CLI options and exit codes."""

from aftercare.cli import JOB_FAILED, main
from tests.support import SMALL, run_reference_sql


def test_result_option_writes_parquet(spark, tmp_path):
    options = [
        "--no-banded",
        "--pooling-limit",
        "0",
        "--predictors",
        "number_inpatient",
        "medical_specialty",
    ]
    assert (
        main(
            [
                "forest_feature_matrix",
                SMALL,
                "--result",
                str(tmp_path / "result"),
                *options,
            ]
        )
        == 0
    )
    result = spark.read.parquet(str(tmp_path / "result")).toPandas()
    assert len(result.columns) == 6 and result.number_inpatient.max() > 4
    specialty_by_id = {
        row["encounter_id"]: row["medical_specialty"]
        for row in run_reference_sql("working_cohort", SMALL)
    }
    assert (
        result.medical_specialty
        == result.encounter_id.map(specialty_by_id).fillna("Sin registro")
    ).all()


def test_failed_job_reports_error_on_stderr(spark, tmp_path, capsys):
    assert main(["form_scoring", SMALL, "--package-dir", str(tmp_path)]) == JOB_FAILED
    assert f"no complete version in {tmp_path}/releases" in capsys.readouterr().err
