"""Tests for file ingestion, manifests and data quality checks. The file contents are synthetic."""

import json
import shutil

import pytest

from aftercare.errors import DataCheckError, MissingArtifactError
from aftercare.operators.cohort import validate_load, validate_working_table
from aftercare.plans.ingestion.catalog import code_catalog
from aftercare.plans.ingestion.cohort import working_cohort
from aftercare.plans.ingestion.manifests import manifest_verify, manifest_write
from aftercare.schema import ENCOUNTER_COLUMNS, LAB_TEST_COLUMNS
from aftercare.sources.tables import read_encounters
from tests.odd_tables import to_csv_text, make_manifest_line
from tests.support import (
    SMALL,
    assert_same_rows,
    make_data_dir,
    encounter,
    run_reference_sql,
    collect_as_dicts,
    read_table_rows,
    read_part_files,
)

COLUMNS = list(ENCOUNTER_COLUMNS)
EXTRACT_PATH = "site 1/a  b%20.csv"


@pytest.fixture
def delivery(tmp_path):
    landing_dir = tmp_path / "in box+1"
    (landing_dir / "site 1").mkdir(parents=True)
    (landing_dir / EXTRACT_PATH).write_text(
        to_csv_text(COLUMNS, [encounter(1), encounter(2, num_procedures="x")]) + "3,4"
    )
    (landing_dir / "narrow.csv").write_text(to_csv_text(COLUMNS[:-1], [encounter(5)]))
    (landing_dir / "empty.txt").write_text("")
    (landing_dir / "image.bin").write_bytes(bytes(range(256)))
    return landing_dir


def test_manifest_verification_detects_changed_missing_and_new_files(
    spark, delivery, tmp_path
):
    manifest_write(spark, SMALL, str(tmp_path / "out"), files_dir=str(delivery))
    files = sorted(str(path.relative_to(delivery)) for path in delivery.rglob("*.*"))
    lines = read_part_files(tmp_path / "out/manifest").splitlines()
    assert lines[0].startswith("#")
    assert lines[2:] == [
        make_manifest_line(path, (delivery / path).read_bytes()) for path in files
    ]

    def get_statuses():
        result_df = manifest_verify(
            spark, SMALL, str(delivery), str(tmp_path / "out/manifest")
        )
        return {row["path"]: row["status"] for row in collect_as_dicts(result_df)}

    assert get_statuses() == dict.fromkeys(files, "OK")
    (delivery / "narrow.csv").write_text("changed")
    (delivery / "empty.txt").rename(delivery / "new.txt")
    expected_failures = {
        "narrow.csv": "NO COINCIDE",
        "empty.txt": "FALTA",
        "new.txt": "SIN REGISTRAR",
    }
    assert get_statuses() == dict.fromkeys(files, "OK") | expected_failures


def test_manifest_write_fails_without_input_files(spark, tmp_path):
    with pytest.raises(DataCheckError):
        manifest_write(spark, make_data_dir(tmp_path, raw_files=[]))
    with pytest.raises(MissingArtifactError):
        manifest_write(spark, SMALL, files_dir=str(tmp_path / "absent"))


def test_code_catalog_reads_text_file(spark, tmp_path):
    lines = sorted(read_table_rows(SMALL, "code_lines"), key=lambda row: row["line_no"])
    (tmp_path / "codes.csv").write_text("\r\n".join(row["line"] for row in lines))
    result_df = code_catalog(spark, SMALL, catalog_file=str(tmp_path / "codes.csv"))
    assert_same_rows(
        collect_as_dicts(result_df), run_reference_sql("code_catalog", SMALL)
    )


def test_working_cohort_reads_bulk_csv_export(spark, tmp_path):
    eligible_row = encounter(1, race="?", payer_code="", medical_specialty='a, "b"')
    rows = [eligible_row, encounter(2, discharge_disposition_id="11")]
    csv_text = (
        to_csv_text(COLUMNS, rows)
        .replace("a1cresult", "A1Cresult")
        .replace("med_change", "change")
    )
    (tmp_path / "export.csv").write_text(
        csv_text.replace("glyburide_metformin", "glyburide-metformin")
    )
    result_df = working_cohort(
        spark, SMALL, str(tmp_path / "out"), export_csv=str(tmp_path / "export.csv")
    )
    assert_same_rows(
        collect_as_dicts(result_df),
        run_reference_sql(
            "working_cohort", make_data_dir(tmp_path / "in", encounters=rows)
        ),
    )
    lab_test_counts = {
        f"n_{kind}_{lab_test}": n
        for kind, n in (("unordered", 1), ("null", 0))
        for lab_test in LAB_TEST_COLUMNS
    }
    report = json.loads(read_part_files(tmp_path / "out/working_cohort_report"))
    assert report == {"n_read": 2, "n_excluded": 1, "n_kept": 1, **lab_test_counts}


def test_job_fails_when_unordered_lab_tests_are_loaded_as_null(spark, tmp_path):
    rows = [
        row | {"a1cresult": None} if row["a1cresult"] == "None" else row
        for row in read_table_rows(SMALL, "encounters")
    ]
    with pytest.raises(DataCheckError, match="a1cresult"):
        working_cohort(spark, make_data_dir(tmp_path, encounters=rows))


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [("None", None, "n_unordered"), ("No", "?", "n_with_marker")],
)
def test_corrupted_working_table_fails_validation(spark, old, new, complaint):
    corrupted_df = working_cohort(spark, SMALL).replace(old, new)
    with pytest.raises(DataCheckError, match=complaint):
        validate_working_table(
            corrupted_df, validate_load(read_encounters(spark, SMALL))
        )


def test_job_fails_on_missing_column(spark, tmp_path):
    read_encounters(spark, SMALL).drop("insulin").write.parquet(
        str(tmp_path / "encounters.parquet")
    )
    with pytest.raises(DataCheckError, match="insulin"):
        working_cohort(spark, str(tmp_path))
