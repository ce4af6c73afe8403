"""Tests that streaming jobs match batch results regardless of micro-batching, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from aftercare.jobs import JOBS
from aftercare.streaming import inbox
from tests.support import SMALL, make_form, write_rows

UPSERT_JOBS = [
    "stream_form_rejects",
    "stream_discharge_upsert",
    "stream_daily_indicators",
]


def test_continuous_stream_runs_until_stopped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inbox, "POLL_INTERVAL", "100 milliseconds")
    write_rows(tmp_path / "in/0.parquet", "shift_rows", [make_form(1, 1)])
    write_rows(
        tmp_path / "later.parquet", "shift_rows", [make_form(1, 1), make_form(2, 2)]
    )
    job_dirs = SMALL, str(tmp_path / "out"), str(tmp_path / "in")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS["stream_form_scoring"], spark, *job_dirs, continuous=True
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "in/1.parquet").hardlink_to(tmp_path / "later.parquet")
            # Wait twice: the first call may return after a trigger that listed the directory before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(row.submission_id for row in future.result().collect()) == [1, 2]


def test_daily_indicator_row_is_deleted_when_its_last_encounter_changes_unit(
    spark, tmp_path
):
    batches = [
        (make_form(2, 1, unit_id=5), [5]),
        (make_form(3, 1, unit_id=6), [6]),
        (make_form(1, 1, unit_id=4), [6]),
    ]
    for batch_no, (form, expected_units) in enumerate(batches):
        write_rows(tmp_path / f"in/{batch_no}.parquet", "shift_rows", [form])
        indicators_df = JOBS["stream_daily_indicators"](
            spark, SMALL, str(tmp_path / "out"), inbox_dir=str(tmp_path / "in")
        )
        assert [row.unit_id for row in indicators_df.collect()] == expected_units
