"""Simulate executor loss in a local session by unregistering its shuffle output."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrame, Row, SparkSession


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame], every_seconds: float = 1
) -> None:
    """Assert that the job returns the same rows when repeated loss of all shuffle output forces stage retries."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    finished = Event()

    def inject_shuffle_loss() -> None:
        while not finished.wait(every_seconds):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    expected, n_baseline_stages = _collect_rows_and_stage_count(spark, job)
    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_shuffle_loss)
        try:
            actual, n_stages_run = _collect_rows_and_stage_count(spark, job)
        finally:
            finished.set()
    injection_future.result()
    assert n_stages_run > n_baseline_stages, "no loss made a stage run again"
    assert actual == expected


def _collect_rows_and_stage_count(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[Row], int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = sorted(job().collect())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in status.getJobIdsForGroup(job_group)
        for stage_id in status.getJobInfo(job_id).stageIds
    }
    return rows, sum(
        stage.numCompletedTasks > 0
        for stage in filter(None, map(status.getStageInfo, stage_ids))
    )
