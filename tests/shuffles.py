"""Helper for measuring a Spark job's shuffle write size."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_write_bytes[T](
    spark: SparkSession, job: Callable[[], T]
) -> tuple[T, int]:
    """Run the job and return its result and the total shuffle write bytes of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session the status store evicts skipped stages first. They wrote no shuffle data, so ignore them.
    stage_ids = filter(tracker.getStageInfo, stage_ids)
    return result, sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
