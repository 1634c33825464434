"""Helpers for counting the input records read by Spark scans."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def get_job_group_records_read(spark: SparkSession, job_group: str) -> int:
    """Return the number of input records read by the finished jobs in a job group."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


def measure_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` in a new job group and return the number of input records it read."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return get_job_group_records_read(spark, job_group)
