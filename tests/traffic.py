"""Helpers for measuring the shuffle volume and task memory of Spark jobs run in a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the Spark jobs run in the block. Values are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing because Spark evicts skipped stages from the status store first.
        if (
            tracker.getStageInfo(stage_id)
            and (
                stage_data := status_store.lastStageAttempt(stage_id)
            ).numCompleteTasks()
        ):
            metrics.shuffled_bytes += stage_data.shuffleWriteBytes()
            metrics.shuffled_rows += stage_data.shuffleWriteRecords()
            metrics.task_memory = max(
                metrics.task_memory,
                stage_data.peakExecutionMemory() // stage_data.numCompleteTasks(),
            )
