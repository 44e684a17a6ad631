"""Collect Spark input and shuffle metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[JobMetrics]:
    """Aggregate metrics for the Spark jobs started in a `with` block. Totals are populated when the block exits."""
    metrics = JobMetrics()
    tag = uuid4().hex
    jvm_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Ignore stages missing from the status store: in a long session, Spark evicts skipped stages first.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
