"""Backfill a streaming job by replaying an archived delivery in its original arrival order."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.schema import Tables
from tillbook.session import run_in_parallel
from tillbook.sources import files
from tillbook.sources.scratch import new_scratch_path
from tillbook.streaming.job import StreamJob


def replay(
    job: StreamJob,
    delivery: Tables,
    min_batches: int = 3,
    rows_per_batch: int = 1_000_000_000,
) -> DataFrame:
    """Replay every record unchanged through the job, in consecutive arrival-time slices, and return its result.

    Each feed is partitioned independently, and each slice is one micro-batch of any number of files. The job stops
    after each slice and resumes from its checkpoint for the next, just as it does under a scheduler.
    """
    spark = job.spark
    table_names = [table.name for table in job.inputs]
    replay_dir = new_scratch_path(spark, "replay")
    num_slices = max(
        min_batches,
        ceil(sum(delivery[name].count() for name in table_names) / rows_per_batch),
    )

    def stage_feed(name: str) -> None:
        arrival_times = delivery[name].selectExpr("unix_seconds(received_at) AS second")
        boundaries = arrival_times.approxQuantile(
            "second",
            [index / num_slices for index in range(1, num_slices)],
            0.01 / num_slices,
        )
        slice_index = F.expr(
            f"size(filter(array({', '.join(map(str, boundaries))}), cut -> cut < unix_seconds(received_at)))"
        )
        delivery[name].withColumn("slice", slice_index).write.parquet(
            f"{replay_dir}/waiting/{name}", partitionBy="slice"
        )
        files.make_folder(spark, f"{replay_dir}/inbox/{name}")

    run_in_parallel(spark, stage_feed, table_names)
    for index in range(num_slices):
        expected_partitions = (f"{name}/slice={index}" for name in table_names)
        staged_partitions = [
            partition
            for partition in expected_partitions
            if files.exists(spark, f"{replay_dir}/waiting/{partition}")
        ]
        for partition in staged_partitions:
            files.move(
                spark,
                f"{replay_dir}/waiting/{partition}",
                f"{replay_dir}/inbox/{partition}",
            )
        if staged_partitions:
            job.catch_up(f"{replay_dir}/inbox")
    job.finish()
    return job.result()
