"""Scale the partition count with the row count, so per-task memory does not grow with the input.

Spark does not do this automatically. The shuffle partition count is fixed, and adaptive execution coalesces
partitions by compressed size, a poor estimate for a stage that sorts its rows several times or explodes them.
"""

from collections.abc import Callable, Sequence
from math import ceil
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import TASK_ROWS, changed_settings
from tillbook.sources.scratch import materialize

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Approximate compressed size of a shuffled row with a few key and numeric columns.
_ROW_BYTES = 16

# Partitions smaller than the target size divided by this value are coalesced with a neighbour, even a full one.
_SMALLEST_SHARE = 8

# A join splits a skewed partition once it exceeds this multiple of the target size, as in Spark's defaults.
_SKEWED_TASKS = 4

# Settings are session-wide, so concurrent jobs would otherwise restore each other's values.
_resize_lock = RLock()


def spread(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition up to `row_count` rows by `keys` into partitions of bounded size. No-op if they fit in one task.

    Downstream joins, windows and further calls with the same keys and count reuse this shuffle.
    """
    spark = df.sparkSession
    return (
        df
        if row_count <= TASK_ROWS.get(spark)
        else df.repartition(_task_count(spark, row_count), *keys)
    )


def run_with_sized_partitions(
    spark: SparkSession, row_count: int, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run `job` with scan and shuffle partitions sized for its largest step, which has about `row_count` rows.

    Unlike `spread`, this still lets adaptive execution broadcast small tables and split skewed partitions. Session
    settings are overridden until the result is materialized. A job that fits in one task runs unchanged.
    """
    if row_count <= TASK_ROWS.get(spark):
        return job()
    with _resize_lock:
        num_partitions = _task_count(spark, row_count)
        partition_bytes = TASK_ROWS.get(spark) * _ROW_BYTES
        conf_overrides = {
            _SHUFFLE_PARTITIONS: num_partitions,
            "spark.sql.files.minPartitionNum": num_partitions,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": partition_bytes
            // _SMALLEST_SHARE,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": _SKEWED_TASKS
            * partition_bytes,
        }
        with changed_settings(spark, conf_overrides):
            return materialize(job())


def _task_count(spark: SparkSession, row_count: int) -> int:
    return max(
        ceil(row_count / TASK_ROWS.get(spark)), int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )
