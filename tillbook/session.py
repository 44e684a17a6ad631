"""Spark session setup, library configuration, and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark's default, INT96, has no statistics, which prevents file skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loads and streams generate more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every Column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class Setting:
    """A size threshold that controls how work is distributed across tasks. Settings never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


HOT_GROUP_ROWS = Setting("spark.tillbook.hotGroupRows", 100_000)
"""Row count above which a group is treated as skewed and sorted across multiple tasks."""

TASK_ROWS = Setting("spark.tillbook.taskRows", 500_000)
"""Target number of rows per task for steps that hold their rows in memory."""

PAIR_TILE_SIZE = Setting("spark.tillbook.pairTileSize", 256)
"""Orders with more distinct products than this are bulk orders, which are never collected in a single task."""

BROADCAST_KEYS = Setting("spark.tillbook.broadcastKeys", 5_000_000)
"""Maximum number of 8-byte key hashes to broadcast when filtering a table. Larger key sets are shuffled."""

LEDGER_SCAN_BYTES = Setting("spark.tillbook.ledgerScanBytes", 64 * 2**20)
"""Ledger size above which scans are pruned to a batch's key ranges. A full scan is faster for smaller ledgers."""


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("tillbook").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` concurrently for a small number of items, so that small tables do not leave the cluster idle.

    Results are returned in the order of `items`. Exceptions are raised only after all jobs have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def together(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument jobs concurrently using `run_in_parallel`."""
    return run_in_parallel(spark, lambda job: job(), jobs)
