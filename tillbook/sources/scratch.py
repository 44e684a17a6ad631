"""Working data, kept in the shared folder that `spark.checkpoint.dir` names so that it outlives any executor."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import changed_settings
from tillbook.sources import files

Arguments = ParamSpec("Arguments")

_scoped_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "tables_of_scope"
)


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tillbook-")


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the Spark application's scratch directory."""
    return f"{_shared_root(spark)}/tillbook-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read them back.

    This truncates the lineage. Unlike a checkpoint, it also gives later scans column pruning and accurate size
    statistics for join planning, but it does not preserve row order.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    _scoped_tables.get([]).append((rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_in_order(rows: DataFrame) -> DataFrame:
    """Evaluate `rows` once into a reliable checkpoint, preserving row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_root(rows.sparkSession))
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, preserving partitioning and sort order so that later jobs can skip the shuffle and sort."""
    spark = rows.sparkSession
    # Disable AQE because an adaptive plan does not expose its output partitioning to the checkpoint.
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        checkpointed = checkpoint_in_order(rows)
    path = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _scoped_tables.get([]).append((spark, path))
    return checkpointed


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that `materialize` and `materialize_partitioned` wrote within this scope."""
    created_tables: list[tuple[SparkSession, str]] = []
    token = _scoped_tables.set(created_tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for spark, path in created_tables:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def leaving_one_table(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope():
            result = materialize(job(*args, **kwargs))
            result_table = _scoped_tables.get().pop()
        _scoped_tables.get([]).append(result_table)
        return result

    return wrapper
