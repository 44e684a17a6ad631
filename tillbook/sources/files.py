"""Directory listing, small-file I/O, and staged output commits on any file system that Spark supports."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.session import run_in_parallel

SUCCESS_MARKER = "_SUCCESS"


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _glob_status(
    spark: SparkSession, parent: str, pattern: str
) -> Sequence[JavaObject]:
    escaped_parent = re.sub(r"([*?\[\]{}\\])", r"\\\1", parent)
    file_system, glob = resolve_hadoop_path(spark, f"{escaped_parent}/{pattern}")
    return file_system.globStatus(glob) or []


def list_file_names(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted names of the files in `parent` that match a glob pattern."""
    return sorted(
        match.getPath().getName()
        for match in _glob_status(spark, parent, pattern)
        if match.isFile()
    )


def list_folders_containing(
    spark: SparkSession, parent: str, relative_path: str
) -> list[str]:
    """Return the sorted names of the folders in `parent` that contain `relative_path`."""
    matches = _glob_status(spark, parent, f"*/{relative_path}")
    if not matches:
        return []
    # Fetch the paths from the JVM as a single string, because a long-running stream has thousands of them.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(re.findall(rf"([^/]+)/{re.escape(relative_path)}(?:,|}}$)", listing))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    write_bytes(spark, path, text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark finished writing `folder`, based on its `_SUCCESS` marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_if_incomplete(df: DataFrame, folder: str) -> None:
    """Write `df` as Parquet unless `folder` is already complete, so that restarts skip finished work."""
    if not is_complete(df.sparkSession, folder):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, mode="overwrite")


def read_parquet(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    """Read zero or more Parquet folders. With no folders, return a DataFrame that the optimizer knows is empty."""
    df = spark.read.schema(schema).parquet(*folders)
    return df if folders else df.filter("false")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows. Uses Arrow so that executors do not need to run Python."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def resolve_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return `<folder>/<name>`. Raises `FileExistsError` if it holds anything other than previous Spark output."""
    path = f"{folder}/{name}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    spark_entries = _glob_status(spark, path, "{part-*,*=*,_*,.*}")
    if file_system.isFile(hadoop_path) or len(_glob_status(spark, path, "*")) > len(
        spark_entries
    ):
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced"
        )
    return path


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` to `<folder>/<name>.parquet`, overwriting any previous table with that name, and read it back."""
    path = resolve_output_path(df.sparkSession, folder, f"{name}.parquet")
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def replacing_together(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> Iterator[str]:
    """Yield a staging folder for the named outputs, and move them into `folder` only if the block succeeds.

    Previous outputs are backed up under `<folder>/_replaced` and restored if a rename fails.
    """
    targets = [resolve_output_path(spark, folder, name) for name in names]
    attempt_id = uuid4().hex
    staging_dir = f"{folder}/_pending/{attempt_id}"
    backup_dir = f"{folder}/_replaced/{attempt_id}"
    yield staging_dir
    with ExitStack() as rollback:
        for name, target in zip(names, targets):
            if exists(spark, target):
                make_folder(spark, backup_dir)
                move(spark, target, f"{backup_dir}/{name}")
                rollback.callback(move, spark, f"{backup_dir}/{name}", target)
            move(spark, f"{staging_dir}/{name}", target)
            rollback.callback(move, spark, target, f"{staging_dir}/{name}")
        rollback.pop_all()


def publish_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Stage each table as `<name>.parquet`, publish them to a new `folder` with a single rename, and read them back."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    staging_dir = f"{folder.rstrip('/')}.pending-{uuid4().hex}"
    run_in_parallel(
        spark,
        lambda name: tables[name].write.parquet(f"{staging_dir}/{name}.parquet"),
        tables,
    )
    move(spark, staging_dir, folder)
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")
        for name, df in tables.items()
    }
