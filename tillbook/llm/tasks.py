"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.words import SLICE_BYTES, text_slices
from tillbook.sources import files
from tillbook.sources.scratch import materialize_partitioned, new_scratch_path

_ARCHIVE = "tillbook-tasks.zip"
_ship_package_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make Tillbook importable on all current and future executors. No-op when run from a `--py-files` archive."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_package_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def _release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise hold for the whole job."""
    pa.default_memory_pool().release_unused()


def map_text_column(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in size-bounded slices. Individual texts are never split."""
    ship_package(SparkSession.active())

    def process_texts(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)]
        )
        _release_memory()
        return results

    return F.arrow_udf(process_texts, result_type)(sanitize_text(text))


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to the record batches of `df`, sliced to bound the amount of `text` per call."""
    ship_package(df.sparkSession)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])
                _release_memory()

    return df.withColumn("text", sanitize_text()).mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group `df` by `keys` and apply `func` to each group. The caller must bound the group sizes.

    The groups are small but compute-heavy, so an explicit partition count prevents AQE from coalescing partitions.
    """
    ship_package(df.sparkSession)
    return (
        df.repartition(_get_shuffle_partitions(df), *keys)
        .groupBy(*keys)
        .applyInArrow(func, schema)
    )


def group_by_partition_id(
    df: DataFrame, id_col: str, materialized: bool = False
) -> GroupedData:
    """Group `df` by a zero-based integer column, assigning groups to partitions round-robin for less skew than hashing.

    Unless `materialized` is set, every job that uses the groups repeats the shuffle.
    """
    ship_package(df.sparkSession)
    shuffled = df.repartitionById(_get_shuffle_partitions(df), id_col)
    return (
        materialize_partitioned(shuffled.sortWithinPartitions(id_col))
        if materialized
        else shuffled
    ).groupBy(id_col)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)
