"""Readers for the Parquet inputs in a data folder.

A data folder contains typed tables (`shop_<table>.parquet`), raw unvalidated records
(`raw_<table>.parquet`), lines from other shops' CSV exports, and delete requests. Schemas are
explicit, so no files are read for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import TABLES, Tables
from tillbook.sources import files
from tillbook.sources.provenance import MANIFEST_SCHEMA
from tillbook.sources.store import MANIFEST_TABLE, NoLoad, Store


def stored(spark: SparkSession, folder: str, *table_names: str) -> Tables:
    """Read the named typed tables (all five by default) from a data folder or a store's current load.

    Also accepts `load_manifest`, which is empty for a data folder. Raises `NoLoad` if the folder
    contains neither a completed load nor the requested table.
    """
    table_names = table_names or tuple(TABLES)
    if loads := Store(spark, folder).loads():
        tables = loads[-1].contents()
        return {name: tables[name] for name in table_names}
    return {name: _read_parquet_table(spark, folder, name) for name in table_names}


def _read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == MANIFEST_TABLE:
        return files.read_parquet(spark, MANIFEST_SCHEMA, [])
    path = f"{data_dir}/shop_{name}.parquet"
    if not files.exists(spark, path):
        raise NoLoad(
            f"{data_dir} holds neither a finished load nor shop_{name}.parquet"
        )
    return spark.read.schema(TABLES[name].schema).parquet(path)


def delivered(spark: SparkSession, data_dir: str, *table_names: str) -> Tables:
    """Read the raw records of the named tables (all five by default)."""
    return {
        name: spark.read.schema(TABLES[name].delivery_schema).parquet(
            f"{data_dir}/raw_{name}.parquet"
        )
        for name in table_names or TABLES
    }


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shops' CSV exports, with one row per record. Line 0 is each file's header."""
    schema = "export_id bigint, file_name string, line_no bigint, line_text string"
    return spark.read.schema(schema).parquet(f"{data_dir}/csv_lines.parquet")


def delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delete requests. Each identifies a row of `target_table` by its primary key, `target_key`."""
    schema = "request_id bigint, target_table string, target_key string, requested_at timestamp"
    return spark.read.schema(schema).parquet(f"{data_dir}/delete_requests.parquet")
