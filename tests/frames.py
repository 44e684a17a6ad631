"""Helpers for creating small DataFrames and collecting them as tuples."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import TABLES, ColumnTypes, Table, Tables

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Spark config that minimizes per-job overhead on very small inputs.
SMALL_DATA_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def create_arrow_table(columns: ColumnTypes, values: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in values], schema
    )


def create_df(
    spark: SparkSession, columns: ColumnTypes, values: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, values))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def record(record_no: int, text: str, offset_minutes: float = 0) -> tuple:
    """Build a raw record from comma-separated fields, received `offset_minutes` after `START_TIME`."""
    return (record_no, *text.split(","), START_TIME + timedelta(minutes=offset_minutes))


def records(spark: SparkSession, table: Table, values: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, table.delivery_types(), values)


def delivery(spark: SparkSession, **rows_by_table: Iterable[Sequence]) -> Tables:
    """Build a raw input batch for all five tables. Omitted tables are empty."""
    return {
        name: records(spark, table, rows_by_table.get(name, []))
        for name, table in TABLES.items()
    }
