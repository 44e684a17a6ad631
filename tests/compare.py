"""Helpers for comparing Spark results against reference SQL queries in DuckDB."""

from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in non_float_indices
        ],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order. Floats use a 1e-9 relative tolerance."""
    actual = _normalize_timestamps(df.toArrow())
    with connect(data_dir) as connection:
        expected = _normalize_timestamps(pa.table(connection.sql(sql)))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
