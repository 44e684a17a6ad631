"""Export cohort lifetime values and SQL query results as CSV and JSON."""

import re
from dataclasses import dataclass
from importlib.resources import files as package_files
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from tillbook.analytics.lifetime_value import cohort_clv
from tillbook.schema import TABLES, Tables, quote_identifier
from tillbook.session import run_in_parallel
from tillbook.sources import files
from tillbook.sources.csv_files import write_csv
from tillbook.sources.datasets import stored
from tillbook.sources.json_files import read_json_export, write_json
from tillbook.sources.scratch import checkpoint_in_order
from tillbook.sources.store import MANIFEST_TABLE

STATEMENTS_DIR = package_files("tillbook.plans") / "statements"
"""Spark SQL files bundled with the library."""

BATCH_LOG = "export_log"
"""Name of the table that logs the outcome of each SQL file in a batch export."""

_BATCH_LOG_SCHEMA = "query_name string, row_count bigint, error string"
_COMMENT = r"--[^\n]*+|/\*(?:(?!\*/).)*+\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
# Group 1 captures quoted text and comments, where a semicolon does not terminate the statement.
_FINAL_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?=(?:\s|{_COMMENT})*+\Z)", re.DOTALL
)


@dataclass(frozen=True)
class ExportResult:
    """The output paths of an export and the materialized `rows` written to both."""

    spark: SparkSession
    schema: StructType
    csv_path: str
    json_path: str
    rows: DataFrame

    def read(self) -> DataFrame:
        """Read the exported rows from JSON, which unlike CSV distinguishes nulls from empty strings."""
        return read_json_export(self.spark, self.json_path, self.schema)


def _deduplicate_names(names: list[str]) -> list[str]:
    """Append the first unused suffix (`_2`, `_3`, ...) to empty names and case-insensitive duplicates."""
    reserved = {name.lower() for name in names}
    seen = set()
    unique_names = []
    for name in names:
        if name.lower() in seen or not name:
            name = next(
                f"{name}_{suffix}"
                for suffix in count(2)
                if f"{name}_{suffix}".lower() not in reserved | seen
            )
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def _to_exportable_type(kind: DataType) -> DataType:
    """Recursively deduplicate field names and use strings for map keys and types the file formats do not support."""
    if isinstance(kind, StructType):
        types = (_to_exportable_type(field.dataType) for field in kind)
        return StructType(list(map(StructField, _deduplicate_names(kind.names), types)))
    if isinstance(kind, ArrayType):
        return ArrayType(_to_exportable_type(kind.elementType))
    if isinstance(kind, MapType):
        return MapType(StringType(), _to_exportable_type(kind.valueType))
    return StringType() if isinstance(kind, NullType | CalendarIntervalType) else kind


def export_result(df: DataFrame, out_dir: str, name: str) -> ExportResult:
    """Write `<name>.csv` and `<name>.json` to `out_dir`, overwriting any previous export even if `df` is empty.

    `df` may have any schema. It is computed once, so both formats have the same rows, row order and deduplicated
    column names. If the query or either write fails, both existing outputs are left unchanged.
    """
    spark = df.sparkSession
    schema = _to_exportable_type(df.schema)
    outputs = [f"{name}.csv", f"{name}.json"]
    if schema.simpleString() != df.schema.simpleString():
        columns = (
            F.col(quote_identifier(field.name)).cast(field.dataType).alias(field.name)
            for field in schema
        )
        df = df.toDF(*schema.names).select(*columns)
    with files.replacing_together(spark, out_dir, outputs) as staging_dir:
        checkpointed = checkpoint_in_order(df)
        run_in_parallel(
            spark,
            lambda write: write(checkpointed, staging_dir, name),
            [write_csv, write_json],
        )
    return ExportResult(
        spark, schema, *(f"{out_dir}/{output}" for output in outputs), checkpointed
    )


def write_cohort_clv(tables: Tables, out_dir: str) -> ExportResult:
    """Export the lifetime value by signup cohort as `cohort_clv`, in ascending cohort order."""
    return export_result(
        cohort_clv(tables["users"], tables["orders"], tables["payments"]),
        out_dir,
        "cohort_clv",
    )


def read_cohort_clv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest cohort lifetime value export from `out_dir`."""
    schema = """cohort_month string, customers bigint, total_revenue decimal(28,2),
                avg_order_value double, successful_payment_ratio double, order_frequency double"""
    return read_json_export(spark, f"{out_dir}/cohort_clv.json", schema)


def export_cohort_clv(
    spark: SparkSession, store_dir: str, out_dir: str
) -> ExportResult:
    """Run `write_cohort_clv` on the store's current load. Raise `NoLoad` if there is none."""
    return write_cohort_clv(
        stored(spark, store_dir, "users", "orders", "payments"), out_dir
    )


def run_sql(spark: SparkSession, tables: Tables, query: str) -> DataFrame:
    """Run a single Spark SQL query that references `tables` by their unqualified names.

    The tables are bound as common table expressions, so the session's views are unaffected and statements
    that would modify the store fail to parse.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    body = _FINAL_SEMICOLON.sub(r"\1", query).replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({body}\n)", **tables)


def export_sql_file(
    spark: SparkSession, store_dir: str, out_dir: str, sql_file: str | None = None
) -> ExportResult:
    """Run a UTF-8 SQL file (by default, the cohort lifetime value query) and export the result as `query_result`."""
    tables = stored(spark, store_dir, *TABLES, MANIFEST_TABLE)
    query = (
        files.read_text(spark, sql_file)
        if sql_file
        else (STATEMENTS_DIR / "cohort_clv.sql").read_text("utf-8")
    )
    return export_result(run_sql(spark, tables, query), out_dir, "query_result")


def export_sql_folder(
    spark: SparkSession, store_dir: str, sql_dir: str, out_dir: str
) -> dict[str, ExportResult | Exception]:
    """Run each `<name>.sql` in `sql_dir` on the same load, export its result as `<name>`, and return the outcomes.

    A failed query leaves its previous export intact and does not stop the batch. `export_log.parquet` in `out_dir`
    records each file's `query_name` with its `row_count` or `error`.
    """
    tables = stored(spark, store_dir, *TABLES, MANIFEST_TABLE)
    if not files.exists(spark, sql_dir):
        raise FileNotFoundError(f"{sql_dir} does not exist")
    outcomes: dict[str, ExportResult | Exception] = {}
    log_entries = []
    for name in (
        file.removesuffix(".sql")
        for file in files.list_file_names(spark, sql_dir, "*.sql")
    ):
        try:
            result = run_sql(
                spark, tables, files.read_text(spark, f"{sql_dir}/{name}.sql")
            )
            outcomes[name] = export = export_result(result, out_dir, name)
        except (PySparkException, Py4JJavaError, OSError, UnicodeDecodeError) as error:
            outcomes[name] = error
            log_entries.append((name, None, str(error).split("\n\tat ")[0].strip()))
        else:
            log_entries.append((name, export.rows.count(), None))
    files.write_table(
        files.create_small_dataframe(spark, log_entries, _BATCH_LOG_SCHEMA),
        out_dir,
        BATCH_LOG,
    )
    return outcomes
