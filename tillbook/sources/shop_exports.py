"""Bulk parsing of CSV exports from many shops, where each file has its own header.

The input has one row per CSV record: `(export_id, file_name, line_no, line_text)`. Line 0 is the header.
Headers are joined to their records, so one large file is parallelized across tasks just like many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.csv_text import split_fields
from tillbook.operators.joins import lookup_join
from tillbook.schema import TABLES, Table

FILE_KEY_COLUMNS = ["export_id", "file_name"]
FILE_NAMES = [table.file_name for table in TABLES.values()]

_IS_RECORD = "line_no > 0 AND line_text != ''"


def _declared_columns() -> Column:
    """Return an expression that maps `file_name` to its table's business column names."""
    cases = " ".join(
        f"WHEN '{table.file_name}' THEN array{tuple(table.columns)}"
        for table in TABLES.values()
    )
    return F.expr(f"CASE file_name {cases} END")


def _parse_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_name").isin(FILE_NAMES)).withColumn(
        "fields", split_fields("line_text")
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the `header` names and business column `positions` for each expected file that has a header.

    Positions are zero-based and null for missing columns. Duplicate names resolve to the last occurrence.
    `header` is null if its quoting is malformed.
    """
    headers = (
        _parse_lines(lines)
        .filter("line_no = 0")
        .withColumn("declared", _declared_columns())
    )
    positions_sql = "transform(declared, name -> int(size(fields) - nullif(array_position(reverse(fields), name), 0)))"
    return headers.selectExpr(
        *FILE_KEY_COLUMNS, "fields AS header", f"{positions_sql} AS positions"
    )


def _join_records_to_headers(lines: DataFrame) -> DataFrame:
    """Join data records to the column positions of readable headers. `fields` is null if quoting is malformed."""
    readable_headers = parse_headers(lines).filter("header IS NOT NULL").drop("header")
    return lookup_join(
        _parse_lines(lines).filter(_IS_RECORD).drop("line_text"),
        readable_headers,
        FILE_KEY_COLUMNS,
    )


def extract_table_records(lines: DataFrame, table: Table) -> DataFrame:
    """Extract a table's records as strings, with defaults for missing columns. Unparseable rows are marked `broken`."""
    records = _join_records_to_headers(
        lines.filter(F.col("file_name") == table.file_name)
    )
    string_columns = (
        F.when(F.expr(f"positions[{index}] IS NULL"), F.lit(field.default))
        .otherwise(F.expr(f"get(fields, positions[{index}])"))
        .alias(field.name)
        for index, field in enumerate(table.fields)
    )
    return records.select(
        "export_id", *string_columns, F.isnull("fields").alias("broken")
    )


def scan_fields(lines: DataFrame) -> DataFrame:
    """Unpivot readable records to one row per record and business column. Empty or missing fields are null."""
    records = (
        _join_records_to_headers(lines)
        .filter("fields IS NOT NULL")
        .withColumn("declared", _declared_columns())
    )
    exploded = records.selectExpr(
        "*", "inline(arrays_zip(declared, positions)) AS (name, position)"
    )
    return exploded.selectExpr(
        *FILE_KEY_COLUMNS,
        "line_no",
        "name AS column_name",
        "nullif(get(fields, position), '') AS field_value",
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report record counts, header mismatches and malformed records for each export's five expected files.

    Records are pre-aggregated by field count before being joined to their header.
    """
    headers = parse_headers(lines).drop("positions")
    counts_by_width = (
        _parse_lines(lines)
        .filter(_IS_RECORD)
        .groupBy(*FILE_KEY_COLUMNS, F.array_size("fields").alias("width"))
        .count()
    )
    record_counts = (
        counts_by_width.join(headers, FILE_KEY_COLUMNS, "left")
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.sum("count").alias("records"),
            F.expr("sum(if(width = array_size(header), 0, count)) AS ragged"),
        )
    )
    expected_files = (
        lines.select("export_id")
        .distinct()
        .withColumn("file_name", F.explode(F.lit(FILE_NAMES)))
    )
    file_stats = (
        expected_files.join(headers, FILE_KEY_COLUMNS, "left")
        .join(record_counts, FILE_KEY_COLUMNS, "left")
        .withColumn("declared", _declared_columns())
    )
    return file_stats.selectExpr(
        *FILE_KEY_COLUMNS,
        "zeroifnull(records) AS record_count",
        "header IS NOT NULL AS readable",
        "array_join(array_except(declared, header), ',') AS missing_columns",
        "bigint(array_size(filter(header, name -> NOT array_contains(declared, name)))) AS extra_columns",
        "if(header IS NULL, NULL, zeroifnull(ragged)) AS bad_records",
    )
