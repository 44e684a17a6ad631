"""Read and write UTF-8 CSV exports with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tillbook.schema import quote_identifier
from tillbook.sources.files import resolve_output_path

ROWS_PER_FILE = 2_000_000

# Follow RFC 4180 and preserve whitespace. By default, Spark escapes with a backslash and trims values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _csv_field_sql(field: StructField, alone: bool) -> str:
    """Build the SQL expression that serializes a column for CSV. Set `alone` if it is the only column."""
    value_sql = name = quote_identifier(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        value_sql = f"to_json({name})"
    if alone:
        is_timestamp = isinstance(field.dataType, TimestampType | TimestampNTZType)
        string_sql = (
            f"to_csv(struct({name}))" if is_timestamp else f"string({value_sql})"
        )
        value_sql = f"if({name} IS NULL, '', {string_sql})"
    return f"{value_sql} AS {name}"


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write `rows` to `<folder>/<name>.csv`, overwriting any previous export with that name, and return the path.

    Every file has a header row. Nested values are serialized as JSON. Nulls are written as empty fields, which are
    quoted in single-column output because readers skip empty lines.
    """
    serialized_df = rows.selectExpr(
        *(_csv_field_sql(field, alone=len(rows.schema) == 1) for field in rows.schema)
    )
    path = resolve_output_path(rows.sparkSession, folder, f"{name}.csv")
    serialized_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )
    return path


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a `write_csv` export. Empty fields become empty strings in string columns and nulls elsewhere."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).fillna("")
