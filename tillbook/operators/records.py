"""Cast, validate and deduplicate raw string records.

A record is well-formed if every business column is present and can be cast to its declared type. Records that
share a `record_no` are duplicates; records that share a primary key are versions, and the highest `record_no`
is the latest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import forms
from tillbook.schema import Table


def add_missing_columns(records: DataFrame, table: Table) -> DataFrame:
    """Add any business columns missing from `records`, filled with their declared default or null."""
    existing_cols = set(records.columns)
    missing_fields = [
        field for field in table.fields if field.name not in existing_cols
    ]
    return records.withColumns(
        {field.name: F.lit(field.default).cast("string") for field in missing_fields}
    )


def cast_columns(records: DataFrame, table: Table) -> DataFrame:
    """Cast the business columns to their declared types. Invalid values become null; other columns pass through."""
    records = add_missing_columns(records, table)
    cast_exprs = {
        field.name: f"{forms.converted(field)} AS {field.name}"
        for field in table.fields
    }
    return records.selectExpr(
        *(cast_exprs.get(name, f"`{name}`") for name in records.columns)
    )


def cast_with_failed_columns(records: DataFrame, table: Table) -> DataFrame:
    """Apply `cast_columns` and list the fields that had a value but failed to cast in `failed_columns`."""
    failed_columns = F.expr(
        forms.join_matching_field_names(table.fields, forms.is_invalid)
    )
    return cast_columns(
        add_missing_columns(records, table).withColumn(
            "failed_columns", failed_columns
        ),
        table,
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop exact duplicates. Each task deduplicates its own rows before the shuffle."""
    return records.distinct()


def filter_well_formed(records: DataFrame, table: Table) -> DataFrame:
    """Return the well-formed records, cast to their declared types."""
    return cast_columns(records, table).dropna(subset=table.columns)


def with_bad_columns(records: DataFrame, table: Table) -> DataFrame:
    """Add `bad_columns`, which lists the missing and invalid fields of each raw record."""
    return records.withColumn(
        "bad_columns",
        F.expr(forms.join_matching_field_names(table.fields, forms.is_unusable)),
    )


def malformed(records: DataFrame, table: Table) -> DataFrame:
    """Return the malformed raw records, with the offending fields listed in `bad_columns`."""
    return with_bad_columns(records, table).filter("bad_columns != ''")


def get_latest_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the latest well-formed record for each primary key, cast to the declared types.

    Uses an aggregate instead of a window, so keys with many versions are reduced before the shuffle.
    """
    valid_df = filter_well_formed(records, table)
    version = F.struct(*(name for name in valid_df.columns if name != table.key))
    latest_df = valid_df.groupBy(table.key).agg(
        F.max_by(version, "record_no").alias("version")
    )
    return latest_df.select(table.key, "version.*")
