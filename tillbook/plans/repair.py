"""Repair safely fixable formatting errors in a delivery so that it can be resubmitted for loading.

A value is invalid if its text does not match the format of its type, or if it is a foreign key with no parent in
the delivery. Repairs never guess: they only apply normalizations that cannot change the meaning.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import forms
from tillbook.operators.joins import lookup_join, union_all
from tillbook.schema import TABLES, Field, FieldKind, Table, Tables
from tillbook.session import run_in_parallel
from tillbook.sources.files import publish_tables
from tillbook.sources.scratch import materialize

REPAIR_LOG = "repair_log"


def _trim_and_lower_sql(expr: str) -> str:
    return f"translate(trim({expr}), '{ascii_uppercase}', '{ascii_lowercase}')"


def _normalize_field_sql(field: Field) -> str:
    """Build SQL that normalizes a typed field, yielding null if the result is still invalid.

    All values are trimmed. Flags are lowercased, dates drop the time of day and numbers drop a leading plus sign.
    """
    trimmed = f"trim({field.name})"
    sql_by_kind = {
        FieldKind.FLAG: _trim_and_lower_sql(field.name),
        FieldKind.DATE: f"substring_index({trimmed}, ' ', 1)",
    }
    normalized = sql_by_kind.get(
        field.kind, f"regexp_replace({trimmed}, '^[+](?=[0-9])', '')"
    )
    return f"if({forms.is_unusable(Field(normalized, field.kind))}, NULL, {normalized})"


def _find_foreign_key_repairs(
    child_df: DataFrame, parent_df: DataFrame, field: Field
) -> DataFrame:
    """Map each unmatched foreign key to its parent key, ignoring case and outer spaces; null unless exactly one matches."""
    child_keys, parent_keys = (
        df.filter(forms.is_present(field)).select(field.name).distinct()
        for df in (child_df, parent_df)
    )
    normalized_key = F.expr(_trim_and_lower_sql(field.name)).alias("folded")
    replacements = parent_keys.groupBy(normalized_key).agg(
        F.expr(f"if(count(*) = 1, min({field.name}), NULL) AS new_{field.name}")
    )
    unmatched = child_keys.join(parent_keys, field.name, "left_anti").select(
        "*", normalized_key, F.lit(True).alias(f"bad_{field.name}")
    )
    return materialize(unmatched.join(replacements, "folded", "left").drop("folded"))


def _repair_table(delivery: Tables, table: Table) -> tuple[DataFrame, DataFrame]:
    """Return the repaired records and the repair log entries for one table."""
    typed_fields = [field for field in table.fields if field.kind is not FieldKind.TEXT]
    records = delivery[table.name].selectExpr(
        "*",
        *(f"{forms.is_invalid(field)} AS bad_{field.name}" for field in typed_fields),
        *(
            f"if({forms.is_invalid(field)}, {_normalize_field_sql(field)}, NULL) AS new_{field.name}"
            for field in typed_fields
        ),
    )
    for key in table.foreign_keys:
        records = lookup_join(
            records,
            _find_foreign_key_repairs(delivery[table.name], delivery[key.parent], key),
            key.name,
            "left",
        )

    checked_columns = [field.name for field in (*typed_fields, *table.foreign_keys)]
    output_exprs = (
        f"nvl(new_{name}, {name}) AS {name}" if name in checked_columns else name
        for name in table.delivery_types()
    )
    stack_args = ", ".join(
        f"'{name}', {name}, new_{name}, bad_{name}" for name in checked_columns
    )
    stack_expr = f"stack({len(checked_columns)}, {stack_args}) AS (column_name, old_value, new_value, bad)"
    repair_log = (
        records.selectExpr(f"'{table.name}' AS table_name", "record_no", stack_expr)
        .filter("bad")
        .drop("bad")
    )
    return records.selectExpr(*output_exprs), repair_log


def repair_delivery(spark: SparkSession, delivery: Tables, out_dir: str) -> DataFrame:
    """Publish the repaired delivery and its log together as the new data folder `out_dir`, and return the log.

    The log has `(table_name, record_no, column_name, old_value, new_value)` for every invalid value, with a null
    `new_value` if there is no safe repair. All rows are kept, including duplicates, and all other values are unchanged.
    """
    repaired_dfs, repair_logs = zip(
        *run_in_parallel(
            spark, lambda table: _repair_table(delivery, table), TABLES.values()
        )
    )
    tables = {f"raw_{name}": df for name, df in zip(TABLES, repaired_dfs)}
    return publish_tables(
        spark, out_dir, {**tables, REPAIR_LOG: union_all(repair_logs).distinct()}
    )[REPAIR_LOG]
