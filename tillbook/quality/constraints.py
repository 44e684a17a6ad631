"""Set-based checks of the declared constraints on raw string values. An empty result means a check passed.

Each check takes any subset of the tables, unpivots the columns it needs and counts the values in one aggregation, so
frequent values are partially aggregated before the shuffle. String comparison is exact. `scope` lists columns that
split the tables into independently validated groups, such as the exports of different shops.
"""

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import forms
from tillbook.operators.joins import union_all
from tillbook.schema import TABLES, Field, FieldKind, Table, Tables

CAST_KINDS = (FieldKind.DATE, FieldKind.INTEGER, FieldKind.MONEY)


def unpivot_cells(
    tables: Tables,
    select_fields: Callable[[Table], Iterable[Field]],
    condition: Callable[[Field], str] = lambda field: "true",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the selected cells matching `condition` to `(table_name, column_name, value)`. Missing values are null."""

    def unpivot_table(name: str, fields: list[Field]) -> DataFrame:
        stack_args = ", ".join(
            f"'{field.name}', nullif({field.name}, ''), {condition(field)}"
            for field in fields
        )
        df = tables[name].filter(" OR ".join(map(condition, fields)))
        stack_expr = (
            f"stack({len(fields)}, {stack_args}) AS (column_name, value, wanted)"
        )
        return (
            df.selectExpr(*keep, f"'{name}' AS table_name", stack_expr)
            .filter("wanted")
            .drop("wanted")
        )

    fields_by_table = {name: list(select_fields(TABLES[name])) for name in tables}
    return union_all(
        unpivot_table(name, fields)
        for name, fields in fields_by_table.items()
        if fields
    )


def count_values(cells: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct unpivoted cell as `n_rows`."""
    return cells.groupBy(*cells.columns).agg(F.count("*").alias("n_rows"))


def find_missing_values(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Find the required columns, excluding primary keys, that have null or empty values."""
    return count_values(
        unpivot_cells(tables, lambda table: table.fields[1:], forms.is_missing, scope)
    )


def find_invalid_values(
    tables: Tables, kinds: Collection[FieldKind], scope: Sequence[str] = ()
) -> DataFrame:
    """Find the values in columns of the given `kinds` that do not match the format of their type."""

    def select_fields(table: Table) -> list[Field]:
        return [field for field in table.fields if field.kind in kinds]

    return count_values(unpivot_cells(tables, select_fields, forms.is_invalid, scope))


def find_duplicate_primary_keys(delivery: Tables) -> DataFrame:
    """Find duplicate and missing primary keys. `n_records` is 1 if the rows are copies of the same record."""
    keys = unpivot_cells(delivery, lambda table: table.fields[:1], keep=["record_no"])
    key_counts = keys.groupBy("table_name", F.col("value").alias("key_value")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("record_no").alias("n_records")
    )
    return key_counts.filter("n_rows > 1 OR key_value IS NULL")


def find_duplicate_emails(users: DataFrame) -> DataFrame:
    """Find the emails that appear in multiple rows. `n_users` above 1 means different users share the address."""
    by_email = users.filter("email != ''").groupBy("email")
    email_counts = by_email.agg(
        F.count("*").alias("n_rows"),
        F.expr("count(DISTINCT nullif(user_id, '')) AS n_users"),
    )
    return email_counts.filter("n_rows > 1")


def find_orphans(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Find the foreign key values with no match in their parent table. Invalid parent rows still count as matches."""
    parents = {
        field.parent: tables[field.parent]
        for name in tables
        for field in TABLES[name].foreign_keys
    }
    parent_keys = (
        unpivot_cells(parents, lambda table: table.fields[:1], forms.is_present, scope)
        .drop("table_name")
        .distinct()
    )
    child_keys = count_values(
        unpivot_cells(tables, lambda table: table.foreign_keys, forms.is_present, scope)
    )
    return child_keys.join(parent_keys, parent_keys.columns, "left_anti").select(
        *child_keys.columns
    )


def find_uniqueness_violations(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Find duplicate values in primary keys and other unique columns."""
    identifiers = unpivot_cells(
        tables,
        lambda table: [table.fields[0], *table.unique_fields],
        forms.is_present,
        scope,
    )
    return count_values(identifiers).filter("n_rows > 1")


def satisfies_key_constraints(tables: Tables) -> bool:
    """Return whether `find_uniqueness_violations` and `find_orphans` would both be empty.

    This holds if every value of a primary key, foreign key or unique column identifies exactly one row.
    The check takes one scan of each table and one shuffle.
    """

    def unpivot_keys(table: Table) -> DataFrame:
        fields = [table.fields[0], *table.unique_fields, *table.foreign_keys]
        stack_args = ", ".join(
            f"'{field.name}', {field.name}, {int(not field.parent)}" for field in fields
        )
        return tables[table.name].selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (column_name, value, identifies)"
        )

    by_value = (
        union_all(unpivot_keys(TABLES[name]) for name in tables)
        .filter("value != ''")
        .groupBy("column_name", "value")
    )
    return (
        by_value.agg(F.sum("identifies").alias("n_rows")).filter("n_rows != 1").count()
        == 0
    )


def violations(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Return all constraint violations that block a load, as `(table_name, rule, column_name, value, n_rows)`.

    `rule` is `not_null`, `type`, `domain`, `primary_key`, `unique` or `foreign_key`. The value-level checks
    share one scan of each table, and the uniqueness checks share one shuffle.
    """
    unusable_values = count_values(
        unpivot_cells(tables, lambda table: table.fields, forms.is_unusable, scope)
    )
    duplicates = find_uniqueness_violations(tables, scope)

    qualified_name = F.concat_ws(".", "table_name", "column_name")
    is_key = qualified_name.isin(
        [f"{name}.{table.key}" for name, table in TABLES.items()]
    )
    is_flag = qualified_name.isin(
        [
            f"{name}.{field.name}"
            for name, table in TABLES.items()
            for field in table.fields
            if field.kind is FieldKind.FLAG
        ]
    )
    value_rule = (
        F.when(is_key, "primary_key")
        .when(F.isnull("value"), "not_null")
        .when(is_flag, "domain")
    )
    violation_dfs = [
        unusable_values.withColumn("rule", value_rule.otherwise("type")),
        duplicates.withColumn(
            "rule", F.when(is_key, "primary_key").otherwise("unique")
        ),
        find_orphans(tables, scope).withColumn("rule", F.lit("foreign_key")),
    ]
    return union_all(violation_dfs).select(
        *scope, "table_name", "rule", "column_name", "value", "n_rows"
    )
