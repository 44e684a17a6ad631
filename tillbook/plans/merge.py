"""Upsert a delivery into the stored tables, or preview the changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import forms
from tillbook.functions.money import total
from tillbook.operators.joins import lookup_join, split_by_keys, union_all
from tillbook.plans import screening
from tillbook.schema import TABLES, Table, Tables
from tillbook.session import run_in_parallel
from tillbook.sources.store import Load, Store

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

CONTROL_COLUMNS = {
    "users": "loyalty_score",
    "products": "price",
    "orders": "total_amount",
    "order_items": "line_total",
    "payments": "amount",
}
"""The column of each table whose sum is reported as a control total."""


def _diff_candidates(tables: Tables, delivery: Tables, table: Table) -> DataFrame:
    """Compare candidates with their stored rows and add `changed_columns`, which is null for new keys."""
    stored, _ = split_by_keys(
        tables[table.name], delivery[table.name].select(table.key)
    )
    old = stored.selectExpr(table.key, f"struct({', '.join(table.columns[1:])}) AS old")
    diff_expr = forms.join_matching_field_names(
        table.fields[1:], lambda field: f"NOT {field.name} <=> old.{field.name}"
    )
    joined = screening.candidates(delivery, table).join(old, table.key, "left")
    return joined.withColumn(
        "changed_columns", F.expr(f"if(old IS NULL, NULL, {diff_expr})")
    ).drop("old")


def delivery_diff(tables: Tables, delivery: Tables) -> DataFrame:
    """Label delivered keys `added`, `changed` or `unchanged` and list changed columns, without checking constraints."""

    def diff_table(table: Table) -> DataFrame:
        return _diff_candidates(tables, delivery, table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_key",
            "decode(changed_columns, NULL, 'added', '', 'unchanged', 'changed') AS change_type",
            "coalesce(changed_columns, '') AS changed_columns",
        )

    return union_all(
        run_in_parallel(tables["users"].sparkSession, diff_table, TABLES.values())
    )


def merge_delivery(tables: Tables, delivery: Tables, store: Store, run_id: str) -> Load:
    """Upsert the delivery into `tables` and publish the result. No rows are deleted.

    A candidate is rejected if a parent row is missing from the merged tables, or if another stored or delivered
    user has the same email. Rejected candidates leave their stored rows unchanged.
    """
    if existing_load := store.find(run_id):
        return existing_load

    def validate_table(table: Table, validated: Tables) -> DataFrame:
        df = _diff_candidates(tables, delivery, table)
        for field in table.unique_fields:
            sources = (tables[table.name], screening.candidates(delivery, table))
            value_key_pairs = union_all(
                source.select(field.name, table.key) for source in sources
            ).distinct()
            duplicates = (
                value_key_pairs.groupBy(field.name)
                .agg(F.count("*").alias("owners"))
                .filter("owners > 1")
            )
            joined = lookup_join(df, duplicates, field.name, "left")
            df = screening.reject_rows(
                joined, "owners IS NOT NULL", f"{field.name}_taken"
            ).drop("owners")
        inserted = screening.filter_by_outcome(validated, [INSERTED])
        parent_names = [field.parent for field in table.foreign_keys]
        parents = {
            name: tables[name].unionByName(inserted[name]) for name in parent_names
        }
        change_type = F.expr(
            f"decode(changed_columns, NULL, '{INSERTED}', '', '{UNCHANGED}', '{UPDATED}')"
        )
        return screening.reject_orphans(df, table, parents).withColumn(
            "outcome", F.coalesce("outcome", change_type)
        )

    validated = screening.validate_in_dependency_order(store.spark, validate_table)
    merged = {
        name: tables[name]
        .join(upserts, TABLES[name].key, "left_anti")
        .unionByName(upserts)
        for name, upserts in screening.filter_by_outcome(
            validated, [INSERTED, UPDATED]
        ).items()
    }
    audit_tables = screening.build_lineage_and_quarantine(
        delivery, validated, [INSERTED, UPDATED, UNCHANGED]
    )
    return store.publish(run_id, {**merged, **audit_tables}, job="merge")


def summarize_merge(load: Load) -> DataFrame:
    """Return each table's candidate counts by outcome, with its post-merge row count and control total."""
    outcome_counts = (
        screening.get_record_outcomes(load)
        .filter("outcome NOT IN ('malformed', 'superseded')")
        .groupBy("table_name")
        .agg(
            *(
                F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
                for outcome in (INSERTED, UPDATED, UNCHANGED)
            ),
            F.count_if(~F.col("outcome").isin(INSERTED, UPDATED, UNCHANGED)).alias(
                "refused"
            ),
        )
    )
    post_merge_totals = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows_after"),
            total(CONTROL_COLUMNS[name]).alias("sum_after"),
        )
        for name, df in load.tables().items()
    )
    return outcome_counts.join(post_merge_totals, "table_name", "right").fillna(0)
