"""Apply delete requests while preserving referential integrity.

A request specifies a `target_table` and a `target_key`. Requests are deduplicated, and those for unsupported
tables or unknown keys are ignored.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, union_all
from tillbook.schema import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    USERS,
    Table,
    Tables,
)
from tillbook.sources.files import publish_tables
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Load, Store

_REMOVED = "removed_rows"


class DeletionResult(NamedTuple):
    """The tables after a deletion (`kept`) and its audit log (`account`)."""

    kept: Tables
    account: DataFrame


def _requested_keys(requests: DataFrame, table: Table) -> DataFrame:
    return (
        requests.filter(F.col("target_table") == table.name)
        .selectExpr(f"target_key AS {table.key}")
        .distinct()
    )


def cascade_delete(tables: Tables, requests: DataFrame) -> DeletionResult:
    """Delete the requested users and orders, and all rows that depend on them through cascading foreign keys.

    The audit log has `(table_name, row_key, cause)` for each deleted row; the cause is `requested` or `cascade`.
    """
    retained, deleted = dict(tables), {}
    for table in (USERS, ORDERS, ORDER_ITEMS, PAYMENTS):
        df = tables[table.name].withColumn("cause", F.lit(None).cast("string"))
        allows_direct_delete = table in (USERS, ORDERS)
        if allows_direct_delete:
            df = _mark_for_deletion(df, _requested_keys(requests, table), "requested")
        for field in table.foreign_keys:
            if field.cascades:
                df = _mark_for_deletion(
                    df, deleted[field.parent].select(field.name), "cascade"
                )
        retained[table.name] = df.filter("cause IS NULL").drop("cause")
        deleted_keys = df.filter("cause IS NOT NULL").select(table.key, "cause")
        deleted[table.name] = (
            materialize(deleted_keys) if allows_direct_delete else deleted_keys
        )

    audit_log = union_all(
        keys.selectExpr(
            f"'{name}' AS table_name", f"{TABLES[name].key} AS row_key", "cause"
        )
        for name, keys in deleted.items()
    )
    return DeletionResult(retained, audit_log)


def _mark_for_deletion(df: DataFrame, keys: DataFrame, cause: str) -> DataFrame:
    """Set `cause` on rows matching `keys`, preserving any existing cause. `keys` must be distinct."""
    joined = lookup_join(
        df, keys.withColumn("new_cause", F.lit(cause)), keys.columns, "left"
    )
    return joined.withColumn("cause", F.coalesce("cause", "new_cause")).drop(
        "new_cause"
    )


def restricted_delete(tables: Tables, requests: DataFrame) -> DeletionResult:
    """Delete each requested product unless an order line references it.

    The audit log has `(product_id, n_references, deletable)` for each requested product that exists.
    """
    products = tables["products"]
    reference_counts = (
        tables["order_items"].groupBy("product_id").agg(F.count("*").alias("lines"))
    )
    audit_log = materialize(
        products.join(_requested_keys(requests, PRODUCTS), "product_id", "left_semi")
        .join(reference_counts, "product_id", "left")
        .selectExpr(
            "product_id",
            "zeroifnull(lines) AS n_references",
            "lines IS NULL AS deletable",
        )
    )
    retained_products = products.join(
        audit_log.filter("deletable"), "product_id", "left_anti"
    )
    return DeletionResult({**tables, "products": retained_products}, audit_log)


def publish_deletion(deletion: DeletionResult, out_dir: str) -> DataFrame:
    """Publish the retained tables and audit log together as a new data directory, and return the published log."""
    tables = {f"shop_{name}": df for name, df in deletion.kept.items()}
    return publish_tables(
        deletion.account.sparkSession, out_dir, {**tables, _REMOVED: deletion.account}
    )[_REMOVED]


def apply_delete_requests(requests: DataFrame, store: Store, run_id: str) -> Load:
    """Apply all requests to the current load. Delete products last, as cascades may remove references to them."""
    if existing_load := store.find(run_id):
        return existing_load
    cascaded = cascade_delete(store.current().tables(), requests)
    restricted = restricted_delete(cascaded.kept, requests)
    deleted_products = restricted.account.filter("deletable").selectExpr(
        "'products' AS table_name", "product_id AS row_key", "'requested' AS cause"
    )
    audit_log = cascaded.account.unionByName(deleted_products)
    return store.publish(run_id, {**restricted.kept, _REMOVED: audit_log}, job="delete")


def removed_rows(load: Load) -> DataFrame:
    """Read the audit log published with a deletion."""
    return load.read(_REMOVED, "table_name string, row_key string, cause string")
