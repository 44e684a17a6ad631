"""Entry points that run the write jobs on the inputs in a data directory.

Each job writes to a new scratch directory, leaving the inputs unchanged, then reads back and returns its output.
"""

from importlib.resources import as_file

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.joins import union_all
from tillbook.plans import (
    deletes,
    export_loads,
    exports,
    merge,
    order_facts,
    repair,
    report,
    sample,
    screening,
)
from tillbook.plans.cohort_totals import CohortTotals
from tillbook.plans.pseudonyms import publish_pseudonymized
from tillbook.plans.refresh import refresh
from tillbook.schema import TABLES
from tillbook.sources.datasets import csv_lines, delete_requests, delivered, stored
from tillbook.sources.files import write_table
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.store import Store


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def cohort_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lifetime value by signup cohort as CSV and JSON."""
    return exports.export_cohort_clv(
        spark, data_dir, new_scratch_path(spark, "export")
    ).read()


def sql_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL file for sales by country and category, and export its result."""
    with as_file(exports.STATEMENTS_DIR / "sales_by_country_category.sql") as path:
        return exports.export_sql_file(
            spark, data_dir, new_scratch_path(spark, "export"), f"file://{path}"
        ).read()


def default_sql_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default SQL file (lifetime value by signup cohort) and export its result."""
    return exports.export_sql_file(
        spark, data_dir, new_scratch_path(spark, "export")
    ).read()


def quality_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store report as JSON and Markdown, and list its entries."""
    return report.flatten_report(
        report.report_on_store(spark, data_dir, new_scratch_path(spark, "report"))
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's valid rows and return the outcome of every record."""
    load = screening.load_with_quarantine(
        delivered(spark, data_dir), _create_scratch_store(spark), "delivery"
    )
    return screening.get_record_outcomes(load)


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shops' CSV exports and return a summary of each."""
    load = export_loads.load_exports(
        csv_lines(spark, data_dir), _create_scratch_store(spark), "exports"
    )
    return export_loads.summarize_exports(load)


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, report and cohort export stages on the delivery, and return the exported cohorts."""
    scratch_dir = new_scratch_path(spark, "refresh")
    refresh(
        spark,
        delivered(spark, data_dir),
        f"{scratch_dir}/store",
        f"{scratch_dir}/out",
        "delivery",
    )
    return exports.read_cohort_clv(spark, f"{scratch_dir}/out")


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the delivery's inserts and updates to the stored tables without writing anything."""
    return merge.delivery_diff(stored(spark, data_dir), delivered(spark, data_dir))


def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the stored tables and summarize the changes per table."""
    load = merge.merge_delivery(
        stored(spark, data_dir),
        delivered(spark, data_dir),
        _create_scratch_store(spark),
        "merge",
    )
    return merge.summarize_merge(load)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested users and orders along with their dependent rows, and list the deleted rows."""
    tables = stored(spark, data_dir, "users", "orders", "order_items", "payments")
    deletion = deletes.cascade_delete(tables, delete_requests(spark, data_dir))
    return deletes.publish_deletion(deletion, new_scratch_path(spark, "deletion"))


def restricted_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested products that have no order lines, write the remaining ones, and return the audit log."""
    tables = stored(spark, data_dir, "products", "order_items")
    deletion = deletes.restricted_delete(tables, delete_requests(spark, data_dir))
    write_table(
        deletion.kept["products"], new_scratch_path(spark, "catalogue"), "products"
    )
    return deletion.account


def consistent_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a 10% sample of customers and their related rows as a store, and return the sampled keys."""
    load = _create_scratch_store(spark).publish(
        "sample", sample.consistent_sample(stored(spark, data_dir))
    )
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", f"{TABLES[name].key} AS row_key")
        for name, df in load.tables().items()
    )


def order_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table, partitioned by month."""
    scratch_dir = new_scratch_path(spark, "facts")
    order_facts.publish_order_facts(
        stored(spark, data_dir, "users", "orders", "order_items", "payments"),
        scratch_dir,
    )
    return order_facts.read_order_facts(spark, scratch_dir)


def incremental_cohort_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the cohort totals from the stored tables, then apply the delivery incrementally."""
    totals = CohortTotals(spark, new_scratch_path(spark, "cohorts"))
    totals.initialize(**stored(spark, data_dir, "users", "orders"))
    records = delivered(spark, data_dir, "users", "orders")
    totals.apply_delivery(1, records["users"], records["orders"])
    return totals.read()


def repair_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery with its recoverable formatting errors repaired, and list all errors found."""
    return repair.repair_delivery(
        spark, delivered(spark, data_dir), new_scratch_path(spark, "repaired")
    )


def pseudonymized_store(
    spark: SparkSession, data_dir: str, key: bytes = b"demo"
) -> DataFrame:
    """Publish a pseudonymized copy (with a demo key by default) and return its customers with their order metrics."""
    tables = publish_pseudonymized(
        spark, data_dir, new_scratch_path(spark, "store"), key, "pseudonymized"
    ).tables()
    references = (
        tables["payments"]
        .groupBy("order_id")
        .agg(F.min("transaction_reference").alias("reference"))
    )
    order_metrics = (
        tables["orders"]
        .join(references, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            total("total_amount").alias("revenue"),
            F.min("reference").alias("lowest_reference"),
        )
    )
    customers = tables["users"].select(
        "user_id", "first_name", "last_name", "email", "signup_date"
    )
    return customers.join(order_metrics, "user_id", "left").fillna(0)
