"""Queries that read, cast and profile the inputs in a data folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.records import cast_with_failed_columns, deduplicate_records
from tillbook.schema import ORDERS
from tillbook.sources import provenance, shop_exports
from tillbook.sources.datasets import csv_lines, delivered, stored
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.store import Store


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field in the shops' CSV exports with its column name."""
    return shop_exports.scan_fields(csv_lines(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the shops' CSV exports for missing files, header drift and field count mismatches."""
    return shop_exports.audit_files(csv_lines(spark, data_dir))


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw orders and cast them to their declared types, reporting the columns that failed to cast."""
    raw_orders_df = delivered(spark, data_dir, "orders")["orders"].drop("received_at")
    return cast_with_failed_columns(deduplicate_records(raw_orders_df), ORDERS)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return provenance.table_row_counts(stored(spark, data_dir))


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each stored table, independent of row order."""
    return provenance.compute_content_fingerprints(stored(spark, data_dir))


def load_manifest(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "run-1",
    producer: str = "batch",
    loaded_at: datetime | None = datetime(2025, 3, 1, 12, 0, 0, 750_000, UTC),
) -> DataFrame:
    """Publish the stored tables as a single load in a new store, and return the manifest that was written."""
    store = Store(spark, new_scratch_path(spark, "store"))
    return store.publish(
        run_id, stored(spark, data_dir), producer, loaded_at
    ).manifest()
