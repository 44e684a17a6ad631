"""Queries that generate synthetic data with the same user and product counts as an existing dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.generation.dataset import read_dataset, write_dataset
from tillbook.generation.shop import Shop
from tillbook.session import run_in_parallel
from tillbook.sources.datasets import stored
from tillbook.sources.scratch import new_scratch_path


def _count_table_rows(spark: SparkSession, data_dir: str, table_name: str) -> int:
    return stored(spark, data_dir, table_name)[table_name].count()


def _create_generator_for_dataset(spark: SparkSession, data_dir: str) -> Shop:
    user_count, product_count = run_in_parallel(
        spark,
        lambda name: _count_table_rows(spark, data_dir, name),
        ["users", "products"],
    )
    return Shop(spark, user_count=user_count, product_count=product_count)


def generate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic users."""
    return Shop(spark, user_count=_count_table_rows(spark, data_dir, "users")).users()


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic product catalogue."""
    return Shop(
        spark, product_count=_count_table_rows(spark, data_dir, "products")
    ).products()


def generate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic order lines."""
    return _create_generator_for_dataset(spark, data_dir).order_items()


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic orders."""
    return _create_generator_for_dataset(spark, data_dir).orders()


def generate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic payments."""
    return _create_generator_for_dataset(spark, data_dir).payments()


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip a synthetic dataset through CSV and join each order to its user, line totals and payment."""
    scratch_dir = new_scratch_path(spark, "dataset")
    write_dataset(_create_generator_for_dataset(spark, data_dir), scratch_dir)
    tables = read_dataset(spark, scratch_dir)
    line_totals = (
        tables["order_items"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("line_total").cast("decimal(18,2)").alias("lines_total"),
        )
    )
    payments = tables["payments"].withColumnsRenamed(
        {"status": "payment_status", "amount": "paid_amount"}
    )
    orders = (
        tables["orders"]
        .join(tables["users"], "user_id")
        .join(line_totals, "order_id")
        .join(payments, "order_id")
    )
    return orders.select(
        "order_id",
        "user_id",
        "segment",
        "order_date",
        "status",
        "line_count",
        "lines_total",
        "discount_amount",
        "total_amount",
        "payment_date",
        "payment_status",
        "paid_amount",
    )
