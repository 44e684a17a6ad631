"""Entry points that run the data quality checks and audits on the inputs in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.quality import audits, constraints, drift
from tillbook.quality.hot_keys import find_hot_keys
from tillbook.quality.profile import profile_columns
from tillbook.schema import FieldKind
from tillbook.sources.datasets import delivered, stored


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the required columns in the delivery that have missing values."""
    return constraints.find_missing_values(delivered(spark, data_dir)).drop("value")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered dates, integers and amounts that cannot be parsed as their declared type."""
    invalid = constraints.find_invalid_values(
        delivered(spark, data_dir), constraints.CAST_KINDS
    )
    return invalid.withColumnRenamed("value", "bad_value")


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered flags that are not exactly `true` or `false`."""
    invalid = constraints.find_invalid_values(
        delivered(spark, data_dir, "users", "products"), [FieldKind.FLAG]
    )
    return invalid.selectExpr("table_name", "value AS bad_value", "n_rows")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing primary keys in the delivery."""
    return constraints.find_duplicate_primary_keys(delivered(spark, data_dir))


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails among the delivered users."""
    return constraints.find_duplicate_emails(**delivered(spark, data_dir, "users"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered foreign keys whose parent is not in the delivery."""
    return constraints.find_orphans(delivered(spark, data_dir)).withColumnRenamed(
        "value", "key_value"
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constraint violations that would make a full refresh reject the delivery."""
    return constraints.violations(delivered(spark, data_dir))


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every delivered column."""
    return profile_columns(delivered(spark, data_dir))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders without any line."""
    return audits.orders_without_items(
        **stored(spark, data_dir, "orders", "order_items")
    )


def payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders whose payments do not sum to the order total."""
    return audits.payment_mismatches(**stored(spark, data_dir, "orders", "payments"))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the two integrity checks."""
    return audits.validation_summary(
        **stored(spark, data_dir, "orders", "order_items", "payments")
    )


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders with an incorrect order total or line total."""
    return audits.order_total_audit(**stored(spark, data_dir, "orders", "order_items"))


def date_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders and payments whose dates are out of sequence."""
    return audits.date_sequence_audit(
        **stored(spark, data_dir, "users", "orders", "payments")
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges in the stored payments."""
    return audits.duplicate_payments(**stored(spark, data_dir, "payments"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, orders and products referenced by at least 0.5% of the rows in a child table."""
    return find_hot_keys(stored(spark, data_dir, "orders", "order_items", "payments"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each delivered categorical and numeric column from its distribution in the store."""
    return drift.delivery_drift(stored(spark, data_dir), delivered(spark, data_dir))
