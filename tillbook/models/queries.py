"""Entry points that run the models on a data directory. The default cutoffs hold out the end of 2024 for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    anomalies,
    clusters,
    customers,
    demand,
    payment_failures,
    recommendations,
)
from tillbook.sources.datasets import stored

QUARTER_CUTOFF = date(2024, 10, 1)
MONTH_CUTOFF = date(2024, 12, 1)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual revenue over 90 days."""
    return customers.customer_value_forecast(
        **stored(spark, data_dir, "users", "orders"), cutoff=cutoff
    )


def churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Return each recent buyer's probability of not ordering for 90 days."""
    return customers.churn_forecast(
        **stored(spark, data_dir, "users", "orders"), cutoff=cutoff
    )


def payment_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Return the failure probability of each payment on or after the cutoff."""
    tables = stored(spark, data_dir, "users", "orders", "payments")
    return payment_failures.predict_payment_failures(**tables, cutoff=cutoff)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers into five clusters by recency, frequency and revenue."""
    return clusters.customer_clusters(**stored(spark, data_dir, "orders"))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Recommend five products to each buyer."""
    tables = stored(spark, data_dir, "products", "orders", "order_items")
    return recommendations.product_recommendations(**tables, cutoff=cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = MONTH_CUTOFF
) -> DataFrame:
    """Return predicted and actual daily units per category over 28 days."""
    tables = stored(spark, data_dir, "products", "orders", "order_items")
    return demand.category_demand_forecast(**tables, cutoff=cutoff)


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's anomaly score and the main reason for it."""
    return anomalies.payment_anomaly_scores(
        **stored(spark, data_dir, "users", "orders", "payments")
    )
