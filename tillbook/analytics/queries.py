"""Entry points that load inputs from a data directory and run each analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    conversion,
    lifetime_value,
    payments,
    prices,
    products,
    retention,
    revenue,
    rfm,
    sketches,
)
from tillbook.sources.datasets import delivered, stored
from tillbook.sources.files import write_table
from tillbook.sources.scratch import new_scratch_path


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort, order count, revenue and average order value."""
    return lifetime_value.customer_activity(
        **stored(spark, data_dir, "users", "orders")
    )


def payment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment success ratio for each customer with at least one order."""
    return lifetime_value.payment_health(
        **stored(spark, data_dir, "orders", "payments")
    )


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders per active month."""
    return lifetime_value.order_frequency(**stored(spark, data_dir, "users", "orders"))


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue."""
    return lifetime_value.high_value_customers(
        **stored(spark, data_dir, "users", "orders")
    )


def cohort_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and revenue of each signup cohort."""
    return lifetime_value.cohort_insights(
        **stored(spark, data_dir, "users", "orders")
    ).orderBy("cohort_month")


def clv_by_segment_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value by segment and country, with subtotals."""
    return lifetime_value.clv_by_segment_country(
        **stored(spark, data_dir, "users", "orders", "payments")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention rate by months since signup."""
    return retention.cohort_retention(**stored(spark, data_dir, "users", "orders"))


def cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's cumulative revenue per customer by months since signup."""
    return retention.cohort_value_curve(**stored(spark, data_dir, "users", "orders"))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyer counts and days between orders for each cohort."""
    return retention.repeat_purchase_gaps(**stored(spark, data_dir, "users", "orders"))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per month."""
    return retention.monthly_customer_flow(**stored(spark, data_dir, "orders"))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary (RFM) scores."""
    return rfm.customer_rfm(**stored(spark, data_dir, "orders"))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross, booked and collected revenue per month and currency."""
    return revenue.revenue_bridge(
        **stored(spark, data_dir, "orders", "order_items", "payments")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue with trailing-window metrics."""
    return revenue.daily_revenue_trend(**stored(spark, data_dir, "orders"))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are high-value outliers within their customer's segment."""
    return revenue.order_value_outliers(**stored(spark, data_dir, "users", "orders"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue."""
    return products.top_products(**stored(spark, data_dir, "products", "order_items"))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per category and month."""
    return products.top_products_by_category(
        **stored(spark, data_dir, "products", "orders", "order_items")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.product_abc_classes(
        **stored(spark, data_dir, "products", "order_items")
    )


def net_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product revenue after order discounts."""
    return products.net_product_revenue(
        **stored(spark, data_dir, "orders", "order_items")
    )


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to open order lines."""
    return products.stock_allocation(
        **stored(spark, data_dir, "products", "orders", "order_items")
    )


def payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest unsuccessful payments."""
    return payments.payment_anomalies(**stored(spark, data_dir, "orders", "payments"))


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recovery of failed payments by payment method."""
    return payments.payment_retry_recovery(**stored(spark, data_dir, "payments"))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's outstanding balance by aging bucket."""
    return payments.receivables_aging(**stored(spark, data_dir, "orders", "payments"))


def payment_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily failure spikes for each payment method."""
    return payments.payment_failure_spikes(**stored(spark, data_dir, "payments"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price history of every product to a table and return it."""
    records = delivered(spark, data_dir, "products")["products"]
    history = prices.price_history(
        **stored(spark, data_dir, "products"), product_records=records
    )
    return write_table(history, new_scratch_path(spark, "prices"), "price_history")


def line_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming order lines with the catalogue price as of the time they were received."""
    records = delivered(spark, data_dir, "order_items", "products")
    catalogue = stored(spark, data_dir, "products")["products"]
    return prices.line_prices_as_of(
        records["order_items"], catalogue, records["products"]
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per category and month, then estimate distinct buyers at every grain from that table."""
    buyer_sketches = sketches.buyer_summaries(
        **stored(spark, data_dir, "products", "orders", "order_items")
    )
    return sketches.estimate_distinct_buyers(
        write_table(
            buyer_sketches, new_scratch_path(spark, "sketches"), "buyer_summaries"
        )
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per cohort."""
    return sketches.estimate_order_quantiles(
        **stored(spark, data_dir, "users", "orders")
    )


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's cumulative first-order conversion rate by days since signup."""
    return conversion.signup_conversion(**stored(spark, data_dir, "users", "orders"))
