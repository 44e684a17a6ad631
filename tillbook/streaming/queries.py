"""Queries that backfill each streaming job from a data directory's delivery, using a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.datasets import delivered, stored
from tillbook.sources.scratch import new_scratch_path
from tillbook.streaming.ingest import OrderUpsert, PaymentIngest
from tillbook.streaming.job import StreamJob
from tillbook.streaming.monitors import FailureRate, OrderBursts, UnpaidOrders
from tillbook.streaming.replay import replay
from tillbook.streaming.totals import DailyRevenue, PaymentMismatches, TopProducts


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job, delivered(job.spark, data_dir, *(table.name for table in job.inputs))
    )


def stream_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each payment record exactly once and return daily counts of loaded and quarantined records."""
    return _backfill(
        PaymentIngest(spark, new_scratch_path(spark, "payment-ingest")), data_dir
    )


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order stream into a copy of the stored orders and return the result."""
    job = OrderUpsert(spark, new_scratch_path(spark, "order-upsert"))
    job.initialize(**stored(spark, data_dir, "orders"))
    return _backfill(job, data_dir)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order date and segment, with corrections applied."""
    job = DailyRevenue(
        spark,
        new_scratch_path(spark, "daily-revenue"),
        **stored(spark, data_dir, "users")
    )
    return _backfill(job, data_dir)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five products by revenue, with corrections applied."""
    job = TopProducts(
        spark,
        new_scratch_path(spark, "top-products"),
        **stored(spark, data_dir, "products")
    )
    return _backfill(job, data_dir)


def stream_payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order and payment streams and return the unresolved mismatches."""
    return _backfill(
        PaymentMismatches(spark, new_scratch_path(spark, "payment-mismatches")),
        data_dir,
    )


def stream_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of unsuccessful payments per method and sliding window."""
    return _backfill(
        FailureRate(spark, new_scratch_path(spark, "failure-rate")), data_dir
    )


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for orders that were not paid within five days of arriving."""
    return _backfill(
        UnpaidOrders(spark, new_scratch_path(spark, "unpaid-orders")), data_dir
    )


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of orders from the same customer."""
    return _backfill(
        OrderBursts(spark, new_scratch_path(spark, "order-bursts")), data_dir
    )
