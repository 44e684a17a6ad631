"""Revenue trends, reconciliation against order lines and payments, and order value outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label
from tillbook.functions.money import amount, total
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import (
    group_sum,
    with_running_aggregates_by_range,
    sum_before,
)
from tillbook.schema import CANCELLED, SUCCEEDED

REVENUE_WINDOW_DAYS = 7
BUYER_WINDOW_DAYS = 28


def with_lines_and_payments(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add `line_count`, `lines_total`, `payment_count` and `collected` (sum of successful payments) to each order."""
    line_totals = order_items.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("line_total").alias("lines_total")
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        total("amount", F.col("status") == SUCCEEDED).alias("collected"),
    )
    joined = orders.join(line_totals, "order_id", "left").join(
        payment_totals, "order_id", "left"
    )
    return joined.fillna(0, ["line_count", "lines_total", "payment_count", "collected"])


def revenue_bridge(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile gross product revenue to booked revenue and collected payments, per order month and currency.

    `adjustments` is the part of booked revenue not explained by order lines and discounts.
    """
    gross = total("lines_total")
    discounts = total("discount_amount")
    booked = total("total_amount")
    return (
        with_lines_and_payments(orders, order_items, payments)
        .groupBy(month_label("order_date").alias("order_month"), "currency")
        .agg(
            gross.alias("gross"),
            discounts.alias("discounts"),
            amount(booked - gross + discounts).alias("adjustments"),
            booked.alias("booked"),
            total("total_amount", F.col("status") == CANCELLED).alias("cancelled"),
            total("collected").alias("collected"),
            amount(booked - total("collected")).alias("uncollected"),
        )
    )


def daily_revenue_trend(orders: DataFrame) -> DataFrame:
    """Return orders, revenue, trailing 7-day revenue and exact trailing 28-day distinct buyers for every calendar day.

    A buyer is counted from each order date until their next one, for at most 28 days. A buyer's intervals never
    overlap, so buyer counts are additive and only the totals per day and interval length need to be exploded by date.
    """
    daily_orders = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("user_id", "order_date")
        .agg(F.count("*").alias("orders"), total("total_amount").alias("revenue"))
    )
    days_to_next_order = "datediff(lead(order_date) OVER (PARTITION BY user_id ORDER BY order_date), order_date)"
    interval_totals = (
        daily_orders.withColumn(
            "span", F.expr(f"least({days_to_next_order}, {BUYER_WINDOW_DAYS})")
        )
        .groupBy("order_date", "span")
        .agg(
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
            F.count("*").alias("buyers"),
        )
    )
    age = F.col("age")
    trend = (
        interval_totals.withColumn(
            "age", F.expr(f"explode(sequence(0, {BUYER_WINDOW_DAYS - 1}))")
        )
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            F.expr("sum(if(age = 0, orders, 0)) AS order_count"),
            total("revenue", age == 0).alias("revenue"),
            total("revenue", age < REVENUE_WINDOW_DAYS).alias("revenue_7d"),
            F.expr("sum(if(age < span, buyers, 0)) AS buyers_28d"),
        )
    )
    calendar = orders.selectExpr(
        "explode(sequence(min(order_date), max(order_date))) AS order_date"
    )
    return calendar.join(trend, "order_date", "left").fillna(0)


def order_value_outliers(
    users: DataFrame, orders: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return orders whose value exceeds `Q3 + iqr_multiplier * IQR` for their customer's segment.

    Quartiles are exact, derived from cumulative counts over the distinct amounts, computed in parallel across tasks.
    """
    orders_with_segment = lookup_join(
        orders, users.select("user_id", "segment"), "user_id"
    )
    histogram = orders_with_segment.groupBy("segment", "total_amount").count()
    aggregates = {"below": sum_before(F.col("count")), "n": group_sum(F.col("count"))}
    q1, q3 = (
        F.expr(
            f"min(total_amount) FILTER (WHERE 4 * (below + count) >= {quartile} * n)"
        )
        for quartile in (1, 3)
    )
    fences = (
        with_running_aggregates_by_range(
            histogram, ["segment"], ["total_amount"], aggregates
        )
        .groupBy("segment")
        .agg(amount(q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"))
    )
    user_fences = lookup_join(users.select("user_id", "segment"), fences, "segment")
    candidate_orders = orders.filter(
        F.col("total_amount") > fences.agg(F.min("upper_fence")).scalar()
    )
    return (
        lookup_join(candidate_orders, user_fences, "user_id")
        .filter("total_amount > upper_fence")
        .select("order_id", "user_id", "segment", "total_amount", "upper_fence")
    )
