"""Customer lifetime value: per customer, and rolled up by signup cohort, segment and country.

Payments are pre-aggregated to one row per order and orders to one row per customer before each join. This prevents
join fan-out from inflating revenue and avoids skew: an account with a third of all orders joins as a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import amount, safe_divide, round_half_up, total
from tillbook.operators.ranking import top_k
from tillbook.schema import SUCCEEDED


def cohort_month() -> Column:
    """Return the cohort column, based on the signup month rather than the month of the first order."""
    return month_label("signup_date").alias("cohort_month")


def _with_payment_counts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add payment `attempts` and `successes` to each order. An order with no payments counts as one failed attempt."""
    payment_counts = payments.groupBy("order_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == SUCCEEDED).alias("successes"),
    )
    return orders.join(payment_counts, "order_id", "left").fillna(
        {"attempts": 1, "successes": 0}
    )


def _success_ratio() -> Column:
    return safe_divide(F.sum("successes"), F.sum("attempts")).alias(
        "payment_success_ratio"
    )


def _customers(
    users: DataFrame, orders: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Add order metrics to every user. For users with no orders, metrics are zero and `extra_aggregates` are null."""
    order_metrics = orders.groupBy("user_id").agg(
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.count_distinct(month_start("order_date")).alias("active_months"),
        *extra_aggregates,
    )
    return users.join(order_metrics, "user_id", "left").withColumns(
        {
            "customer_name": F.concat_ws(" ", "first_name", "last_name"),
            "cohort_month": cohort_month(),
            "order_count": F.zeroifnull("order_count"),
            "total_revenue": amount("total_revenue"),
            "active_months": F.zeroifnull("active_months"),
            "avg_order_value": F.zeroifnull(
                safe_divide("total_revenue", "order_count")
            ),
            "monthly_frequency": F.zeroifnull(
                safe_divide("order_count", "active_months")
            ),
        }
    )


def customer_activity(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's cohort, order count, revenue and average order value."""
    return _customers(users, orders).select(
        "user_id",
        "customer_name",
        "cohort_month",
        "order_count",
        "total_revenue",
        "avg_order_value",
    )


def order_frequency(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's orders per active calendar month. Null order dates do not add an active month."""
    return _customers(users, orders).select(
        "user_id", "active_months", "monthly_frequency"
    )


def payment_health(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the payment success ratio for each customer with at least one order."""
    return (
        _with_payment_counts(orders, payments)
        .groupBy("user_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("successes").alias("successes"),
            _success_ratio(),
        )
    )


def high_value_customers(users: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` customers by revenue after discounts."""
    customers = _customers(users, orders).selectExpr(
        "user_id", "customer_name AS name", "segment", "total_revenue AS revenue"
    )
    return top_k(customers, k, "revenue", "user_id").select(
        "user_id", "rank_no", "name", "segment", "revenue"
    )


def cohort_insights(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the size and revenue of each signup cohort."""
    return (
        _customers(users, orders)
        .groupBy("cohort_month")
        .agg(
            F.count("*").alias("customers"),
            total("total_revenue").alias("cohort_revenue"),
        )
    )


def cohort_clv(users: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute lifetime value by signup cohort, in ascending cohort order.

    The three averages are unweighted means of per-customer values. Customers with no orders count as zero for
    order value and frequency, but have a null payment ratio and are excluded from that average.
    """
    return (
        _customers(users, _with_payment_counts(orders, payments), _success_ratio())
        .groupBy("cohort_month")
        .agg(
            F.count("*").alias("customers"),
            total("total_revenue").alias("total_revenue"),
            round_half_up(F.avg("avg_order_value"), 2).alias("avg_order_value"),
            round_half_up(F.avg("payment_success_ratio"), 3).alias(
                "successful_payment_ratio"
            ),
            round_half_up(F.avg("monthly_frequency"), 2).alias("order_frequency"),
        )
        .orderBy("cohort_month")
    )


def clv_by_segment_country(
    users: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute lifetime value by segment and country, with subtotals and a grand total identified by `grain`.

    Pre-aggregating by segment and country before the cube means customers are aggregated once instead of four times.
    """
    segment_country_totals = (
        _customers(users, _with_payment_counts(orders, payments), _success_ratio())
        .groupBy("segment", "country")
        .agg(
            F.count("*").alias("customers"),
            total("total_revenue").alias("revenue"),
            F.sum("avg_order_value").alias("order_values"),
            F.sum("payment_success_ratio").alias("success_ratios"),
            F.count("payment_success_ratio").alias("buyers"),
        )
    )
    cube = segment_country_totals.cube("segment", "country").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'segment_country', 'segment', 'country', 'total') AS grain"
        ),
        F.sum("customers").alias("customers"),
        total("revenue").alias("total_revenue"),
        safe_divide(F.sum("order_values"), F.sum("customers")).alias("avg_order_value"),
        safe_divide(F.sum("success_ratios"), F.sum("buyers")).alias(
            "successful_payment_ratio"
        ),
    )
    return cube.selectExpr("grain", "* EXCEPT (grain)")
