"""Customer retention and repeat purchase metrics.

Orders are pre-aggregated to one row per customer and month or day. Downstream joins and windows are therefore
bounded by the date range, regardless of how many orders a single account has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.lifetime_value import cohort_month
from tillbook.functions.dates import month_label, month_number, month_start
from tillbook.functions.money import amount, safe_divide, total


def _compute_cohort_sizes(users: DataFrame) -> DataFrame:
    return (
        users.filter("signup_date IS NOT NULL")
        .groupBy(cohort_month())
        .agg(F.count("*").alias("cohort_size"))
    )


def _aggregate_customer_months(orders: DataFrame) -> DataFrame:
    """Aggregate revenue to one row per customer and active month."""
    dated_orders = orders.filter("order_date IS NOT NULL").withColumn(
        "month", month_start("order_date")
    )
    return dated_orders.groupBy("user_id", "month").agg(
        total("total_amount").alias("revenue")
    )


def _compute_cohort_offsets(users: DataFrame, orders: DataFrame) -> DataFrame:
    offset = month_number("month") - month_number("signup_date")
    customer_months = _aggregate_customer_months(orders).join(
        users.filter("signup_date IS NOT NULL"), "user_id"
    )
    return customer_months.select(
        cohort_month(), offset.alias("month_offset"), "revenue"
    )


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each signup cohort that orders in each calendar month, starting with the signup month."""
    active_counts = (
        _compute_cohort_offsets(users, orders)
        .filter("month_offset >= 0")
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_customers"))
    )
    return active_counts.join(_compute_cohort_sizes(users), "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention_rate"),
    )


def cohort_value_curve(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each cohort's cumulative revenue per customer by month. Orders before signup count at offset 0."""
    cohort_revenue = (
        _compute_cohort_offsets(users, orders)
        .groupBy("cohort_month", F.expr("greatest(month_offset, 0) AS month_offset"))
        .agg(total("revenue").alias("revenue"))
        .groupBy("cohort_month")
        .agg(
            F.max("month_offset").alias("last_offset"),
            F.map_from_entries(
                F.collect_list(F.struct("month_offset", "revenue"))
            ).alias("revenue_at"),
        )
    )
    curve = (
        _compute_cohort_sizes(users)
        .join(cohort_revenue, "cohort_month", "left")
        .withColumn(
            "month_offset", F.expr("explode(sequence(0, coalesce(last_offset, 0)))")
        )
        .withColumn("revenue", amount(F.try_element_at("revenue_at", "month_offset")))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return curve.select(
        "cohort_month",
        "month_offset",
        "revenue",
        amount(cumulative_revenue).alias("cumulative_revenue"),
        safe_divide(cumulative_revenue, "cohort_size").alias("value_per_customer"),
    )


def repeat_purchase_gaps(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the repeat buyer count and the mean and exact median days between orders for each signup cohort."""
    daily_orders = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("user_id", "order_date")
        .agg(F.count("*").alias("orders"))
    )
    user_window = Window.partitionBy("user_id").orderBy("order_date")
    daily_orders = daily_orders.join(users, "user_id").select(
        cohort_month(),
        "orders",
        F.datediff("order_date", F.lag("order_date").over(user_window)).alias("wait"),
        (
            F.lead("order_date").over(user_window).isNotNull() | (F.col("orders") > 1)
        ).alias("orders_again"),
    )

    # A day's first order has a gap of `wait` (null on the buyer's first day). Other same-day orders have a gap of 0.
    histogram = (
        daily_orders.selectExpr(
            "cohort_month",
            "orders_again",
            "stack(2, wait, 1L, 0, orders - 1) AS (gap, n)",
        )
        .filter("n > 0")
        .groupBy("cohort_month", "gap")
        .agg(F.sum("n").alias("n"), F.count_if("orders_again").alias("followed"))
    )
    return histogram.groupBy("cohort_month").agg(
        F.expr("sum(if(gap IS NULL, n, 0)) AS buyers"),
        F.expr("sum(if(gap IS NULL, followed, 0)) AS repeat_buyers"),
        F.expr("sum(if(gap IS NULL, 0, n)) AS gap_count"),
        F.expr("try_divide(sum(gap * n), sum(if(gap IS NULL, 0, n))) AS mean_gap_days"),
        F.expr("percentile(gap, 0.5, n) AS median_gap_days"),
    )


def monthly_customer_flow(orders: DataFrame) -> DataFrame:
    """Count each month's new, retained and returning buyers, and those who lapsed since the previous month."""
    previous_active_month = F.lag("month").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    monthly_counts = (
        _aggregate_customer_months(orders)
        .select("month", previous_active_month.alias("previous"))
        .groupBy("month")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("previous")).alias("new"),
            F.count_if(F.add_months("previous", 1) == F.col("month")).alias("retained"),
        )
    )
    calendar = monthly_counts.selectExpr(
        "sequence(min(month), max(month), INTERVAL 1 MONTH) AS months",
        "map_from_entries(collect_list(struct(month, struct(active, new, retained)))) AS flow",
    )
    filled_counts = calendar.selectExpr("explode(months) AS month", "flow").selectExpr(
        "month",
        *(
            f"zeroifnull(flow[month].{metric}) AS {metric}"
            for metric in ("active", "new", "retained")
        ),
        "zeroifnull(flow[add_months(month, -1)].active) AS active_before",
    )
    return filled_counts.withColumn("order_month", month_label("month")).selectExpr(
        "order_month",
        "active AS active_customers",
        "new AS new_customers",
        "retained AS retained_customers",
        "active - new - retained AS returning_customers",
        "active_before - retained AS lapsed_customers",
    )
