"""Time to conversion from signup to first order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def signup_conversion(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of cumulative conversion by segment and days since signup (`day_no`).

    Users without orders are right-censored at the latest order date in the dataset, so recent signups do not bias
    later rates downward. An order placed before signup counts as a conversion on day 0. The window functions run
    over one row per segment and day, so partition size does not depend on the number of users.
    """
    first_orders = orders.groupBy("user_id").agg(
        F.min("order_date").alias("first_order")
    )
    observed_users = users.withColumn(
        "last_day", orders.agg(F.max("order_date")).scalar()
    ).filter("signup_date <= last_day")
    daily_counts = (
        observed_users.join(first_orders, "user_id", "left")
        .groupBy(
            "segment",
            F.expr(
                "greatest(datediff(coalesce(first_order, last_day), signup_date), 0) AS day_no"
            ),
        )
        .agg(F.count("*").alias("users"), F.count("first_order").alias("converted"))
    )
    cumulative_window = Window.partitionBy("segment").orderBy("day_no")
    prior_exits = F.sum("users").over(cumulative_window) - F.col("users")
    return (
        daily_counts.withColumn(
            "at_risk", F.sum("users").over(Window.partitionBy("segment")) - prior_exits
        )
        .filter("converted > 0")
        .withColumn(
            "conversion_rate",
            1 - F.product(F.expr("1 - converted / at_risk")).over(cumulative_window),
        )
        .select("segment", "day_no", "at_risk", "converted", "conversion_rate")
    )
