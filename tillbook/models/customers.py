"""Customer revenue and churn forecasts for the 90 days from a cutoff date.

Both models are trained on a historical snapshot, with features as of one horizon before the cutoff and labels from
then until the cutoff. `is_active` is never used, because it reflects the current state and would leak the target.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import amount, total
from tillbook.models.regression import fit_poisson_regression, fit_logistic_regression

HORIZON_DAYS = 90
RECENT_BUYER_DAYS = 180

_WINDOW_DAYS = (30, 90, 180, 365)
_PRIOR_ORDER_COUNT = 5
_PLACEHOLDER_SIGNUP = date(1970, 1, 1)


def _build_customer_snapshot(
    users: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate each user's orders before `as_of`, with `next_orders` and `next_revenue` over the following horizon."""
    age = F.col("age")
    is_past, in_horizon = age > 0, age <= 0
    order_stats = (
        orders.filter(F.col("order_date") < as_of + timedelta(days=HORIZON_DAYS))
        .withColumn("age", F.datediff(F.lit(as_of), "order_date"))
        .groupBy("user_id")
        .agg(
            F.count_if(is_past).alias("orders"),
            *(
                F.expr(f"count_if(age BETWEEN 1 AND {days}) AS orders_{days}")
                for days in _WINDOW_DAYS
            ),
            total(F.greatest("total_amount", F.lit(0)), is_past).alias("spent"),
            F.min(F.when(is_past, age)).alias("days_since_last"),
            F.max(F.when(is_past, age)).alias("days_since_first"),
            F.count_if(in_horizon).alias("next_orders"),
            total("total_amount", in_horizon).alias("next_revenue"),
        )
    )
    count_columns = [name for name in order_stats.columns if "orders" in name]
    snapshot = users.join(order_stats, "user_id", "left").fillna(
        0, [*count_columns, "spent", "next_revenue"]
    )
    return snapshot.withColumn(
        "days_since_signup", F.datediff(F.lit(as_of), "signup_date")
    )


def _feature_columns() -> list[Column]:
    # A placeholder signup date says nothing about tenure, so it gets its own missing-value indicator.
    unknown_signup = f"signup_date <=> DATE '{_PLACEHOLDER_SIGNUP}'"
    tenure = (
        f"greatest(if({unknown_signup}, NULL, days_since_signup), days_since_first, 0)"
    )
    recency = f"coalesce(days_since_last, {tenure})"
    expressions = [
        "ln(1 + orders)",
        "orders = 0",
        *(f"ln(1 + orders_{days})" for days in _WINDOW_DAYS),
        f"ln(7 + {tenure})",
        f"ln(7 + {recency})",
        # Expected number of orders since the last one, at the customer's historical order rate.
        f"ln(1 + {recency} * orders / (30 + greatest({tenure} - {recency}, 0)))",
        unknown_signup,
        "asinh(loyalty_score / 1000)",
        "segment = 'vip'",
        "segment = 'business'",
    ]
    return [F.expr(expression) for expression in expressions]


def customer_value_forecast(
    users: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return predicted and actual revenue for each user who signed up before the cutoff.

    The prediction is the expected order count times the user's average order value, which is shrunk towards
    the global average for users with few orders.
    """

    def build_user_snapshot(as_of: date) -> DataFrame:
        return _build_customer_snapshot(
            users.filter(F.col("signup_date") < as_of), orders, as_of
        )

    expected_orders = fit_poisson_regression(
        build_user_snapshot(cutoff - timedelta(days=HORIZON_DAYS)),
        _feature_columns(),
        F.col("next_orders"),
    )
    past_orders = orders.filter(F.col("order_date") < cutoff)
    global_avg_value = past_orders.selectExpr(
        "double(avg(greatest(total_amount, 0)))"
    ).scalar()
    order_value = (
        F.col("spent") + _PRIOR_ORDER_COUNT * F.zeroifnull(global_avg_value)
    ) / (F.col("orders") + _PRIOR_ORDER_COUNT)
    return build_user_snapshot(cutoff).select(
        "user_id",
        amount("next_revenue").alias("actual_revenue"),
        (expected_orders * order_value).alias("predicted_revenue"),
    )


def churn_forecast(users: DataFrame, orders: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn probability and actual outcome for each user who ordered in the 180 days before the cutoff.

    A user has churned if they place no orders during the forecast horizon.
    """

    def get_recent_buyers(as_of: date) -> DataFrame:
        return _build_customer_snapshot(users, orders, as_of).filter(
            F.col("days_since_last") <= RECENT_BUYER_DAYS
        )

    churned = F.col("next_orders") == 0
    probability = fit_logistic_regression(
        get_recent_buyers(cutoff - timedelta(days=HORIZON_DAYS)),
        _feature_columns(),
        churned,
    )
    return get_recent_buyers(cutoff).select(
        "user_id", churned.alias("churned"), probability.alias("churn_probability")
    )
