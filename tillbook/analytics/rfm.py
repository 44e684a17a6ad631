"""Recency, frequency and monetary (RFM) metrics and quintile scores for buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.running import (
    group_sum,
    with_running_aggregates_by_range,
    sum_before,
)
from tillbook.sources.scratch import materialize

TOP_SCORE = 5

# Metric expression for each score. Recency is negated so that higher is always better.
_SCORE_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "revenue_score": "revenue",
}


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Return `(user_id, recency_days, order_count, revenue)` from dated orders, as of the overall latest order."""
    as_of_date = orders.agg(F.max("order_date")).scalar()
    buyers = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_count"),
            total("total_amount").alias("revenue"),
        )
    )
    return buyers.select(
        "user_id",
        F.datediff(as_of_date, "last_order").alias("recency_days"),
        "order_count",
        "revenue",
    )


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the share of buyers with a strictly worse value. Ties get the same score.

    To avoid sorting all buyers, exact score thresholds are computed from the distinct metric values. Each buyer
    is then compared against those thresholds, of which there are at most fifteen.
    """
    buyers = materialize(compute_rfm_metrics(orders))
    stack_args = ", ".join(
        f"'{name}', cast({metric} AS decimal(28,2))"
        for name, metric in _SCORE_METRICS.items()
    )
    histogram = (
        buyers.selectExpr(
            f"stack({len(_SCORE_METRICS)}, {stack_args}) AS (name, merit)"
        )
        .groupBy("name", "merit")
        .count()
    )

    aggregates = {
        "worse": sum_before(F.col("count")),
        "buyers": group_sum(F.col("count")),
    }
    thresholds = (
        with_running_aggregates_by_range(histogram, ["name"], ["merit"], aggregates)
        .groupBy("name", F.expr(f"int(1 + {TOP_SCORE} * worse DIV buyers) AS score"))
        .agg(F.min("merit").alias("start"))
        .agg(F.collect_list(F.struct("name", "score", "start")))
    )
    return buyers.withColumn("thresholds", thresholds.scalar()).selectExpr(
        *buyers.columns,
        *(
            f"array_max(filter(thresholds, t -> t.name = '{name}' AND t.start <= {metric}).score) AS {name}"
            for name, metric in _SCORE_METRICS.items()
        ),
    )
