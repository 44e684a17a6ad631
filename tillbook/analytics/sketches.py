"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches.

Every task produces a partial sketch per group. These are merged in two stages so that no single task has to
fetch a sketch from every task of a very large job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.lifetime_value import cohort_month
from tillbook.analytics.products import get_dated_order_lines
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import from_cents, to_cents
from tillbook.operators.joins import lookup_join

HLL_LOG_BUCKETS = 14
"""Gives distinct counts a standard error of about 0.8%, using 8 KiB per sketch."""

KLL_SIZE = 8192
"""Keeps the normalized rank error of quantiles below 0.04% with 99% confidence."""

_TASKS_PER_MERGE = 256


def _merge_group_id() -> Column:
    return F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")


def buyer_summaries(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of buyers for each category and order month."""
    lines = lookup_join(
        get_dated_order_lines(orders, order_items),
        products.select("product_id", "category"),
        "product_id",
    )
    return (
        lines.withColumn("merge_group", _merge_group_id())
        .groupBy("category", month_start("order_date").alias("month"), "merge_group")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LOG_BUCKETS).alias("buyers"),
        )
        .groupBy("category", month_label("month").alias("order_month"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_union_agg("buyers").alias("buyers"),
        )
    )


def estimate_distinct_buyers(buyer_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, per category, per month and overall, using only the sketches."""
    cube = buyer_sketches.cube("category", "order_month").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'category_month', 'category', 'month', 'total') AS grain"
        ),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
    )
    return cube.selectExpr("grain", "* EXCEPT (grain)")


def estimate_order_quantiles(
    users: DataFrame, orders: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per signup cohort.

    The KLL sketches store integer cents, so every estimate is an actual order amount from the cohort.
    """
    cohort_sketches = (
        lookup_join(orders, users.select("user_id", cohort_month()), "user_id")
        .withColumn("merge_group", _merge_group_id())
        .groupBy("cohort_month", "merge_group")
        .agg(F.kll_sketch_agg_bigint(to_cents("total_amount"), KLL_SIZE).alias("cents"))
        .groupBy("cohort_month")
        .agg(F.kll_merge_agg_bigint("cents", KLL_SIZE).alias("cents"))
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "cents", F.lit([percentile / 100 for percentile in percentiles])
    )
    return cohort_sketches.select(
        "cohort_month",
        F.kll_sketch_get_n_bigint("cents").alias("order_count"),
        F.explode(F.map_from_arrays(F.lit(list(percentiles)), estimates)).alias(
            "percentile_no", "estimate"
        ),
    ).select(
        "cohort_month",
        "percentile_no",
        "order_count",
        from_cents("estimate").alias("amount_estimate"),
    )
