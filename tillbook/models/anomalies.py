"""Anomaly scores for prioritizing payments for review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import TOLERANCE
from tillbook.operators.joins import lookup_join
from tillbook.quality.audits import PAYMENT_TERM_DAYS
from tillbook.schema import SUCCEEDED
from tillbook.sources.scratch import materialize

_PRIOR_PAYMENT_COUNT = 3
_LOG_AMOUNT = "cast(log2(1 + abs(amount)) AS decimal(8,6))"

# Each feature assigns a payment to one of a small, fixed set of bins. The bin labels are used as the anomaly reason.
_ANOMALY_REASONS = {
    "amount": f"""
        CASE WHEN total_amount IS NULL THEN 'the order is unknown'
             WHEN abs(amount - total_amount) <= {TOLERANCE} THEN 'pays the order total'
             WHEN amount <= 0 THEN 'is not positive'
             WHEN amount > 2 * total_amount THEN 'is over twice the order total'
             WHEN amount > 1.01 * total_amount THEN 'is above the order total'
             WHEN amount >= 0.99 * total_amount THEN 'is within 1% of the order total'
             WHEN amount >= 0.1 * total_amount THEN 'pays part of the order total'
             ELSE 'pays under a tenth of the order total' END""",
    "spend": """
        CASE WHEN doublings >= 4 THEN 'is over 16 times what the customer usually pays'
             WHEN doublings >= 3 THEN 'is over 8 times what the customer usually pays'
             WHEN doublings >= 2 THEN 'is over 4 times what the customer usually pays'
             ELSE 'is not high for the customer' END""",
    "delay": f"""
        CASE WHEN delay IS NULL THEN 'cannot be dated against its order'
             WHEN delay < 0 THEN 'precedes its order'
             WHEN delay <= {PAYMENT_TERM_DAYS} THEN 'is on time'
             WHEN delay <= 30 THEN 'is up to 30 days after its order'
             WHEN delay <= 90 THEN 'is up to 90 days after its order'
             ELSE 'is over 90 days after its order' END""",
    "method": """
        CASE WHEN method_share < 0.02 THEN 'uses a method that the customer almost never uses'
             WHEN method_share < 0.1 THEN 'uses a method that the customer rarely uses'
             ELSE 'uses a usual method' END""",
    "retry": f"""
        CASE WHEN status = '{SUCCEEDED}' AND successes > 1 AND collected > total_amount + {TOLERANCE}
                 THEN 'is one of several charges that exceed the order total'
             WHEN attempts > 8 THEN 'is one of over 8 attempts'
             WHEN attempts > 4 THEN 'is one of 5 to 8 attempts'
             WHEN attempts > 1 THEN 'is one of ' || attempts || ' attempts'
             ELSE 'is the only attempt' END""",
}


def payment_anomaly_scores(
    users: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Score each payment on five features, with their sum as `anomaly_score` and the top-scoring bin as `reason`.

    The features are the amount relative to the order, the amount relative to the customer's history, the payment
    delay, how often the customer uses the method, and the retries on the order. Each feature scores
    `log2(largest bin count / payment's bin count)`, so a typical payment scores 0 and no threshold needs tuning
    (Goldstein and Dengel, "Histogram-based Outlier Score", 2012).
    """
    base_columns = ["payment_id", "order_id", "user_id", "status", "amount"]
    bin_exprs = [
        f"{case_expr} AS {name}_bin" for name, case_expr in _ANOMALY_REASONS.items()
    ]
    binned = materialize(
        _build_payment_features(users, orders, payments).selectExpr(
            *base_columns, *bin_exprs
        )
    )

    bin_counts = (
        binned.unpivot(
            [], [f"{name}_bin" for name in _ANOMALY_REASONS], "aspect", "bin"
        )
        .groupBy("aspect", "bin")
        .count()
    )
    bin_score = F.round(
        F.log2(F.max("count").over(Window.partitionBy("aspect")) / F.col("count")), 4
    )
    score_lookup = bin_counts.select(F.struct("bin", bin_score).alias("entry")).agg(
        F.map_from_entries(F.collect_list("entry"))
    )

    scored = binned.withColumn("rarity", score_lookup.scalar()).selectExpr(
        "*", *(f"rarity[{name}_bin] AS {name}_score" for name in _ANOMALY_REASONS)
    )
    score_columns = [f"{name}_score" for name in _ANOMALY_REASONS]
    score_structs = ", ".join(
        f"struct({name}_score AS score, {name}_bin AS bin)" for name in _ANOMALY_REASONS
    )
    return scored.selectExpr(
        *base_columns,
        *score_columns,
        f"round({' + '.join(score_columns)}, 4) AS anomaly_score",
        f"if(greatest({', '.join(score_columns)}) > 0, greatest({score_structs}).bin, NULL) AS reason",
    )


def _build_payment_features(
    users: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Enrich each payment with aggregates for its order and for the customer's other payments.

    Customer statistics are smoothed towards the segment's, which act as a prior when there is little history.
    """
    order_stats = payments.groupBy("order_id").agg(
        F.count("*").alias("attempts"),
        F.expr(f"count_if(status = '{SUCCEEDED}') AS successes"),
        F.expr(f"sum(amount) FILTER (WHERE status = '{SUCCEEDED}') AS collected"),
    )
    order_details = orders.select("order_id", "user_id", "order_date", "total_amount")
    order_stats = order_stats.join(order_details, "order_id", "left")
    enriched_payments = materialize(
        lookup_join(payments.drop("transaction_reference"), order_stats, "order_id")
    )

    agg_exprs = [F.expr("sum(n) AS n"), F.expr("sum(log_sum) AS log_sum")]
    per_payment = enriched_payments.selectExpr(
        "user_id", "payment_method", "1 AS n", f"{_LOG_AMOUNT} AS log_sum"
    )
    method_stats = per_payment.groupBy("user_id", "payment_method").agg(*agg_exprs)
    method_stats = materialize(
        lookup_join(method_stats, users.select("user_id", "segment"), "user_id", "left")
    )
    customer_stats = method_stats
    for level, keys in {
        "user": ["user_id"],
        "segment": ["segment"],
        "peer": ["segment", "payment_method"],
    }.items():
        level_totals = (
            method_stats.groupBy(*keys)
            .agg(*agg_exprs)
            .toDF(*keys, f"{level}_n", f"{level}_log_sum")
        )
        customer_stats = lookup_join(customer_stats, level_totals, keys)

    smoothed_count = f"(user_n - 1 + {_PRIOR_PAYMENT_COUNT})"
    segment_log_mean = "double(segment_log_sum) / segment_n"
    smoothed_log_mean = f"(double(user_log_sum - {_LOG_AMOUNT}) + {_PRIOR_PAYMENT_COUNT} * {segment_log_mean}) / {smoothed_count}"
    return lookup_join(
        enriched_payments, customer_stats, ["user_id", "payment_method"]
    ).selectExpr(
        *enriched_payments.columns,
        "datediff(payment_date, order_date) AS delay",
        f"{_LOG_AMOUNT} - {smoothed_log_mean} AS doublings",
        f"(n - 1 + {_PRIOR_PAYMENT_COUNT} * peer_n / segment_n) / {smoothed_count} AS method_share",
    )
