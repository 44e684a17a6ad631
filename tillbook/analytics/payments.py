"""Payment failures, retry recovery and accounts receivable aging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import TOLERANCE, amount, safe_divide, total
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_k
from tillbook.schema import CANCELLED, FAILED, SUCCEEDED


def payment_anomalies(orders: DataFrame, payments: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` largest unsuccessful payments, with their order and customer."""
    unsuccessful = payments.filter(F.col("status") != SUCCEEDED).selectExpr(
        "payment_id", "order_id", "status AS payment_status", "amount"
    )
    joined = lookup_join(
        unsuccessful,
        orders.selectExpr("order_id", "user_id", "status AS order_status"),
        "order_id",
    )
    return top_k(joined, k, "amount", "payment_id").select(
        "payment_id",
        "rank_no",
        "order_id",
        "user_id",
        "order_status",
        "payment_status",
        "amount",
    )


def payment_retry_recovery(payments: DataFrame) -> DataFrame:
    """Summarize successful retries and time to recovery, grouped by the method of each order's first failed payment."""
    attempt = F.struct("payment_date", "payment_id", "payment_method", "amount").alias(
        "attempt"
    )
    attempts = payments.filter("payment_date IS NOT NULL").select(
        "order_id", "status", attempt
    )
    failures = (
        attempts.filter(F.col("status") == FAILED)
        .groupBy("order_id")
        .agg(F.min("attempt").alias("failure"))
    )
    recoveries = (
        lookup_join(attempts.filter(F.col("status") == SUCCEEDED), failures, "order_id")
        .filter("attempt > failure")
        .groupBy("order_id")
        .agg(F.min("attempt").alias("recovery"))
    )
    return (
        failures.join(recoveries, "order_id", "left")
        .groupBy(F.col("failure.payment_method").alias("payment_method"))
        .agg(
            F.count("*").alias("failed_orders"),
            F.count("recovery").alias("recovered_orders"),
            F.expr(
                "count_if(recovery.payment_method != failure.payment_method) AS switched_orders"
            ),
            total("recovery.amount").alias("recovered_amount"),
            F.avg(F.datediff("recovery.payment_date", "failure.payment_date")).alias(
                "mean_days_to_recover"
            ),
        )
    )


def receivables_aging(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Bucket each customer's outstanding balances on non-cancelled orders by age, as of the overall latest order."""
    paid = (
        payments.filter(F.col("status") == SUCCEEDED)
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"))
    )
    balances = (
        orders.filter(F.col("status") != CANCELLED)
        .join(paid, "order_id", "left")
        .select(
            "user_id",
            amount(F.col("total_amount") - amount("paid")).alias("balance"),
            F.datediff(orders.agg(F.max("order_date")).scalar(), "order_date").alias(
                "age"
            ),
        )
    )
    age = F.col("age")
    return (
        balances.filter(F.col("balance") > TOLERANCE)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("open_orders"),
            total("balance").alias("outstanding"),
            total("balance", age <= 30).alias("due_0_30"),
            total("balance", age.between(31, 60)).alias("due_31_60"),
            total("balance", age.between(61, 90)).alias("due_61_90"),
            total("balance", age > 90).alias("due_over_90"),
            total("balance", age.isNull()).alias("due_undated"),
        )
    )


def payment_failure_spikes(
    payments: DataFrame, baseline_days: int = 28, min_z_score: float = 3.0
) -> DataFrame:
    """Return the days when a method's failure z-score, relative to its trailing baseline, exceeds `min_z_score`."""
    daily = (
        payments.filter("payment_date IS NOT NULL")
        .groupBy("payment_method", "payment_date")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") != SUCCEEDED).alias("failures"),
        )
    )
    window = (
        Window.partitionBy("payment_method")
        .orderBy(F.unix_date("payment_date"))
        .rangeBetween(-baseline_days, -1)
    )
    z_score = "try_divide(failures - attempts * baseline_rate, sqrt(attempts * baseline_rate * (1 - baseline_rate)))"
    return (
        daily.withColumn(
            "baseline_rate",
            safe_divide(F.sum("failures").over(window), F.sum("attempts").over(window)),
        )
        .withColumn("z_score", F.expr(z_score))
        .filter(F.round("z_score", 6) > min_z_score)
    )
