"""Incrementally maintained aggregates that support corrections to their inputs.

Spark's streaming aggregates cannot retract values, and a watermark would drop late corrections. These jobs keep the
latest version of each row in a table instead. When a batch replaces a version, the old one is subtracted from
the aggregates and the new one is added, so late records are never dropped and arrival order does not matter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.functions.money import AMOUNT_TYPE, TOLERANCE
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ranking import top_k_per_group
from tillbook.operators.records import filter_well_formed
from tillbook.schema import CANCELLED, ORDER_ITEMS, ORDERS, PAYMENTS, Tables
from tillbook.sources.incremental import (
    MergeTable,
    latest_value_aggregates,
    sum_aggregates,
)
from tillbook.streaming.job import StreamJob


class DailyRevenue(StreamJob):
    """Maintains order counts and revenue per order date and customer segment. `users` must not change between runs."""

    inputs = (ORDERS,)

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self._segments = users.select("user_id", "segment")
        self._orders = MergeTable(
            spark,
            f"{folder}/orders",
            ORDERS.types("order_id"),
            latest_value_aggregates(
                ORDERS.types("user_id", "order_date", "status", "total_amount")
            ),
        )
        self._totals = MergeTable(
            spark,
            f"{folder}/totals",
            {"order_date": "date", "segment": "string"},
            sum_aggregates(
                {
                    "order_count": "bigint",
                    "revenue": AMOUNT_TYPE,
                    "cancelled_revenue": AMOUNT_TYPE,
                }
            ),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._orders.merge(batch_id, batch)
        deltas = lookup_join(
            self._orders.changes(batch_id), self._segments, "user_id", "left"
        ).selectExpr(
            "order_date",
            "segment",
            "sign AS order_count",
            "sign * total_amount AS revenue",
            f"if(status = '{CANCELLED}', sign * total_amount, 0) AS cancelled_revenue",
        )
        self._totals.merge(batch_id, deltas)

    def result(self) -> DataFrame:
        """Return the totals for each date and segment that has orders. Unknown users have a null segment."""
        return self._totals.read().filter("order_count > 0")


class TopProducts(StreamJob):
    """Maintains each day's top `k` products by revenue. Line items are attributed to the day they first arrived."""

    inputs = (ORDER_ITEMS,)

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, k: int = 5
    ):
        super().__init__(spark, folder)
        self._names = products.select("product_id", "name")
        self._k = k
        self._lines = MergeTable(
            spark,
            f"{folder}/lines",
            ORDER_ITEMS.types("order_item_id"),
            latest_value_aggregates(ORDER_ITEMS.types("product_id", "line_total"))
            | {"received_at": ("timestamp", "min(received_at)")},
        )
        self._sales = MergeTable(
            spark,
            f"{folder}/sales",
            {"received_day": "date", "product_id": "string"},
            sum_aggregates({"lines": "bigint", "revenue": AMOUNT_TYPE}),
        )
        self._ranking = MergeTable(
            spark,
            f"{folder}/ranking",
            {"received_day": "date"},
            latest_value_aggregates(
                {
                    "leaders": f"array<struct<rank_no: int, product_id: string, revenue: {AMOUNT_TYPE}>>"
                },
                by="batch_no",
            ),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._lines.merge(batch_id, batch)
        changes = self._lines.changes(batch_id).withColumn(
            "received_day", utc_day("received_at")
        )
        self._sales.merge(
            batch_id,
            changes.selectExpr("*", "sign AS lines", "sign * line_total AS revenue"),
        )

        # A day with no remaining line items gets an empty list, which overwrites its previous ranking.
        affected_days = self._sales.updates(batch_id).select("received_day").distinct()
        sales = self._sales.rows_for(affected_days, before=batch_id + 1).filter(
            "lines > 0"
        )
        top_products = top_k_per_group(
            sales, ["received_day"], self._k, "revenue", "product_id"
        ).selectExpr("received_day", "struct(rank_no, product_id, revenue) AS leader")
        by_day = union_all([top_products, affected_days], pad=True).groupBy(
            "received_day"
        )
        rankings = by_day.agg(F.collect_list("leader").alias("leaders"))
        self._ranking.merge(batch_id, rankings.withColumn("batch_no", F.lit(batch_id)))

    def result(self) -> DataFrame:
        """Return the daily rankings with product names. Products missing from the catalogue have a null name."""
        top_products = self._ranking.read().selectExpr(
            "received_day", "inline(leaders)"
        )
        with_names = top_products.join(self._names, "product_id", "left")
        return with_names.select(
            "received_day", "rank_no", "product_id", "name", "revenue"
        )


class PaymentMismatches(StreamJob):
    """Tracks orders whose payments do not match their total, and payments for orders that have not arrived."""

    inputs = (ORDERS, PAYMENTS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = ORDERS.types("order_id")
        total_schema = ORDERS.types("total_amount")
        self._payments = MergeTable(
            spark,
            f"{folder}/payments",
            PAYMENTS.types("payment_id"),
            latest_value_aggregates(PAYMENTS.types("order_id", "amount")),
        )
        balance_aggregates = latest_value_aggregates(total_schema) | sum_aggregates(
            {"payments": "bigint", "paid_amount": AMOUNT_TYPE}
        )
        self._balances = MergeTable(
            spark, f"{folder}/balances", key_schema, balance_aggregates
        )
        issue_schema = {
            "issue": "string",
            **total_schema,
            "paid_amount": AMOUNT_TYPE,
            "difference": AMOUNT_TYPE,
        }
        self._issues = MergeTable(
            spark,
            f"{folder}/issues",
            key_schema,
            latest_value_aggregates(issue_schema, by="version"),
        )

    def prepare(self, feeds: Tables) -> DataFrame:
        orders = filter_well_formed(feeds["orders"], ORDERS).select(
            "record_no", "order_id", "total_amount"
        )
        payments = filter_well_formed(feeds["payments"], PAYMENTS).select(
            "record_no", "order_id", "payment_id", "amount"
        )
        return union_all([orders, payments], pad=True)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._payments.merge(batch_id, batch.filter("payment_id IS NOT NULL"))
        order_updates = batch.filter("payment_id IS NULL").selectExpr(
            "*", "0 AS payments", "0 AS paid_amount"
        )
        changes = self._payments.changes(batch_id)
        payment_deltas = changes.selectExpr(
            "order_id", "sign AS payments", "sign * amount AS paid_amount"
        )
        self._balances.merge(
            batch_id, union_all([order_updates, payment_deltas], pad=True)
        )

        # A tombstone (null issue) retracts an order's previous issue. A current issue overrides it by version.
        issue_sql = f"""CASE WHEN abs(paid_amount - total_amount) > {TOLERANCE} THEN 'mismatch'
                         WHEN total_amount IS NULL AND payments > 0 THEN 'unknown_order' END"""
        changes_with_issue = self._balances.changes(batch_id).filter(
            f"{issue_sql} IS NOT NULL"
        )
        issue_updates = changes_with_issue.selectExpr(
            "*",
            f"if(sign = 1, {issue_sql}, NULL) AS issue",
            "paid_amount - total_amount AS difference",
            f"{2 * batch_id} + if(sign = 1, 1, 0) AS version",
        )
        self._issues.merge(batch_id, issue_updates)

    def result(self) -> DataFrame:
        """Return the currently unresolved issues."""
        return self._issues.read().filter("issue IS NOT NULL").drop("version")
