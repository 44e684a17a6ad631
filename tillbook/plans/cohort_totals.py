"""Persisted cohort sizes and revenue, updated incrementally with each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.lifetime_value import cohort_month
from tillbook.functions.money import AMOUNT_TYPE, total
from tillbook.operators.records import get_latest_records
from tillbook.schema import ORDERS, USERS
from tillbook.sources.incremental import (
    MergeTable,
    latest_value_aggregates,
    sum_aggregates,
)

_STORED = 0


class CohortTotals:
    """Incremental totals per signup month, backed by order and customer state tables.

    Order changes propagate to the customer table, and customer changes propagate to the cohort totals. Only
    the deltas are shuffled and written. The customer table also tracks revenue for late-arriving users, which
    is added to the totals once their user records arrive.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._orders = MergeTable(
            spark,
            f"{state_dir}/orders",
            ORDERS.types("order_id"),
            latest_value_aggregates(
                ORDERS.types("user_id", "total_amount"), by="delivery_no"
            ),
        )
        self._customers = MergeTable(
            spark,
            f"{state_dir}/customers",
            USERS.types("user_id"),
            latest_value_aggregates({"cohort_month": "string"}, by="delivery_no")
            | sum_aggregates({"revenue": AMOUNT_TYPE}),
        )
        self._totals = MergeTable(
            spark,
            f"{state_dir}/totals",
            {"cohort_month": "string"},
            sum_aggregates({"customers": "bigint", "cohort_revenue": AMOUNT_TYPE}),
        )

    def initialize(self, users: DataFrame, orders: DataFrame) -> None:
        """Compute and save the initial totals from the stored tables."""
        self._orders.initialize(orders.withColumn("delivery_no", F.lit(_STORED)))
        self._update_totals(
            _STORED, users, orders.selectExpr("user_id", "total_amount AS revenue")
        )

    def apply_delivery(
        self, delivery_no: int, user_records: DataFrame, order_records: DataFrame
    ) -> None:
        """Upsert the latest well-formed record for each delivered key and update the totals.

        Delivery numbers increase from 1. Retrying with the same number resumes an interrupted run, and
        replaying the same records under a new number leaves the totals unchanged.
        """
        applied = self._totals.batch_numbers()
        if not applied:
            raise ValueError("initialize the totals before applying a delivery")
        if delivery_no < max(applied[-1], _STORED + 1):
            raise ValueError(
                f"delivery {delivery_no} cannot follow delivery {applied[-1]}"
            )
        if unfinished := set(self._orders.batch_numbers()) - {*applied, delivery_no}:
            raise ValueError(
                f"delivery {min(unfinished)} was stopped halfway and has to be applied again first"
            )

        orders = get_latest_records(order_records, ORDERS)
        self._orders.merge(
            delivery_no, orders.withColumn("delivery_no", F.lit(delivery_no))
        )
        revenue_deltas = self._orders.changes(delivery_no).selectExpr(
            "user_id", "sign * total_amount AS revenue"
        )
        self._update_totals(
            delivery_no, get_latest_records(user_records, USERS), revenue_deltas
        )

    def read(self) -> DataFrame:
        """Return totals and the last delivery's deltas for cohorts with customers before or after that delivery."""
        updates = self._totals.updates(self._totals.batch_numbers()[-1])
        deltas = updates.withColumnsRenamed(
            {"customers": "customers_change", "cohort_revenue": "revenue_change"}
        )
        totals = (
            self._totals.read()
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("cohort_month")
        )
        return totals.agg(
            F.sum("customers").alias("customers"),
            total("cohort_revenue").alias("cohort_revenue"),
            F.zeroifnull(F.sum("customers_change")).alias("customers_change"),
            total("revenue_change").alias("revenue_change"),
        ).filter("customers > 0 OR customers_change != 0")

    def _update_totals(
        self, delivery_no: int, users: DataFrame, revenue_deltas: DataFrame
    ) -> None:
        cohorts = users.select(
            "user_id", cohort_month(), F.lit(delivery_no).alias("delivery_no")
        )
        self._customers.merge(
            delivery_no, cohorts.unionByName(revenue_deltas, allowMissingColumns=True)
        )
        user_changes = self._customers.changes(delivery_no).filter(
            "delivery_no IS NOT NULL"
        )
        deltas = user_changes.selectExpr(
            "cohort_month", "sign AS customers", "sign * revenue AS cohort_revenue"
        )
        self._totals.merge(delivery_no, deltas)
