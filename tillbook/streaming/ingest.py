"""Streaming jobs that ingest records into typed tables and quarantine malformed ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.functions.money import total
from tillbook.operators.records import (
    malformed,
    filter_well_formed,
    deduplicate_records,
)
from tillbook.quality.audits import PAYMENT_TERM_DAYS
from tillbook.schema import ORDERS, PAYMENTS, Table, Tables
from tillbook.session import together
from tillbook.sources.incremental import BatchLog, MergeTable, latest_value_aggregates
from tillbook.streaming.job import StreamJob


def find_new_records(
    batch_log: BatchLog, batch_id: int, records: DataFrame
) -> DataFrame:
    """Deduplicate `records` and exclude those logged by earlier batches.

    Duplicates share the same `received_at`, so only files with data at or after the batch's earliest one are scanned.
    Deduplicating against the log itself avoids growing streaming state and catches duplicates however late they are.
    """
    deduplicated = deduplicate_records(records)
    if not batch_id:
        return deduplicated
    min_received_at = records.agg(F.min("received_at")).scalar()
    return deduplicated.join(
        batch_log.read(before=batch_id).filter(F.col("received_at") >= min_received_at),
        "record_no",
        "left_anti",
    )


def append_new_records(batch_log: BatchLog, batch_id: int, records: DataFrame) -> None:
    """Append the records returned by `find_new_records` to the log."""
    batch_log.append(batch_id, find_new_records(batch_log, batch_id, records))


def _open_quarantine_log(spark: SparkSession, folder: str, table: Table) -> BatchLog:
    return BatchLog(
        spark,
        f"{folder}/quarantine",
        table.delivery_types() | {"bad_columns": "string"},
    )


class PaymentIngest(StreamJob):
    """Writes every payment record exactly once: typed to `log`, or raw to `quarantine` if malformed."""

    inputs = (PAYMENTS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = BatchLog(
            spark, f"{folder}/payments", PAYMENTS.delivery_types() | PAYMENTS.types()
        )
        self.quarantine = _open_quarantine_log(spark, folder, PAYMENTS)

    def prepare(self, feeds: Tables) -> DataFrame:
        return feeds["payments"]

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        together(
            self.spark,
            lambda: append_new_records(
                self.log, batch_id, filter_well_formed(batch, PAYMENTS)
            ),
            lambda: append_new_records(
                self.quarantine, batch_id, malformed(batch, PAYMENTS)
            ),
        )

    def result(self) -> DataFrame:
        """Return the loaded, quarantined and backdated record counts and the loaded amount per arrival day."""
        records = self.log.read().unionByName(
            self.quarantine.read().select("received_at"), allowMissingColumns=True
        )
        return (
            records.withColumn("received_day", utc_day("received_at"))
            .groupBy("received_day")
            .agg(
                F.count("payment_id").alias("loaded"),
                F.count_if(F.isnull("payment_id")).alias("quarantined"),
                F.count_if(
                    F.datediff("received_day", "payment_date") > PAYMENT_TERM_DAYS
                ).alias("backdated"),
                total("amount").alias("loaded_amount"),
            )
        )


class OrderUpsert(StreamJob):
    """Upserts records into the orders table, keeping the highest `record_no` per order regardless of arrival order."""

    inputs = (ORDERS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        aggregates = latest_value_aggregates(ORDERS.types(*ORDERS.columns[1:]))
        self.orders = MergeTable(
            spark, f"{folder}/orders", ORDERS.types(ORDERS.key), aggregates
        )
        self.quarantine = _open_quarantine_log(spark, folder, ORDERS)

    def initialize(self, orders: DataFrame) -> None:
        """Seed the table with a copy of the stored orders. Any streamed record takes precedence over a seeded row."""
        self.orders.initialize(orders.withColumn("record_no", F.lit(None)))

    def prepare(self, feeds: Tables) -> DataFrame:
        return feeds["orders"]

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        together(
            self.spark,
            lambda: self.orders.merge(batch_id, filter_well_formed(batch, ORDERS)),
            lambda: append_new_records(
                self.quarantine, batch_id, malformed(batch, ORDERS)
            ),
        )

    def result(self) -> DataFrame:
        """Return the full orders table, with each row's source `record_no`."""
        return self.orders.read()
