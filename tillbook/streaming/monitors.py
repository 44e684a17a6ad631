"""Arrival-time monitors for failure rates, unpaid orders and order bursts. All tolerate late records."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import period_number
from tillbook.operators.joins import lookup_join, filter_by_keys, union_all
from tillbook.operators.records import cast_columns, with_bad_columns
from tillbook.quality.audits import PAYMENT_TERM_DAYS
from tillbook.schema import ORDERS, PAYMENTS, SUCCEEDED, Tables
from tillbook.session import together
from tillbook.sources.incremental import BatchLog, MergeTable, sum_aggregates
from tillbook.streaming.clock import LatestArrivals, micros, add_elapsed_time
from tillbook.streaming.ingest import append_new_records, find_new_records
from tillbook.streaming.job import StreamJob

log = logging.getLogger(__name__)


class FailureRate(StreamJob):
    """Tracks the share of unsuccessful payment records per method, over 24-hour windows sliding every 6 hours.

    No watermark is used. Each record is logged once and then added to its windows, however late it arrives.
    """

    inputs = (PAYMENTS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        event_schema = {
            "record_no": "bigint",
            "received_at": "timestamp",
        } | PAYMENTS.types("status", "payment_method")
        self._events = BatchLog(spark, f"{folder}/events", event_schema)
        self._windows = MergeTable(
            spark,
            f"{folder}/windows",
            {"window_start": "timestamp", "payment_method": "string"},
            sum_aggregates({"record_count": "bigint", "failures": "bigint"}),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        append_new_records(self._events, batch_id, batch.select(*self._events.columns))
        counts = self._events.read_batches(batch_id).select(
            F.window("received_at", "24 hours", "6 hours")["start"].alias(
                "window_start"
            ),
            "payment_method",
            F.lit(1).alias("record_count"),
            (F.col("status") != SUCCEEDED).cast("int").alias("failures"),
        )
        self._windows.merge(batch_id, counts)

    def result(self) -> DataFrame:
        """Return the failure rates of all non-empty windows, including those still open."""
        return self._windows.read().selectExpr(
            "window_start",
            "payment_method",
            "record_count",
            "failures",
            "failures / record_count AS failure_rate",
        )


class UnpaidOrders(StreamJob):
    """Emits one alert for each order that has no successful payment within `term` of its first arrival.

    A deadline expires only once both feeds have passed it, so either feed can lag by any amount. A late order is
    alerted in the batch that contains it. Late records cannot retract an alert from the log, but `result`
    reflects them.
    """

    inputs = (ORDERS, PAYMENTS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        term: timedelta = timedelta(days=PAYMENT_TERM_DAYS),
    ):
        super().__init__(spark, folder)
        self._term = term
        self._arrivals = LatestArrivals(
            spark, f"{folder}/arrivals", feeds=len(self.inputs)
        )
        self._orders = MergeTable(
            spark,
            f"{folder}/orders",
            ORDERS.types("order_id"),
            {
                "opened_at": ("timestamp", "min(opened_at)"),
                "opening": (
                    "struct<received_at: timestamp, record_no: bigint, user_id: string, total_amount: decimal(18,2)>",
                    "min(opening)",
                ),
                "paid_at": ("timestamp", "min(paid_at)"),
            },
        )
        timestamp_columns = {"opened_at": "timestamp", "due_at": "timestamp"}
        self.alerts = BatchLog(
            spark,
            f"{folder}/alerts",
            ORDERS.types("order_id", "user_id", "total_amount") | timestamp_columns,
        )

    def prepare(self, feeds: Tables) -> DataFrame:
        # Malformed records and unsuccessful payments also advance stream time, so keep them with a null order_id.
        orders, payments = (
            cast_columns(with_bad_columns(feeds[table.name], table), table)
            for table in self.inputs
        )
        order_events = orders.selectExpr(
            "'orders' AS feed",
            "received_at",
            "if(bad_columns = '', order_id, NULL) AS order_id",
            "received_at AS opened_at",
            "struct(received_at, record_no, user_id, total_amount) AS opening",
        )
        payment_events = payments.selectExpr(
            "'payments' AS feed",
            "received_at",
            f"if(bad_columns = '' AND status = '{SUCCEEDED}', order_id, NULL) AS order_id",
            "received_at AS paid_at",
        )
        return union_all([order_events, payment_events], pad=True)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        together(
            self.spark,
            lambda: self._arrivals.record(batch_id, batch, "feed"),
            lambda: self._orders.merge(batch_id, batch.filter("order_id IS NOT NULL")),
        )
        previous_time, current_time = (
            self._arrivals.progress(before).settled
            for before in (batch_id, batch_id + 1)
        )
        self._raise_alerts(2 * batch_id, batch_id, previous_time, current_time)

    def finish(self) -> None:
        """Flush the alerts that were only waiting for the lagging feed to pass their deadline."""
        for batch_id in self._orders.batch_numbers()[-1:]:
            self._raise_alerts(2 * batch_id + 1, batch_id, *self._arrivals.progress())

    def result(self) -> DataFrame:
        """Return the alerts raised so far, re-evaluated against any records that arrived afterwards."""
        alerted_orders = self._orders.rows_for(self.alerts.read().select("order_id"))
        return self._overdue(alerted_orders, self._arrivals.progress().latest)

    def _overdue(self, orders: DataFrame, as_of: Column) -> DataFrame:
        with_due_at = orders.selectExpr("*", "opening.*").withColumn(
            "due_at", add_elapsed_time("opened_at", self._term)
        )
        unpaid = with_due_at.filter(F.col("due_at") < as_of).filter(
            "paid_at IS NULL OR paid_at > due_at"
        )
        return unpaid.select(*self.alerts.columns)

    def _raise_alerts(
        self, alert_batch_id: int, batch_id: int, start_time: Column, end_time: Column
    ) -> None:
        """Log alerts for unpaid orders that fell due in the time range or arrived in this batch already overdue."""
        opened_at_bounds = [
            add_elapsed_time(timestamp, -self._term)
            for timestamp in (start_time, end_time)
        ]
        newly_due_orders = self._orders.unmerged(batch_id + 1).filter(
            F.col("opened_at").between(*opened_at_bounds)
        )
        late_orders = self._orders.updates(batch_id).filter(
            F.col("opened_at") < opened_at_bounds[0]
        )
        candidate_ids = newly_due_orders.unionByName(late_orders).select("order_id")
        overdue_orders = self._overdue(
            self._orders.rows_for(candidate_ids, batch_id + 1), end_time
        )
        existing_alerts = filter_by_keys(
            self.alerts.read(before=alert_batch_id), candidate_ids
        )
        self.alerts.append(
            alert_batch_id,
            overdue_orders.join(existing_alerts, "order_id", "left_anti"),
        )


class OrderBursts(StreamJob):
    """Detects bursts: customer sessions with at least two orders, where consecutive records are at most `gap` apart.

    A session window would send all records and order ids of a hot key through a single task. Instead, time is
    split into buckets of length `gap`. A customer's records in one bucket always share a session, so sessionization
    runs on one row per customer and bucket, and orders are counted afterwards with a regular aggregation.

    A closed burst is written once and never updated. A record older than an earlier batch's high-water mark might
    belong to one, so it is written to `set_aside` with a reason.
    """

    inputs = (ORDERS,)

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self._arrivals = LatestArrivals(spark, f"{folder}/arrivals")
        event_schema = {
            "record_no": "bigint",
            "received_at": "timestamp",
        } | ORDERS.types("order_id", "user_id")
        session_schema = {
            "user_id": "string",
            "first_at": "timestamp",
            "last_at": "timestamp",
        }
        self._events = BatchLog(spark, f"{folder}/events", event_schema)
        self.set_aside = BatchLog(
            spark, f"{folder}/set_aside", event_schema | {"reason": "string"}
        )
        self._spans = BatchLog(
            spark,
            f"{folder}/spans",
            session_schema | {"record_count": "bigint", "is_open": "boolean"},
        )
        self.finished = BatchLog(
            spark,
            f"{folder}/bursts",
            session_schema | {"order_count": "bigint", "record_count": "bigint"},
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._arrivals.record(batch_id, batch)
        previous_time, current_time = (
            self._arrivals.progress(before).latest
            for before in (batch_id, batch_id + 1)
        )
        events = batch.select(*self._events.columns)
        is_late = F.col("received_at") < previous_time
        append_new_records(self._events, batch_id, events.filter(~is_late))
        if not (late_events := events.filter(is_late)).isEmpty():
            log.warning(
                "batch %d has late records; any new ones are in %s",
                batch_id,
                self.set_aside.folder,
            )
            new_late_events = find_new_records(self._events, batch_id, late_events)
            append_new_records(
                self.set_aside,
                batch_id,
                new_late_events.withColumn("reason", F.lit("out_of_order")),
            )

        intervals = self._events.read_batches(batch_id).selectExpr(
            "user_id",
            "received_at AS first_at",
            "received_at AS last_at",
            "1L AS record_count",
        )
        if batch_id:
            intervals = intervals.unionByName(
                self._spans.read_batches(batch_id - 1).filter("is_open").drop("is_open")
            )
        sessions = self._join_pieces(intervals).withColumn(
            "is_open", add_elapsed_time("last_at", self._gap) >= current_time
        )
        self._spans.append(batch_id, sessions)
        self.finished.append(
            batch_id,
            self._bursts(self._spans.read_batches(batch_id).filter("NOT is_open")),
        )

    def result(self) -> DataFrame:
        """Return all bursts, both closed and still open."""
        open_sessions = self._spans.read_batches(
            *self.finished.batch_numbers()[-1:]
        ).filter("is_open")
        return self.finished.read().unionByName(self._bursts(open_sessions))

    def _slot(self, timestamp_column: str) -> Column:
        return period_number(timestamp_column, micros(self._gap))

    def _join_pieces(self, intervals: DataFrame) -> DataFrame:
        """Merge each customer's time intervals into sessions when they are within the gap of each other."""
        session_aggregates = [
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("record_count").alias("record_count"),
        ]
        buckets = intervals.groupBy("user_id", self._slot("last_at").alias("slot")).agg(
            *session_aggregates
        )
        user_window = Window.partitionBy("user_id").orderBy("slot")
        is_new_session = F.col("first_at") > add_elapsed_time(
            F.lag("last_at").over(user_window), self._gap
        )
        return (
            buckets.withColumn("follows_pause", is_new_session)
            .withColumn("span_no", F.count_if("follows_pause").over(user_window))
            .groupBy("user_id", "span_no")
            .agg(*session_aggregates)
        )

    def _bursts(self, sessions: DataFrame) -> DataFrame:
        """Return the sessions that have at least two distinct orders, with their order counts."""
        sessions = sessions.filter("record_count > 1").drop("is_open")
        buckets = sessions.withColumn(
            "slot", F.explode(F.sequence(self._slot("first_at"), self._slot("last_at")))
        )
        recent_events = self._events.read().filter(
            F.col("received_at") >= sessions.agg(F.min("first_at")).scalar()
        )
        return (
            lookup_join(
                recent_events.withColumn("slot", self._slot("received_at")),
                buckets,
                ["user_id", "slot"],
            )
            .filter("received_at BETWEEN first_at AND last_at")
            .groupBy(*sessions.columns)
            .agg(F.count_distinct("order_id").alias("order_count"))
            .filter("order_count > 1")
        )
