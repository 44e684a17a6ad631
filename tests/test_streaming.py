"""Tests that streaming results are unaffected by micro-batch boundaries, arrival order and crashes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.compare import assert_matches_sql
from tests.frames import START_TIME, create_arrow_table, record, rows
from tillbook.plain_sql import statements
from tillbook.schema import PAYMENTS
from tillbook.sources.datasets import stored
from tillbook.streaming.ingest import OrderUpsert, PaymentIngest
from tillbook.streaming.job import StreamJob
from tillbook.streaming.monitors import FailureRate, OrderBursts, UnpaidOrders
from tillbook.streaming.totals import DailyRevenue, PaymentMismatches, TopProducts

pytestmark = pytest.mark.usefixtures("tiny_jobs")

ORDER_INDEPENDENT_JOBS = {
    "stream_ingest_payments": PaymentIngest,
    "stream_upsert_orders": OrderUpsert,
    "stream_daily_revenue": DailyRevenue,
    "stream_top_products": TopProducts,
    "stream_payment_mismatches": PaymentMismatches,
    "stream_failure_rate": FailureRate,
    "stream_unpaid_orders": UnpaidOrders,
}
TIME_ORDERED_JOBS = {
    "stream_order_bursts": OrderBursts,
}
JOBS = ORDER_INDEPENDENT_JOBS | TIME_ORDERED_JOBS
MINUTES_PER_DAY = 24 * 60


def feed(job: StreamJob, input_dir: Path, **records: list) -> None:
    """Write a new Parquet file for each given input table, then run the job on all available data."""
    for table in job.inputs:
        table_dir = input_dir / table.name
        table_dir.mkdir(parents=True, exist_ok=True)
        if table.name in records:
            next_file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                create_arrow_table(table.delivery_types(), records[table.name]),
                next_file,
            )
    job.catch_up(str(input_dir))


def inject_failure_after_write(job: StreamJob) -> StreamJob:
    original_apply_batch = job.apply_batch

    def write_and_crash(batch, batch_no):
        original_apply_batch(batch, batch_no)
        raise RuntimeError("crashed before the progress was saved")

    job.apply_batch = write_and_crash
    return job


@pytest.fixture(scope="module")
def eventful_runs(spark, awkward_dir, tmp_path_factory):
    """Run each job on the edge-case data in four batches that split tied records, injecting a crash in the third."""
    tables = stored(spark, awkward_dir)
    inputs = awkward.build_rows(seed=7)
    lookups = {DailyRevenue: [tables["users"]], TopProducts: [tables["products"]]}

    def run_job(name: str, run_dir: Path) -> StreamJob:
        def create_job() -> StreamJob:
            return JOBS[name](spark, str(run_dir / "job"), *lookups.get(JOBS[name], []))

        if JOBS[name] is OrderUpsert:
            create_job().initialize(tables["orders"])
        table_names = [table.name for table in JOBS[name].inputs]
        events = [
            (index, table, row)
            for table in table_names
            for index, row in enumerate(inputs[f"raw_{table}"])
        ]
        events.sort(
            key=lambda event: (
                event[2][-1] if name in TIME_ORDERED_JOBS else 0,
                event[0],
            )
        )
        batch_size = len(events) // 4 + 1
        for batch_no in range(4):
            batch_events = events[batch_no * batch_size : (batch_no + 1) * batch_size]
            batch = {
                table: [row for _, source, row in batch_events if source == table]
                for table in table_names
            }
            if batch_no == 2:
                with pytest.raises(StreamingQueryException, match="crashed"):
                    feed(
                        inject_failure_after_write(create_job()),
                        run_dir / "inbox",
                        **batch,
                    )
            else:
                feed(create_job(), run_dir / "inbox", **batch)
        create_job().finish()
        return create_job()

    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_streaming_result_matches_batch_sql_after_crash_recovery(
    eventful_runs, awkward_dir, name
):
    job = eventful_runs[name].result()
    assert_matches_sql(
        job.result(), awkward_dir, statements("tillbook.streaming")[name]
    )


def order(record_no: int, order_id: str, minute: float, total: str = "10") -> tuple:
    return record(
        record_no, f"{order_id},U1,2025-01-01,completed,standard,0,{total},USD", minute
    )


def payment(record_no: int, order_id: str, minute: float, amount: str = "10") -> tuple:
    return record(
        record_no,
        f"Y{order_id},{order_id},2025-01-01,{amount},succeeded,card,TXN1",
        minute,
    )


def test_payment_mismatch_is_reported_updated_and_resolved(spark, tmp_path):
    job = PaymentMismatches(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    feed(job, input_dir, payments=[payment(1, "A", 0, "7")])
    assert rows(job.result()) == [("A", "unknown_order", None, 7, None)]
    feed(job, input_dir, orders=[order(1, "A", 1)])
    assert rows(job.result()) == [("A", "mismatch", 10, 7, -3)]
    feed(job, input_dir, payments=[payment(2, "A", 2, "9.99")])
    assert rows(job.result()) == []


def test_unpaid_order_alert_is_emitted_once_after_deadline(spark, tmp_path):
    job = UnpaidOrders(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    feed(
        job,
        input_dir,
        orders=[order(1, "A", 0), order(2, "B", 0), order(3, "C", 5 * MINUTES_PER_DAY)],
    )
    assert rows(job.result()) == []
    feed(
        job,
        input_dir,
        payments=[
            payment(1, "A", 5 * MINUTES_PER_DAY),
            payment(2, "B", 5 * MINUTES_PER_DAY + 1),
        ],
    )
    assert rows(job.alerts.read()) == []
    feed(
        job,
        input_dir,
        orders=[order(4, "B", 6 * MINUTES_PER_DAY), order(5, "", 20 * MINUTES_PER_DAY)],
    )
    assert rows(job.result(), "order_id") == [("B",)]
    for _ in range(2):
        job.finish()
    assert (
        rows(job.alerts.read(), "order_id")
        == rows(job.result(), "order_id")
        == [("B",), ("C",)]
    )


@pytest.mark.parametrize("leader", ["orders", "payments"])
def test_alerts_are_unchanged_when_one_stream_lags_by_days(
    spark, awkward_dir, tmp_path, leader
):
    job = UnpaidOrders(spark, str(tmp_path / "job"))
    inputs = awkward.build_rows(seed=7)
    streams = {
        name: sorted(inputs[f"raw_{name}"], key=lambda row: row[-1])
        for name in ("orders", "payments")
    }
    split_offsets = {
        name: len(records) * (9 if name == leader else 2) // 10
        for name, records in streams.items()
    }
    feed(
        job,
        tmp_path / "inbox",
        **{name: streams[name][:offset] for name, offset in split_offsets.items()},
    )
    feed(
        job,
        tmp_path / "inbox",
        **{name: streams[name][offset:] for name, offset in split_offsets.items()},
    )
    job.finish()
    assert_matches_sql(
        job.alerts.read(),
        awkward_dir,
        statements("tillbook.streaming")["stream_unpaid_orders"],
    )


def test_failure_rate_counts_pre_epoch_and_late_records(spark, tmp_path):
    job = FailureRate(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    pre_epoch_minute = (datetime(1965, 1, 1, 7, tzinfo=UTC) - START_TIME) / timedelta(
        minutes=1
    )
    feed(
        job,
        input_dir,
        payments=[
            payment(1, "A", pre_epoch_minute),
            payment(2, "B", 10 * MINUTES_PER_DAY),
        ],
    )
    feed(
        job,
        input_dir,
        payments=[payment(3, "C", MINUTES_PER_DAY), payment(1, "A", pre_epoch_minute)],
    )
    windows = rows(job.result(), "window_start", "record_count")
    assert [count for _, count in windows] == [1] * 12 and windows[0][0] == datetime(
        1964, 12, 31, 12, tzinfo=UTC
    )


def test_burst_spans_batches_and_is_written_when_closed(spark, tmp_path):
    job = OrderBursts(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    expected = [("U1", START_TIME, START_TIME + timedelta(hours=1), 2, 3)]
    feed(job, input_dir, orders=[order(1, "A", 0), order(2, "A", 30)])
    feed(job, input_dir, orders=[order(2, "A", 30), order(3, "B", 60)])
    assert (rows(job.finished.read()), rows(job.result())) == ([], expected)
    feed(job, input_dir, orders=[order(4, "C", 90.001)])
    assert rows(job.finished.read()) == rows(job.result()) == expected

    feed(
        job,
        input_dir,
        orders=[order(5, "D", 75), order(3, "B", 60), order(6, "E", 100)],
    )
    assert rows(job.set_aside.read(), "record_no", "reason") == [(5, "out_of_order")]
    assert rows(job.result(), "order_count", "record_count") == [(2, 2), (2, 3)]


def test_malformed_record_is_quarantined_once_with_reason(spark, tmp_path):
    job = OrderUpsert(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for _ in range(2):
        feed(job, input_dir, orders=[order(1, "A", 0, "1e3")] * 2)
    assert rows(job.quarantine.read()) == [(*order(1, "A", 0, "1e3"), "total_amount")]


def test_backlog_is_ingested_in_bounded_batches_with_timestamp_stats_for_data_skipping(
    spark, tmp_path
):
    (tmp_path / "payments").mkdir()
    for i in range(3):
        batch = create_arrow_table(
            PAYMENTS.delivery_types(), [payment(0, "A", 0), payment(i, "A", i)]
        )
        pq.write_table(batch, tmp_path / f"payments/{i}.parquet")
    job = PaymentIngest(spark, str(tmp_path / "job"))
    job.catch_up(str(tmp_path), maxFilesPerTrigger=1)

    assert job.log.batch_numbers() == [0, 1, 2]
    assert rows(job.log.read(), "record_no") == [(0,), (1,), (2,)]
    metadata = pq.read_metadata(next(Path(job.log.folder).glob("batch_0/*.parquet")))
    assert (
        metadata.row_group(0)
        .column(metadata.schema.names.index("received_at"))
        .statistics.min
        == START_TIME
    )
