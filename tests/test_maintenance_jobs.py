"""What the writing jobs leave on disk, and how they restart. The dirty records are made up for the tests."""

from datetime import date
from pathlib import Path

import pytest

from tests.frames import delivery, create_df, record, rows
from tillbook.plans import deletes, order_facts, refresh, screening
from tillbook.plans.cohort_totals import CohortTotals
from tillbook.plans.export_loads import summarize_exports, load_exports
from tillbook.plans.exports import read_cohort_clv
from tillbook.plans.merge import merge_delivery
from tillbook.plans.sample import consistent_sample
from tillbook.sources.datasets import csv_lines, stored
from tillbook.sources.incremental import MergeTable

pytestmark = pytest.mark.usefixtures("tiny_jobs")


@pytest.fixture(scope="module")
def dirty(spark):
    return delivery(
        spark,
        users=[
            record(1, "U1,Ana,Ito,u1@example.com,US,2023-01-05,consumer,true,100"),
            record(2, "U1,Ana,Ito,u1@example.com,US,2023-02-05,vip,true,0100"),
            record(3, "U6,Fay,Um,u2@example.com,US,2025-01-01,vip,true,100"),
            record(4, "U7,Gil,Vey,u7@example.com,,2025-02-30,vip,true,100"),
        ],
        orders=[
            record(1, "O4,U1,2023-07-04,completed,priority,40,12.5,USD"),
            record(2, "O6,U7,2025-01-02,completed,standard,0,9,USD"),
        ],
    )


def fail(*_):
    raise RuntimeError("stopped")


def test_quarantine_preserves_raw_values_and_rejection_reason(dirty, store):
    load = screening.load_with_quarantine(dirty, store, "dirty")
    users = load.tables()["users"]
    assert rows(users, "user_id", "segment", "loyalty_score") == [
        ("U1", "vip", 100),
        ("U6", "vip", 100),
    ]
    quarantined = screening.quarantine(load).selectExpr(
        "row_key", "outcome", "bad_columns", "fields.signup_date"
    )
    assert rows(quarantined) == [
        ("O6", "orphan", "", None),
        ("U1", "superseded", "", "2023-01-05"),
        ("U7", "malformed", "country,signup_date", "2025-02-30"),
    ]


def test_merge_is_atomic_and_idempotent(dirty, shop, store, monkeypatch):
    base = store.publish("base", shop)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr("tillbook.sources.provenance.manifest", fail)
        merge_delivery(base.tables(), dirty, store, "merge")
    assert store.current() == base

    merged = merge_delivery(store.current().tables(), dirty, store, "merge")
    assert merge_delivery(store.current().tables(), dirty, store, "merge") == merged
    orders = rows(merged.tables()["orders"], "order_id", "user_id", "total_amount")
    assert orders[3:] == [("O4", "U1", 12.5), ("O5", "U5", 20)]
    assert rows(screening.quarantine(merged), "row_key", "outcome") == [
        ("O6", "orphan"),
        ("U1", "superseded"),
        ("U6", "email_taken"),
        ("U7", "malformed"),
    ]


def test_refresh_resumes_from_failed_stage(spark, dirty, store, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"

    def run_refresh(*failing_functions: str) -> None:
        with monkeypatch.context() as patch:
            for name in failing_functions:
                patch.setattr(f"tillbook.plans.{name}", fail)
            refresh.refresh(spark, dirty, store.folder, str(output_dir), "nightly")

    with pytest.raises(RuntimeError):
        run_refresh("refresh.write_report")
    assert len(store.loads()) == 1 and not output_dir.exists()
    with pytest.raises(RuntimeError):
        run_refresh("screening.candidates", "refresh.write_cohort_clv")
    assert (output_dir / "report.md").exists() and not (
        output_dir / "cohort_clv.csv"
    ).exists()
    run_refresh("screening.candidates", "refresh.write_report")
    cohorts = read_cohort_clv(spark, str(output_dir))
    assert rows(cohorts) == [
        ("2023-02", 1, 12.5, 12.5, 0.0, 1.0),
        ("2025-01", 1, 0, 0.0, None, 0.0),
    ]


def test_only_accepted_exports_have_rows_and_a_manifest(spark, awkward_dir, store):
    load = load_exports(csv_lines(spark, awkward_dir), store, "exports")
    accepted = rows(summarize_exports(load).filter("outcome = 'accepted'"), "export_id")
    assert accepted and rows(load.read("load_manifest", "export_id bigint")) == accepted
    assert rows(load.read("users", "export_id bigint").distinct()) == accepted


def test_product_is_deleted_only_when_no_order_items_reference_it(spark, shop, store):
    store.publish("base", shop)
    targets = [
        ("users", "U2"),
        ("orders", "O1"),
        ("products", "P3"),
        ("products", "P1"),
    ]
    requests = create_df(
        spark, {"target_table": "string", "target_key": "string"}, targets
    )
    load = deletes.apply_delete_requests(requests, store, "gone")
    assert store.current() == load
    assert rows(load.tables()["products"], "product_id") == [("P1",), ("P2",), ("P4",)]
    assert rows(
        deletes.removed_rows(load).filter("cause = 'requested'"), "row_key"
    ) == [("O1",), ("P3",), ("U2",)]


def test_sample_preserves_columns_and_row_values(spark, awkward_dir):
    tables = stored(spark, awkward_dir)
    for name, sampled in consistent_sample(tables, one_in=3).items():
        assert sampled.columns == tables[name].columns
        assert set() < set(rows(sampled)) <= set(rows(tables[name]))


def test_month_overwrite_leaves_other_partitions_unchanged(spark, shop, tmp_path):
    def list_other_partition_files() -> list[Path]:
        return sorted(tmp_path.glob("*/order_month=2024-06/*"))

    order_facts.publish_order_facts(shop, str(tmp_path))
    files_before = list_other_partition_files()
    null_date_expr = "if(order_id = 'O4', NULL, order_date) AS order_date"
    orders = (
        shop["orders"]
        .filter("order_id IN ('O1', 'O4')")
        .selectExpr("* EXCEPT (order_date)", null_date_expr)
    )
    updated_tables = {**shop, "orders": orders}
    for month in (date(2023, 6, 15), date(2023, 7, 1), None):
        order_facts.overwrite_month_partition(updated_tables, str(tmp_path), month)

    assert files_before and list_other_partition_files() == files_before
    facts = order_facts.read_order_facts(spark, str(tmp_path))
    months = rows(facts, "order_id", "order_month")
    assert months == [
        ("O1", "2023-06"),
        ("O3", "2024-06"),
        ("O4", None),
        ("O5", "2023-02"),
    ]


def test_cohort_totals_handle_reassignment_failure_and_redelivery(
    spark, shop, dirty, tmp_path, monkeypatch
):
    CohortTotals(spark, str(tmp_path)).initialize(shop["users"], shop["orders"])
    totals = CohortTotals(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(MergeTable, "changes", fail)
        totals.apply_delivery(1, dirty["users"], dirty["orders"])
    with pytest.raises(ValueError, match="stopped halfway"):
        totals.apply_delivery(2, dirty["users"], dirty["orders"])

    totals.apply_delivery(1, dirty["users"], dirty["orders"])
    expected = [
        ("2023-01", 2, 0, -1, -380),
        ("2023-02", 2, 192.5, 1, 192.5),
        ("2023-03", 1, 20, 0, 0),
        ("2025-01", 1, 0, 1, 0),
    ]
    assert rows(totals.read()) == expected
    totals.apply_delivery(2, dirty["users"], dirty["orders"])
    assert rows(totals.read()) == [(*row[:3], 0, 0) for row in expected]

    late_user = delivery(
        spark, users=[record(5, "U7,Gil,Vey,u7@example.com,US,2025-01-09,vip,true,100")]
    )
    totals.apply_delivery(3, late_user["users"], late_user["orders"])
    assert rows(totals.read())[-1] == ("2025-01", 2, 9, 1, 9)
