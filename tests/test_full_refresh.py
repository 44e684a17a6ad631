"""Tests for loading CSV inputs. Data quality errors are deliberately injected into the small shop dataset."""

from pathlib import Path

import pytest

from tests.frames import delivery, create_df, record, rows
from tests.small_shop import CSV, write_csv_files
from tests.work import counted_work
from tillbook.plans.deletes import apply_delete_requests
from tillbook.plans.full_refresh import LoadRejected, load_csv_folder, records_read
from tillbook.plans.merge import merge_delivery
from tillbook.plans.screening import load_with_quarantine
from tillbook.schema import TABLES
from tillbook.sources.provenance import manifest, table_row_counts

pytestmark = pytest.mark.usefixtures("tiny_jobs")


def select_csv_columns(text: str, positions: list[int]) -> str:
    return "\r\n".join(
        ",".join([*line.split(","), "note"][i] for i in positions)
        for line in text.splitlines()
    )


def test_accepts_reordered_extra_and_defaulted_columns(spark, shop, store, tmp_path):
    source = write_csv_files(
        tmp_path / "in",
        users=select_csv_columns(CSV["users"], [9, 8, 7, 6, 5, 4, 3, 2, 1, 0]),
        orders=select_csv_columns(CSV["orders"], [0, 1, 2, 3, 4, 6, 7]),
    )
    load = load_csv_folder(spark, source, store.folder, "first", producer="nightly")

    expected = {
        **shop,
        "orders": shop["orders"].withColumn(
            "discount_amount", shop["orders"].discount_amount * 0
        ),
    }
    for name, table in load.tables().items():
        assert rows(table) == rows(expected[name])
    row_counts_json = '{"order_items.csv": 6, "orders.csv": 5, "payments.csv": 6, "products.csv": 4, "users.csv": 5}'
    assert rows(load.manifest(), "run_id", "row_counts_json", "producer") == [
        ("first", row_counts_json, "nightly")
    ]
    assert records_read(load) == {
        "users": 5,
        "products": 4,
        "orders": 5,
        "order_items": 6,
        "payments": 6,
    }
    assert (
        load_csv_folder(spark, source, store.folder, "first") == load == store.current()
    )


def test_written_tables_are_scanned_only_for_key_validation(spark, store, tmp_path):
    with counted_work(spark) as metrics:
        load = load_csv_folder(
            spark, write_csv_files(tmp_path / "in"), store.folder, "first"
        )
    line_count = sum(len(text.splitlines()) for text in CSV.values())
    record_count = sum(records_read(load).values())
    assert metrics.rows_read == 2 * line_count + record_count + load.manifest().count()


@pytest.mark.parametrize(
    "inputs",
    [
        {},
        {
            "users": CSV["users"].replace("Ana", '"Añ\n""a"""') + "\n\n",
            "payments": CSV["payments"].splitlines()[0],
        },
        {name: text.splitlines()[0] for name, text in CSV.items()},
    ],
    ids=["plain", "odd", "empty"],
)
def test_manifest_matches_stored_rows(spark, store, tmp_path, inputs):
    load = load_csv_folder(
        spark, write_csv_files(tmp_path / "in", **inputs), store.folder, "first"
    )
    columns = "row_counts_json", "content_sha1"
    assert rows(load.manifest(), *columns) == rows(
        manifest(load.tables(), "first", "tests"), *columns
    )


def test_rejection_reports_all_violations_and_preserves_previous_load(
    spark, shop, store, tmp_path
):
    previous_load = store.publish("first", shop)
    source = write_csv_files(
        tmp_path / "in",
        users=CSV["users"]
        .replace(",US,", ",,")
        .replace("u2@", "u1@")
        .replace("u3@", "U1@")
        .replace("false", "TRUE"),
        products=CSV["products"].replace("40.00", "1.005").replace("P4", ""),
        orders=CSV["orders"].replace("O5,U5,2023-02-20", "O1,U9,2023-02-30"),
        order_items=CSV["order_items"].replace("I1,O1,P3", "I1,O9,P9"),
        payments=CSV["payments"].replace("Y1,O1", "Y1,O9") + 'Y7,"O1"x\n',
    )
    with pytest.raises(LoadRejected) as exc_info:
        load_csv_folder(spark, source, store.folder, "second")

    assert rows(exc_info.value.violations()) == [
        ("order_items", "foreign_key", "order_id", "O9", 1),
        ("order_items", "foreign_key", "product_id", "P9", 1),
        ("orders", "foreign_key", "user_id", "U9", 1),
        ("orders", "primary_key", "order_id", "O1", 2),
        ("orders", "type", "order_date", "2023-02-30", 1),
        ("payments", "foreign_key", "order_id", "O9", 1),
        ("payments", "quoting", None, 'Y7,"O1"x', 1),
        ("products", "primary_key", "product_id", None, 1),
        ("products", "type", "price", "1.005", 1),
        ("users", "domain", "is_active", "TRUE", 1),
        ("users", "not_null", "country", None, 1),
        ("users", "unique", "email", "u1@example.com", 2),
    ]
    assert store.loads() == [previous_load]
    assert all(
        rows(table) == rows(shop[name])
        for name, table in store.current().tables().items()
    )

    corrected_load = load_csv_folder(
        spark, write_csv_files(tmp_path / "corrected"), store.folder, "second"
    )
    assert all(
        rows(table) == rows(shop[name])
        for name, table in corrected_load.tables().items()
    )


@pytest.mark.parametrize(
    ("table", "good", "bad"),
    [
        ("users", "u2@", "u1@"),
        ("products", "25.00", "abc"),
        ("products", "Scarf", 'Sc""arf'),
        ("payments", "Y1,O1", "Y1,O9"),
    ],
)
def test_single_violation_rejects_load(spark, store, tmp_path, table, good, bad):
    source = write_csv_files(tmp_path / "in", **{table: CSV[table].replace(good, bad)})
    with pytest.raises(LoadRejected):
        load_csv_folder(spark, source, store.folder, "first")
    assert store.loads() == []


def test_missing_input_fails_before_any_write(spark, store, tmp_path):
    for name in list(TABLES)[:-1]:
        (tmp_path / f"{name}.csv").write_text(CSV[name])
    with pytest.raises(FileNotFoundError, match="payments.csv"):
        load_csv_folder(spark, str(tmp_path), store.folder, "first")
    assert not Path(store.folder).exists()


def test_header_only_inputs_replace_existing_data_with_empty_tables(
    spark, shop, store, tmp_path
):
    store.publish("first", shop)
    source = write_csv_files(
        tmp_path / "in", **{name: text.splitlines()[0] for name, text in CSV.items()}
    )
    load_csv_folder(spark, source, store.folder, "second")
    assert dict(rows(table_row_counts(store.current().tables()))) == dict.fromkeys(
        TABLES, 0
    )


@pytest.mark.parametrize("extra_name", ['size 5"', 'the "size"'])
def test_unescaped_quote_in_header_rejects_load(spark, store, tmp_path, extra_name):
    payments = CSV["payments"].replace(
        "transaction_reference", f"transaction_reference,{extra_name}"
    )
    with pytest.raises(LoadRejected) as exc_info:
        load_csv_folder(
            spark,
            write_csv_files(tmp_path / "in", payments=payments),
            store.folder,
            "first",
        )
    assert rows(exc_info.value.violations(), "table_name", "rule") == [
        ("payments", "quoting")
    ]


@pytest.mark.parametrize(
    ("job", "user_count"), [("refresh", 1), ("merge", 6), ("delete", 4)]
)
def test_reusing_run_id_does_not_publish_rows_from_rejected_load(
    spark, shop, store, tmp_path, job, user_count
):
    store.publish("day1", shop)
    source = write_csv_files(
        tmp_path / "in", users=CSV["users"].replace("U2,Ben", "U1,Rejected")
    )
    with pytest.raises(LoadRejected):
        load_csv_folder(spark, source, store.folder, "day2")

    new_user_batch = delivery(
        spark, users=[record(1, "U6,Fay,Tam,u6@example.com,US,2025-01-01,vip,true,100")]
    )
    delete_requests = create_df(
        spark, {"target_table": "string", "target_key": "string"}, [("users", "U3")]
    )
    load = {
        "refresh": lambda: load_with_quarantine(new_user_batch, store, "day2"),
        "merge": lambda: merge_delivery(shop, new_user_batch, store, "day2"),
        "delete": lambda: apply_delete_requests(delete_requests, store, "day2"),
    }[job]()
    names = rows(load.tables()["users"], "first_name")
    assert (
        load == store.current()
        and len(names) == user_count
        and ("Rejected",) not in names
    )
