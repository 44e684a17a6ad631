"""Consolidating, repairing, pseudonymizing and comparing inputs. All faults and keys are made up for the tests."""

import csv
import hmac
from datetime import date
from pathlib import Path

import pytest

from tests.frames import delivery, create_df, record, rows
from tests.small_shop import CSV, write_csv_files
from tests.work import counted_work
from tillbook.analytics.conversion import signup_conversion
from tillbook.analytics.lifetime_value import cohort_insights
from tillbook.plans.consolidation import consolidate_csv_parts
from tillbook.plans.full_refresh import load_csv_folder
from tillbook.plans.pseudonyms import publish_pseudonymized, token
from tillbook.plans.repair import repair_delivery
from tillbook.quality.constraints import find_orphans
from tillbook.quality.drift import delivery_drift
from tillbook.sources.datasets import delivered

pytestmark = pytest.mark.usefixtures("tiny_jobs")


def test_each_part_file_is_merged_or_rejected_with_reason(spark, shop, store, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    header, *products = CSV["products"].splitlines()
    parts = {
        "a b.csv": "\n".join([header, *products[:3]]).encode(),
        "reversed.csv": "\r\n".join(
            ",".join(line.split(",")[::-1]) for line in (header, products[3])
        ).encode(),
        "bad_header.csv": f'{header},size 5"\n{products[0]}\n'.encode(),
        "bad_record.csv": f'{header}\n{products[0]}\nP9,"x"y\n'.encode(),
        "empty.csv": b"",
        "latin.csv": f"{header}\nP8,Café\n".encode("latin-1"),
    }
    (source_dir / "products.csv").mkdir(parents=True)
    for name, content in parts.items():
        (source_dir / "products.csv" / name).write_bytes(content)
    with pytest.raises(FileNotFoundError, match="users.csv"):
        consolidate_csv_parts(spark, str(source_dir), output_dir)
    assert not Path(output_dir).exists()

    for name in CSV.keys() - {"products"}:
        (source_dir / f"{name}.csv").write_text(CSV[name])
    consolidate_csv_parts(
        spark, write_csv_files(tmp_path / "earlier", products=header), output_dir
    )
    log = consolidate_csv_parts(spark, str(source_dir), output_dir)
    assert rows(log.filter("table_name = 'products'").drop("table_name")) == [
        ("a b.csv", 3, ""),
        ("bad_header.csv", 0, "broken_quoting"),
        ("bad_record.csv", 0, "broken_quoting"),
        ("empty.csv", 0, "no_header"),
        ("latin.csv", 0, "not_utf8"),
        ("reversed.csv", 1, ""),
    ]
    assert all(
        next(csv.reader(part.open())) == header.split(",")
        for part in Path(output_dir).glob("products.csv/part-*")
    )
    assert rows(
        load_csv_folder(spark, output_dir, store.folder, "merged").tables()["products"]
    ) == rows(shop["products"])


def write_product_parts(source_dir: Path, parts: dict[str, str]) -> str:
    """Write the given product part files and header-only CSVs for the other tables, and return the directory."""
    (source_dir / "products.csv").mkdir(parents=True)
    for name, text in parts.items():
        (source_dir / "products.csv" / name).write_bytes(text.encode())
    for name in CSV.keys() - {"products"}:
        (source_dir / f"{name}.csv").write_text(CSV[name].splitlines()[0])
    return str(source_dir)


def test_part_files_are_not_rescanned_for_headers_or_log(spark, tmp_path):
    body = "".join(f"P{i},Lamp\n" for i in range(1000))
    parts = {
        "plain.csv": f"product_id,name\n{body}",
        "wrapped.csv": '"sent\nby",product_id\nx,P1\n',
    }
    with counted_work(spark) as metrics:
        log = consolidate_csv_parts(
            spark, write_product_parts(tmp_path / "in", parts), str(tmp_path / "out")
        )
    assert rows(log.filter("records > 0"), "file_name", "records") == [
        ("plain.csv", 1000),
        ("wrapped.csv", 1),
    ]
    assert metrics.rows_read < 4100


def test_part_file_with_unbalanced_header_quote_is_not_shuffled(spark, tmp_path):
    parts = {
        "stray.csv": 'product_id,size 5"\n' + "P1,x\n" * 1000,
        "wrapped.csv": 'product_id,name\nP1,"a\nb"\n',
    }
    with counted_work(spark) as metrics:
        consolidate_csv_parts(
            spark, write_product_parts(tmp_path / "in", parts), str(tmp_path / "out")
        )
    assert metrics.rows_shuffled < 100


@pytest.mark.parametrize("block_bytes", [16, 9999])
def test_edge_case_records_are_merged_and_counted_for_any_split_size(
    spark, settings, tmp_path, block_bytes
):
    parts = {
        "blank.csv": 'product_id,name\r\n\r\nP1,a\r\n\n,\r\nP1,a\r\n""\r\nproduct_id,name',
        "broken_header.csv": '"sent\nby"x,product_id\nx,P9\n',
        "broken_late.csv": '"sent\nby",product_id\n' + "x,P9\n" * 9 + 'x,"P"9\n',
        "broken_wrapped.csv": 'product_id,name\nP9,fine\nP9,"a\nb"c\n',
        "header_only.csv": '"sent\nby",product_id',
        "headless.csv": '\nP9,"a\nb"c\n',
        "open_header.csv": '"sent,product_id\nx,P9\n',
        "open_record.csv": 'product_id,name\nP9,fine\nP9,"a\nP9,b\n',
        "wrapped.csv": '"sent\r\n\r\nby",name,product_id\r\nx,"a\n\n""b"" c\nd",P2\r\n\r\nx,e,\r\nx,e,\r\n',
    }
    source_dir = write_product_parts(tmp_path / "in", parts)
    output_dir = tmp_path / "out"
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
    ):
        log = consolidate_csv_parts(spark, source_dir, str(output_dir))
    assert rows(log.filter("table_name = 'products'").drop("table_name")) == [
        ("blank.csv", 5, ""),
        ("broken_header.csv", 0, "broken_quoting"),
        ("broken_late.csv", 0, "broken_quoting"),
        ("broken_wrapped.csv", 0, "broken_quoting"),
        ("header_only.csv", 0, ""),
        ("headless.csv", 0, "no_header"),
        ("open_header.csv", 0, "broken_quoting"),
        ("open_record.csv", 0, "broken_quoting"),
        ("wrapped.csv", 3, ""),
    ]
    merged = [
        row
        for part in output_dir.glob("products.csv/part-*")
        for row in csv.DictReader(part.open(newline=""))
    ]
    assert sorted((row["product_id"], row["name"]) for row in merged) == sorted(
        [("", ""), ("", "e"), ("P1", "a")] * 2
        + [("P2", 'a\n\n"b" c\nd'), ("product_id", "name")]
    )


def test_repair_fixes_only_unambiguous_errors(spark, tmp_path):
    users = [
        record(1, "U1,Ana,Ito,a@example.com,US,2023-01-05 10:00,vip, TRUE ,+100"),
        record(2, "U2,Ben,Oke,b@example.com,DE,2023-02-30,vip,yes,+-1"),
        record(3, "u2,Cy,Poe,c@example.com,IN,,vip,true,7"),
    ]
    orders = [record(1, "O1,u1 ,2023-06-01, odd ,standard, 1.5,1.005,USD")] * 2
    orders.append(record(2, "O2, U2,2023-06-01,completed,standard,0,1,USD"))
    log = repair_delivery(
        spark, delivery(spark, users=users, orders=orders), str(tmp_path / "once")
    )

    assert rows(log) == [
        ("orders", 1, "discount_amount", " 1.5", "1.5"),
        ("orders", 1, "total_amount", "1.005", None),
        ("orders", 1, "user_id", "u1 ", "U1"),
        ("orders", 2, "user_id", " U2", None),
        ("users", 1, "is_active", " TRUE ", "true"),
        ("users", 1, "loyalty_score", "+100", "100"),
        ("users", 1, "signup_date", "2023-01-05 10:00", "2023-01-05"),
        ("users", 2, "is_active", "yes", None),
        ("users", 2, "loyalty_score", "+-1", None),
        ("users", 2, "signup_date", "2023-02-30", None),
    ]
    repaired = delivered(spark, str(tmp_path / "once"))
    assert (
        rows(repaired["orders"])
        == [record(1, "O1,U1,2023-06-01, odd ,standard,1.5,1.005,USD")] * 2 + orders[2:]
    )
    assert rows(repair_delivery(spark, repaired, str(tmp_path / "twice"))) == rows(
        log.filter("new_value IS NULL")
    )
    with pytest.raises(FileExistsError):
        repair_delivery(spark, repaired, str(tmp_path / "once"))


@pytest.mark.parametrize("key", [b"k", b"\xff" * 64, b"long" * 40])
def test_tokens_match_standard_hmac_sha256(spark, key):
    texts = ["", "Ana", "ana ", "Zoë \U0001f600"]
    tokens = create_df(spark, {"text": "string"}, [(text,) for text in texts]).select(
        "text", token("text", key)
    )
    assert dict(rows(tokens)) == {
        text: hmac.new(key, text.encode(), "sha256").hexdigest() for text in texts
    }


def test_pseudonymization_preserves_joins_and_cohorts_and_masks_identifiers(
    spark, shop, shop_store, tmp_path
):
    masked = publish_pseudonymized(
        spark, shop_store.folder, str(tmp_path), b"made-up-key", "copy"
    ).tables()
    assert find_orphans(masked).isEmpty()
    assert rows(cohort_insights(masked["users"], masked["orders"])) == rows(
        cohort_insights(shop["users"], shop["orders"])
    )
    values = {
        value for table in masked.values() for row in rows(table) for value in row
    }
    assert not values & {
        "U1",
        "Ana",
        "Ito",
        "u1@example.com",
        "TXN100001",
        date(2023, 1, 5),
    }
    assert not any(
        b"made-up-key" in file.read_bytes()
        for file in tmp_path.rglob("*")
        if file.is_file()
    )


def test_drift_compares_latest_well_formed_records_with_store(spark, shop):
    products = [
        record(1, "P1,Lamp,Toys,1,USD,1,true"),
        record(2, "P1,Lamp,Home,40,USD,20,true"),
        record(3, "P1,Lamp,Toys,bad,USD,20,true"),
        record(4, "P9,Tent,Outdoors,25.0,USD,99,true"),
    ]
    drift = delivery_drift(shop, delivery(spark, products=products))
    assert rows(
        drift.filter("distance IS NOT NULL"),
        "column_name",
        "stored_rows",
        "delivered_rows",
        "distance",
    ) == [
        ("category", 4, 2, 0.25),
        ("currency", 4, 2, 0.0),
        ("inventory_count", 4, 2, 0.5),
        ("is_active", 4, 2, 0.25),
        ("price", 4, 2, 0.5),
    ]


def test_conversion_counts_censored_users_as_at_risk(shop):
    assert rows(signup_conversion(shop["users"], shop["orders"])) == [
        ("consumer", 0, 3, 1, pytest.approx(1 / 3)),
        ("consumer", 147, 2, 1, pytest.approx(2 / 3)),
        ("vip", 154, 1, 1, 1.0),
    ]
