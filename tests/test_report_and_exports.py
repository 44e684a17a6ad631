import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException

from tests.frames import rows
from tillbook.plans import exports
from tillbook.plans.exports import (
    export_cohort_clv,
    export_result,
    export_sql_file,
    export_sql_folder,
    run_sql,
)
from tillbook.plans.report import report_on_store, write_report
from tillbook.sources import files
from tillbook.sources.store import NoLoad

pytestmark = pytest.mark.usefixtures("tiny_jobs")


def read_part_file_lines(folder: str) -> list[str]:
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def with_sorted_keys(pairs: list[tuple]) -> dict:
    assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)
    return dict(pairs)


def test_report_is_single_document_and_overwrites_previous_report(
    spark, shop_store, tmp_path
):
    for name in ("report.json", "report.md"):
        (tmp_path / name).write_text("stale " * 5000)
    report_on_store(spark, shop_store.folder, str(tmp_path), k=1)

    assert json.loads(
        (tmp_path / "report.json").read_text(), object_pairs_hook=with_sorted_keys
    ) == {
        "table_row_counts": {
            "users": 5,
            "products": 4,
            "orders": 5,
            "order_items": 6,
            "payments": 6,
            "load_manifest": 1,
        },
        "validations": [
            {
                "check": "Every order should have at least one order_item",
                "status": "fail",
                "details": 1,
            },
            {
                "check": "Payments roughly match order totals",
                "status": "warn",
                "details": 3,
            },
        ],
        "top_products": [{"product_id": "P3", "name": "Stove", "revenue": 200}],
        "high_value_customers": [
            {"user_id": "U2", "name": "Ben Oke", "segment": "vip", "revenue": 200}
        ],
        "anomalies": [
            {
                "order_id": "O3",
                "user_id": "U1",
                "order_status": "completed",
                "payment_status": "failed",
                "amount": 30,
            }
        ],
        "cohort_insights": [
            {"cohort_month": "2023-01", "customers": 3, "cohort_revenue": 380},
            {"cohort_month": "2023-02", "customers": 1, "cohort_revenue": 0},
            {"cohort_month": "2023-03", "customers": 1, "cohort_revenue": 20},
        ],
    }
    markdown = (tmp_path / "report.md").read_text()
    assert markdown.count("\n## ") == 6 and "stale" not in markdown
    assert "| O3 | U1 | completed | failed | 30.00 |" in markdown


def test_names_are_escaped_in_markdown_tables(shop, tmp_path):
    products = shop["products"].replace("Stove", "a|b\nc")
    write_report(
        {**shop, "products": products, "payments": shop["payments"].limit(0)},
        str(tmp_path),
    )
    markdown = (tmp_path / "report.md").read_text()
    assert (
        "| P3 | a\\|b<br>c | 200.00 |" in markdown and "Nothing to report." in markdown
    )


def test_cohort_export_is_sorted_and_preserves_nulls(spark, shop_store, tmp_path):
    export = export_cohort_clv(spark, shop_store.folder, str(tmp_path))
    assert read_part_file_lines(export.csv_path) == [
        "cohort_month,customers,total_revenue,avg_order_value,successful_payment_ratio,order_frequency",
        "2023-01,3,380.00,86.67,0.75,0.83",
        "2023-02,1,0.00,0.0,,0.0",
        "2023-03,1,20.00,20.0,0.0,1.0",
    ]
    json_rows = [
        json.loads(line, object_pairs_hook=with_sorted_keys)
        for line in read_part_file_lines(export.json_path)
    ]
    assert [row["successful_payment_ratio"] for row in json_rows] == [0.75, None, 0.0]


def test_empty_result_overwrites_export_but_failed_query_does_not(
    spark, shop_store, tmp_path
):
    sql_file = tmp_path / "query.sql"
    output_dir = str(tmp_path / "out")
    first = export_sql_file(spark, shop_store.folder, output_dir)

    sql_file.write_text("SELECT nothing FROM users")
    with pytest.raises(AnalysisException):
        export_sql_file(spark, shop_store.folder, output_dir, str(sql_file))
    assert len(read_part_file_lines(first.json_path)) == 3

    sql_file.write_text(
        "SELECT name, category FROM products WHERE name = 'Café'", encoding="utf-8-sig"
    )
    second = export_sql_file(spark, shop_store.folder, output_dir, str(sql_file))
    assert (
        read_part_file_lines(second.csv_path),
        read_part_file_lines(second.json_path),
    ) == (["name,category"], [])


def test_nothing_is_written_when_store_or_sql_file_is_missing(
    spark, shop_store, tmp_path
):
    output_dir = tmp_path / "out"
    for job in (export_sql_file, export_cohort_clv, report_on_store):
        with pytest.raises(NoLoad):
            job(spark, str(tmp_path / "absent"), str(output_dir))
    with pytest.raises(FileNotFoundError):
        export_sql_file(
            spark, shop_store.folder, str(output_dir), str(tmp_path / "absent.sql")
        )
    assert not output_dir.exists()


@pytest.mark.parametrize(
    ("query", "answer"),
    [
        ("SELECT count(*) FROM orders; -- all of them\n/* done */\n", 5),
        ("-- braces\nWITH t AS (SELECT '{users};' AS x) SELECT x FROM t", "{users};"),
        ("SELECT 'a; -- b';", "a; -- b"),
        ("SELECT 'a; -- b'", "a; -- b"),
    ],
)
def test_run_sql_accepts_comments_braces_and_trailing_semicolon(
    spark, shop, query, answer
):
    assert rows(run_sql(spark, shop, query)) == [(answer,)]


def test_run_sql_does_not_modify_store_or_session(spark, shop_store):
    tables = shop_store.current().tables()
    with pytest.raises(ParseException):
        run_sql(spark, tables, "INSERT OVERWRITE users SELECT * FROM users LIMIT 0")
    run_sql(spark, tables, "SELECT * FROM users")
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            "SELECT o.status, p.status, 'x' AS Status_2 "
            "FROM orders o JOIN payments p USING (order_id) WHERE amount = 25",
            [{"status": "cancelled", "status_3": "refunded", "Status_2": "x"}],
        ),
        (
            "SELECT user_id, NULL AS note FROM users WHERE user_id = 'U1'",
            [{"user_id": "U1", "note": None}],
        ),
        (
            "SELECT nullif(segment, 'consumer') AS s FROM users ORDER BY user_id",
            [{"s": segment} for segment in (None, "vip", "business", None, None)],
        ),
        ("SELECT make_interval(0, 0, 0, 2) AS `a.``b`", [{"a.`b": "2 days"}]),
    ],
)
def test_csv_and_json_exports_match_for_any_schema(
    spark, shop, tmp_path, query, expected
):
    export = export_result(run_sql(spark, shop, query), str(tmp_path), "result")
    csv_rows = [
        {name: value or None for name, value in row.items()}
        for part in sorted(Path(export.csv_path).glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert (
        csv_rows
        == [json.loads(line) for line in read_part_file_lines(export.json_path)]
        == expected
    )


@pytest.mark.parametrize("failing_step", ["write_csv", "write_json", "move"])
def test_failed_write_leaves_both_previous_exports_intact(
    spark, tmp_path, monkeypatch, failing_step
):
    first = export_result(spark.range(1), str(tmp_path), "result")
    original_move = files.move

    def inject_failure(*args):
        if failing_step != "move" or (
            "_pending" in args[1] and args[1].endswith(".json")
        ):
            raise OSError("disk full")
        original_move(*args)

    monkeypatch.setattr(
        files if failing_step == "move" else exports, failing_step, inject_failure
    )
    with pytest.raises(OSError, match="disk full"):
        export_result(spark.range(5, 6), str(tmp_path), "result")
    assert (
        set(read_part_file_lines(first.csv_path)),
        read_part_file_lines(first.json_path),
    ) == ({"id", "0"}, ['{"id":0}'])


def test_failed_sql_file_keeps_previous_export_and_does_not_abort_batch(
    spark, shop_store, tmp_path
):
    output_dir = tmp_path / "out"
    (tmp_path / "a.sql").write_text("SELECT count(*) AS n FROM users")
    export_sql_folder(spark, shop_store.folder, str(tmp_path), str(output_dir))

    (tmp_path / "a.sql").write_text(
        "SELECT 1 DIV (loyalty_score - 100) AS n FROM users"
    )
    (tmp_path / "b.sql").write_text("SELECT order_id FROM orders")
    export_sql_folder(spark, shop_store.folder, str(tmp_path), str(output_dir))
    (_, row_count, error), success_entry = rows(
        spark.read.parquet(str(output_dir / "export_log.parquet"))
    )
    assert (row_count, success_entry) == (
        None,
        ("b", 5, None),
    ) and "DIVIDE_BY_ZERO" in error
    assert read_part_file_lines(str(output_dir / "a.json")) == ['{"n":5}']
