import json

import pyarrow.parquet as pq
import pytest

from tests.frames import create_arrow_table, record
from tests.small_shop import CSV, write_csv_files
from tillbook.cli import main
from tillbook.schema import ORDERS

pytestmark = pytest.mark.usefixtures("tiny_jobs")


def test_generate_ingest_report_and_query_end_to_end(store, tmp_path):
    source = str(tmp_path / "csv")
    output_dir = tmp_path / "out"
    assert main(["generate", "--out", source, "--users", "200", "--seed", "1"]) == 0
    assert main(["generate", "--out", source]) == 0
    assert main(["ingest", "--source", source, "--store", store.folder]) == 0
    assert main(["report", "--store", store.folder, "--out", str(output_dir)]) == 0
    assert main(["query", "--store", store.folder, "--out", str(output_dir)]) == 0

    report = json.loads((output_dir / "report.json").read_text())
    assert (
        report["table_row_counts"]["users"],
        report["table_row_counts"]["products"],
    ) == (95, 32)
    assert [check["status"] for check in report["validations"]] == ["pass", "warn"]
    cohorts = [
        json.loads(line)
        for part in sorted(output_dir.glob("query_result.json/part-*"))
        for line in part.open()
    ]
    assert [row["total_revenue"] for row in cohorts] == [
        row["cohort_revenue"] for row in report["cohort_insights"]
    ]


def test_refresh_merge_and_delete_each_publish_a_load(store, awkward_dir, tmp_path):
    common_args = ["--source", awkward_dir, "--store", store.folder]
    assert (
        main(["refresh", *common_args, "--out", str(tmp_path / "out"), "--run-id", "a"])
        == 0
    )
    assert main(["merge", *common_args, "--run-id", "b"]) == 0
    assert main(["delete", *common_args, "--run-id", "c"]) == 0
    assert [load.run_id for load in store.loads()] == ["a", "b", "c"]


def test_analyse_runs_built_in_query_on_store(shop_store, tmp_path, capsys):
    assert (
        main(
            [
                "analyse",
                "orders_without_items",
                "--source",
                shop_store.folder,
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    lines = {
        line
        for part in tmp_path.glob("orders_without_items.csv/part-*")
        for line in part.read_text().split()
    }
    assert lines == {"order_id,user_id,total_amount", "O5,U5,20.00"}
    with pytest.raises(SystemExit):
        main(["analyse", "--help"])
    assert "Stored orders without any line." in capsys.readouterr().out


def test_stream_bootstraps_from_store_and_resumes(shop_store, tmp_path, capsys):
    command = [
        "stream",
        "order-upsert",
        "--source",
        str(tmp_path),
        "--out",
        str(tmp_path / "out"),
    ]
    assert main(command) == 1

    (tmp_path / "orders").mkdir()
    for batch_id in (1, 2):
        new_order = record(
            batch_id, f"N{batch_id},U1,2025-01-01,completed,standard,0,10,USD"
        )
        pq.write_table(
            create_arrow_table(ORDERS.delivery_types(), [new_order]),
            tmp_path / f"orders/{batch_id}.parquet",
        )
        capsys.readouterr()
        assert main([*command, "--store", shop_store.folder, "--finish"]) == 0
    stdout = capsys.readouterr().out
    assert [stdout.count(key) for key in ("O5", "N1", "N2")] == [1, 1, 1]


def test_missing_or_rejected_input_returns_exit_code_one(store, tmp_path, capsys):
    assert main(["report", "--store", store.folder, "--out", str(tmp_path)]) == 1
    source = write_csv_files(tmp_path / "in", users=CSV["users"].replace("false", "no"))
    assert main(["ingest", "--source", source, "--store", store.folder]) == 1
    assert "is_active" in capsys.readouterr().out


def test_preprocessing_and_export_commands_write_outputs(
    shop_store, awkward_dir, tmp_path
):
    (tmp_path / "key").write_text("made up for the test")
    (tmp_path / "good.sql").write_text("SELECT count(*) AS n FROM users")
    (tmp_path / "bad.sql").write_text("SELECT nothing FROM users")
    store_args = ["--store", shop_store.folder]
    assert (
        main(
            [
                "consolidate",
                "--source",
                write_csv_files(tmp_path / "parts"),
                "--out",
                f"{tmp_path}/merged",
            ]
        )
        == 0
    )
    assert (
        main(["repair", "--source", awkward_dir, "--out", f"{tmp_path}/repaired"]) == 0
    )
    assert (
        main(
            [
                "pseudonymize",
                *store_args,
                "--key-file",
                f"{tmp_path}/key",
                "--out",
                f"{tmp_path}/copy",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "batch",
                *store_args,
                "--sql-dir",
                str(tmp_path),
                "--out",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    outputs = [
        "merged/users.csv",
        "repaired/repair_log.parquet",
        "copy/*/load_manifest",
        "out/good.json",
    ]
    assert all(list(tmp_path.glob(f"{output}/_SUCCESS")) for output in outputs)
