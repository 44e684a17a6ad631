"""Round trips against Python's own CSV and JSON modules. The garbled texts are made up for the tests."""

import csv
import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from tests.awkward import format_csv_record
from tests.frames import create_df, rows
from tests.work import counted_work
from tillbook.functions.csv_text import split_fields
from tillbook.operators.records import cast_with_failed_columns
from tillbook.schema import ORDERS, Field, Table
from tillbook.sources import csv_inputs
from tillbook.sources.csv_files import read_csv_export, write_csv
from tillbook.sources.csv_inputs import UnreadableCsv, read_csv_input, scan_csv_input
from tillbook.sources.json_files import (
    inspect_json_export,
    read_json_export,
    write_json,
)

NOTES_TABLE = Table("notes", (Field("a"), Field("b"), Field("c")))
TEXT_FRAGMENTS = [
    "a",
    ",",
    '"',
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\\",
    "#",
    "é",
    "\0",
    "NULL",
    "﻿",
    " ",
    "\U0001f600",
]


def generate_fuzz_rows(count: int) -> list[tuple[str, ...]]:
    rng = Random(3)
    return sorted(
        tuple("".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5))) for _ in "abc")
        for _ in range(count)
    )


def list_part_files(path: str) -> list[Path]:
    return sorted(Path(path).glob("part-*"))


def test_csv_export_round_trips_through_stdlib_and_export_readers(spark, tmp_path):
    values = generate_fuzz_rows(3000)
    path = write_csv(
        create_df(spark, NOTES_TABLE.types(), values), str(tmp_path), "notes"
    )

    parsed_rows = []
    for part in list_part_files(path):
        with part.open(encoding="utf-8", newline="") as file:
            header, *data_rows = map(tuple, csv.reader(file))
        assert header == ("a", "b", "c")
        parsed_rows += data_rows
    assert sorted(parsed_rows) == values
    assert rows(read_csv_export(spark, path, NOTES_TABLE.schema)) == values


@pytest.mark.parametrize("endings", [["\n"], ["\r\n"], ["\n", "\r\n"]])
def test_reads_multiline_csv_split_across_partitions(
    spark, settings, tmp_path, endings
):
    values = generate_fuzz_rows(2000)
    lines = [
        format_csv_record(row) + endings[index % len(endings)]
        for index, row in enumerate([("a", "b", "c"), *values])
    ]
    path = tmp_path / "notes.csv"
    path.write_bytes("".join(lines).encode("utf-8-sig"))

    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(small_partition_conf):
        scan = scan_csv_input(spark, str(path), NOTES_TABLE)
    assert rows(scan.readable_records()) == [(*row, None) for row in values]


def test_shuffles_only_block_containing_multiline_record(spark, settings, tmp_path):
    values = [
        (f"{index:05d}", "two\nlines" if index == 1500 else "one line", "x")
        for index in range(3000)
    ]
    path = tmp_path / "notes.csv"
    path.write_text(
        "".join(format_csv_record(row) + "\n" for row in [("a", "b", "c"), *values])
    )
    with settings({"spark.sql.files.maxPartitionBytes": 3000}):
        scan = scan_csv_input(spark, str(path), NOTES_TABLE)
    assert path.stat().st_size > 15 * 3000 and len(scan.files[0].wrapped_blocks) == 1
    assert rows(scan.records, "a", "b", "c") == values


def test_multiline_block_is_scanned_and_shuffled_once(spark, tmp_path):
    values = (
        [("", "", "")] * 50
        + [("1", "one line", "x")] * 50
        + [("1", "two\nlines", "")] * 2
    )
    text = "".join(format_csv_record(row) + "\n" for row in [("a", "b", "c"), *values])
    (tmp_path / "notes.csv").write_text(text)
    records = read_csv_input(spark, str(tmp_path), NOTES_TABLE)
    with counted_work(spark) as metrics:
        assert rows(records, "a", "b", "c") == values
    assert (
        metrics.rows_read == text.count("\n")
        and metrics.rows_shuffled == text.count("\n") + 2
    )


def test_maps_columns_by_per_file_header_including_multiline_headers(spark, tmp_path):
    texts = ["a,b,c\n1,2,3\n", "c,b,a\r\n6,5,4\r\n", '"sent\nby",b,a\nx,8,7\n', ""]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    assert rows(read_csv_input(spark, str(tmp_path), NOTES_TABLE), *"abc") == [
        (*"123",),
        (*"456",),
        ("7", "8", None),
    ]


@pytest.mark.parametrize(
    ("lines", "block_bytes", "ending"),
    [(3, 9999, ""), (50, 9999, ""), (90, 40, 'end",y,z\n')],
)
def test_unclosed_or_oversized_quoted_record_is_malformed(
    spark, settings, tmp_path, monkeypatch, lines, block_bytes, ending
):
    monkeypatch.setattr(csv_inputs, "MAX_RECORD_BYTES", 100)
    (tmp_path / "notes.csv").write_text('a,b,c\n1,2,3\n"' + "long\n" * lines + ending)
    with settings({"spark.sql.files.maxPartitionBytes": block_bytes}):
        (_, malformed_text), valid_row = rows(
            read_csv_input(spark, str(tmp_path), NOTES_TABLE), "a", "broken_record"
        )
    assert (
        malformed_text.startswith('"long')
        and len(malformed_text) < 100
        and valid_row == ("1", None)
    )


def test_maps_columns_by_exact_name_and_uses_last_duplicate(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text('c,"a",B,a\n1,2,3,4,surplus\n\n5\n')
    assert rows(read_csv_input(spark, str(path), NOTES_TABLE), "a", "b", "c") == [
        (None, None, "5"),
        ("4", None, "1"),
    ]


def test_keeps_data_row_identical_to_header(spark, tmp_path):
    for name, text in {
        "1.csv": "a,b,c\na,b,c\n",
        "2.csv": "a,b,c\r\n1,2,3\r\n",
    }.items():
        (tmp_path / name).write_text(text)
    assert rows(read_csv_input(spark, str(tmp_path), NOTES_TABLE), "a") == [
        ("1",),
        ("a",),
    ]


@pytest.mark.parametrize(
    "contents", [[""], ["a\né"], ["a,b,c\n", "\n1,2,3\n"], ["a,b,c\r1,2,3\r"]]
)
def test_rejects_unreadable_inputs(spark, tmp_path, contents):
    for index, text in enumerate(contents):
        (tmp_path / f"{index}.csv").write_text(text, encoding="latin-1")
    with pytest.raises(UnreadableCsv):
        read_csv_input(spark, str(tmp_path), NOTES_TABLE)


def test_split_fields_follows_rfc_4180_at_any_length(spark):
    expected = {
        "": [""],
        ",": ["", ""],
        '"",x\\, y ': ["", "x\\", " y "],
        '"a""b","c,\nd"': ['a"b', "c,\nd"],
        '"' + 'x""' * 100_000 + '"': ['x"' * 100_000],
        '"a",' * 50_000: ["a"] * 50_000 + [""],
        **dict.fromkeys(['a"b', '"a"b', '"a" ', ' "a"', '"open', '"a""', '"a"\n']),
    }
    df = create_df(spark, {"text": "string"}, [(text,) for text in expected])
    assert dict(df.select("text", split_fields("text")).collect()) == expected


def test_default_discount_applies_only_when_column_is_missing(spark):
    missing_discount_df = create_df(spark, {"total_amount": "string"}, [("1.005",)])
    empty_discount_df = create_df(
        spark, {"total_amount": "string", "discount_amount": "string"}, [("12.5", "")]
    )
    columns = ["discount_amount", "total_amount", "failed_columns"]
    assert rows(cast_with_failed_columns(missing_discount_df, ORDERS), *columns) == [
        (0, None, "total_amount")
    ]
    assert rows(cast_with_failed_columns(empty_discount_df, ORDERS), *columns) == [
        (None, Decimal("12.50"), "")
    ]


def test_json_export_is_lossless_with_sorted_keys_and_explicit_nulls(spark, tmp_path):
    values = [(text, Decimal("9999999999999999.99"), None) for text in TEXT_FRAGMENTS]
    values.append(("z", Decimal("-0.50"), date(1, 1, 1)))
    df = create_df(
        spark, {"text": "string", "amount": "decimal(18,2)", "day": "date"}, values
    )
    write_json(spark.range(3), str(tmp_path), "out")
    path = write_json(df, str(tmp_path), "out")

    lines = [
        line
        for part in list_part_files(path)
        for line in part.read_bytes().splitlines()
    ]
    records = [json.loads(line, parse_float=Decimal) for line in lines]
    assert [list(record.items()) for record in records] == [
        [("amount", amount), ("day", day and day.isoformat()), ("text", text)]
        for text, amount, day in values
    ]
    assert rows(read_json_export(spark, path, df.schema)) == rows(df)
    assert rows(inspect_json_export(spark, path, df.schema)) == [
        (*row, "amount,day,text") for row in rows(df)
    ]


@pytest.mark.parametrize("foreign", ["out.csv", "out.csv/notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("precious")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), "out")
    assert (tmp_path / foreign).read_text() == "precious"


def test_nested_values_have_sorted_keys_in_json_and_are_json_encoded_in_csv(
    spark, tmp_path
):
    nested_df = spark.sql(
        "SELECT map('b', 1, 'a', NULL) AS `z.z`, array(struct(1 AS y, 2 AS x), NULL) AS items"
    )
    (json_part,), (csv_part,) = (
        list_part_files(write(nested_df, str(tmp_path), "out"))
        for write in (write_json, write_csv)
    )
    assert (
        json_part.read_text()
        == '{"items":[{"x":2,"y":1},null],"z.z":{"a":null,"b":1}}\n'
    )
    (record,) = csv.DictReader(csv_part.read_text().splitlines())
    assert json.loads(record["z.z"]) == {"a": None, "b": 1}
