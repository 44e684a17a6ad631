"""Generate a small edge-case dataset with ties, hot keys, orphan rows, extreme values and corrupted text.

All data is synthetic. Values are drawn from small pools so that collisions are frequent.
"""

import csv
import io
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.frames import START_TIME, create_arrow_table
from tests.small_shop import CSV
from tillbook.schema import TABLES, FieldKind, Table

EDGE_CASE_STRINGS = [
    "Ana",
    " Ben ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "tab\t",
    "NULL",
    "NA",
    "#1",
]
EDGE_CASE_STRINGS += ["Zoë", "Zoë", "Ａ", "\U0001f600", "{x}", "long " * 400]

INVALID_STRINGS = {
    FieldKind.TEXT: [None, "", " "],
    FieldKind.DATE: [
        None,
        "",
        "2025-02-30",
        "2025",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2025-01-01\n",
    ],
    FieldKind.INTEGER: [
        None,
        "",
        "0007",
        "-0",
        "+1",
        "1.0",
        "9" * 18,
        "9" * 19,
        "٣",
        " 1",
    ],
    FieldKind.MONEY: [
        None,
        "",
        "12.5",
        "1.005",
        "12,50",
        "1e3",
        ".5",
        "5.",
        "-" + "9" * 16 + ".99",
        "1" * 17,
        "1\n",
    ],
    FieldKind.FLAG: [None, "", "TRUE", "1", "true ", "truefalse"],
}

SCHEMAS = {
    **{f"shop_{name}": table.types() for name, table in TABLES.items()},
    **{f"raw_{name}": table.delivery_types() for name, table in TABLES.items()},
    "csv_lines": {
        "export_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "delete_requests": {
        "request_id": "bigint",
        "target_table": "string",
        "target_key": "string",
        "requested_at": "timestamp",
    },
}

ROW_COUNTS = {
    "users": 90,
    "products": 30,
    "orders": 300,
    "order_items": 1100,
    "payments": 500,
}
OUTAGE_DATE = date(2024, 10, 15)
ID_PREFIXES = {
    "users": "U",
    "products": "P",
    "orders": "O",
    "order_items": "I",
    "payments": "Y",
}


def _as_text(value: object) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)


class _TestDataBuilder(Random):
    def key(self, table: str) -> str:
        """Return a skewed foreign key: about a third are the table's first key, and a few match no row."""
        if self.random() < 1 / 3:
            return f"{ID_PREFIXES[table]}1"
        number = 1 + int(self.random() ** 2 * ROW_COUNTS[table] * 1.05)
        return self.choices(
            [f"{ID_PREFIXES[table]}{number}", f"{ID_PREFIXES[table]}{number} ", ""],
            [60, 1, 1],
        )[0]

    def money(self) -> Decimal:
        pool = [
            "0",
            "0.01",
            "0.02",
            "10",
            "10.01",
            "10.02",
            "33.33",
            "-7.77",
            "900",
            "9999999999999999.99",
        ]
        return Decimal(
            self.choices(pool, [4, 4, 4, 20, 8, 8, 8, 4, 2, 0.3])[0]
        ).quantize(Decimal("0.01"))

    def day(self) -> date | None:
        start_dates = [
            date(2023, 12, 20),
            date(2024, 6, 1),
            date(2024, 9, 10),
            date(2024, 11, 20),
            None,
        ]
        start_date = self.choices(start_dates, [1, 3, 5, 3, 1])[0]
        return start_date and start_date + timedelta(days=self.randrange(40))

    def row(self, table: str, number: int) -> list:
        key = f"{ID_PREFIXES[table]}{number}"
        choice = self.choice
        if table == "users":
            shared_email = (
                choice(["same@x.test", "SAME@x.test", "é@x.test", "É@x.test", ""])
                + " " * number
            )
            email = shared_email if self.random() < 0.15 else f"{number}@x.test"
            signup_date = date(1970, 1, 1) if self.random() < 0.05 else self.day()
            segment = choice(["consumer", "consumer", "vip", "VIP", "business"])
            contact = [
                choice(EDGE_CASE_STRINGS),
                choice(EDGE_CASE_STRINGS),
                email,
                choice(["US", "NA", "us", ""]),
            ]
            return [key, *contact, signup_date, segment, choice([True, False]), 500]
        if table == "products":
            name = choice(["Lamp", "Lamp", "Lamp", "XL", "", "Lamp\n"])
            name += "".join(
                self.choices([" XL", " Mini", " xl"], [6, 2, 1], k=self.randrange(4))
            )
            category = choice(["Home", "Home", "a,b"])
            return [
                key,
                name,
                category,
                self.money(),
                "USD",
                choice([-3, 0, 5, 60]),
                self.random() < 0.8,
            ]
        if table == "orders":
            status = (
                "processing"
                if number == 1
                else choice(["processing", "completed", "cancelled", "Cancelled"])
            )
            header = [key, self.key("users"), self.day(), status, "standard"]
            return [*header, self.money(), self.money(), choice(["USD", "usd"])]
        if table == "order_items":
            in_bundle = number <= 150 and self.random() < 0.85
            bundle_keys = [f"O{number // 5}", f"P{8 + number % 5}"]
            foreign_keys = (
                bundle_keys if in_bundle else [self.key("orders"), self.key("products")]
            )
            return [
                key,
                *foreign_keys,
                choice([-1, 0, 1, 1, 1, 3]),
                self.money(),
                self.money(),
            ]
        status = choice(
            ["succeeded"] * 6 + ["failed", "failed", "refunded", "succeeded "]
        )
        transaction_id = choice(
            ["n/a", "TXN", "TXN1\n", f"TXN{self.randrange(150)}", f"TXN{1000 + number}"]
        )
        payment_date, status = (
            (OUTAGE_DATE, "failed") if number % 25 == 0 else (self.day(), status)
        )
        return [
            key,
            self.key("orders"),
            payment_date,
            self.money(),
            status,
            choice(["card", "card", "ach"]),
            transaction_id,
        ]

    def records(self, table: Table, stored_rows: list[list]) -> list[list]:
        """Generate raw records: resent, updated and new rows, with some corrupted fields and duplicates."""
        raw_records = []
        for record_no in self.sample(range(10 * len(stored_rows)), len(stored_rows)):
            number = (
                1 if self.random() < 0.2 else self.randint(1, len(stored_rows) * 5 // 4)
            )
            row = (
                stored_rows[number - 1]
                if number <= len(stored_rows) and self.random() < 0.3
                else self.row(table.name, number)
            )
            raw_values = [_as_text(value) for value in row]
            if table.name == "users" and self.random() < 0.15:
                raw_values[3] = f"{self.randint(1, 12)}@x.test"
            while self.random() < 0.25:
                index = self.randrange(len(raw_values))
                raw_values[index] = self.choice(
                    INVALID_STRINGS[table.fields[index].kind]
                )
            offset = timedelta(
                days=self.choice([0, 1, 5, 6, 10, 66, 71]),
                minutes=10 * self.randrange(-6, 12),
            )
            received_at = (
                START_TIME + offset + timedelta(microseconds=self.choice([0, 0, 0, 1]))
            )
            raw_records += [[record_no, *raw_values, received_at]] * self.choices(
                [1, 2, 12], [90, 9, 1]
            )[0]
        return self.sample(raw_records, len(raw_records))

    def csv_file(self, name: str) -> list[tuple[int, str]]:
        """Return the numbered lines of a `small_shop` CSV file, occasionally injecting a defect."""
        rows = [line.split(",") for line in CSV[name].splitlines()]
        row_idx, col_idx = self.randrange(1, len(rows)), self.randrange(len(rows[0]))
        defect = self.randrange(45)
        if defect == 0:
            rows[row_idx][col_idx] = self.choice(
                INVALID_STRINGS[TABLES[name].fields[col_idx].kind]
            )
        elif defect in (1, 2):
            rows[row_idx][col_idx] = self.choice(EDGE_CASE_STRINGS)
        elif defect == 3:
            rows.append(rows[row_idx])
        elif defect == 4:
            del rows[row_idx:]
        elif defect in (5, 6):
            col_idx = 5 if name == "orders" else col_idx
            rows = [fields[:col_idx] + fields[col_idx + 1 :] for fields in rows]
        elif defect == 7:
            rows = [
                [self.choice(EDGE_CASE_STRINGS) if index else rows[0][col_idx], *fields]
                for index, fields in enumerate(rows)
            ]
        elif defect == 8:
            rows = [[*reversed(fields), "note"] for fields in rows]
        elif defect == 9:
            rows[row_idx] = self.choice(
                [rows[row_idx][:-1], [*rows[row_idx], "surplus"]]
            )

        lines = [
            format_csv_record(fields, self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
            for fields in rows
        ]
        if defect in (10, 11):
            lines[self.choice([0, row_idx])] += self.choice([',a"b', ',"a"b', ',"open'])
        elif defect == 12:
            lines.insert(self.choice([0, row_idx]), "")
        numbered_lines = list(enumerate(lines))
        return {13: [], 14: numbered_lines[1:]}.get(defect, numbered_lines)


def format_csv_record(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize one record with Python's CSV writer, omitting the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def build_rows(seed: int) -> dict[str, list]:
    """Generate rows for every input table in a data directory."""
    builder, inputs = _TestDataBuilder(seed), {}
    for name, table in TABLES.items():
        inputs[f"shop_{name}"] = [
            builder.row(name, number + 1) for number in range(ROW_COUNTS[name])
        ]
        inputs[f"raw_{name}"] = builder.records(table, inputs[f"shop_{name}"])
    inputs["csv_lines"] = [(0, "notes.csv", 0, '"')] + [
        (export_id, f"{name}.csv", *line)
        for export_id in range(1, 100)
        for name in TABLES
        for line in builder.csv_file(name)
    ]
    table_names = builder.choices(list(TABLES), k=70)
    targets = [
        (name, f"{ID_PREFIXES[name]}{builder.randint(2, ROW_COUNTS[name] + 3)}")
        for name in table_names
    ]
    targets += [
        (None, "U2"),
        ("users", None),
        ("Users", "U3"),
        ("orders", "O1"),
        ("orders", "O1"),
    ]
    inputs["delete_requests"] = [
        (request_id, *target, START_TIME) for request_id, target in enumerate(targets)
    ] * 2
    return inputs


def write_parquet_inputs(data_dir: Path, inputs: dict[str, list]) -> str:
    """Write each input table as two Parquet files. Missing inputs are written as empty tables."""
    for name, columns in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            part_table = create_arrow_table(columns, inputs.get(name, [])[part::2])
            pq.write_table(part_table, data_dir / f"{name}.parquet/{part}.parquet")
    return str(data_dir)
