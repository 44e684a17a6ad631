"""The store report: row counts, integrity checks, top products and customers, payment anomalies, cohorts.

Spark aggregates the tables into one nested row. Its size is bounded by `k` and by the number of tables, checks and
signup months, so it is written as a single JSON file and a single Markdown file.
"""

import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.lifetime_value import cohort_insights, high_value_customers
from tillbook.analytics.payments import payment_anomalies
from tillbook.analytics.products import top_products
from tillbook.functions.money import AMOUNT_TYPE
from tillbook.operators.joins import union_all
from tillbook.quality.audits import ITEMS_CHECK, validation_summary
from tillbook.schema import TABLES, Tables
from tillbook.sources import files
from tillbook.sources.datasets import stored
from tillbook.sources.json_files import to_json_lines
from tillbook.sources.provenance import table_row_counts
from tillbook.sources.store import MANIFEST_TABLE

_SECTION_TITLES = {
    "table_row_counts": "Rows per table",
    "validations": "Integrity checks",
    "top_products": "Top products",
    "high_value_customers": "High-value customers",
    "anomalies": "Largest unsuccessful payments",
    "cohort_insights": "Signup cohorts",
}

_CHECK_NAME = (
    f"if(e.check = '{ITEMS_CHECK}', 'orders_without_items', 'payment_mismatches')"
)

# SQL expressions that map an entry `e` of each list to the flat report columns (item, detail, n, amount).
_FLAT_ENTRIES = {
    "validations": (_CHECK_NAME, "e.status", "e.details", "NULL"),
    "top_products": ("e.product_id", "e.name", "NULL", "e.revenue"),
    "high_value_customers": ("e.user_id", "e.segment", "NULL", "e.revenue"),
    "anomalies": ("e.order_id", "e.payment_status", "NULL", "e.amount"),
    "cohort_insights": ("e.cohort_month", "NULL", "e.customers", "e.cohort_revenue"),
}


def build_report_document(tables: Tables, k: int = 5) -> DataFrame:
    """Build the report as a single row with a map of row counts for all given tables and five sorted arrays."""
    users, products, orders, order_items, payments = (tables[name] for name in TABLES)
    checks = validation_summary(orders, order_items, payments).withColumnRenamed(
        "check_name", "check"
    )
    sections = {
        "table_row_counts": (table_row_counts(tables), "table_name"),
        "validations": (checks, "check"),
        "top_products": (top_products(products, order_items, k), "rank_no"),
        "high_value_customers": (high_value_customers(users, orders, k), "rank_no"),
        "anomalies": (
            payment_anomalies(orders, payments, k).drop("payment_id"),
            "rank_no",
        ),
        "cohort_insights": (cohort_insights(users, orders), "cohort_month"),
    }

    def to_sortable_struct(name: str, df: DataFrame, sort_column: str) -> DataFrame:
        struct_fields = ", ".join(
            f"`{column}`" for column in df.columns if column != "rank_no"
        )
        return df.selectExpr(
            f"struct(`{sort_column}` AS position, struct({struct_fields}) AS entry) AS {name}"
        )

    section_rows = union_all(
        (to_sortable_struct(name, *section) for name, section in sections.items()),
        pad=True,
    )
    document = section_rows.selectExpr(
        *(f"sort_array(collect_list({name})).entry AS {name}" for name in sections)
    )
    return document.withColumn(
        "table_row_counts", F.map_from_entries("table_row_counts")
    )


def write_report(tables: Tables, out_dir: str, k: int = 5) -> DataFrame:
    """Write `report.json` and `report.md` to `out_dir`, overwriting existing files, and read the document back."""
    document = build_report_document(tables, k)
    spark = document.sparkSession
    report_json = to_json_lines(document).first().value
    files.write_text(spark, f"{out_dir}/report.json", report_json + "\n")
    files.write_text(
        spark,
        f"{out_dir}/report.md",
        _render_markdown(json.loads(report_json, parse_float=Decimal), document),
    )
    return spark.read.schema(document.schema).json(
        f"{out_dir}/report.json", mode="FAILFAST"
    )


def report_on_store(
    spark: SparkSession, store_dir: str, out_dir: str, k: int = 5
) -> DataFrame:
    """Run `write_report` on the current load of a store. Raises `NoLoad` if there is none."""
    return write_report(stored(spark, store_dir, *TABLES, MANIFEST_TABLE), out_dir, k)


def flatten_report(document: DataFrame) -> DataFrame:
    """Flatten the report to `(section, item_no, item, detail, n, amount)` rows, covering only the business tables."""

    def build_section_sql(
        name: str, entries: str, item: str, detail: str, n: str, amount: str
    ) -> str:
        return f"""transform({entries}, (e, position) -> struct(
            '{name}' AS section, position + 1 AS item_no, {item} AS item,
            string({detail}) AS detail, bigint({n}) AS n, cast({amount} AS {AMOUNT_TYPE}) AS amount))"""

    counts_expr = build_section_sql(
        "table_row_counts",
        f"array{tuple(TABLES)}",
        "e",
        "NULL",
        "table_row_counts[e]",
        "NULL",
    )
    list_exprs = [
        build_section_sql(name, name, *columns)
        for name, columns in _FLAT_ENTRIES.items()
    ]
    return document.selectExpr(
        f"inline(concat({', '.join([counts_expr, *list_exprs])}))"
    )


def _render_markdown(content: dict, document: DataFrame) -> str:
    """Render one Markdown table per section, with columns ordered as in the document's schema."""
    lines = ["# Store report"]
    for name, title in _SECTION_TITLES.items():
        if isinstance(content[name], dict):
            columns, rows = ["table", "rows"], list(content[name].items())
        else:
            columns = document.schema[name].dataType.elementType.names
            rows = [[entry[column] for column in columns] for entry in content[name]]
        table = [columns, ["---"] * len(columns), *rows]
        body = (
            [f"| {' | '.join(map(_format_markdown_cell, row))} |" for row in table]
            if rows
            else ["Nothing to report."]
        )
        lines += ["", f"## {title}", "", *body]
    return "\n".join(lines) + "\n"


def _format_markdown_cell(value: object) -> str:
    text = "" if value is None else str(value)
    escaped = text.replace("\\", "\\\\").replace("|", "\\|").replace("<", "\\<")
    return "<br>".join(escaped.splitlines())
