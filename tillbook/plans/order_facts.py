"""Denormalized fact table with one row per order, partitioned by order month so reports can prune partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.lifetime_value import cohort_month
from tillbook.analytics.revenue import with_lines_and_payments
from tillbook.functions.dates import month_label
from tillbook.operators.joins import lookup_join
from tillbook.schema import Tables, conform_to_schema, to_ddl
from tillbook.sources.files import resolve_output_path

_TABLE = "order_facts.parquet"

_COLUMNS = {
    "order_id": "string",
    "user_id": "string",
    "order_month": "string",
    "status": "string",
    "total_amount": "decimal(18,2)",
    "segment": "string",
    "country": "string",
    "cohort_month": "string",
    "line_count": "bigint",
    "lines_total": "decimal(28,2)",
    "payment_count": "bigint",
    "collected": "decimal(28,2)",
}


def order_facts(tables: Tables) -> DataFrame:
    """Enrich each order with customer attributes and aggregates of its order lines and payments."""
    orders = with_lines_and_payments(
        tables["orders"], tables["order_items"], tables["payments"]
    )
    customers = tables["users"].select("user_id", "segment", "country", cohort_month())
    facts = lookup_join(orders, customers, "user_id", "left").withColumn(
        "order_month", month_label("order_date")
    )
    return conform_to_schema(facts, _COLUMNS)


def publish_order_facts(tables: Tables, out_dir: str) -> None:
    """Overwrite the table in `out_dir`. Rebalancing writes one file per small partition and splits large ones."""
    facts = order_facts(tables).hint("rebalance", "order_month")
    path = resolve_output_path(facts.sparkSession, out_dir, _TABLE)
    facts.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="order_month"
    )


def overwrite_month_partition(tables: Tables, out_dir: str, month: date | None) -> None:
    """Overwrite only the partition containing the given date, or the null partition if `month` is None.

    Writing directly to the partition directory also clears a month that no longer has any orders.
    """
    if month is None:
        in_month = F.isnull("order_date")
        partition = "__HIVE_DEFAULT_PARTITION__"
    else:
        start = month.replace(day=1)
        in_month = F.col("order_date").between(start, F.last_day(F.lit(start)))
        partition = start.isoformat()[:7]
    facts = order_facts({**tables, "orders": tables["orders"].filter(in_month)}).drop(
        "order_month"
    )
    facts.write.parquet(
        resolve_output_path(
            facts.sparkSession, out_dir, f"{_TABLE}/order_month={partition}"
        ),
        mode="overwrite",
    )


def read_order_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the published order fact table from `out_dir`."""
    return (
        spark.read.schema(to_ddl(_COLUMNS))
        .parquet(f"{out_dir}/{_TABLE}")
        .selectExpr(*_COLUMNS)
    )
