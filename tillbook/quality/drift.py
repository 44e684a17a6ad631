"""Measure distribution drift in categorical and numeric columns between a delivery and the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.operators.records import get_latest_records
from tillbook.operators.running import with_running_aggregates, sum_before
from tillbook.schema import TABLES, FieldKind, Table, Tables
from tillbook.sources.files import create_small_dataframe
from tillbook.sources.scratch import materialize

CATEGORICAL_COLUMNS = (
    "country",
    "segment",
    "is_active",
    "category",
    "currency",
    "status",
    "shipping_method",
    "payment_method",
)

_COLUMN_KEYS = ["table_name", "column_name"]
_SIDES = ("stored", "delivered")
# Absolute difference between two proportions, scaled by both row counts so that it is an integer.
_SCALED_DIFFERENCE_SQL = "abs(cast(stored AS decimal(18)) * delivered_rows - cast(delivered AS decimal(18)) * stored_rows)"


def _classify_columns(table: Table) -> dict[str, str]:
    """Map each column to be compared to its kind, `category` or `number`."""
    numeric_columns = {
        field.name: "number"
        for field in table.fields
        if field.kind in (FieldKind.INTEGER, FieldKind.MONEY)
    }
    return {
        name: "category" for name in table.columns if name in CATEGORICAL_COLUMNS
    } | numeric_columns


def _unpivot_columns(df: DataFrame, table: Table, side: str) -> DataFrame:
    column_kinds = _classify_columns(table)
    stack_args = ", ".join(
        (
            f"'{name}', string({name}), NULL"
            if kind == "category"
            else f"'{name}', NULL, cast({name} AS decimal(21,2))"
        )
        for name, kind in column_kinds.items()
    )
    stack_expr = (
        f"stack({len(column_kinds)}, {stack_args}) AS (column_name, category, number)"
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name", f"'{side}' AS side", stack_expr
    )


def delivery_drift(tables: Tables, delivery: Tables) -> DataFrame:
    """Return each compared column's stored and delivered row counts and the `distance` between the two distributions.

    Only the latest well-formed record for each delivered key is used. The distance is the total variation distance for
    categorical columns and the Kolmogorov-Smirnov distance for numeric ones. It is exact, ranges from 0 to 1, and is
    null if either side is empty. All columns share one shuffle, preceded by map-side aggregation.
    """
    sides = {
        "stored": tables,
        "delivered": {
            name: get_latest_records(delivery[name], TABLES[name]) for name in tables
        },
    }
    cells = union_all(
        _unpivot_columns(sides[side][name], TABLES[name], side)
        for side in _SIDES
        for name in tables
    )
    count_aggs = [F.count_if(F.col("side") == side).alias(side) for side in _SIDES]
    frequencies = materialize(
        cells.groupBy(*_COLUMN_KEYS, "category", "number").agg(*count_aggs)
    )
    totals = F.broadcast(
        frequencies.groupBy(_COLUMN_KEYS).agg(
            *(F.sum(side).alias(f"{side}_rows") for side in _SIDES)
        )
    )

    # Both CDFs reach 1 at the last value, so running sums that exclude the current value cover every difference.
    running_sums = {f"{side}_below": sum_before(F.col(side)) for side in _SIDES}
    cumulative = with_running_aggregates(
        frequencies.filter("number IS NOT NULL"), _COLUMN_KEYS, ["number"], running_sums
    )
    counts = (
        frequencies.filter("number IS NULL")
        .select(*_COLUMN_KEYS, *_SIDES)
        .union(cumulative.select(*_COLUMN_KEYS, *running_sums))
    )
    scaled_distances = (
        counts.join(totals, _COLUMN_KEYS)
        .groupBy(totals.columns)
        .agg(
            F.expr(f"double(sum({_SCALED_DIFFERENCE_SQL})) / 2 AS variation"),
            F.expr(f"double(max({_SCALED_DIFFERENCE_SQL})) AS widest"),
        )
    )

    compared_columns = [
        (name, column, kind)
        for name in tables
        for column, kind in _classify_columns(TABLES[name]).items()
    ]
    columns_df = create_small_dataframe(
        frequencies.sparkSession,
        compared_columns,
        "table_name string, column_name string, kind string",
    )
    return columns_df.join(scaled_distances, _COLUMN_KEYS, "left").selectExpr(
        *columns_df.columns,
        *(f"zeroifnull({side}_rows) AS {side}_rows" for side in _SIDES),
        "try_divide(if(kind = 'category', variation, widest), double(stored_rows) * delivered_rows) AS distance",
    )
