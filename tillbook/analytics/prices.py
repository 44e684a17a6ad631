"""Catalogue price history, built from the stored catalogue and incoming product records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import AMOUNT_TYPE
from tillbook.operators.records import get_latest_records, filter_well_formed
from tillbook.operators.running import (
    AddAggregatesFn,
    max_before,
    apply_with_skew_handling,
    with_running_aggregates,
    sum_before,
)
from tillbook.schema import ORDER_ITEMS, PRODUCTS
from tillbook.sources.scratch import materialize


def _build_price_quotes(products: DataFrame, product_records: DataFrame) -> DataFrame:
    """Return one price per product and timestamp. The stored price has a null `received_at`, so it sorts first."""
    incoming_prices = (
        filter_well_formed(product_records, PRODUCTS)
        .groupBy("product_id", "received_at")
        .agg(F.max_by("price", "record_no").alias("price"))
    )
    return incoming_prices.unionByName(
        products.select("product_id", "price"), allowMissingColumns=True
    )


def price_history(products: DataFrame, product_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with numbered versions valid over `[valid_from, valid_to)`.

    A null bound is open-ended. Consecutive equal prices share a version; reverting to an earlier price starts a new one.
    """

    def number_changes(quotes: DataFrame, add_aggregates: AddAggregatesFn) -> DataFrame:
        lagged = add_aggregates(
            quotes,
            ["received_at"],
            {"previous": max_before(F.struct("received_at", "price"))},
        )
        changes = lagged.filter("NOT price <=> previous.price")
        return add_aggregates(
            changes, ["received_at"], {"earlier": sum_before(F.lit(1))}
        )

    numbered_changes = apply_with_skew_handling(
        materialize(_build_price_quotes(products, product_records)),
        ["product_id"],
        number_changes,
    )

    # Each price change opens a new version and closes the previous one.
    version_bounds = numbered_changes.selectExpr(
        "product_id",
        "stack(2, int(earlier + 1), price, received_at, NULL, int(earlier), NULL, NULL, received_at)"
        " AS (version_no, price, valid_from, valid_to)",
    )
    return (
        version_bounds.filter("version_no > 0")
        .groupBy("product_id", "version_no")
        .agg(*(F.max(name).alias(name) for name in ("price", "valid_from", "valid_to")))
    )


def line_prices_as_of(
    line_records: DataFrame, products: DataFrame, product_records: DataFrame
) -> DataFrame:
    """Compare each incoming order line's price with the catalogue price as of the time the line was received.

    The as-of join unions lines and quotes into one timeline per product and forward-fills the latest quote,
    avoiding a many-to-many join for products with many of both.
    """
    lines = get_latest_records(line_records, ORDER_ITEMS).drop(
        "record_no", "order_id", "quantity", "line_total"
    )
    timeline = materialize(
        lines.unionByName(
            _build_price_quotes(products, product_records), allowMissingColumns=True
        )
    )

    # Quotes have a null order_item_id, so they sort before lines with the same timestamp.
    aggregates = {
        "quote": max_before(
            F.expr("if(price IS NULL, NULL, struct(received_at, price))")
        )
    }
    return (
        with_running_aggregates(
            timeline, ["product_id"], ["received_at", "order_item_id"], aggregates
        )
        .filter("order_item_id IS NOT NULL")
        .selectExpr(
            "order_item_id",
            "product_id",
            "unit_price",
            "quote.price AS list_price",
            f"cast(unit_price - quote.price AS {AMOUNT_TYPE}) AS price_gap",
        )
    )
