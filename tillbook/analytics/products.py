"""Product revenue, rankings and stock allocation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import from_cents, safe_divide, to_cents, total
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_k, top_k_per_group
from tillbook.operators.running import (
    AddAggregatesFn,
    group_sum,
    apply_with_skew_handling,
    with_running_aggregates_by_range,
    sum_before,
)
from tillbook.operators.sizing import spread
from tillbook.schema import PROCESSING
from tillbook.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def aggregate_product_revenue(order_items: DataFrame) -> DataFrame:
    """Return `(product_id, revenue)` for products with order lines. Revenue is before order discounts."""
    return order_items.groupBy("product_id").agg(total("line_total").alias("revenue"))


def get_dated_order_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the lines of orders with a non-null date, adding the order's `user_id` and `order_date`."""
    dated_orders = orders.filter("order_date IS NOT NULL").select(
        "order_id", "user_id", "order_date"
    )
    return lookup_join(order_items, dated_orders, "order_id")


def top_products(products: DataFrame, order_items: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products by revenue."""
    product_revenue = aggregate_product_revenue(order_items).join(
        products.select("product_id", "name"), "product_id"
    )
    return top_k(product_revenue, k, "revenue", "product_id").select(
        "product_id", "rank_no", "name", "revenue"
    )


def top_products_by_category(
    products: DataFrame, orders: DataFrame, order_items: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` products by revenue per category and month, with their rank in the previous month.

    The previous rank can exceed `k`. It is computed by counting the products that outranked each top product,
    which avoids ranking an entire category in a single task.
    """
    group_cols = ["month", "category"]
    monthly_sales = materialize(
        get_dated_order_lines(orders, order_items)
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(total("line_total").alias("revenue"))
        .join(products.select("product_id", "category"), "product_id")
    )
    top_sellers = top_k_per_group(monthly_sales, group_cols, k, "revenue", "product_id")

    previous_sales = monthly_sales.withColumn("month", F.add_months("month", 1))
    previous_revenue = previous_sales.withColumnRenamed("revenue", "revenue_before")
    top_sellers = materialize(
        top_sellers.join(previous_revenue, [*group_cols, "product_id"], "left")
    )
    peer_sales = previous_sales.withColumnsRenamed(
        {"product_id": "rival_id", "revenue": "rival_revenue"}
    )
    previous_ranks = (
        lookup_join(peer_sales, top_sellers, group_cols)
        .filter(
            "rival_revenue > revenue_before OR (rival_revenue = revenue_before AND rival_id <= product_id)"
        )
        .groupBy("month", "product_id")
        .agg(F.count("*").cast("int").alias("previous_rank_no"))
    )
    return top_sellers.join(previous_ranks, ["month", "product_id"], "left").select(
        month_label("month").alias("order_month"),
        "category",
        "rank_no",
        "product_id",
        "revenue",
        "previous_rank_no",
    )


def product_abc_classes(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Rank all products with positive revenue and compute their cumulative revenue share and ABC class."""
    product_revenue = (
        aggregate_product_revenue(order_items)
        .filter("revenue > 0")
        .join(products, "product_id", "left_semi")
    )
    revenue = F.col("revenue")
    aggregates = {
        "ahead": sum_before(F.lit(1)),
        "earned_ahead": sum_before(revenue),
        "earned": group_sum(revenue),
    }
    ranked = with_running_aggregates_by_range(
        product_revenue, [], [revenue.desc(), "product_id"], aggregates
    )
    abc_class = f"""CASE WHEN 100 * earned_ahead < {CLASS_A_PERCENT} * earned THEN 'A'
                         WHEN 100 * earned_ahead < {CLASS_B_PERCENT} * earned THEN 'B' ELSE 'C' END"""
    return ranked.select(
        "product_id",
        "revenue",
        F.expr("ahead + 1 AS rank_no"),
        safe_divide(F.col("earned_ahead") + revenue, "earned").alias(
            "cumulative_share"
        ),
        F.expr(abc_class).alias("abc_class"),
    )


def net_product_revenue(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute product revenue after order discounts, reconciling with order revenue to the cent.

    Each order's total is allocated to its positive lines in whole cents using the largest remainder method.
    """
    order_totals = orders.select(
        "order_id", to_cents("total_amount").alias("order_cents")
    )
    positive_lines = order_items.filter("line_total > 0").select(
        "order_id", "order_item_id", "product_id", "line_total"
    )
    line_count = positive_lines.count()

    def allocate_order_totals(
        lines: DataFrame, add_aggregates: AddAggregatesFn
    ) -> DataFrame:
        joined = spread(lines, ["order_id"], line_count).join(order_totals, "order_id")
        with_totals = add_aggregates(
            joined, ["order_item_id"], {"lines_total": group_sum(F.col("line_total"))}
        )
        shares = with_totals.select("*", _prorate_order_cents().alias("share")).select(
            *lines.columns, "order_cents", "share.*"
        )
        aggregates = {
            "ahead": sum_before(F.lit(1)),
            "shared_cents": group_sum(F.col("floor_cents")),
        }
        return add_aggregates(
            shares, [F.desc("remainder"), "order_item_id"], aggregates
        )

    allocated_cents = F.expr(
        "floor_cents + if(ahead < order_cents - shared_cents, 1, 0)"
    )
    return (
        apply_with_skew_handling(positive_lines, ["order_id"], allocate_order_totals)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            total("line_total").alias("gross_revenue"),
            total(from_cents(allocated_cents)).alias("net_revenue"),
        )
    )


def _prorate_order_cents() -> Column:
    """Return a line's share of `order_cents` as integer `floor_cents` and a `remainder` comparable within the order.

    Decimal division is slow, so it is only used for orders whose amounts could overflow 64-bit arithmetic.
    """

    def build_share_sql(sql_type: str) -> str:
        numerator = f"cast(line_total * 100 AS {sql_type}) * order_cents"
        denominator = f"cast(lines_total * 100 AS {sql_type})"
        remainder = f"pmod({numerator}, {denominator})"
        return f"struct(({numerator} - {remainder}) DIV {denominator} AS floor_cents, {remainder} AS remainder)"

    return F.expr(
        f"if(abs(order_cents) < 1e9 AND lines_total < 10000000, {build_share_sql('bigint')}, {build_share_sql('decimal(30,0)')})"
    )


def stock_allocation(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Allocate on-hand stock to the lines of processing orders, oldest order first (FIFO), and report shortfalls."""
    open_orders = orders.filter(F.col("status") == PROCESSING).select(
        "order_id", "order_date"
    )
    stock = products.select("product_id", "inventory_count")

    def compute_prior_demand(
        lines: DataFrame, add_aggregates: AddAggregatesFn
    ) -> DataFrame:
        demand = lookup_join(
            lookup_join(lines, open_orders, "order_id"), stock, "product_id"
        )
        aggregates = {"claimed": sum_before(F.col("quantity").cast("decimal(20,0)"))}
        return add_aggregates(
            demand,
            [F.asc_nulls_last("order_date"), "order_id", "order_item_id"],
            aggregates,
        )

    positive_lines = order_items.filter("quantity > 0").select(
        "order_item_id", "order_id", "product_id", "quantity"
    )
    allocated_units = "bigint(least(quantity, greatest(inventory_count - claimed, 0)))"
    return apply_with_skew_handling(
        positive_lines, ["product_id"], compute_prior_demand
    ).selectExpr(
        "order_item_id",
        "order_id",
        "product_id",
        f"{allocated_units} AS allocated_units",
        f"quantity - {allocated_units} AS short_units",
    )
