"""Hand-calculated cases for RFM, ABC classes, stock allocation, receivables aging, outliers and price history."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.frames import START_TIME, create_df, record, records, rows
from tillbook.analytics.payments import receivables_aging
from tillbook.analytics.prices import line_prices_as_of, price_history
from tillbook.analytics.products import product_abc_classes, stock_allocation
from tillbook.analytics.revenue import order_value_outliers
from tillbook.analytics.rfm import customer_rfm
from tillbook.schema import ORDER_ITEMS, ORDERS, PRODUCTS

pytestmark = pytest.mark.usefixtures("tiny_jobs")

LAST_DAY = date(2024, 12, 31)


def order(
    order_id: str,
    total: str | int,
    age_days: int | None = 0,
    status: str = "processing",
    user: str = "U1",
) -> tuple:
    order_date = None if age_days is None else LAST_DAY - timedelta(days=age_days)
    return (
        order_id,
        user,
        order_date,
        status,
        "standard",
        Decimal(0),
        Decimal(total),
        "USD",
    )


def line(
    order_item_id: str,
    order_id: str,
    product_id: str,
    quantity: int = 1,
    total: int = 1,
) -> tuple:
    return (order_item_id, order_id, product_id, quantity, Decimal(1), Decimal(total))


def price(record_no: int, amount: str, minute: int) -> tuple:
    return record(record_no, f"P1,Lamp,Home,{amount},USD,1,true", minute)


def test_rfm_scores_use_count_of_strictly_lower_ranked_buyers(shop):
    assert rows(customer_rfm(shop["orders"])) == [
        ("U1", 0, 3, 180, 4, 4, 2),
        ("U2", 334, 1, 200, 2, 1, 4),
        ("U5", 468, 1, 20, 1, 1, 1),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark, shop):
    revenues = [
        ("P1", 90),
        ("P1", -10),
        ("P2", 15),
        ("P3", 5),
        ("P4", 0),
        ("unknown", 500),
    ]
    items = [
        line(str(i), "O1", product_id, total=total)
        for i, (product_id, total) in enumerate(revenues)
    ]
    assert rows(
        product_abc_classes(
            shop["products"], create_df(spark, ORDER_ITEMS.types(), items)
        )
    ) == [
        ("P1", 80, 1, 0.8, "A"),
        ("P2", 15, 2, 0.95, "B"),
        ("P3", 5, 3, 1.0, "C"),
    ]


def test_stock_is_allocated_to_open_orders_fifo_with_null_dates_last(spark, shop):
    orders = [
        order("A", 1, None),
        order("B", 1, 1),
        order("C", 1, 9),
        order("D", 1, 20, "completed"),
    ]
    items = [line(f"I{order_id}", order_id, "P1", quantity=12) for order_id in "ABCD"]
    allocation = stock_allocation(
        shop["products"],
        create_df(spark, ORDERS.types(), orders),
        create_df(spark, ORDER_ITEMS.types(), items),
    )
    assert rows(allocation, "order_id", "allocated_units", "short_units") == [
        ("A", 0, 12),
        ("B", 8, 4),
        ("C", 12, 0),
    ]


def test_receivables_aging_buckets_have_inclusive_bounds(spark, shop):
    orders = [
        order(f"N{age}", 2**power, age)
        for power, age in enumerate([0, 30, 31, 60, 61, 90, 91, None])
    ]
    orders += [
        order("O1", "100.02"),
        order("O2", 50, status="cancelled"),
        order("O3", "30.50"),
        order("O4", 10),
    ]
    receivables = receivables_aging(
        create_df(spark, ORDERS.types(), orders), shop["payments"]
    )
    assert rows(receivables) == [
        ("U1", 9, Decimal("255.50"), Decimal("3.50"), 12, 48, 64, 128)
    ]


def test_outliers_are_strictly_above_q3_plus_three_iqr(spark, shop):
    totals = [1, 2, 10, 11, 12, 13, 14, 15, 20, 21, 50, 51]
    orders = [
        *(order(f"O{total}", total) for total in totals),
        order("only", 9999, user="U2"),
    ]
    outliers = order_value_outliers(
        shop["users"], create_df(spark, ORDERS.types(), orders)
    )
    assert rows(outliers) == [("O51", "U1", "consumer", 51, 50)]


def test_price_period_ends_only_when_amount_changes(spark, shop):
    changes = [
        price(1, "40", 1),
        price(2, "99", 2),
        price(3, "45", 2),
        price(4, "45.0", 3),
        price(5, "40", 4),
    ]
    history = price_history(shop["products"], records(spark, PRODUCTS, changes)).filter(
        "product_id = 'P1'"
    )
    minute_2 = START_TIME + timedelta(minutes=2)
    minute_4 = START_TIME + timedelta(minutes=4)
    assert rows(history) == [
        ("P1", 1, 40, None, minute_2),
        ("P1", 2, 45, minute_2, minute_4),
        ("P1", 3, 40, minute_4, None),
    ]


def test_order_item_joins_to_price_as_of_arrival_time(spark, shop):
    changes = records(
        spark, PRODUCTS, [price(1, "99", 2), price(2, "45", 2), price(3, "70", 9)]
    )
    arrivals = [("P1", 1), ("P1", 2), ("P1", 8), ("P9", 8)]
    items = [
        record(i, f"I{i},O1,{product_id},1,50,50", minute)
        for i, (product_id, minute) in enumerate(arrivals)
    ]
    priced_items = line_prices_as_of(
        records(spark, ORDER_ITEMS, items), shop["products"], changes
    )
    assert rows(priced_items, "order_item_id", "list_price", "price_gap") == [
        ("I0", 40, 10),
        ("I1", 45, 5),
        ("I2", 45, 5),
        ("I3", None, None),
    ]
