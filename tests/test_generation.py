from collections import Counter
from datetime import date
from decimal import Decimal
from math import sqrt

import pandas as pd
import pytest

from tests.frames import rows
from tillbook.generation import queries
from tillbook.generation.shop import (
    BASE_PRODUCTS,
    COUNTRIES,
    ORDER_STATUSES,
    SEGMENTS,
    Shop,
)
from tillbook.schema import TABLES, VARIANT_SUFFIXES
from tillbook.sources.datasets import stored
from tillbook.sources.provenance import compute_content_fingerprints


@pytest.fixture(scope="module")
def made(spark) -> dict[str, pd.DataFrame]:
    tables = Shop(spark, user_count=6000, product_count=1500).tables()
    assert all(
        dict(tables[name].dtypes) == table.types() for name, table in TABLES.items()
    )
    return {name: df.toArrow().to_pandas() for name, df in tables.items()}


def assert_distribution(values, probabilities) -> None:
    """Assert that exactly the expected values occur, each within five standard errors of its probability.

    `probabilities` maps values to probabilities. Pass a sequence of values for a uniform distribution.
    """
    probabilities = (
        probabilities
        if isinstance(probabilities, dict)
        else dict.fromkeys(probabilities, 1 / len(probabilities))
    )
    counts, n = Counter(values), len(values)
    assert counts.keys() == probabilities.keys()
    for value, p in probabilities.items():
        assert abs(counts[value] / n - p) <= 5 * sqrt(p * (1 - p) / n)


def test_users_have_expected_formats_and_distributions(made):
    users = made["users"]
    assert list(users.user_id) == [f"USR-{number:05d}" for number in range(1, 6001)]
    numbers = (users.index + 1).astype(str)
    assert users.email.equals(
        (
            users.first_name + "." + users.last_name + numbers + "@example.com"
        ).str.lower()
    )
    assert (users.signup_date.min(), users.signup_date.max()) == (
        date(2023, 1, 1),
        date(2024, 10, 2),
    )
    assert (users.loyalty_score.min(), users.loyalty_score.max()) == (100, 980)
    assert users.groupby(["first_name", "last_name"]).ngroups == 100
    assert_distribution(users.country, COUNTRIES)
    assert_distribution(users.segment, SEGMENTS)
    assert_distribution(users.is_active, {True: 0.9, False: 0.1})


def test_user_ids_grow_beyond_five_digits(spark):
    assert Shop(spark, user_count=100_001).users().tail(1)[0].user_id == "USR-100001"


def test_every_variant_derives_from_an_earlier_product(made):
    products = made["products"]
    base, variants = products[:15], products[15:]
    assert list(base.category[::3]) == list(BASE_PRODUCTS) and base.name.is_unique
    assert (
        base.price.between(25, 480).all()
        and base.inventory_count.between(20, 500).all()
    )
    assert variants.is_active.all() and variants.inventory_count.between(15, 420).all()
    assert_distribution(variants.name.str.rpartition(" ")[2], VARIANT_SUFFIXES)
    assert variants.name.str.count(" ").max() > 5

    half_cent = Decimal("0.005")
    for variant in variants.itertuples():
        earlier = products[: variant.Index]
        parents = earlier[
            (earlier.name == variant.name.rpartition(" ")[0])
            & (earlier.category == variant.category)
        ]
        assert any(
            max(12, p * 4 / 5 - half_cent) <= variant.price <= p * 5 / 4 + half_cent
            for p in parents.price
        )


def test_orders_are_consistent_with_order_items(made):
    users = made["users"].set_index("user_id")
    orders = made["orders"].set_index("order_id")
    lines = made["order_items"].merge(made["products"], on="product_id")
    assert (
        len(lines) == made["order_items"].order_item_id.nunique()
        and orders.index.is_unique
    )
    assert (lines.unit_price == lines.price).all() and (
        lines.line_total == lines.price * lines.quantity
    ).all()
    assert_distribution(lines.quantity, range(1, 4))
    assert_distribution(lines.groupby("order_id").size(), range(1, 5))

    net_amount = (
        lines.groupby("order_id").line_total.sum()[orders.index]
        - orders.discount_amount
    )
    assert (orders.total_amount == net_amount.clip(lower=0)).all()
    assert orders.discount_amount.between(0, 45).all()
    assert (orders.order_date.min(), orders.order_date.max()) == (
        date(2023, 6, 1),
        date(2024, 8, 24),
    )
    assert_distribution(orders.status, ORDER_STATUSES)
    orders_per_user = orders.user_id.value_counts().reindex(users.index, fill_value=0)
    assert_distribution(orders_per_user[users.segment == "vip"], range(8))
    assert_distribution(orders_per_user[users.segment != "vip"], range(6))


def test_discount_never_makes_total_negative(spark, monkeypatch):
    monkeypatch.setattr("tillbook.generation.shop.BASE_PRICE_CENTS", (1_00, 2_00))
    generator = Shop(spark)
    subtotals = (
        generator.order_items()
        .groupBy("order_id")
        .sum("line_total")
        .toDF("order_id", "lines_total")
    )
    over_discounted = (
        generator.orders()
        .join(subtotals, "order_id")
        .where("discount_amount > lines_total")
    )
    assert set(rows(over_discounted, "total_amount")) == {(0,)}


def test_payments_are_consistent_with_orders(made):
    joined = made["orders"].merge(
        made["payments"],
        on="order_id",
        how="outer",
        validate="1:1",
        suffixes=("_order", ""),
    )
    cancelled = joined.status_order == "cancelled"
    succeeded = joined.status == "succeeded"
    assert_distribution(joined.status[cancelled], ["succeeded", "failed", "refunded"])
    assert_distribution(
        joined.status[~cancelled],
        {"succeeded": 0.92 + 0.08 / 3, "failed": 0.08 / 3, "refunded": 0.08 / 3},
    )
    assert_distribution(
        [delay.days for delay in joined.payment_date - joined.order_date], range(6)
    )
    assert (joined.amount == joined.total_amount)[succeeded].all()
    amount = joined.amount[~succeeded].astype(float)
    total = joined.total_amount[~succeeded].astype(float)
    assert amount.between(0.1 * total - 0.0051, 0.9 * total + 0.0051).all()


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    def compute_fingerprints(seed: int) -> set[tuple]:
        return set(rows(compute_content_fingerprints(Shop(spark, seed).tables())))

    original = compute_fingerprints(42)
    monkeypatch.setattr("tillbook.generation.shop._ROWS_PER_TASK", 3)
    assert compute_fingerprints(42) == original
    assert not compute_fingerprints(43) & original


def test_generated_dataset_matches_source_scale(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    tables = stored(spark, data_dir)
    assert queries.generate_users(spark, data_dir).count() == tables["users"].count()
    assert (
        queries.generate_products(spark, data_dir).count() == tables["products"].count()
    )

    written = queries.generate_dataset(spark, data_dir)
    orders = queries.generate_orders(spark, data_dir)
    payments = queries.generate_payments(spark, data_dir)
    assert rows(written, "order_id", "total_amount") == rows(
        orders, "order_id", "total_amount"
    )
    assert rows(written, "order_id", "paid_amount") == rows(
        payments, "order_id", "amount"
    )
    line_counts = (
        queries.generate_order_items(spark, data_dir).groupBy("order_id").count()
    )
    assert rows(written, "order_id", "line_count") == rows(line_counts)
