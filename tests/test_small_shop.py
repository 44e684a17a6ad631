"""Tests against hand-calculated values, to catch logic errors shared by a query and its reference SQL."""

from decimal import Decimal

import pytest

from tests.frames import create_df, rows
from tillbook.analytics import lifetime_value
from tillbook.analytics.payments import payment_anomalies
from tillbook.analytics.products import net_product_revenue, top_products
from tillbook.plans.deletes import cascade_delete, restricted_delete
from tillbook.quality import audits
from tillbook.sources.provenance import table_row_counts

pytestmark = pytest.mark.usefixtures("tiny_jobs")

DELETE_REQUEST_SCHEMA = {"target_table": "string", "target_key": "string"}


def test_cohort_means_are_unweighted_and_treat_missing_orders_as_zero_or_null(shop):
    result = lifetime_value.cohort_clv(shop["users"], shop["orders"], shop["payments"])
    assert rows(result) == [
        ("2023-01", 3, 380, 86.67, 0.75, 0.83),
        ("2023-02", 1, 0, 0.0, None, 0.0),
        ("2023-03", 1, 20, 20.0, 0.0, 1.0),
    ]


def test_customer_activity_keeps_users_without_orders(shop):
    assert rows(lifetime_value.customer_activity(shop["users"], shop["orders"])) == [
        ("U1", "Ana Ito", "2023-01", 3, 180, 60.0),
        ("U2", "Ben Oke", "2023-01", 1, 200, 200.0),
        ("U3", "Cy Poe", "2023-01", 0, 0, 0.0),
        ("U4", "Di Roy", "2023-02", 0, 0, 0.0),
        ("U5", "Eli Sun", "2023-03", 1, 20, 20.0),
    ]


def test_order_without_payments_counts_as_one_failed_attempt(shop):
    health = lifetime_value.payment_health(shop["orders"], shop["payments"])
    assert rows(health) == [("U1", 4, 2, 0.5), ("U2", 2, 2, 1.0), ("U5", 1, 0, 0.0)]


def test_order_frequency_counts_same_month_in_different_years_separately(shop):
    frequency = lifetime_value.order_frequency(shop["users"], shop["orders"])
    assert rows(frequency) == [
        ("U1", 2, 1.5),
        ("U2", 1, 1.0),
        ("U3", 0, 0.0),
        ("U4", 0, 0.0),
        ("U5", 1, 1.0),
    ]


def test_rankings_break_ties_by_key_and_return_top_k(shop):
    products = top_products(shop["products"], shop["order_items"])
    assert rows(products, "rank_no", "product_id", "revenue") == [
        (1, "P3", 200),
        (2, "P1", 120),
        (3, "P2", 120),
    ]
    customers = lifetime_value.high_value_customers(shop["users"], shop["orders"], k=4)
    assert rows(customers, "rank_no", "user_id") == [
        (1, "U2"),
        (2, "U1"),
        (3, "U5"),
        (4, "U3"),
    ]
    assert rows(payment_anomalies(shop["orders"], shop["payments"])) == [
        ("Y2", 2, "O2", "U1", "cancelled", "refunded", 25),
        ("Y3", 1, "O3", "U1", "completed", "failed", 30),
    ]


def test_one_cent_difference_is_within_default_tolerance(shop):
    mismatches = [("O2", -25), ("O3", 30), ("O5", -20)]
    assert (
        rows(
            audits.payment_mismatches(shop["orders"], shop["payments"]),
            "order_id",
            "difference",
        )
        == mismatches
    )
    strict_result = audits.payment_mismatches(
        shop["orders"], shop["payments"], tolerance=Decimal(0)
    )
    assert rows(strict_result, "order_id", "difference") == [
        ("O1", Decimal("0.01")),
        *mismatches,
    ]


def test_validation_summary(shop):
    summary = audits.validation_summary(
        shop["orders"], shop["order_items"], shop["payments"]
    )
    assert rows(summary) == [
        (audits.ITEMS_CHECK, "fail", 1),
        (audits.PAYMENTS_CHECK, "warn", 3),
    ]


def test_net_revenue_allocates_leftover_cent_by_largest_remainder(shop):
    revenue = net_product_revenue(shop["orders"], shop["order_items"])
    assert rows(revenue, "product_id", "net_revenue") == [
        ("P1", Decimal("96.67")),
        ("P2", 100),
        ("P3", Decimal("183.33")),
    ]


def test_user_delete_cascades_to_orders_items_and_payments(spark, shop):
    requests = create_df(
        spark, DELETE_REQUEST_SCHEMA, [("users", "U1"), ("products", "P4")]
    )
    tables_after_delete = cascade_delete(shop, requests).kept
    counts = dict(rows(table_row_counts(tables_after_delete)))
    assert counts == {
        "users": 4,
        "products": 4,
        "orders": 2,
        "order_items": 3,
        "payments": 2,
    }
    assert rows(tables_after_delete["payments"]) == rows(
        shop["payments"].filter("order_id = 'O4'")
    )
    assert cascade_delete(tables_after_delete, requests).account.isEmpty()


def test_restricted_delete_rejects_referenced_product(spark, shop):
    deletion = restricted_delete(
        shop,
        create_df(
            spark, DELETE_REQUEST_SCHEMA, [("products", "P1"), ("products", "P4")]
        ),
    )
    assert rows(deletion.account) == [("P1", 2, False), ("P4", 0, True)]
    assert rows(deletion.kept["products"]) == rows(
        shop["products"].filter("product_id != 'P4'")
    )
