"""Audit the stored tables for rows that satisfy every constraint but violate business rules.

Orders of every status are included. Child rows are aggregated per order before joining, which avoids join
fan-out and reduces even an order with very many children to one row.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import TOLERANCE, amount, total
from tillbook.operators.joins import lookup_join
from tillbook.schema import SUCCEEDED

# Report labels for the two integrity checks.
ITEMS_CHECK = "Every order should have at least one order_item"
PAYMENTS_CHECK = "Payments roughly match order totals"

PAYMENT_TERM_DAYS = 5


def _flag_orders_without_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    orders_with_items = order_items.selectExpr(
        "order_id", "false AS lacks_lines"
    ).distinct()
    return orders.join(orders_with_items, "order_id", "left").fillna(
        {"lacks_lines": True}
    )


def _with_payment_difference(orders: DataFrame, payments: DataFrame) -> DataFrame:
    payment_totals = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    return orders.join(payment_totals, "order_id", "left").withColumns(
        {
            "paid_amount": amount("paid"),
            "difference": amount(amount("paid") - F.col("total_amount")),
        }
    )


def orders_without_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the orders that have no order items."""
    orders_with_items = order_items.select("order_id").distinct()
    return orders.join(orders_with_items, "order_id", "left_anti").select(
        "order_id", "user_id", "total_amount"
    )


def payment_mismatches(
    orders: DataFrame, payments: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return the orders whose total differs from the sum of their payments, of any status, by more than `tolerance`."""
    mismatches = _with_payment_difference(orders, payments).filter(
        F.abs("difference") > tolerance
    )
    return mismatches.select("order_id", "total_amount", "paid_amount", "difference")


def validation_summary(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the status and failing order count of both integrity checks, computed in one pass over the orders."""
    counts = _with_payment_difference(
        _flag_orders_without_items(orders, order_items), payments
    ).agg(
        F.count_if("lacks_lines").alias("empty"),
        F.count_if(F.abs("difference") > TOLERANCE).alias("mismatched"),
    )
    return counts.selectExpr(
        f"""stack(2, '{ITEMS_CHECK}', if(empty = 0, 'pass', 'fail'), empty,
                     '{PAYMENTS_CHECK}', if(mismatched = 0, 'pass', 'warn'), mismatched)
            AS (check_name, status, details)"""
    )


def order_total_audit(
    orders: DataFrame, order_items: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return the orders whose total differs from their line totals minus the discount, or with incorrect line totals."""
    line_error = F.expr(
        "abs(line_total - cast(quantity AS decimal(19,0)) * unit_price)"
    )
    line_totals = order_items.groupBy("order_id").agg(
        total("line_total").alias("lines_total"),
        F.count_if(line_error > tolerance).alias("bad_lines"),
    )
    expected_total = F.expr("greatest(lines_total - discount_amount, 0)")
    audited = orders.join(line_totals, "order_id").select(
        "order_id",
        "total_amount",
        amount(expected_total).alias("expected_total"),
        amount(F.col("total_amount") - expected_total).alias("difference"),
        "bad_lines",
    )
    return audited.filter((F.abs("difference") > tolerance) | (F.col("bad_lines") > 0))


def date_sequence_audit(
    users: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    term_days: int = PAYMENT_TERM_DAYS,
) -> DataFrame:
    """Find orders dated before signup, and payments dated before their order or more than `term_days` after it."""
    early_orders = (
        lookup_join(orders, users.select("user_id", "signup_date"), "user_id")
        .filter("order_date < signup_date")
        .selectExpr(
            "'order_before_signup' AS finding",
            "order_id AS row_key",
            "user_id",
            "datediff(signup_date, order_date) AS gap_days",
        )
    )
    early_or_late_payments = (
        lookup_join(
            payments, orders.select("order_id", "user_id", "order_date"), "order_id"
        )
        .withColumn("delay", F.datediff("payment_date", "order_date"))
        .filter(~F.col("delay").between(0, term_days))
        .selectExpr(
            "if(delay < 0, 'payment_before_order', 'payment_late') AS finding",
            "payment_id AS row_key",
            "user_id",
            "abs(delay) AS gap_days",
        )
    )
    return early_orders.unionByName(early_or_late_payments)


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find successful payments with the same order, amount and transaction reference as an earlier one."""
    dedup_keys = ["order_id", "amount", "transaction_reference"]
    successful_payments = payments.filter(F.col("status") == SUCCEEDED)
    earliest_payment = F.min(
        F.struct(F.isnull("payment_date"), "payment_date", "payment_id")
    )
    duplicates = (
        successful_payments.groupBy(*dedup_keys)
        .agg(earliest_payment.alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        lookup_join(successful_payments, duplicates, dedup_keys)
        .filter("payment_id != original.payment_id")
        .selectExpr(
            "payment_id",
            "original.payment_id AS original_payment_id",
            "order_id",
            "amount",
            "datediff(payment_date, original.payment_date) AS days_after",
        )
    )
