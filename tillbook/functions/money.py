"""Exact monetary aggregation, with ratio and rounding helpers for reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(28,2)"
"""Data type for monetary totals. Decimal sums do not depend on how rows are partitioned."""

TOLERANCE = Decimal("0.01")
"""Maximum absolute difference at which two amounts are considered equal."""


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def amount(value: Column | str) -> Column:
    """Cast `value` to `AMOUNT_TYPE`, replacing null with zero."""
    return F.coalesce(value, F.lit(0)).cast(AMOUNT_TYPE)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows that satisfy `where`, returning zero if there are none."""
    return amount(F.sum(value if where is None else F.when(where, _to_column(value))))


def to_cents(value: Column | str) -> Column:
    """Convert a decimal amount to integer cents."""
    return (_to_column(value) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to the decimal type used for stored amounts."""
    return (_to_column(cents) * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the floating-point quotient, or null if the denominator is zero."""
    return F.try_divide(_to_column(numerator).cast("double"), denominator)


def round_half_up(value: Column, scale: int) -> Column:
    """Round half away from zero. Casting to eight decimals first removes float error caused by summation order."""
    return F.round(value.cast("decimal(36,8)"), scale).cast("double")
