"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def month_label(date_col: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, a cheaper grouping key than `month_label`."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def period_number(timestamp_col: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of `period_micros` microseconds from the Unix epoch to a timestamp."""
    elapsed = F.unix_micros(timestamp_col)
    period = F.lit(period_micros)
    return F.call_function("div", elapsed - F.pmod(elapsed, period), period)


def utc_day(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_number(timestamp_col, _MICROS_PER_DAY).cast("int")
    )
