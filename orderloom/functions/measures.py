"""Exact date, money and score calculations that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, trunc, try_divide

MONEY_TOTAL_TYPE = "decimal(20,2)"
IS_RATED = "review_score BETWEEN 1 AND 5"
IS_LOW_SCORE = "review_score BETWEEN 1 AND 2"


def to_calendar_date(name: str) -> Column:
    """Cast a timestamp or date column to a date."""
    return col(name).cast("date")


def days_between(start_col: str, end_col: str) -> Column:
    """Return the calendar days from `start_col` to `end_col`, ignoring the time of day."""
    return datediff(to_calendar_date(end_col), to_calendar_date(start_col))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return whole wall-clock seconds between timestamp_ntz values; null if missing or reversed."""
    return expr(f"IF({end_col} >= {start_col}, bigint({end_col} - {start_col}), NULL)")


def purchase_month() -> Column:
    """Return the first day of the order's purchase month."""
    return trunc(to_calendar_date("order_purchase_timestamp"), "month").alias(
        "purchase_month"
    )


def delivery_days() -> Column:
    """Return the calendar days from purchase to delivery, or null for an undelivered order."""
    return days_between("order_purchase_timestamp", "order_delivered_customer_date")


def days_late() -> Column:
    """Return the calendar days from estimated to actual delivery; negative if delivered early."""
    return days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )


def sum_money(name: str) -> Column:
    """Return the exact sum of an amount column, or 0 if it has no non-null values."""
    return coalesce(F.sum(name), lit(0)).cast(MONEY_TOTAL_TYPE)


def mean_score(total: Column, count: Column) -> Column:
    """Return total / count rounded half away from zero to four decimals, or null if count is 0.

    `avg` uses binary floating point even for small decimals and would round ties incorrectly.
    """
    return try_divide(total.cast("decimal(19,0)"), count).cast("decimal(7,4)")
