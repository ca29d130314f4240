"""Monetary measures and ratios. Amounts stay decimal, and nulls are never implicitly converted to zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(22,2)"
WIDE_MONEY_TOTAL = "decimal(23,2)"


def item_total() -> Column:
    """Return an item's price plus freight, or null if either is null."""
    return F.col("price") + F.col("freight_value")


def unit_measure() -> Column:
    """Return a constant 1 per fact row, so that tools limited to sums can count rows."""
    return F.lit(1)


def money_sum(amount: Column | str, total_type: str = MONEY_TOTAL) -> Column:
    """Sum amounts or subtotals and cast to ``total_type``. Return null if there are no non-null values."""
    return F.sum(amount).cast(total_type)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles. Return null if ``denominator`` is zero or either input is null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
