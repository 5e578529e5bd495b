"""Exact arithmetic on quantities, prices and amounts.

Spark reduces the decimal scale when a result needs more than 38 digits of precision, so every sum
and product is cast back to `decimal(28,8)` before reuse. Values of 10^20 or more overflow to null
so that a single bad entry cannot fail the whole run; the jobs report these overflows.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallyworth.functions.columns import ColumnOrName, column
from tallyworth.schemas import AMOUNT


def as_amount(value: ColumnOrName) -> Column:
    """Cast `value` to 8 decimal places, rounding half away from zero; null on overflow."""
    return column(value).try_cast(AMOUNT.simpleString())


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_null(value: ColumnOrName) -> Column:
    """Sum a group, returning null if it has no non-null values."""
    return as_amount(F.sum(value))


def total(value: ColumnOrName) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return as_amount(zero_if_null(F.sum(value)))


def running_total(value: ColumnOrName, window: WindowSpec) -> Column:
    """Sum over a window, returning 0 before the first non-null value."""
    return as_amount(zero_if_null(F.sum(value).over(window)))


def market_value(qty: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply a quantity by a price or price difference; null if either is null."""
    # With these precisions Spark rounds the product directly to scale 8. Lower precisions would
    # cause double rounding, and higher ones would lose a decimal place.
    product = column(qty).try_cast("decimal(27,8)") * column(unit_price).cast(
        "decimal(18,8)"
    )
    return as_amount(product)


def multiply_amount(amount: ColumnOrName, multiplier: ColumnOrName) -> Column:
    """Multiply an amount by an integer. Without the cast, Spark would reduce the scale to 7."""
    return as_amount(column(amount).try_cast("decimal(27,8)") * column(multiplier))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )
