"""Exact money arithmetic.

Amounts are summed as 64-bit integer cents, which is about twice as fast as wide decimals and
covers the full range of the output type. Quotients are rounded once, half away from zero;
Spark's decimal division would round them twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, rint, when
from pyspark.sql.types import DecimalType

from shelfwise.functions.columns import ColumnOrName, as_column

MONEY = DecimalType(18, 2)
_WIDE_DECIMAL = DecimalType(28, 2)


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the ``MONEY`` output type, rounding half away from zero."""
    return as_column(amount).cast(MONEY)


def to_cents(price: ColumnOrName) -> Column:
    """Convert a decimal with scale 2 and precision up to 14 to integer cents.

    A double represents any such price to within a small fraction of a cent, so the rounded result
    is exact. This avoids a BigDecimal multiplication per row.
    """
    return rint(as_column(price).cast("double") * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    return to_money(as_column(cents) * lit(Decimal("0.01")))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient truncated towards zero, or null if the divisor is 0."""
    divisor = as_column(divisor)
    return call_function("div", as_column(dividend), when(divisor != 0, divisor))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact quotient rounded to two decimal places, or null if the divisor is 0."""
    return _scaled_ratio(dividend, divisor, 1)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the exact percentage rounded to two decimal places, or null if the total is 0."""
    return _scaled_ratio(part, total, 100)


def _scaled_ratio(dividend: ColumnOrName, divisor: ColumnOrName, factor: int) -> Column:
    # Rounding depends only on the third decimal place, so later digits can be truncated.
    thousandths = integer_divide(
        as_column(dividend).cast(_WIDE_DECIMAL) * (1000 * factor), divisor
    )
    return to_money(thousandths * lit(Decimal("0.001")))
