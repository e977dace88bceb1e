"""Exact money arithmetic.

Floating-point sums depend on task completion order, and 64-bit integer cents can overflow on a
large lake. Amounts are therefore represented as cents in a 38-digit decimal, which supports
prices with up to eight decimal places. Only final results are rounded and cast to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

CENTS_TYPE = DecimalType(38, 6)


def round_money(amount: Column) -> Column:
    """Round to two decimal places by scaling to cents and rounding half to even."""
    return rint(amount * 100) / 100


def line_total_cents(
    quantity: Column | str = "quantity", price: str = "price"
) -> Column:
    """Return quantity times price in cents, or null if either is null.

    Supports prices with up to eight decimal places.
    """
    price_col = col(price)
    # Casting a double to a decimal goes through a string, so avoid it for whole-cent prices.
    whole_cents = rint(price_col * 100).cast("bigint").cast(DecimalType(18, 0))
    fractional_cents = (price_col.cast(DecimalType(24, 8)) * 100).cast(
        DecimalType(24, 6)
    )
    price_cents = when(price_col != round_money(price_col), fractional_cents).otherwise(
        whole_cents
    )
    quantity_col = col(quantity) if isinstance(quantity, str) else quantity
    return quantity_col.cast(DecimalType(19, 0)) * price_cents


def total(amount: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def from_cents(cents: Column) -> Column:
    """Convert cents to a currency amount as a double, rounded half to even to the nearest cent."""
    return (bround(cents) / 100).cast("double")


def divide_cents(cents: Column, count: Column) -> Column:
    """Return `cents / count` rounded half to even to the nearest cent, or null if `count` is 0.

    Rounding is based on the remainder. Spark keeps only six decimal places of a decimal quotient,
    so rounding the quotient would cause double-rounding errors in groups with millions of rows.
    """
    divisor = nullif(count, lit(0))
    remainder = pmod(cents, divisor)
    floor_quotient = ((cents - remainder) / divisor).cast(CENTS_TYPE)
    twice_remainder = remainder * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (floor_quotient % 2 != 0)
    )
    return floor_quotient + should_round_up.cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
