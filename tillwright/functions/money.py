"""Exact monetary arithmetic. Sums use integer cents because floating-point sums depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_LIMIT = 1e10
DISCOUNT_LIMIT = 100.0


def to_hundredths(value: Column, limit: float = PRICE_LIMIT) -> Column:
    """Round a double half up to integer hundredths; null unless it is finite and its magnitude is below ``limit``."""
    nearest = F.rint(value * 100)
    # Casting to decimal goes through a string, so only do it for values with more than two decimal places.
    via_decimal = (value.cast("decimal(18,2)") * 100).cast("long")
    rounded = F.when(nearest / 100 == value, nearest.cast("long")).otherwise(
        via_decimal
    )
    return F.when(F.abs(value) < limit, rounded)


def price(value: Column) -> Column:
    """Convert a double to an exact decimal amount, or null if it is not a valid price."""
    return to_hundredths(value).cast("decimal(14,0)") * F.expr("0.01")


def apply_discount(list_price: Column, discount: Column) -> Column:
    """Compute ``list_price * (1 - discount)`` as an exact decimal, first rounding both inputs to two places."""
    scaled_price = to_hundredths(list_price) * (
        100 - to_hundredths(discount, DISCOUNT_LIMIT)
    )
    return scaled_price.cast("decimal(17,0)") * F.expr("0.0001")


def to_cents(amount_col: str) -> Column:
    """Convert a ``decimal(12,2)`` column to integer cents, which Spark sums as longs instead of big integers."""
    return (F.col(amount_col) * 100).cast("long")


def sum_cents(value: Column | str) -> Column:
    """Sum a column of cents exactly and convert to currency units; null if there are no non-null values."""
    return F.sum(value) / 100


def sum_cents_or_zero(value: Column | str) -> Column:
    """Sum a column of cents exactly and convert to currency units; 0 if there are no non-null values."""
    return F.zeroifnull(sum_cents(value))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)
