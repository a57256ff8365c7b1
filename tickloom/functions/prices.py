"""Predicates, conversions and formatting for prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PRICE = "decimal(38,10)"


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def change_direction(change: Column) -> Column:
    """Return 'up', 'down' or 'flat' based on the sign of ``change``, propagating nulls."""
    return F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")


def to_decimal_price(price: Column) -> Column:
    """Convert a double to its shortest decimal form, rounded HALF_UP to scale 10; null if not representable."""
    # Before Java 19, very large doubles can be formatted with more digits than are needed to round-trip.
    candidates = [F.format_string(f"%.{digits - 1}e", price) for digits in (15, 16, 17)]
    shortest = F.coalesce(
        *[F.when(text.cast("double") == price, text) for text in candidates]
    )
    return F.when(F.abs(price) < 1e15, price.try_cast(DECIMAL_PRICE)).when(
        is_finite(price), shortest.try_cast(DECIMAL_PRICE)
    )


def decimal_difference(left: Column, right: Column) -> Column:
    """Compute ``left - right`` for decimal prices, preserving all ten decimal places.

    At maximum precision Spark reduces the scale by one to allow for a carry, so the operands
    are cast to precision 37 whenever they fit.
    """
    exact = left.try_cast("decimal(37,10)") - right.try_cast("decimal(37,10)")
    return F.coalesce(exact, (left - right).try_cast(DECIMAL_PRICE))


def format_decimal(value: Column, scale: int) -> Column:
    """Format a decimal to ``scale`` places with HALF_EVEN rounding. Negatives that round to zero keep their sign."""
    rounded = F.bround(value, scale)
    sign_prefix = F.when((value < 0) & (rounded == 0), "-").otherwise("")
    return F.concat(sign_prefix, rounded.cast("string"))
