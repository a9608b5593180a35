"""Exact monetary arithmetic. Amounts use decimal types from source to report."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
# Wide enough for the maximum price times the maximum 32-bit quantity.
REVENUE_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")


def sale_revenue() -> Column:
    """Return ``quantity * unit_price``, rounded half away from zero to the nearest cent."""
    return (F.col("quantity") * F.col("unit_price")).cast(REVENUE_TYPE)


def total(amount: Column | str) -> Column:
    """Return the sum of ``amount``, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the sum of ``amount``, or zero if there are no non-null values."""
    return F.coalesce(total(amount), F.lit(0).cast(TOTAL_TYPE))


def mean_amount(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded half away from zero to the nearest cent, or null if ``count`` is zero.

    Spark implicitly rounds decimal quotients, so 0.0049999 can round to 0.005 and then to a whole cent.
    Multiplying back by ``count`` detects this double rounding so that it can be corrected.
    """
    rounded = F.try_divide(amount, count).cast("decimal(34,2)")
    has_rounding_error = (F.abs(rounded) - F.lit(CENT / 2)) * count > F.abs(amount)
    return (
        rounded - F.when(~has_rounding_error, 0).when(amount > 0, CENT).otherwise(-CENT)
    ).cast(TOTAL_TYPE)


def is_multiple_of(value: Column, step: Decimal | int) -> Column:
    """Return whether ``value`` is an exact multiple of ``step``."""
    _, digits, exponent = Decimal(step).normalize().as_tuple()
    if digits == (1,) and exponent <= 0:
        # Rounding a decimal is several times faster than taking its remainder.
        return F.round(value, -exponent) == value
    return value % F.lit(step) == 0
