"""Exact arithmetic for money and rates."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendscope.schemas import PERCENT, RATIO, TOTAL


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def format_money(amount: Column | str) -> Column:
    """Format an amount with comma thousands separators and two decimal places."""
    return F.format_number(amount, 2)


def divide_and_round(
    dividend: Column, count: Column, result_type: DecimalType
) -> Column:
    """Return ``dividend / count`` rounded half away from zero, or null if ``count`` is 0.

    Decimal division already rounds its result, so rounding again gives the wrong answer for values
    just below a midpoint. Integer division avoids this double rounding.
    """
    scaled_dividend = dividend.cast(TOTAL) * 10**result_type.scale
    divisor = F.when(count != 0, count)
    rounded = F.call_function(
        "div",
        scaled_dividend * 2 + F.when(dividend < 0, -divisor).otherwise(divisor),
        divisor * 2,
    )
    return (rounded * F.lit(Decimal(1).scaleb(-result_type.scale))).cast(result_type)


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0."""
    return divide_and_round(count * 100, total, PERCENT)


def ratio_or_zero(count: Column, total: Column) -> Column:
    """Return ``count / total`` to four decimal places, or 0 if ``total`` is 0."""
    return F.coalesce(divide_and_round(count, total, RATIO), F.lit(0).cast(RATIO))


def floor_fraction(count: int, fraction: float) -> int:
    """Compute ``floor(fraction * count)`` exactly: 0.35 of 180 is 63, whereas float arithmetic gives 62."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return math.floor(Fraction(str(fraction)) * count)
