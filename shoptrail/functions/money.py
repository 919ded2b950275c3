"""Exact decimal arithmetic for monetary amounts and ratios.

Floating-point sums depend on the order of addition, and therefore on partitioning. Prices are
rounded to cents before summing to keep results deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nanvl, nullif, when


def nan_to_null(price: Column) -> Column:
    """Replace NaN prices with null."""
    return nanvl(price, lit(None))


def amount(price: Column) -> Column:
    """Round a raw price half up to cents for summing. Return null on NaN or overflow."""
    return price.try_cast("decimal(18,2)")


def stored_price(price: Column) -> Column:
    """Round a raw price half up to the warehouse's price type. Return null on NaN or overflow."""
    return price.try_cast("decimal(10,2)")


def has_amount(price: Column) -> Column:
    """Check that `amount(price)` is not null, using a range filter for Parquet pushdown."""
    return (price > -1e16) & (price < 1e16)


def has_stored_price(price: Column) -> Column:
    """Check that `stored_price(price)` is not null, using a range filter for Parquet pushdown."""
    return (price > -99_999_999.995) & (price < 99_999_999.995)


def sum_where(value: Column, condition: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half up to two decimal places, returning null on division by zero.

    Inputs may have up to six decimal places. Integer division avoids double rounding: decimal
    division rounds its own result, which could make a value just below a tie round up.
    """
    num = numerator.cast("decimal(32,6)")
    denom = denominator.cast("decimal(32,6)")
    divisor = nullif(F.abs(denom) * 2, lit(0))
    hundredths = call_function("div", F.abs(num) * 200 + F.abs(denom), divisor)
    sign = when((num < 0) == (denom < 0), 1).otherwise(-1)
    return ((hundredths * sign).cast("decimal(20,0)") / 100).cast("decimal(20,2)")


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, with the same rounding as `ratio`."""
    return ratio(part * 100, total)
