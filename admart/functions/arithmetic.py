"""Exact sums and null-safe ratios.

Monetary amounts are summed as decimals, so totals do not depend on row order or partitioning.
They are cast to double only for division or output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide, when

from admart.functions.columns import ColumnOrName, as_column

MONEY_TOTAL = "decimal(28,4)"
UNITS_PER_CURRENCY = 10_000


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a null operand or a zero denominator."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_money_decimal(amount: ColumnOrName) -> Column:
    """Cast an amount that was published as a double back to a decimal."""
    return as_column(amount).cast(MONEY_TOTAL)


def to_money_units(amount: ColumnOrName) -> Column:
    """Convert an amount to a whole number of ten-thousandths, which a double represents exactly."""
    return (to_money_decimal(amount) * UNITS_PER_CURRENCY).cast("double")


def comparable_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide like `safe_divide`, but return identical doubles for equal fractions.

    In floating point, 0.3 / 3 is less than 0.1 / 1. Use this when ranking ratios or checking for
    ties: both operands are scaled to integers first, so only the quotient has rounding error.
    """
    return try_divide(to_money_units(numerator), to_money_units(denominator))


def sums(*names: str) -> list[Column]:
    """Sum each column, keeping its name. Empty or all-null input gives null (unreported), not 0."""
    return [F.sum(name).alias(name) for name in names]


def sums_or_zero(*names: str) -> list[Column]:
    """Sum each column, keeping its name and treating nulls as 0."""
    return [coalesce_zero(F.sum(name)).alias(name) for name in names]


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum a value over the rows matching a condition, returning null if none match."""
    return F.sum(when(condition, as_column(value)))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range [low, high]. The value must not be null."""
    return least(greatest(value, lit(low)), lit(high))
