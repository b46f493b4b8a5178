"""Rounding, safe division and sums that are independent of row order."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallymart.functions import ColumnOrName, as_column

# Amounts and quantities have four decimal places, so one fixed-point unit is 0.0001.
FIXED_POINT_SCALE = 10_000
DECIMAL_TYPE = "decimal(28,4)"
MAX_EXACT_SUM = 6e19


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def round_to(column: str, decimals: int) -> Column:
    """Round like NumPy: scale, round half to even, and scale back.

    Spark's ``round`` and ``bround`` use a double's decimal representation and give different results
    for values such as 1.015. Adding zero normalizes negative zero.
    """
    return F.expr(
        f"rint(cast({column} AS double) * 1e{decimals}D) / 1e{decimals}D + 0D"
    )


def to_fixed_point(value: ColumnOrName) -> Column:
    """Convert a value to a whole number of fixed-point units, stored as a double."""
    return F.rint(as_column(value) * float(FIXED_POINT_SCALE))


def to_decimal(value: ColumnOrName) -> Column:
    """Cast an aggregated amount to decimal so it can be re-aggregated without floating-point error."""
    return as_column(value).cast(DECIMAL_TYPE)


def exact_sum_sql(expr: str, where: str = "true") -> str:
    """Build the SQL expression for :func:`exact_sum`."""
    fixed_point = f"rint(if({where}, {expr}, NULL) * {FIXED_POINT_SCALE}D)"
    high = f"cast({fixed_point} / 65536D AS bigint)"
    low = f"cast({fixed_point} - {high} * 65536D AS bigint)"
    return f"cast(coalesce(sum({high}) * 6.5536 + sum({low}) * 0.0001, 0) AS {DECIMAL_TYPE})"


def exact_sum(expr: str, where: str = "true") -> Column:
    """Sum a SQL expression, rounded to four decimal places, over the rows matching a SQL predicate.

    The result is a decimal, 0 for empty input, and deterministic regardless of partitioning.
    Rows are summed as longs, about ten times faster than a decimal sum. Each fixed-point value is
    split at 2**16 into two longs, which raises the maximum total from 9e14 to 6e19.
    """
    return F.expr(exact_sum_sql(expr, where))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum pre-aggregated exact sums or counts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero or either operand is null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 for undefined or non-finite results. Intended for dashboard tables."""
    return F.zeroifnull(finite_or_null(safe_divide(numerator, denominator)))


def share_of_total(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total``, or null if the total is not positive."""
    return F.when(as_column(total) > 0, safe_divide(part, total))


def growth_rate(amount: str, window: WindowSpec) -> Column:
    """Return the relative change from the previous row, or null for the first row and after a zero."""
    return safe_divide(amount, F.lag(amount).over(window)) - 1


def clip_at_zero(value: ColumnOrName) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0).otherwise(value)


def with_doubles(table: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type used for output."""
    decimal_cols = [
        field.name for field in table.schema if isinstance(field.dataType, DecimalType)
    ]
    return table.withColumns(
        {name: F.col(name).cast("double") for name in decimal_cols}
    )
