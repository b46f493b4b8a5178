"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tallymart.functions import ColumnOrName, as_column


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, avoiding the implicit timestamp cast in ``date_format``."""
    return F.substring_index(as_column(date_col).cast("string"), "-", 2)


def month_start(year_month: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM`` string to the first day of that month, or null if it is invalid."""
    return F.concat(F.substring(year_month, 1, 7), F.lit("-01")).try_cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def explode_months(start: ColumnOrName, end: ColumnOrName, step: int = 1) -> Column:
    """Generate one row per month start from ``start`` to ``end`` inclusive, ``step`` months apart."""
    # Date sequences use timestamps internally and lose a month when a DST transition falls at midnight.
    offsets = F.sequence(F.lit(0), calendar_months_between(start, end), F.lit(step))
    return F.explode(F.transform(offsets, lambda offset: F.add_months(start, offset)))


def previous_distinct_date(date_col: str) -> Column:
    """Return the previous distinct date. The window is unpartitioned, so use it only on calendar-sized tables."""
    return F.max(date_col).over(
        Window.orderBy(F.unix_date(date_col)).rangeBetween(
            Window.unboundedPreceding, -1
        )
    )
