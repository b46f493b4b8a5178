"""Strict parsers for numbers, dates and booleans in string columns. Invalid input returns null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions import ColumnOrName, as_column
from tallymart.functions.numbers import finite_or_null

# A plain cast is too permissive: it also accepts "1d", "0x1p3", "2023" and "2023-05-18 whenever".
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_US_DATE_PATTERN = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN}) (?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double. Allows a sign, an exponent and surrounding spaces, but not commas."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date from ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(
        as_column(text).rlike(_ISO_DATE_PATTERN),
        F.substring(text, 1, 10).try_cast("date"),
    )


def parse_date(text: ColumnOrName, extra_formats: Iterable[str] = ()) -> Column:
    """Parse a date in ISO format, the spreadsheet format ``M/d/yyyy H:mm``, or any extra Spark datetime pattern."""
    fallbacks = (
        F.try_to_timestamp(text, F.lit(pattern)).cast("date")
        for pattern in extra_formats
    )
    us_date = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2").try_cast("date")
    return F.coalesce(
        parse_iso_date(text),
        F.when(as_column(text).rlike(_US_DATE_PATTERN), us_date),
        *fallbacks,
    )


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean such as ``true``, ``False``, ``1`` or ``no``."""
    return as_column(text).try_cast("boolean")
