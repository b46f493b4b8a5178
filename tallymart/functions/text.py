"""Normalization of identifiers and free text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions import ColumnOrName

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DEFAULT_COUNTRY = "Unspecified"


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return F.expr(
        f"if({_has_visible_ascii_ends_sql(column)}, {column}, nullif({_trim_sql(column)}, ''))"
    )


def normalize_stock_code(column: str) -> Column:
    """Trim and uppercase a stock code for use as a join key."""
    return F.upper(trim_to_null(column))


def normalize_customer_id(column: str) -> Column:
    """Trim a customer ID and strip the suffix spreadsheets add to numeric IDs: ``17850.0`` becomes ``17850``."""
    cleaned = (
        rf"nullif(regexp_replace({_trim_sql(column)}, r'\A([0-9]+)\.0\z', '$1'), '')"
    )
    return F.expr(
        f"if({_has_visible_ascii_ends_sql(column)} AND NOT endswith({column}, '.0'), {column}, {cleaned})"
    )


def country_or_default(column: str) -> Column:
    """Return the trimmed country, or ``DEFAULT_COUNTRY`` if it is null or blank."""
    return F.coalesce(trim_to_null(column), F.lit(DEFAULT_COUNTRY))


def first_matching_label(rules: Mapping[str, Column]) -> Column:
    """Return the label of the first matching rule, or null if none match."""
    return F.coalesce(*(F.when(condition, label) for label, condition in rules.items()))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all matching rules."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in rules.items()))
    )


def _trim_sql(column: str) -> str:
    return f"btrim({column}, '{WHITESPACE}')"


def _has_visible_ascii_ends_sql(column: str) -> str:
    """Build a predicate for visible ASCII at both ends. Most values match and can skip the slow character-set trim."""
    last_byte = f"substring(cast({column} AS binary), -1)"
    return f"{column} >= '!' AND {column} < '~' AND {last_byte} BETWEEN X'21' AND X'7E'"
