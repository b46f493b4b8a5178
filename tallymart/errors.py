"""Exceptions raised for missing or invalid job input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MartError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingInput(MartError):
    """A required file, directory or table is missing or empty."""


class IncompleteTable(MartError):
    """A table's directory exists, but the job that wrote it did not finish."""


class ContractViolation(MartError):
    """A table violates its data contract by missing a required column or containing invalid values."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ContractViolation`` listing any required columns that are missing."""
    existing = set(df.columns)
    missing = [column for column in columns if column not in existing]
    if missing:
        raise ContractViolation(
            f"{table_name}: missing required columns {', '.join(missing)}"
        )
