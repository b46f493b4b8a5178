"""Time-based train/test split helpers that prevent data leakage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 90


def get_max_date(df: DataFrame, column: str = "invoice_date") -> date:
    """Return the latest date in a column. Empty input gets an arbitrary default, as no rows are compared with it."""
    return df.agg(F.max(column)).first()[0] or date(2000, 1, 1)


def get_holdout_cutoff(sales: DataFrame) -> date:
    """Return the last training date that leaves one full horizon of sales as the holdout set."""
    return get_max_date(sales) - timedelta(days=HORIZON_DAYS)
