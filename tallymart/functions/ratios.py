"""Shared KPI ratio definitions, computed from the columns of an aggregated table."""

from pyspark.sql import Column

from tallymart.functions.numbers import divide_or_zero

# (numerator, denominator) pairs. Order value is net of returns, and either return rate can exceed 1.
RATIO_DEFINITIONS = {
    "aov": ("net_sales", "orders"),
    "gross_margin_pct": ("gp_net", "net_sales"),
    "return_rate_value": ("returns_value", "gmv"),
    "return_rate_units": ("return_units_abs", "units_sold"),
}


def build_ratios(*names: str) -> dict[str, Column]:
    """Build ratio expressions for ``withColumns``. A ratio is 0 when its denominator is 0."""
    return {name: divide_or_zero(*RATIO_DEFINITIONS[name]) for name in names}
