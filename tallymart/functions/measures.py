"""Shared business measure definitions for aggregating invoice lines at any grain.

Lines form a signed ledger: a return has a negative quantity and negative amounts, so a plain sum
is net of returns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.numbers import exact_sum_sql

SALE_CONDITION = "NOT is_return"
RETURN_CONDITION = "is_return"

MEASURE_DEFINITIONS = {
    # Over all lines.
    "line_count": "count(*)",
    "net_units": exact_sum_sql("quantity"),
    "net_sales": exact_sum_sql("sales"),
    "cogs_net": exact_sum_sql("cogs"),
    "gp_net": exact_sum_sql("gross_profit"),
    "first_day": "min(invoice_date)",
    "last_day": "max(invoice_date)",
    "first_period": "date_format(min(invoice_date), 'yyyy-MM')",
    "last_period": "date_format(max(invoice_date), 'yyyy-MM')",
    "products": "count(DISTINCT stock_code)",
    # Over sale lines.
    "orders": f"count(DISTINCT if({SALE_CONDITION}, invoice_no, NULL))",
    "buyers": f"count(DISTINCT if({SALE_CONDITION}, customer_id, NULL))",
    "units_sold": exact_sum_sql("quantity", SALE_CONDITION),
    "gmv": exact_sum_sql("sales", SALE_CONDITION),
    "cogs_sales": exact_sum_sql("cogs", SALE_CONDITION),
    "first_purchase": f"min(if({SALE_CONDITION}, invoice_date, NULL))",
    "last_purchase": f"max(if({SALE_CONDITION}, invoice_date, NULL))",
    # Over return lines.
    "credit_notes": f"count(DISTINCT if({RETURN_CONDITION}, invoice_no, NULL))",
    "first_return": f"min(if({RETURN_CONDITION}, invoice_date, NULL))",
    "last_return": f"max(if({RETURN_CONDITION}, invoice_date, NULL))",
    "signed_return_units": exact_sum_sql("quantity", RETURN_CONDITION),
    "signed_return_value": exact_sum_sql("sales", RETURN_CONDITION),
    # Absolute value of the sum: a return at a negative price offsets the others.
    "return_units_abs": f"abs({exact_sum_sql('quantity', RETURN_CONDITION)})",
    "returns_value": f"abs({exact_sum_sql('sales', RETURN_CONDITION)})",
    # Sum of absolute values: every return line adds to the total.
    "gross_return_units": exact_sum_sql("abs(quantity)", RETURN_CONDITION),
    "gross_return_value": exact_sum_sql("abs(sales)", RETURN_CONDITION),
    "gross_return_cogs": exact_sum_sql("abs(cogs)", RETURN_CONDITION),
}

# Maps the amount columns shared by the company, country and customer tables to their measures.
TRADING_AMOUNTS = {
    "gmv": "gmv",
    "returns_value": "returns_value",
    "net_sales": "net_sales",
    "cogs_net": "cogs_net",
    "gp_net": "gp_net",
    "items_sold": "units_sold",
}


def build_measures(*names: str, **aliases: str) -> list[Column]:
    """Build ``agg`` expressions: ``build_measures("gmv", customers="buyers")`` returns ``gmv`` and ``customers``."""
    measures_by_alias = {name: name for name in names} | aliases
    return [
        F.expr(f"{MEASURE_DEFINITIONS[measure]} AS {alias}")
        for alias, measure in measures_by_alias.items()
    ]
