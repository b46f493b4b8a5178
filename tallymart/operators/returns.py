"""Return totals and rates. Each return line contributes its absolute amounts to the month of the return."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.functions.dates import month_start
from tallymart.functions.measures import RETURN_CONDITION, build_measures
from tallymart.functions.ratios import build_ratios
from tallymart.operators.documents import aggregate_by_document
from tallymart.scaling.ranking import compute_mode


def aggregate_returns_by_invoice(lines: DataFrame) -> DataFrame:
    """Aggregate returned units, value and cost per credit note."""
    credit_notes = aggregate_by_document(
        lines.filter(RETURN_CONDITION),
        *build_measures(items_distinct="products"),
        *_return_measures()
    )
    return tables.RETURNS_INVOICES.shape(
        credit_notes.withColumn("period", F.trunc("invoice_date", "month"))
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Aggregate sales and returns per product, with the dates of its first and last return."""
    products = _aggregate_sales_and_returns(
        lines, "stock_code", "first_return", "last_return"
    )
    descriptions = compute_mode(lines, ["stock_code"], "description", "description")
    return tables.RETURNS_BY_PRODUCT.shape(
        products.join(descriptions, "stock_code", "left")
    )


def aggregate_returns_by_country(lines: DataFrame) -> DataFrame:
    """Aggregate sales and returns per country. A mixed invoice counts as both an order and a credit note."""
    return tables.RETURNS_BY_COUNTRY.shape(
        _aggregate_sales_and_returns(
            lines, "country", "orders", "buyers", "credit_notes"
        )
    )


def aggregate_returns_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate sales and returns per month."""
    monthly_totals = _aggregate_sales_and_returns(
        lines, "year_month", "orders", "credit_notes"
    )
    return tables.RETURNS_MONTHLY.shape(
        monthly_totals.withColumn("period", month_start("year_month"))
    )


def _aggregate_sales_and_returns(
    lines: DataFrame, group_key: str, *extra_measures: str
) -> DataFrame:
    totals = lines.groupBy(group_key).agg(
        *build_measures("units_sold", "gmv", *extra_measures), *_return_measures()
    )
    return totals.withColumns(build_ratios("return_rate_units", "return_rate_value"))


def _return_measures() -> list[Column]:
    return build_measures(
        return_units_abs="gross_return_units",
        returns_value="gross_return_value",
        returns_cogs="gross_return_cogs",
    )
