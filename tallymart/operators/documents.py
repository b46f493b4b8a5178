"""Fact tables with one row per invoice or credit note."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.functions.dates import format_month
from tallymart.functions.measures import (
    RETURN_CONDITION,
    SALE_CONDITION,
    build_measures,
)
from tallymart.functions.numbers import exact_sum
from tallymart.scaling.grouping import aggregate_by_key

AMOUNT_COLUMNS = ("quantity", "sales", "cogs", "gross_profit")
# Exact sums are split into a multiple of this value and a remainder, so each fits a double without precision loss.
_SPLIT = 2**30


def invoices_fact(transactions: DataFrame) -> DataFrame:
    """Aggregate sale lines to one row per invoice number, with its date, customer, country and totals."""
    return tables.INVOICES_FACT.shape(
        _aggregate_signed_totals(transactions.filter(SALE_CONDITION))
    )


def credit_notes_fact(transactions: DataFrame) -> DataFrame:
    """Aggregate return lines to one row per invoice number, with signed totals."""
    return tables.CREDIT_NOTES_FACT.shape(
        _aggregate_signed_totals(transactions.filter(RETURN_CONDITION))
    )


def aggregate_by_document(lines: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate lines by non-null invoice number, with the earliest date and first non-null customer and country."""
    header_aggs = [
        *build_measures(invoice_date="first_day"),
        _first_non_null("customer_id"),
        _first_non_null("country"),
    ]
    return (
        lines.filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no")
        .agg(*header_aggs, *measures)
    )


def preaggregate_lines(lines: DataFrame) -> DataFrame:
    """Pre-aggregate each document's conformed lines to the coarsest grain that non-product KPIs allow.

    The result has several times fewer rows and yields identical company, country and customer tables.
    Lines of opposite sign are grouped separately so that sums of absolute amounts stay correct.
    """
    header_columns = (
        "invoice_no",
        "invoice_date",
        "year_month",
        "customer_id",
        "country",
        "is_return",
    )
    sign_flags = map(F.expr, ("sales < 0", "cogs < 0"))
    totals = lines.groupBy(*header_columns, *sign_flags).agg(
        *(exact_sum(name).alias(name) for name in AMOUNT_COLUMNS)
    )
    remainders = F.struct(
        *(F.expr(f"double({name} % {_SPLIT}) AS {name}") for name in AMOUNT_COLUMNS)
    )
    multiples = F.struct(
        *(
            F.expr(f"({name} DIV {_SPLIT}) * {_SPLIT}D AS {name}")
            for name in AMOUNT_COLUMNS
        )
    )
    unsplit_amounts = F.struct(
        *(F.col(name).cast("double").alias(name) for name in AMOUNT_COLUMNS)
    )
    needs_split = F.greatest(*map(F.abs, AMOUNT_COLUMNS)) >= _SPLIT
    amount_parts = F.when(needs_split, F.array(remainders, multiples)).otherwise(
        F.array(unsplit_amounts)
    )
    return totals.select(*header_columns, F.inline(amount_parts))


def _aggregate_signed_totals(lines: DataFrame) -> DataFrame:
    measures = build_measures(
        items_count="products",
        qty_total="net_units",
        sales_total="net_sales",
        cogs_total="cogs_net",
        gross_profit_total="gp_net",
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return aggregate_by_document(df, *measures).withColumn(
            "year_month", format_month("invoice_date")
        )

    required_columns = (
        "invoice_no",
        "invoice_date",
        "customer_id",
        "country",
        "stock_code",
        "line_seq",
        *AMOUNT_COLUMNS,
    )
    return aggregate_by_key(
        lines.select(*required_columns),
        "invoice_no",
        aggregate_totals,
        aggregate_totals,
        AMOUNT_COLUMNS,
    )


def _first_non_null(column: str) -> Column:
    """Return the non-null value with the smallest ``line_seq``, or the smallest value if ``line_seq`` is null."""
    return F.min(F.when(F.isnotnull(column), F.struct("line_seq", column)))[
        column
    ].alias(column)
