"""Report-only audits of conformed lines. Flagged lines are still included in the KPI tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.measures import RETURN_CONDITION, SALE_CONDITION

# Lines that match on these columns after cleaning are considered duplicates.
DUPLICATE_KEY_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
)


def audit_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each group of duplicate lines and the excess sales that the duplicates add."""
    return (
        lines.groupBy(*DUPLICATE_KEY_COLUMNS)
        .agg(F.min("line_seq").alias("first_line_seq"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .selectExpr(
            "first_line_seq",
            *DUPLICATE_KEY_COLUMNS,
            "copies",
            "(copies - 1) * quantity * unit_price AS excess_sales",
        )
    )


def audit_invoice_consistency(lines: DataFrame) -> DataFrame:
    """Return invoices that mix customers, countries, dates, or sales and returns, which a fact table would hide."""
    # Four distinct counts expand the input fivefold, so pre-aggregate the lines by invoice header first.
    headers = lines.groupBy("invoice_no", "customer_id", "country", "invoice_date").agg(
        F.expr(f"count_if({SALE_CONDITION}) AS sale_lines"),
        F.expr(f"count_if({RETURN_CONDITION}) AS return_lines"),
    )
    invoices = headers.groupBy("invoice_no").agg(
        F.sum("sale_lines").alias("sale_line_count"),
        F.sum("return_lines").alias("return_line_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.expr(
            "sum(if(customer_id IS NULL, sale_lines + return_lines, 0)) AS anonymous_lines"
        ),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("invoice_date").alias("invoice_days"),
        F.count_distinct(F.trunc("invoice_date", "month")).alias("invoice_months"),
    )
    return invoices.filter("""
        customers > 1 OR (customers > 0 AND anonymous_lines > 0) OR countries > 1 OR invoice_days > 1
        OR (sale_line_count > 0 AND return_line_count > 0)
        """)
