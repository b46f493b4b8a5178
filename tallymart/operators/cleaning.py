"""Clean raw invoice lines into the transactions that every KPI is computed from.

Bronze casts types and computes line amounts, silver drops invalid lines, and the conform step quarantines
lines with a null in a column that the gold tables require.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.errors import require_columns
from tallymart.functions import text
from tallymart.functions.dates import format_month
from tallymart.functions.numbers import MAX_EXACT_SUM, finite_or_null, round_to
from tallymart.functions.parsing import parse_date, parse_number

NUMERIC_COLUMNS = ("quantity", "unit_price", "margin_pct", "unit_cost")
TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "customer_id", "country")

# Raw input fails validation if any of these columns is missing.
REQUIRED_RAW_COLUMNS = ("invoice_date", *NUMERIC_COLUMNS)
# A transaction with a null in any of these columns is quarantined.
NON_NULL_COLUMNS = (
    "invoice_no",
    "stock_code",
    "invoice_date",
    "unit_price",
    "unit_cost",
)
# Also required on transactions; cleaning populates them wherever the columns above are non-null.
DERIVED_COLUMNS = (
    "quantity",
    "sales",
    "cogs",
    "gross_profit",
    "is_return",
    "year_month",
)


def enrich_lines(raw_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build bronze lines: cast types safely, round prices to cents, and add signed sales, cost and profit.

    No line is dropped. Unparseable and non-finite values become null, and a missing text column or
    ``line_seq`` is filled with nulls. Unknown columns are dropped unless listed in ``keep``.
    """
    require_columns(raw_lines, REQUIRED_RAW_COLUMNS, "raw lines")
    is_string = {name: dtype == "string" for name, dtype in raw_lines.dtypes}
    typed_columns = {
        name: text.empty_to_null(F.col(name).cast("string")) for name in TEXT_COLUMNS
    }
    for name in NUMERIC_COLUMNS:
        typed_columns[name] = (
            parse_number(name)
            if is_string[name]
            else finite_or_null(F.col(name).cast("double"))
        )
    typed_columns["invoice_date"] = (
        parse_date("invoice_date")
        if is_string["invoice_date"]
        else F.to_date("invoice_date")
    )
    typed_columns["line_seq"] = F.col("line_seq").cast("long")

    lines = (
        tables.INVOICE_LINES.pad(raw_lines)
        .withColumns(typed_columns)
        .withColumns(
            {
                name: round_to(name, 2)
                for name in ("unit_price", "margin_pct", "unit_cost")
            }
        )
        .transform(with_amounts)
        .withColumns(
            {
                "is_return": is_return(),
                "gross_margin_pct": F.try_divide("gross_profit", "sales"),
            }
        )
    )
    return lines.select(*tables.BRONZE_LINES.columns, *keep)


def with_amounts(lines: DataFrame) -> DataFrame:
    """Compute ``sales``, ``cogs`` and ``gross_profit`` from quantity, price and cost."""
    sales = F.expr("quantity * unit_price")
    cogs = F.expr("quantity * unit_cost")
    return lines.withColumns(
        {"sales": sales, "cogs": cogs, "gross_profit": sales - cogs}
    )


def is_return() -> Column:
    """Flag a line as a return when its quantity is negative, regardless of its invoice number."""
    return F.expr("coalesce(quantity < 0, false)")


def invalid_sale_rules() -> dict[str, Column]:
    """Return the rules that flag invalid bronze sale lines. Returns are valid at any price, as write-offs cost 0."""
    return {
        "price_not_positive": F.expr("quantity > 0 AND unit_price <= 0"),
        "cost_negative": F.expr("quantity > 0 AND unit_cost < 0"),
    }


def is_invalid_sale() -> Column:
    """Flag lines that match any of :func:`invalid_sale_rules`. A null price or cost does not trigger a rule."""
    return F.coalesce(reduce(or_, invalid_sale_rules().values()), F.lit(False))


def build_silver_transactions(bronze_lines: DataFrame) -> DataFrame:
    """Build silver transactions: drop null or zero quantities and invalid sales, and normalise the keys."""
    valid_lines = with_normalized_keys(
        bronze_lines.filter((F.col("quantity") != 0) & ~is_invalid_sale())
    )
    return valid_lines.withColumns(
        {"is_sale": ~F.col("is_return"), "year_month": format_month("invoice_date")}
    )


def conform_transactions(transactions: DataFrame) -> DataFrame:
    """Prepare silver transactions for gold: drop lines with nulls in required columns and default the country."""
    require_columns(transactions, (*NON_NULL_COLUMNS, *DERIVED_COLUMNS), "transactions")
    complete_lines = transactions.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in NON_NULL_COLUMNS)
    )
    return tables.TRANSACTIONS_BASE.pad(complete_lines).withColumn(
        "country", text.country_or_default("country")
    )


def get_quarantined_transactions(transactions: DataFrame) -> DataFrame:
    """Return the silver transactions that fail a not-null check, listing every failure in ``reasons``."""
    rules = _quarantine_rules()
    return transactions.filter(reduce(or_, rules.values())).withColumn(
        "reasons", text.all_matching_labels(rules)
    )


def clean_lines(raw_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the bronze, silver and conform steps to batch or streaming raw lines."""
    return with_amount_overflow_check(
        conform_transactions(build_silver_lines(raw_lines, keep))
    )


def with_amount_overflow_check(lines: DataFrame) -> DataFrame:
    """Add a check that fails any job using an amount too large to sum, with an error identifying the line."""

    def check_overflow(name: str) -> Column:
        message = (
            f"invoice %s, product %s, on %s: {name} of %s is too large to be added up"
        )
        error_expr = f"raise_error(format_string('{message}', invoice_no, stock_code, string(invoice_date), {name}))"
        return F.expr(f"if(abs({name}) > {MAX_EXACT_SUM}D, {error_expr}, {name})")

    return lines.withColumns(
        {name: check_overflow(name) for name in ("quantity", "sales", "cogs")}
    )


def build_silver_lines(raw_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the bronze and silver steps to raw lines."""
    validate_required_columns(raw_lines)
    return build_silver_transactions(enrich_lines(raw_lines, keep))


def validate_required_columns(raw_lines: DataFrame) -> None:
    """Raise if a required column is missing, rather than quarantining every line."""
    require_columns(
        raw_lines,
        dict.fromkeys((*REQUIRED_RAW_COLUMNS, *NON_NULL_COLUMNS)),
        "raw lines",
    )


def get_rejected_lines(raw_lines: DataFrame) -> DataFrame:
    """Return every raw line that does not reach gold, with its rejection ``stage`` and first ``reason``.

    The ``raw`` struct holds the original input record.
    """
    drop_rules = {
        "quantity_null": F.isnull("quantity"),
        "quantity_zero": F.col("quantity") == 0,
    }
    drop_rules |= invalid_sale_rules()
    quarantine_rules = _quarantine_rules() | {
        "stock_code_null": F.isnull(text.trim_to_null("stock_code"))
    }
    return (
        enrich_lines(raw_lines.withColumn("raw", F.struct("*")), keep=["raw"])
        .withColumn("reason", text.first_matching_label(drop_rules | quarantine_rules))
        .filter("reason IS NOT NULL")
        .withColumn(
            "stage",
            F.when(F.col("reason").isin(*drop_rules), "dropped").otherwise(
                "quarantined"
            ),
        )
        .select(
            "line_seq",
            "stage",
            "reason",
            "invoice_no",
            "stock_code",
            "invoice_date",
            "sales",
            "raw",
        )
    )


def with_normalized_keys(lines: DataFrame) -> DataFrame:
    """Normalise stock code, description and customer id so that variants of the same value group together."""
    normalized_columns = {
        "stock_code": text.normalize_stock_code("stock_code"),
        "description": text.trim_to_null("description"),
        "customer_id": text.normalize_customer_id("customer_id"),
    }
    return lines.withColumns(normalized_columns)


def _quarantine_rules() -> dict[str, Column]:
    return {f"{name}_null": F.isnull(name) for name in NON_NULL_COLUMNS}
