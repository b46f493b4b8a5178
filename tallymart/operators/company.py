"""Company-wide KPIs. Windows are unpartitioned because their input has only one row per month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.errors import MissingInput
from tallymart.functions.dates import month_start
from tallymart.functions.measures import TRADING_AMOUNTS, build_measures
from tallymart.functions.numbers import to_decimal, growth_rate, divide_or_zero
from tallymart.functions.ratios import build_ratios


def company_monthly_kpis(lines: DataFrame) -> DataFrame:
    """Compute monthly orders, customers, gross and net sales, returns, margin, growth and average order value."""
    monthly_totals = lines.groupBy("year_month").agg(
        *build_measures("orders", customers="buyers", **TRADING_AMOUNTS)
    )
    return compute_kpis_from_monthly_totals(monthly_totals)


def compute_kpis_from_monthly_totals(monthly_totals: DataFrame) -> DataFrame:
    """Derive the monthly KPI table from unrounded totals. Growth is relative to the previous month with activity."""
    derived_columns = {
        "period": month_start("year_month"),
        "net_sales_mom": F.zeroifnull(
            growth_rate("net_sales", Window.orderBy("year_month"))
        ),
        **build_ratios("aov", "gross_margin_pct", "return_rate_value"),
    }
    return tables.COMPANY_MONTHLY_KPIS.shape(
        monthly_totals.withColumns(derived_columns)
    )


def revenue_monthly(lines: DataFrame) -> DataFrame:
    """Build the monthly gross-to-net bridge for revenue and cost. Every return line counts as a deduction."""
    monthly_totals = lines.groupBy("year_month").agg(
        *build_measures("orders", "credit_notes", "cogs_sales", sales_gross="gmv"),
        *build_measures(
            returns_gross="gross_return_value", cogs_returns="gross_return_cogs"
        ),
    )
    gross_to_net = monthly_totals.selectExpr(
        "*",
        "sales_gross - returns_gross AS net_sales",
        "cogs_sales - cogs_returns AS net_cogs",
        "(sales_gross - returns_gross) - (cogs_sales - cogs_returns) AS gross_profit",
    )
    derived_columns = {
        "period": month_start("year_month"),
        "margin_pct": divide_or_zero("gross_profit", "net_sales"),
        "return_rate_pct": divide_or_zero("returns_gross", "sales_gross"),
    }
    return tables.REVENUE_MONTHLY.shape(gross_to_net.withColumns(derived_columns))


def build_executive_summary(monthly_kpis: DataFrame) -> DataFrame:
    """Sum the monthly KPIs, as reported, into one row. ``customers`` therefore counts customer-months."""
    if monthly_kpis.isEmpty():
        raise MissingInput(
            "company_monthly_kpis is empty, so there is nothing to summarise"
        )
    amount_columns = (
        "items_sold",
        "gmv",
        "returns_value",
        "net_sales",
        "cogs_net",
        "gp_net",
    )
    summary = monthly_kpis.agg(
        F.min("year_month").alias("first_period"),
        F.max("year_month").alias("last_period"),
        F.count("*").alias("months"),
        *(F.sum(name).alias(name) for name in ("orders", "customers")),
        *(F.sum(to_decimal(name)).alias(name) for name in amount_columns),
    )
    return tables.EXECUTIVE_SUMMARY.shape(
        summary.withColumns(build_ratios("gross_margin_pct"))
    )
