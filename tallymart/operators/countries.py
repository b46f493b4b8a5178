"""KPIs per country. Windows run over country-month or country aggregates, never over individual lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.functions.dates import explode_months, month_start
from tallymart.functions.measures import TRADING_AMOUNTS, build_measures
from tallymart.functions.numbers import (
    clip_at_zero,
    growth_rate,
    divide_or_zero,
    share_of_total,
    with_doubles,
)
from tallymart.functions.ratios import build_ratios
from tallymart.scaling.joins import join_summary
from tallymart.scaling.staging import materialize


def compute_country_monthly_kpis(lines: DataFrame) -> DataFrame:
    """Compute the company KPIs, unit and value return rates, and share of monthly net sales per country and month."""
    return compute_kpis_from_country_totals(aggregate_country_monthly_totals(lines))


def aggregate_country_monthly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate exact, unrounded measures per country and month. Each month depends only on its own lines."""
    return lines.groupBy("year_month", "country").agg(
        *build_measures(
            "orders", "return_units_abs", customers="buyers", **TRADING_AMOUNTS
        )
    )


def compute_kpis_from_country_totals(monthly_totals: DataFrame) -> DataFrame:
    """Derive the monthly country table from the result of :func:`aggregate_country_monthly_totals`."""
    derived_columns = {
        "period": month_start("year_month"),
        "net_sales_share": divide_or_zero(
            "net_sales", F.sum("net_sales").over(Window.partitionBy("year_month"))
        ),
        "net_sales_mom": F.zeroifnull(
            growth_rate(
                "net_sales", Window.partitionBy("country").orderBy("year_month")
            )
        ),
        "return_rate_units": divide_or_zero("return_units_abs", "items_sold"),
        **build_ratios("aov", "gross_margin_pct", "return_rate_value"),
    }
    return tables.COUNTRY_MONTHLY_KPIS.shape(
        monthly_totals.withColumns(derived_columns)
    )


def country_kpis(lines: DataFrame) -> DataFrame:
    """Compute lifetime KPIs per country. A country with negative net sales gets a zero share of the total."""
    country_totals = materialize(
        lines.groupBy("country").agg(
            *build_measures(
                "first_period",
                "last_period",
                "orders",
                "buyers",
                "return_units_abs",
                **TRADING_AMOUNTS,
            )
        )
    )
    clipped_net_sales = clip_at_zero("net_sales")
    share = divide_or_zero(
        clipped_net_sales, country_totals.agg(F.sum(clipped_net_sales)).scalar()
    )
    derived_columns = {
        "net_sales_share_total": share,
        **build_ratios("gross_margin_pct"),
    }
    return tables.COUNTRY_KPIS.shape(country_totals.withColumns(derived_columns))


def compute_country_year_over_year(lines: DataFrame) -> DataFrame:
    """Compare each country's monthly and year-to-date net sales with the prior year, zero-filling missing months."""
    monthly_totals = materialize(
        lines.groupBy("country", F.trunc("invoice_date", "month").alias("period")).agg(
            *build_measures("net_sales")
        )
    )
    month_ranges = join_summary(
        monthly_totals.groupBy("country").agg(F.min("period").alias("first_month")),
        monthly_totals.agg(F.max("period").alias("last_month")),
    )
    month_spine = month_ranges.select(
        "country", explode_months("first_month", "last_month").alias("period")
    )
    country_window = Window.partitionBy("country").orderBy("period")
    ytd_window = Window.partitionBy("country", F.year("period")).orderBy("period")
    return with_doubles(
        month_spine.join(monthly_totals, ["country", "period"], "left")
        .withColumn("net_sales", F.zeroifnull("net_sales"))
        .withColumn("ytd_net_sales", F.sum("net_sales").over(ytd_window))
        .withColumns(
            {
                f"prior_{name}": F.lag(name, 12).over(country_window)
                for name in ("net_sales", "ytd_net_sales")
            }
        )
        .withColumn(
            "net_sales_yoy",
            share_of_total(F.expr("net_sales - prior_net_sales"), "prior_net_sales"),
        )
    )
