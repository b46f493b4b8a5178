"""One-month-ahead unit demand forecasts per product.

The forecast is a product's units per company-wide sale line, exponentially smoothed over the months
since its launch, times the sale line count of the latest month with sales. Normalizing by company-wide
volume removes seasonal peaks and closures from the product's level, and works with one month of history.
The decay factor is selected by backtesting on the months before the target.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import calendar_months_between
from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.functions.numbers import divide_or_zero, with_doubles
from tallymart.learning.history import get_max_date
from tallymart.scaling.joins import join_summary
from tallymart.scaling.staging import materialize

# Candidate decay factors: a month's weight relative to the following month.
DECAYS = (0.5, 0.65, 0.8, 0.9)
BACKTEST_MONTHS = 3


def forecast_product_demand(lines: DataFrame, period: date | None = None) -> DataFrame:
    """Return forecast, actual and naive (prior-month) units for a month, by default the last complete one."""
    monthly = lines.filter(SALE_CONDITION).groupBy(
        "stock_code", F.trunc("invoice_date", "month").alias("month")
    )
    monthly = materialize(
        with_doubles(monthly.agg(*build_measures("units_sold", "line_count")))
    )
    target = (
        F.trunc(F.lit(period), "month")
        if period
        else F.add_months(F.lit(get_max_date(monthly, "month")), -1)
    )
    return _forecast_by_decay(
        monthly, target, [_select_best_decay(monthly, target)]
    ).select(
        "stock_code",
        target.alias("period"),
        "actual_units",
        "naive_units",
        F.col("forecast_0").alias("forecast_units"),
    )


def _select_best_decay(monthly: DataFrame, target: Column) -> float:
    backtests = (
        _forecast_by_decay(monthly, F.add_months(target, -lag), DECAYS)
        for lag in range(1, BACKTEST_MONTHS + 1)
    )
    error_exprs = (
        f"zeroifnull(sum(abs(forecast_{i} - actual_units)))" for i in range(len(DECAYS))
    )
    errors = reduce(DataFrame.union, backtests).selectExpr(*error_exprs).first()
    return min(zip(errors, DECAYS, strict=True))[1]


def _forecast_by_decay(
    monthly: DataFrame, target: Column, decays: Sequence[float]
) -> DataFrame:
    """Forecast each product sold before the target month, with one ``forecast_<i>`` column per decay factor."""

    def decayed_sum(column: str, decay: float) -> Column:
        return F.sum(F.expr(f"if(age > 0, {column} * power({decay}D, age), 0)"))

    with_age = monthly.withColumn("age", calendar_months_between("month", target))
    products = with_age.groupBy("stock_code").agg(
        F.max("age").alias("launch_age"),
        F.expr("sum(if(age = 0, units_sold, 0)) AS actual_units"),
        F.expr("sum(if(age = 1, units_sold, 0)) AS naive_units"),
        *(
            decayed_sum("units_sold", decay).alias(f"units_{i}")
            for i, decay in enumerate(decays)
        ),
    )
    age_window = Window.orderBy(
        "age"
    )  # Unpartitioned, but there is only one row per month.
    company_totals = (
        with_age.filter("age > 0")
        .groupBy("age")
        .agg(F.sum("line_count").alias("lines"))
    )
    exposure = company_totals.select(
        F.col("age").alias("launch_age"),
        F.first("lines").over(age_window).alias("latest_lines"),
        *(
            decayed_sum("lines", decay).over(age_window).alias(f"lines_{i}")
            for i, decay in enumerate(decays)
        ),
    )
    return join_summary(
        products.filter("launch_age > 0"), exposure, ["launch_age"]
    ).withColumns(
        {
            f"forecast_{i}": divide_or_zero(f"units_{i}", f"lines_{i}")
            * F.col("latest_lines")
            for i in range(len(decays))
        }
    )
