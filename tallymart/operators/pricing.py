"""Price and cost effects on sales and margin."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import format_month, previous_distinct_date
from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.functions.numbers import (
    exact_sum,
    finite_or_null,
    safe_divide,
    divide_or_zero,
    round_to,
    to_fixed_point,
    sum_or_zero,
    with_doubles,
)
from tallymart.functions.text import first_matching_label, normalize_stock_code
from tallymart.scaling.joins import join_summary, join_dimension


def compute_price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Split each month's change in gross sales into volume, price, and products gained or lost."""
    product_window = Window.partitionBy("stock_code").orderBy("period")
    products = (
        lines.filter(SALE_CONDITION)
        .groupBy("stock_code", F.trunc("invoice_date", "month").alias("period"))
        .agg(*build_measures("units_sold", "gmv"))
        .withColumn("price", safe_divide("gmv", "units_sold"))
        .withColumns(
            {
                f"last_{name}": F.lag(name).over(product_window)
                for name in ("period", "units_sold", "gmv", "price")
            }
        )
    )
    # Aggregate by month pair first, so consecutive months are identified on a small table.
    month_pairs = (
        products.groupBy("period", "last_period")
        .agg(
            F.expr("sum(gmv) AS gmv"),
            F.expr("sum(last_gmv) AS last_gmv"),
            F.expr("sum((units_sold - last_units_sold) * last_price) AS volume"),
            F.expr("sum((price - last_price) * units_sold) AS price"),
        )
        .withColumn(
            "continued", F.col("last_period") == previous_distinct_date("period")
        )
    )
    continued_sums = (
        sum_or_zero(F.when(F.col("continued"), F.col(name))).alias(f"continued_{name}")
        for name in ("gmv", "last_gmv", "volume", "price")
    )
    return with_doubles(
        month_pairs.groupBy("period")
        .agg(F.sum("gmv").alias("gmv"), *continued_sums)
        .withColumn("previous_gmv", F.lag("gmv").over(Window.orderBy("period")))
        .filter("previous_gmv IS NOT NULL")
        .selectExpr(
            "period",
            "previous_gmv",
            "continued_volume AS volume_effect",
            "continued_price AS price_effect",
            "gmv - continued_gmv AS gained",
            "previous_gmv - continued_last_gmv AS lost",
            "gmv",
        )
    )


def find_price_outliers(
    lines: DataFrame, prices: DataFrame, factor: int = 3
) -> DataFrame:
    """Return sale lines priced more than ``factor`` times above or below their product's ``median_price``."""
    medians = prices.select("stock_code", "median_price").filter("median_price > 0")
    price = to_fixed_point("unit_price")
    median = to_fixed_point("median_price")
    direction = first_matching_label(
        {"high": price > median * factor, "low": price * factor < median}
    )
    return (
        join_dimension(
            lines.filter(SALE_CONDITION), medians, ["stock_code"], spread_by="line_seq"
        )
        .select(
            "line_seq",
            "invoice_no",
            "stock_code",
            "unit_price",
            "median_price",
            direction.alias("direction"),
            safe_divide("unit_price", "median_price").alias("price_ratio"),
            F.expr("quantity * (unit_price - median_price) AS sales_at_stake"),
        )
        .filter("direction IS NOT NULL")
    )


def estimate_price_elasticity(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a log-log least-squares regression of quantity on price to each product's sale lines."""
    observations = lines.filter(SALE_CONDITION).selectExpr(
        "stock_code", "unit_price", "ln(quantity) AS y", "ln(unit_price) AS x"
    )
    moments = observations.groupBy("stock_code").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("unit_price").alias("price_count"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.var_pop("x").alias("var_x"),
        F.var_pop("y").alias("var_y"),
        F.covar_pop("x", "y").alias("covariance"),
        F.expr("if(min(y) = max(y), min(y), NULL) AS constant_y"),
    )
    return moments.filter(f"line_count >= {min_lines} AND price_count >= 2").selectExpr(
        "stock_code",
        "line_count",
        "price_count",
        "if(constant_y IS NULL, try_divide(covariance, var_x), 0D) AS elasticity",
        "coalesce(constant_y, mean_y - try_divide(covariance, var_x) * mean_x) AS intercept",
        "if(constant_y IS NULL, try_divide(covariance * covariance, var_x * var_y), NULL) AS r_squared",
    )


def recost_product_margins(lines: DataFrame, estimates: DataFrame) -> DataFrame:
    """Restate monthly product cost and margin using the cost estimate effective on each invoice date.

    The as-of lookup is an equi-join on product and month, so each line is compared with at most one
    estimate per day of its month, regardless of the length of the product's cost history.
    """
    months = (
        lines.select("year_month")
        .distinct()
        .agg(F.collect_list("year_month").alias("months"))
    )
    first_month = format_month("valid_from")
    last_month = format_month("valid_to")
    valid_months = F.explode(
        F.filter("months", lambda month: month.between(first_month, last_month))
    )
    costs = (
        join_summary(_build_cost_validity_periods(estimates), months)
        .withColumn("year_month", valid_months)
        .drop("months")
    )

    join_keys = ["stock_code", "year_month"]
    validity_condition = "invoice_date BETWEEN valid_from AND valid_to"
    return with_doubles(
        join_dimension(
            lines,
            costs,
            join_keys,
            spread_by="line_seq",
            how="left",
            condition=validity_condition,
        )
        .groupBy(*join_keys)
        .agg(
            *build_measures("line_count"),
            F.count("estimate").alias("recosted_lines"),
            *build_measures("net_sales", "cogs_net"),
            exact_sum("quantity * coalesce(estimate, unit_cost)").alias(
                "cogs_restated"
            ),
        )
        .withColumn("gp_restated", F.expr("net_sales - cogs_restated"))
        .withColumn("margin_restated", divide_or_zero("gp_restated", "net_sales"))
    )


def _build_cost_validity_periods(estimates: DataFrame) -> DataFrame:
    """Return valid estimates with effective date ranges, keeping the latest entry per product and start date."""
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("stock_code").orderBy("valid_from")
    )
    return (
        estimates.filter(finite_or_null("unit_cost") >= 0)
        .withColumn("stock_code", normalize_stock_code("stock_code"))
        .dropna(subset=["stock_code", "valid_from"])
        .groupBy("stock_code", "valid_from")
        .agg(F.max_by(round_to("unit_cost", 2), "estimate_id").alias("estimate"))
        .withColumn(
            "valid_to",
            F.coalesce(F.date_sub(next_valid_from, 1), F.expr("DATE '9999-12-31'")),
        )
    )
