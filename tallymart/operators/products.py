"""KPIs and ABC classes per product.

``product_names`` is any table with one row per ``stock_code`` and a ``description_mode``: the product
dimension, or the result of ``dimensions.get_product_names`` or ``dimensions.deduplicate_catalog_names``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.functions.dates import month_start
from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.functions.numbers import (
    to_decimal,
    clip_at_zero,
    growth_rate,
    divide_or_zero,
    round_to,
)
from tallymart.functions.ratios import build_ratios
from tallymart.operators.documents import AMOUNT_COLUMNS
from tallymart.scaling.grouping import Aggregator, is_first_occurrence, aggregate_by_key
from tallymart.scaling.joins import join_summary, join_null_safe
from tallymart.scaling.running import assign_range_partitions, with_running_aggregates

ABC_CLASSES = ("A", "B", "C")
# Inclusive upper bounds on the cumulative share of net sales for classes A and B.
ABC_THRESHOLDS = (0.80, 0.95)

# Measures that are additive across months, and measures that are distinct counts over sale lines.
_ADDITIVE_MEASURES = (
    "units_sold",
    "gmv",
    "signed_return_units",
    "signed_return_value",
    "net_sales",
    "cogs_net",
    "gp_net",
)
_DISTINCT_COUNT_COLUMNS = {"orders": "invoice_no", "buyers": "customer_id"}


def compute_product_monthly_kpis(
    lines: DataFrame, product_names: DataFrame
) -> DataFrame:
    """Compute demand, returns, margin and growth per product and month, with the product's lifetime name."""
    return compute_monthly_kpis_from_history(
        build_product_history(lines, product_names)
    )


def product_kpis(lines: DataFrame, product_names: DataFrame) -> DataFrame:
    """Compute lifetime KPIs per product. Orders and buyers are distinct counts over the full history."""
    return compute_lifetime_kpis_from_history(
        build_product_history(lines, product_names)
    )


def build_product_history(lines: DataFrame, product_names: DataFrame) -> DataFrame:
    """Build the input to both KPI tables: :func:`aggregate_product_monthly_totals` plus names and growth."""
    month_over_month = growth_rate(
        "net_sales", Window.partitionBy("stock_code").orderBy("year_month")
    )
    return aggregate_product_monthly_totals(
        lines,
        lambda df: _join_product_names(
            df.withColumn("net_sales_mom", F.zeroifnull(month_over_month)),
            product_names,
        ),
    )


def compute_monthly_kpis_from_history(history: DataFrame) -> DataFrame:
    """Derive the monthly product table from the result of :func:`build_product_history`."""
    derived_columns = {
        "period": month_start("year_month"),
        **build_ratios(
            "aov", "gross_margin_pct", "return_rate_units", "return_rate_value"
        ),
    }
    return tables.PRODUCT_MONTHLY_KPIS.shape(
        with_absolute_returns(history).withColumns(derived_columns)
    )


def compute_lifetime_kpis_from_history(history: DataFrame) -> DataFrame:
    """Derive the lifetime product table from the result of :func:`build_product_history`."""
    products = history.groupBy("stock_code", "description_mode").agg(
        F.date_format(F.min("first_day"), "yyyy-MM").alias("first_period"),
        F.date_format(F.max("last_day"), "yyyy-MM").alias("last_period"),
        *(F.max(f"lifetime_{name}").alias(name) for name in _DISTINCT_COUNT_COLUMNS),
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
    )
    derived_columns = build_ratios(
        "gross_margin_pct", "return_rate_units", "return_rate_value"
    )
    return tables.PRODUCT_KPIS.shape(
        with_absolute_returns(products).withColumns(derived_columns)
    )


def aggregate_product_monthly_totals(
    lines: DataFrame, postprocess: Aggregator = lambda df: df
) -> DataFrame:
    """Aggregate exact sums, orders and buyers per product and month, with ``lifetime_orders`` and ``lifetime_buyers``.

    ``postprocess`` is an additional per-product transformation, applied here to avoid an extra shuffle.
    """
    group_keys = ["stock_code", "year_month"]
    aggregates = build_measures("first_day", "last_day", *_ADDITIVE_MEASURES)

    def aggregate_colocated(df: DataFrame) -> DataFrame:
        flags = {}
        for name, column in _DISTINCT_COUNT_COLUMNS.items():
            flags[name] = is_first_occurrence(
                "stock_code", column, then=["year_month"], within=["year_month"]
            )
            flags[f"lifetime_{name}"] = is_first_occurrence(
                "stock_code", column, then=["year_month"]
            )
        monthly_totals = (
            df.withColumns(flags)
            .groupBy(*group_keys)
            .agg(*aggregates, *(F.count_if(name).alias(name) for name in flags))
        )
        product_window = Window.partitionBy("stock_code")
        lifetime_counts = {
            name: F.sum(name).over(product_window)
            for name in flags
            if name not in _DISTINCT_COUNT_COLUMNS
        }
        return postprocess(monthly_totals.withColumns(lifetime_counts))

    def aggregate_distributed(df: DataFrame) -> DataFrame:
        lifetime_counts = df.groupBy("stock_code").agg(
            *build_measures(
                **{f"lifetime_{name}": name for name in _DISTINCT_COUNT_COLUMNS}
            )
        )
        return postprocess(
            join_null_safe(
                df.groupBy(*group_keys).agg(
                    *aggregates, *build_measures(*_DISTINCT_COUNT_COLUMNS)
                ),
                lifetime_counts,
                ["stock_code"],
            )
        )

    sale_id_exprs = (
        f"if({SALE_CONDITION}, {column}, NULL) AS {column}"
        for column in _DISTINCT_COUNT_COLUMNS.values()
    )
    projected = lines.selectExpr(
        *group_keys, "invoice_date", "is_return", *sale_id_exprs, *AMOUNT_COLUMNS
    )
    return aggregate_by_key(
        projected,
        "stock_code",
        aggregate_colocated,
        aggregate_distributed,
        AMOUNT_COLUMNS,
    )


def with_absolute_returns(totals: DataFrame) -> DataFrame:
    """Add the absolute values of the signed return totals."""
    return totals.withColumns(
        {
            "return_units_abs": F.abs("signed_return_units"),
            "returns_value": F.abs("signed_return_value"),
        }
    )


def compute_product_net_sales(lines: DataFrame, *period_columns: Column) -> DataFrame:
    """Compute net sales per product and optional period, rounded as in the KPI table."""
    totals = lines.groupBy(*period_columns, "stock_code").agg(
        *build_measures("net_sales")
    )
    return totals.withColumn("net_sales", round_to("net_sales", 2))


def classify_product_abc(
    products: DataFrame, thresholds: tuple[float, float] = ABC_THRESHOLDS
) -> DataFrame:
    """Classify products by cumulative share of ``net_sales``, in descending order of sales.

    The share includes the product itself, so one that alone exceeds the first threshold is not in class A.
    """
    return tables.PRODUCT_ABC.shape(_assign_abc_classes(products, [], thresholds))


def classify_product_abc_quarterly(
    lines: DataFrame, thresholds: tuple[float, float] = ABC_THRESHOLDS
) -> DataFrame:
    """Assign ABC classes per calendar quarter and add the class from the immediately preceding quarter."""
    quarterly_sales = compute_product_net_sales(
        lines, F.trunc("invoice_date", "quarter").alias("quarter_start")
    )
    product_window = Window.partitionBy("stock_code").orderBy("quarter_start")
    is_consecutive = F.lag("quarter_start").over(product_window) == F.add_months(
        "quarter_start", -3
    )
    previous_class = F.when(is_consecutive, F.lag("abc").over(product_window))
    return _assign_abc_classes(
        quarterly_sales, ["quarter_start"], thresholds
    ).withColumn("previous_abc", previous_class)


def _assign_abc_classes(
    products: DataFrame, period_columns: Sequence[str], thresholds: tuple[float, float]
) -> DataFrame:
    sort_order = [F.desc("net_sales"), F.col("stock_code")]
    contributions = products.select(
        *period_columns,
        "stock_code",
        "net_sales",
        to_decimal(clip_at_zero("net_sales")).alias("part"),
    )
    partitioned = assign_range_partitions(contributions, period_columns, sort_order)
    running_totals = with_running_aggregates(
        partitioned, period_columns, sort_order, sums={"so_far": "part"}
    )
    totals = partitioned.groupBy(*period_columns).agg(F.sum("part").alias("whole"))

    cumulative_share = divide_or_zero("so_far", "whole")
    class_a, class_b, class_c = ABC_CLASSES
    abc = (
        F.when(cumulative_share <= thresholds[0], class_a)
        .when(cumulative_share <= thresholds[1], class_b)
        .otherwise(class_c)
    )
    return join_summary(running_totals, totals, period_columns).select(
        *period_columns,
        "stock_code",
        "net_sales",
        cumulative_share.alias("cum_share_net_sales"),
        abc.alias("abc"),
    )


def _join_product_names(products: DataFrame, product_names: DataFrame) -> DataFrame:
    return products.join(
        product_names.select("stock_code", "description_mode"), "stock_code", "left"
    )
