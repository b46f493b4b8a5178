"""Precomputed views with exact distinct counts, which are non-additive and cannot be rolled up in a dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.functions.numbers import divide_or_zero, sum_or_zero, with_doubles
from tallymart.functions.ratios import build_ratios
from tallymart.operators.products import ABC_CLASSES
from tallymart.scaling.joins import join_dimension
from tallymart.scaling.staging import materialize

CUBE_DIMENSIONS = ("year_month", "country", "abc")
# Maps each distinct count measure to the sale line column it counts.
DISTINCT_COUNT_COLUMNS = {"orders": "invoice_no", "customers": "customer_id"}


def build_kpi_cube(lines: DataFrame, abc_classes: DataFrame) -> DataFrame:
    """Build a KPI cube over month, country and ABC class. A null dimension marks the total across its values.

    Lines are aggregated, and their ids deduplicated, at the finest grain before expanding into grouping sets.
    """
    classified_lines = join_dimension(
        lines,
        abc_classes.select("stock_code", "abc"),
        ["stock_code"],
        spread_by="line_seq",
    )
    amount_columns = ("gmv", "net_sales", "gp_net")
    base_totals = classified_lines.groupBy(*CUBE_DIMENSIONS).agg(
        *build_measures(*amount_columns)
    )
    amounts_cube = base_totals.cube(*CUBE_DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in amount_columns)
    )
    kpi_cube = (
        amounts_cube.unionByName(
            _build_distinct_counts_cube(classified_lines), allowMissingColumns=True
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in (*DISTINCT_COUNT_COLUMNS, *amount_columns)
            )
        )
        .selectExpr(
            *CUBE_DIMENSIONS,
            *DISTINCT_COUNT_COLUMNS,
            "gmv",
            "abs(net_sales - gmv) AS returns_value",
            "net_sales",
            "gp_net",
        )
    )
    return with_doubles(kpi_cube.withColumns(build_ratios("aov", "gross_margin_pct")))


def compute_daily_trailing_kpis(lines: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute daily net sales, plus sales, orders, customers and return rate over the trailing ``window_days``.

    Each invoice or customer contributes +1 on a sale date and -1 after ``window_days`` or on its next sale date,
    whichever comes first. The running sum of these deltas is the exact distinct count, without duplicating
    each line into every window that contains it.
    """
    daily_totals = materialize(
        lines.groupBy("invoice_date").agg(*build_measures("net_sales", "gmv"))
    )
    next_sale_date = F.lead("invoice_date").over(
        Window.partitionBy("counter", "member").orderBy("invoice_date")
    )
    daily_deltas = (
        _unpivot_distinct_ids(lines, "invoice_date")
        .distinct()
        .withColumn(
            "leaves_on",
            F.least(next_sale_date, F.date_add("invoice_date", window_days)),
        )
        .selectExpr(
            "counter",
            "stack(2, invoice_date, 1, leaves_on, -1) AS (invoice_date, step)",
        )
        .groupBy("invoice_date")
        .agg(*_sum_count_deltas())
    )
    date_spine = daily_totals.selectExpr(
        "explode(sequence(min(invoice_date), max(invoice_date))) AS invoice_date"
    )

    date_window = Window.orderBy("invoice_date")  # Safe unpartitioned: one row per day.
    net_sales, gmv = (
        F.zeroifnull(F.sum(name).over(date_window.rowsBetween(1 - window_days, 0)))
        for name in ("net_sales", "gmv")
    )
    return with_doubles(
        date_spine.join(daily_totals, "invoice_date", "left")
        .join(daily_deltas, "invoice_date", "left")
        .select(
            "invoice_date",
            F.zeroifnull("net_sales").alias("net_sales"),
            net_sales.alias(f"net_sales_{window_days}d"),
            gmv.alias(f"gmv_{window_days}d"),
            *(
                F.zeroifnull(F.sum(name).over(date_window)).alias(
                    f"{name}_{window_days}d"
                )
                for name in DISTINCT_COUNT_COLUMNS
            ),
            divide_or_zero(F.abs(net_sales - gmv), gmv).alias(
                f"return_rate_value_{window_days}d"
            ),
        )
    )


def _build_distinct_counts_cube(classified_lines: DataFrame) -> DataFrame:
    """Count distinct orders and customers per cube level. Pivoting ABC classes to flags leaves only four grouping sets."""
    dimensions = ["year_month", "country"]
    id_columns = ["counter", "member"]
    grouping_sets = [
        [*level, *id_columns]
        for level in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    flagged_ids = _unpivot_distinct_ids(classified_lines, *CUBE_DIMENSIONS).withColumns(
        {name: F.col("abc") == name for name in ABC_CLASSES}
    )
    class_flag_aggs = [F.max(name).alias(name) for name in ABC_CLASSES]
    return (
        flagged_ids.groupBy(*dimensions, *id_columns)
        .agg(*class_flag_aggs)
        .groupingSets(grouping_sets, *dimensions, *id_columns)
        .agg(*class_flag_aggs)
        .groupBy(*dimensions, "counter")
        .agg(
            F.count("*").alias("all"),
            *(F.count_if(name).alias(name) for name in ABC_CLASSES),
        )
        .unpivot([*dimensions, "counter"], ["all", *ABC_CLASSES], "abc", "step")
        .filter("step > 0")
        .groupBy(*dimensions, F.nullif("abc", F.lit("all")).alias("abc"))
        .agg(*_sum_count_deltas())
    )


def _unpivot_distinct_ids(lines: DataFrame, *dimensions: str) -> DataFrame:
    """Unpivot each sale line's invoice number and customer id into ``counter`` and ``member``, dropping null ids."""
    id_columns = [
        F.col(column).alias(measure)
        for measure, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        lines.filter(SALE_CONDITION)
        .unpivot(dimensions, id_columns, "counter", "member")
        .filter("member IS NOT NULL")
    )


def _sum_count_deltas() -> list[Column]:
    return [
        F.expr(f"sum(if(counter = '{measure}', step, 0)) AS {measure}")
        for measure in DISTINCT_COUNT_COLUMNS
    ]
