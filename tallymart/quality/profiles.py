"""Data profiling for bronze invoice lines, before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import (
    FIXED_POINT_SCALE,
    exact_sum,
    safe_divide,
    round_to,
    to_fixed_point,
)
from tallymart.operators.sketches import LINE_AMOUNTS
from tallymart.scaling.ranking import compute_order_statistics

QUARTILE_PERCENTS = (25, 50, 75)


def profile_bronze(bronze_df: DataFrame) -> DataFrame:
    """Return a single-row profile with the row count, date range and counts of null or out-of-range values."""
    return bronze_df.selectExpr(
        "count(*) AS rows_total",
        "count_if(invoice_date IS NULL) AS nulls_invoice_date",
        "count_if(quantity < 0) AS qty_negatives",
        "count_if(unit_price <= 0) AS prices_le_0",
        "count_if(unit_cost < 0) AS costs_lt_0",
        "count_if(customer_id IS NULL) AS nulls_customer_id",
        "min(invoice_date) AS min_date",
        "max(invoice_date) AS max_date",
        "count_if(gross_profit IS NULL) AS grossprofit_nans",
    )


def summarize_amounts(bronze_df: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of line sales, cost and profit."""
    agg_exprs = [
        F.struct(
            F.count(name).alias("value_count"),
            safe_divide(exact_sum(name), F.count(name)).alias("mean_value"),
            (F.stddev_samp(to_fixed_point(name)) / FIXED_POINT_SCALE).alias("std_dev"),
            (to_fixed_point(F.min(name)) / FIXED_POINT_SCALE).alias("min_value"),
            (to_fixed_point(F.max(name)) / FIXED_POINT_SCALE).alias("max_value"),
        ).alias(name)
        for name in LINE_AMOUNTS
    ]
    summary = (
        bronze_df.agg(*agg_exprs)
        .unpivot([], LINE_AMOUNTS, "measure", "moments")
        .select("measure", "moments.*")
    )

    # Quartile interpolation between fixed-point integers introduces no floating-point error.
    amounts = bronze_df.unpivot([], LINE_AMOUNTS, "measure", "amount").withColumn(
        "amount", to_fixed_point("amount")
    )
    quartiles = compute_order_statistics(
        amounts, ["measure"], "amount", QUARTILE_PERCENTS
    ).selectExpr(
        "measure",
        *(
            f"p{percent}.interpolated / {FIXED_POINT_SCALE} AS p{percent}"
            for percent in QUARTILE_PERCENTS
        ),
    )
    stat_columns = (
        "mean_value",
        "std_dev",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )
    return summary.join(quartiles, "measure", "left").select(
        "measure",
        "value_count",
        *(round_to(name, 2).alias(name) for name in stat_columns),
    )
