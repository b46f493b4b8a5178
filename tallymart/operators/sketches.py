"""Approximate distinct counts and quantiles from bounded-size sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import format_month
from tallymart.functions.measures import SALE_CONDITION

LINE_AMOUNTS = ("sales", "cogs", "gross_profit")
PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.95, 0.99)
# Each input task emits a quantile sketch per month. Pre-merge into this many buckets to avoid a single-task merge.
MERGE_TASKS = 64


def build_buyer_sketches(lines: DataFrame, precision: int = 15) -> DataFrame:
    """Build HyperLogLog sketches of buyers and orders from sale lines, per country and month.

    A sketch has ``2 ** precision`` registers; the default uses at most 32 kB with a relative error of about 0.6%.
    """
    return (
        lines.filter(SALE_CONDITION)
        .groupBy("country", "year_month")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", precision).alias("buyers"),
            F.hll_sketch_agg("invoice_no", precision).alias("orders"),
        )
    )


def estimate_buyer_rollups(sketches: DataFrame) -> DataFrame:
    """Estimate buyers and orders at every country and month level; a null country or month means all."""
    return sketches.cube("country", "year_month").agg(
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_est")
            for name in ("buyers", "orders")
        ),
    )


def estimate_amount_quantiles(bronze: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Estimate quantiles of line sales, cost and profit, per month and for ``all``, using KLL sketches.

    With the default size, the rank error is below 0.04% at 99% confidence.
    """
    merge_bucket = (F.spark_partition_id() % MERGE_TASKS).alias("share")
    partial_sketches = (
        bronze.select(
            format_month("invoice_date").alias("month"), merge_bucket, *LINE_AMOUNTS
        )
        .groupBy("month", "share")
        .agg(
            *(
                F.kll_sketch_agg_double(name, sketch_size).alias(name)
                for name in LINE_AMOUNTS
            )
        )
    )
    merged = (
        partial_sketches.unpivot("month", LINE_AMOUNTS, "measure", "sketch")
        .withColumn("year_month", F.explode(F.array("month", F.lit("all"))))
        .filter(F.isnotnull("year_month") & (F.kll_sketch_get_n_double("sketch") > 0))
        .groupBy("measure", "year_month")
        .agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
    )
    probabilities = F.lit(list(PROBABILITIES))
    estimates = F.map_from_arrays(
        probabilities, F.kll_sketch_get_quantile_double("sketch", probabilities)
    )
    return merged.select(
        "*", F.explode(estimates).alias("probability", "estimate")
    ).select(
        "measure",
        "year_month",
        "probability",
        F.kll_sketch_get_n_double("sketch").alias("value_count"),
        "estimate",
    )
