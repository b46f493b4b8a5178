"""SCD Type 2 history of customer attributes, so past sales stay attributed to the country they were made in."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.functions.measures import build_measures
from tallymart.functions.text import DEFAULT_COUNTRY


def build_customer_country_history(lines: DataFrame) -> DataFrame:
    """Build one row per identified customer and country version, with totals for its validity period.

    Each day takes the most frequent known country, with ties broken by the smallest value, and a change starts a new
    version. ``valid_to`` is exclusive. Lines are first aggregated by day, which bounds the size of each window partition.
    """
    sum_aggs = [F.sum(name).alias(name) for name in ("line_count", "net_sales")]
    country_sort_key = F.when(
        F.col("country") != DEFAULT_COUNTRY, F.struct(-F.col("line_count"), "country")
    )
    daily_activity = (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "invoice_date", "country")
        .agg(*build_measures("line_count", "net_sales"))
        .groupBy("customer_id", "invoice_date")
        .agg(F.min(country_sort_key)["country"].alias("country"), *sum_aggs)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("invoice_date")
    previous_country = F.last("country", ignorenulls=True).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = (
        daily_activity.withColumn("moves", F.col("country") != previous_country)
        .withColumn("version_no", 1 + F.count_if("moves").over(customer_window))
        .groupBy("customer_id", "version_no")
        .agg(
            F.max("country").alias("country"),
            F.min("invoice_date").alias("valid_from"),
            *sum_aggs
        )
        .fillna({"country": DEFAULT_COUNTRY})
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy("customer_id").orderBy("version_no")
            ),
        )
    )
    return tables.CUSTOMER_COUNTRY_HISTORY.shape(
        versions.withColumn("is_current", F.isnull("valid_to"))
    )
