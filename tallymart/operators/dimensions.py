"""Customer and product dimensions. Rows with a null key are grouped as a single customer or product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.errors import require_columns
from tallymart.functions.dates import days_between
from tallymart.functions.measures import build_measures
from tallymart.functions.numbers import safe_divide, divide_or_zero, round_to
from tallymart.functions.text import normalize_stock_code, trim_to_null
from tallymart.scaling.grouping import is_first_occurrence, aggregate_by_key
from tallymart.scaling.joins import join_summary, join_null_safe
from tallymart.scaling.ranking import (
    compute_mode,
    compute_order_statistics,
    compute_order_statistics_per_key,
)
from tallymart.scaling.staging import materialize

# Map the customer dimension's date and amount columns to their source measures. All of them include returns.
CUSTOMER_DATES = {"first_purchase": "first_day", "last_purchase": "last_day"}
CUSTOMER_AMOUNTS = {
    "net_sales_total": "net_sales",
    "cogs_total": "cogs_net",
    "gp_total": "gp_net",
}


def dim_customer(transactions: DataFrame) -> DataFrame:
    """Build the customer dimension: first and last activity, modal country, lifetime totals, tenure and recency."""
    totals = transactions.groupBy("customer_id").agg(
        *build_measures(**CUSTOMER_DATES, **CUSTOMER_AMOUNTS, orders_total="orders")
    )
    country_modes = compute_mode(
        transactions, ["customer_id"], "country", "country_mode"
    )
    customers = materialize(join_null_safe(totals, country_modes, ["customer_id"]))
    return tables.DIM_CUSTOMER.shape(with_derived_customer_metrics(customers))


def with_derived_customer_metrics(totals: DataFrame) -> DataFrame:
    """Add the dimension's ratios, tenure and recency. Unlike in gold, the ratios use the rounded totals."""
    return (
        join_summary(totals, totals.agg(F.max("last_purchase").alias("latest_day")))
        .withColumns({name: round_to(name, 2) for name in CUSTOMER_AMOUNTS})
        .withColumns(
            {
                "aov_lifetime": divide_or_zero("net_sales_total", "orders_total"),
                "gross_margin_pct": safe_divide("gp_total", "net_sales_total"),
                "tenure_days": days_between("first_purchase", "last_purchase"),
                "recency_days": days_between("last_purchase", "latest_day"),
            }
        )
    )


def dim_product(transactions: DataFrame, offers: DataFrame | None = None) -> DataFrame:
    """Build the product dimension, including returns: modal description, selling period, prices, buyers and invoices.

    Pass a precomputed :func:`count_lines_by_description_and_price` result as ``offers`` to avoid an extra scan.
    """
    offers = (
        count_lines_by_description_and_price(transactions) if offers is None else offers
    )
    activity = _aggregate_product_activity(transactions)
    products = join_null_safe(
        activity, get_product_names(offers, "line_count"), ["stock_code"]
    )
    return tables.DIM_PRODUCT.shape(
        join_null_safe(
            products,
            compute_product_price_percentiles(offers, "line_count"),
            ["stock_code"],
        )
    )


def count_lines_by_description_and_price(transactions: DataFrame) -> DataFrame:
    """Materialise ``line_count`` per product, description and price, enough to derive names and price percentiles."""
    return materialize(
        transactions.groupBy("stock_code", "description", "unit_price").agg(
            *build_measures("line_count")
        )
    )


def get_product_names(
    transactions: DataFrame, weight_column: str | None = None
) -> DataFrame:
    """Return each product's most frequent description as ``description_mode``."""
    return compute_mode(
        transactions, ["stock_code"], "description", "description_mode", weight_column
    )


def compute_product_price_percentiles(
    transactions: DataFrame, weight_column: str | None = None
) -> DataFrame:
    """Compute each product's exact median and 95th percentile price, weighting every invoice line equally."""
    if weight_column:
        statistics = compute_order_statistics_per_key(
            transactions, "stock_code", "unit_price", [50, 95], weight_column
        )
    else:
        statistics = compute_order_statistics(
            transactions, ["stock_code"], "unit_price", [50, 95]
        )
    return statistics.selectExpr(
        "stock_code",
        "p50.interpolated AS median_price",
        "p95.interpolated AS p95_price",
    )


def deduplicate_catalog_names(catalog: DataFrame) -> DataFrame:
    """Deduplicate a catalog or product dimension to one name per product, keeping the lexicographically smallest."""
    name_column = (
        "catalog_name" if "catalog_name" in catalog.columns else "description_mode"
    )
    require_columns(catalog, ["stock_code", name_column], "product dimension")
    return (
        catalog.select(
            normalize_stock_code("stock_code").alias("stock_code"),
            trim_to_null(name_column).alias("name"),
        )
        .dropna()
        .distinct()
        .groupBy("stock_code")
        .agg(
            F.min("name").alias("description_mode"), F.count("*").alias("catalog_names")
        )
    )


def _aggregate_product_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate each product's first and last transaction dates and its distinct customer and invoice counts."""
    date_measures = build_measures(first_sold="first_day", last_sold="last_day")
    distinct_count_columns = {
        "buyer_count_total": "customer_id",
        "orders_total": "invoice_no",
    }

    def aggregate_colocated(df: DataFrame) -> DataFrame:
        flagged = df.withColumns(
            {
                name: is_first_occurrence("stock_code", column)
                for name, column in distinct_count_columns.items()
            }
        )
        return flagged.groupBy("stock_code").agg(
            *date_measures,
            *(F.count_if(name).alias(name) for name in distinct_count_columns)
        )

    def aggregate_distributed(df: DataFrame) -> DataFrame:
        distinct_counts = (
            F.count_distinct(column).alias(name)
            for name, column in distinct_count_columns.items()
        )
        return df.groupBy("stock_code").agg(*date_measures, *distinct_counts)

    return aggregate_by_key(
        transactions.select(
            "stock_code", "invoice_date", *distinct_count_columns.values()
        ),
        "stock_code",
        aggregate_colocated,
        aggregate_distributed,
    )
