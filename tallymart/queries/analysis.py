"""Customer, product, pricing and market basket analyses that supplement the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import (
    allocation,
    baskets,
    cleaning,
    countries,
    customers,
    dashboards,
    dimensions,
    leaderboards,
    pricing,
    products,
    retention,
    rfm,
)
from tallymart.queries.lines import load_conformed_lines, load_silver_lines
from tallymart.sources.inputs import read_input
from tallymart.sources.warehouse import Warehouse


def customer_activity_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the wide activity matrix and return each customer's monthly activity as a string of flags."""
    matrix = retention.build_activity_matrix(
        customers.aggregate_customer_activity(load_conformed_lines(spark, data_dir))
    )
    return retention.summarize_activity_matrix(
        Warehouse(spark, out_dir).keep("analysis", "activity_matrix", matrix)
    )


def customer_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as new, retained, reactivated or churned in each month."""
    return retention.compute_customer_status_changes(
        customers.aggregate_customer_activity(load_conformed_lines(spark, data_dir))
    )


def net_sales_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in net sales by type of customer movement."""
    return retention.compute_net_sales_movement(
        customers.aggregate_customer_activity(load_conformed_lines(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate and cumulative net sales per customer by monthly cohort and cohort age."""
    return retention.compute_cohort_retention(
        customers.aggregate_customer_activity(load_conformed_lines(spark, data_dir))
    )


def segment_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, net sales and lifetime value by RFM segment and churn risk."""
    lines = load_conformed_lines(spark, data_dir)
    return customers.compute_segment_value_at_risk(
        customers.customer_snapshot(lines), customers.aggregate_customer_activity(lines)
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer migration between RFM segments across consecutive quarter ends."""
    return rfm.compute_rfm_segment_migration(load_conformed_lines(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's repurchase intervals and flag whether their next purchase is overdue."""
    return customers.compute_repurchase_intervals(load_conformed_lines(spark, data_dir))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by value in each country, with their share, segment and churn risk."""
    lines = load_conformed_lines(spark, data_dir)
    return leaderboards.get_top_customers_by_country(
        lines, customers.score_customer_snapshot(customers.customer_snapshot(lines))
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each country, ranked separately by units, net sales and profit."""
    transactions = load_silver_lines(spark, data_dir)
    lines = cleaning.conform_transactions(transactions)
    abc_classes = products.classify_product_abc(
        products.compute_product_net_sales(lines)
    )
    return leaderboards.get_top_products_by_country(
        lines, dimensions.get_product_names(transactions), abc_classes
    )


def product_abc_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ABC class per quarter, along with its class in the previous quarter."""
    return products.classify_product_abc_quarterly(
        load_conformed_lines(spark, data_dir)
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over month, country and ABC class, including subtotals."""
    lines = load_conformed_lines(spark, data_dir)
    return dashboards.build_kpi_cube(
        lines, products.classify_product_abc(products.compute_product_net_sales(lines))
    )


def daily_trailing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net sales with trailing 30-day sales, orders, customers and return rate."""
    return dashboards.compute_daily_trailing_kpis(load_conformed_lines(spark, data_dir))


def country_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly and year-to-date net sales with the prior year."""
    return countries.compute_country_year_over_year(
        load_conformed_lines(spark, data_dir)
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in gross sales into price, volume, and new or lost product effects."""
    return pricing.compute_price_volume_bridge(load_conformed_lines(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines priced far from the product's median, e.g. because of a misplaced decimal point."""
    transactions = load_silver_lines(spark, data_dir)
    lines = cleaning.conform_transactions(transactions)
    price_percentiles = dimensions.compute_product_price_percentiles(transactions)
    return pricing.find_price_outliers(lines, price_percentiles)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from line-level quantities and prices."""
    return pricing.estimate_price_elasticity(load_conformed_lines(spark, data_dir))


def recost_product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly product cost and margin using the cost estimate effective on each date."""
    cost_estimates = read_input(spark, data_dir, "cost_estimates")
    return pricing.recost_product_margins(
        load_conformed_lines(spark, data_dir), cost_estimates
    )


def returns_fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to their original purchases in FIFO order."""
    return allocation.allocate_returns_fifo(load_conformed_lines(spark, data_dir))


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for product pairs, with support, confidence and lift."""
    return baskets.mine_pair_rules(load_conformed_lines(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets as candidates for product bundles."""
    return baskets.mine_frequent_itemsets(load_conformed_lines(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families using the connected components of the co-purchase graph."""
    return baskets.find_product_families(load_conformed_lines(spark, data_dir))
