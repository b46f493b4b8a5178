"""Queries for the individual gold tables and the customer mart's intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymart import tables
from tallymart.functions.numbers import with_doubles
from tallymart.operators import (
    cleaning,
    countries,
    customers,
    dimensions,
    documents,
    products,
    retention,
    returns,
    rfm,
)
from tallymart.plans import gold
from tallymart.queries.lines import load_conformed_lines, load_silver_lines
from tallymart.scaling.staging import materialize
from tallymart.sources.warehouse import Warehouse


def company_monthly_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build monthly company KPIs: orders, customers, gross and net sales, returns, margin, growth and order value."""
    return gold.store_company_monthly_kpis(
        load_conformed_lines(spark, data_dir), Warehouse(spark, out_dir)
    )


def revenue_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly gross-to-net bridge for revenue and cost."""
    return gold.store_revenue_monthly(
        load_conformed_lines(spark, data_dir), Warehouse(spark, out_dir)
    )


def executive_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a single-row, all-time summary from the persisted monthly company KPIs."""
    warehouse = Warehouse(spark, out_dir)
    gold.store_company_monthly_kpis(load_conformed_lines(spark, data_dir), warehouse)
    return gold.store_executive_summary(warehouse)


def country_monthly_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build monthly KPIs per country, with return rates, growth and share of the monthly total."""
    kpis = countries.compute_country_monthly_kpis(load_conformed_lines(spark, data_dir))
    return Warehouse(spark, out_dir).write(tables.COUNTRY_MONTHLY_KPIS, kpis)


def country_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build lifetime KPIs per country, with distinct buyers and share of total net sales."""
    kpis = countries.country_kpis(load_conformed_lines(spark, data_dir))
    return Warehouse(spark, out_dir).write(tables.COUNTRY_KPIS, kpis)


def product_monthly_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build monthly KPIs per product, with return rates, growth and a description derived from the full history."""
    transactions = load_silver_lines(spark, data_dir)
    lines = cleaning.conform_transactions(transactions)
    product_names = dimensions.get_product_names(transactions)
    return Warehouse(spark, out_dir).write(
        tables.PRODUCT_MONTHLY_KPIS,
        products.compute_product_monthly_kpis(lines, product_names),
    )


def product_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build lifetime KPIs per product: demand, distinct buyers, profit and return rates."""
    transactions = load_silver_lines(spark, data_dir)
    lines = cleaning.conform_transactions(transactions)
    product_names = dimensions.get_product_names(transactions)
    return Warehouse(spark, out_dir).write(
        tables.PRODUCT_KPIS, products.product_kpis(lines, product_names)
    )


def product_abc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify products as A, B or C by cumulative share of net sales."""
    abc_classes = products.classify_product_abc(
        products.compute_product_net_sales(load_conformed_lines(spark, data_dir))
    )
    return Warehouse(spark, out_dir).write(tables.PRODUCT_ABC, abc_classes)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales, returns, cost and profit per customer and active month, without rounding."""
    return with_doubles(
        customers.aggregate_customer_activity(load_conformed_lines(spark, data_dir))
    )


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime recency, frequency, monetary value, returns and margin."""
    return customers.customer_snapshot(load_conformed_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value with the corresponding RFM scores."""
    rfm_metrics = customer_snapshot(spark, data_dir).select(
        "customer_id", "recency_days", "frequency", "monetary"
    )
    return rfm.with_rfm_scores(rfm_metrics).drop("segment")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and marketing segment."""
    scored_df = rfm.with_rfm_scores(customer_snapshot(spark, data_dir))
    return scored_df.select(
        "customer_id", *rfm.SCORE_COLUMNS.values(), "rfm_score", "segment"
    )


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase date, recency in days and resulting churn risk band."""
    return customers.compute_customer_churn_risk(load_conformed_lines(spark, data_dir))


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each identified customer's 12-month CLV from their last three active months."""
    return customers.compute_customer_clv(
        customers.aggregate_customer_activity(load_conformed_lines(spark, data_dir))
    )


def customer_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the customer mart: lifetime metrics, RFM scores, churn risk and CLV."""
    lines = materialize(
        documents.preaggregate_lines(load_conformed_lines(spark, data_dir))
    )
    kpis = customers.customer_kpis(
        customers.customer_snapshot(lines), customers.aggregate_customer_activity(lines)
    )
    return Warehouse(spark, out_dir).write(tables.CUSTOMER_KPIS, kpis)


def customer_monthly_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build monthly KPIs per customer, with order value, margin and growth."""
    return gold.store_customer_monthly_kpis(
        load_conformed_lines(spark, data_dir), Warehouse(spark, out_dir)
    )


def customer_retention_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count active, new, retained, reactivated and churned customers per month."""
    monthly_retention = retention.compute_customer_retention_monthly(
        load_conformed_lines(spark, data_dir)
    )
    return Warehouse(spark, out_dir).write(
        tables.CUSTOMER_RETENTION_MONTHLY, monthly_retention
    )


def returns_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate returned units, value and cost per credit note."""
    credit_notes = returns.aggregate_returns_by_invoice(
        load_conformed_lines(spark, data_dir)
    )
    return Warehouse(spark, out_dir).write(tables.RETURNS_INVOICES, credit_notes)


def returns_by_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare returns with sales by product."""
    return_metrics = returns.returns_by_product(load_conformed_lines(spark, data_dir))
    return Warehouse(spark, out_dir).write(tables.RETURNS_BY_PRODUCT, return_metrics)


def returns_by_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare returns with sales by country."""
    return_metrics = returns.aggregate_returns_by_country(
        load_conformed_lines(spark, data_dir)
    )
    return Warehouse(spark, out_dir).write(tables.RETURNS_BY_COUNTRY, return_metrics)


def returns_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare returns with sales by month."""
    return_metrics = returns.aggregate_returns_by_month(
        load_conformed_lines(spark, data_dir)
    )
    return Warehouse(spark, out_dir).write(tables.RETURNS_MONTHLY, return_metrics)
