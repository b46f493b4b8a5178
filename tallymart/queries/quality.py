"""Data quality queries: profiling, contract checks and audits."""

from pyspark.sql import DataFrame, SparkSession

from tallymart import tables
from tallymart.operators import (
    cleaning,
    company,
    countries,
    customers,
    dimensions,
    products,
)
from tallymart.plans import extracts, gold_checks, layers, marts
from tallymart.quality import contracts, line_audits, mart_audits, profiles
from tallymart.queries.lines import (
    load_bronze_lines,
    load_conformed_lines,
    read_raw_lines,
    load_silver_lines,
)
from tallymart.sources.inputs import read_input
from tallymart.sources.warehouse import Warehouse, read_layer


def bronze_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a single-row bronze profile: row count, date range and counts of null or out-of-range values."""
    return layers.store_bronze_profile(
        load_bronze_lines(spark, data_dir), Warehouse(spark, out_dir)
    )


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for line sales, cost and profit, including exact quartiles."""
    return profiles.summarize_amounts(load_bronze_lines(spark, data_dir))


def rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine lines excluded from gold with their raw values and return each line's rejection stage and reason."""
    rejected_df = cleaning.get_rejected_lines(read_raw_lines(spark, data_dir))
    return (
        Warehouse(spark, out_dir)
        .keep("quarantine", "rejected_lines", rejected_df)
        .drop("raw")
    )


def repeated_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate invoice lines and the amount they add to sales."""
    return line_audits.audit_duplicate_lines(load_conformed_lines(spark, data_dir))


def invoice_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines differ in customer, country, date or transaction type (sale or return)."""
    return line_audits.audit_invoice_consistency(load_conformed_lines(spark, data_dir))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the silver transactions against the transactions contract and return all check results."""
    check_results = contracts.run_contract_checks(
        load_silver_lines(spark, data_dir), contracts.TRANSACTIONS_CONTRACT
    )
    return check_results.select("column_name", "check_name", "rows_checked", "failures")


def ledger_contract_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the branch ledger against the transactions contract, write failing rows and return all check results."""
    return extracts.check_extract(
        read_input(spark, data_dir, "branch_ledger"), Warehouse(spark, out_dir)
    )


def gold_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four monthly KPI tables against their contracts and return all check results."""
    transactions = load_silver_lines(spark, data_dir)
    lines = cleaning.conform_transactions(transactions)
    monthly_kpis = {
        "company_monthly_kpis": company.company_monthly_kpis(lines),
        "country_monthly_kpis": countries.compute_country_monthly_kpis(lines),
        "product_monthly_kpis": products.compute_product_monthly_kpis(
            lines, dimensions.get_product_names(transactions)
        ),
        "customer_monthly_kpis": customers.customer_monthly_kpis(
            customers.aggregate_customer_activity(lines)
        ),
    }
    return mart_audits.run_gold_contract_checks(monthly_kpis)


def nonfinite_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the ratio columns of all gold and silver tables for missing and infinite values."""
    warehouse = Warehouse(spark, out_dir)
    marts.build_from_lines(read_raw_lines(spark, data_dir), warehouse, gold_only=True)
    transactions = warehouse.read(tables.TRANSACTIONS_BASE)
    silver_tables = {
        table.name: build_model(transactions)
        for table, build_model in layers.SILVER_MODELS.items()
    }
    gold_tables = read_layer(spark, warehouse.location("gold"))
    return mart_audits.audit_nonfinite_values(gold_tables, "gold").union(
        mart_audits.audit_nonfinite_values(silver_tables, "silver")
    )


def net_sales_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile country-level net sales with the company total for each month."""
    lines = load_conformed_lines(spark, data_dir)
    monthly_kpis = company.company_monthly_kpis(
        lines
    ), countries.compute_country_monthly_kpis(lines)
    return gold_checks.reconcile(*monthly_kpis, Warehouse(spark, out_dir))


def top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five country-month pairs by value of returns."""
    return mart_audits.get_top_returns(
        countries.compute_country_monthly_kpis(load_conformed_lines(spark, data_dir))
    )


def gold_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and validate the gold layer, write the quality reports and return each table's size and period range."""
    warehouse = Warehouse(spark, out_dir)
    marts.build_from_lines(read_raw_lines(spark, data_dir), warehouse, gold_only=True)
    return gold_checks.check_gold(warehouse)["table_overview"].drop("control_total")
