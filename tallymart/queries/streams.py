"""Queries that backfill the streaming jobs by replaying a data directory's invoice lines in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.queries.lines import read_raw_lines
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.backfill import backfill
from tallymart.streaming.ingest import LineDeduplicator, TransactionsIngest
from tallymart.streaming.job import StreamJob
from tallymart.streaming.kpis import (
    CompanyMonthlyKpis,
    CustomerSnapshot,
    DailyCountrySales,
)
from tallymart.streaming.return_checks import ReturnChecks


def stream_transactions_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run streaming ingestion and report accepted, dropped and quarantined lines per arrival date."""
    return _run_backfill(TransactionsIngest, spark, data_dir, out_dir)


def stream_distinct_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate invoice lines from a feed containing double-scanned lines and redelivered invoices."""
    return _run_backfill(LineDeduplicator, spark, data_dir, out_dir)


def stream_company_monthly_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the monthly company KPIs with each micro-batch."""
    return _run_backfill(CompanyMonthlyKpis, spark, data_dir, out_dir)


def stream_daily_country_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate daily sales and returns per country, reporting late-arriving lines separately."""
    return _run_backfill(DailyCountrySales, spark, data_dir, out_dir)


def stream_customer_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's cumulative metrics and churn risk."""
    return _run_backfill(CustomerSnapshot, spark, data_dir, out_dir)


def stream_return_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each return against the customer's recent purchases of the same product."""
    return _run_backfill(ReturnChecks, spark, data_dir, out_dir)


def _run_backfill(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, out_dir)
    return backfill(
        job_cls(warehouse.location("inbox", job_cls.name), warehouse),
        read_raw_lines(spark, data_dir),
    )
