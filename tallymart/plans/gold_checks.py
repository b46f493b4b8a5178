"""Check a stored gold folder. Findings are reported; they neither fail the job nor change a table."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.quality import mart_audits
from tallymart.scaling.staging import run_concurrently
from tallymart.sources.warehouse import Warehouse, incomplete_tables, read_layer

log = logging.getLogger(__name__)


def check_gold(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Store and return every report that the complete tables in the gold folder allow, and list the others."""
    spark = warehouse.spark
    folder = warehouse.location("gold")
    incomplete = incomplete_tables(spark, folder)
    if incomplete:
        log.error("half-written tables: %s", ", ".join(incomplete))
    listed = spark.range(1).select(
        F.explode(F.lit(incomplete).cast("array<string>")).alias("table_name")
    )
    marts = read_layer(spark, folder, skip_incomplete=True)
    company = marts.get(tables.COMPANY_MONTHLY_KPIS.name)
    countries = marts.get(tables.COUNTRY_MONTHLY_KPIS.name)

    def keep(name: str, report: DataFrame) -> DataFrame:
        return warehouse.keep("reports", name, report)

    jobs = {
        "incomplete_tables": lambda: keep("incomplete_tables", listed),
        "table_overview": lambda: keep(
            "table_overview", mart_audits.table_overview(marts)
        ),
        "nonfinite_audit": lambda: keep(
            "nonfinite_audit", mart_audits.audit_nonfinite_values(marts, "gold")
        ),
    }
    if countries is not None:
        jobs["top_returns"] = lambda: keep(
            "top_returns", mart_audits.get_top_returns(countries)
        )
        if company is not None:
            jobs["net_sales_reconciliation"] = partial(
                reconcile, company, countries, warehouse
            )
    return dict(zip(jobs, run_concurrently(spark, jobs.values()), strict=True))


def reconcile(
    company: DataFrame, countries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store and return the monthly reconciliation, logging the largest gap and whether all months pass."""
    compared = mart_audits.reconcile_net_sales(company, countries)
    months = warehouse.keep("reports", "net_sales_reconciliation", compared)
    largest_gap, all_ok = mart_audits.summarize_reconciliation(months).first()
    level = logging.INFO if all_ok else logging.ERROR
    log.log(
        level,
        "countries against company: largest gap %s, all months pass: %s",
        largest_gap,
        all_ok,
    )
    return months
