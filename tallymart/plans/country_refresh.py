"""Incrementally refresh the monthly country KPIs after corrections, reading lines only for affected months.

Both tables are partitioned by month. A month's exact totals depend only on its own lines. The KPIs are
derived from the totals and include growth, so a correction can also affect the following month. A KPI
partition is overwritten only if its recomputed rows differ from the stored ones.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart import folders, tables
from tallymart.operators import cleaning, countries
from tallymart.plans.corrections import RawLineStore, get_affected_months
from tallymart.scaling.staging import materialize
from tallymart.sources.warehouse import Warehouse, collect_distinct_months

_AMOUNT_COLUMNS = (
    "return_units_abs",
    "items_sold",
    "gmv",
    "returns_value",
    "net_sales",
    "cogs_net",
    "gp_net",
)

TOTALS_TABLE = tables.Table(
    "incremental",
    "country_month_totals",
    {
        "country": tables.STRING,
        **dict.fromkeys(("orders", "customers"), tables.BIGINT),
        **dict.fromkeys(_AMOUNT_COLUMNS, tables.EXACT_DECIMAL),
        "year_month": tables.STRING,
    },
    partitioned_by=("year_month",),
)
KPIS_TABLE = replace(
    tables.COUNTRY_MONTHLY_KPIS, layer="incremental", partitioned_by=("year_month",)
)


def run_initial_load(raw_lines: DataFrame, warehouse: Warehouse) -> None:
    """Store the raw lines and run a full build of the totals and KPI tables."""
    line_store = RawLineStore(warehouse)
    line_store.load(raw_lines)
    totals = warehouse.write(
        TOTALS_TABLE,
        countries.aggregate_country_monthly_totals(
            cleaning.clean_lines(line_store.read())
        ),
    )
    warehouse.write(KPIS_TABLE, countries.compute_kpis_from_country_totals(totals))


@folders.scratch_scope()
def refresh(feed: DataFrame, warehouse: Warehouse) -> list[str]:
    """Apply a feed of corrections and return the months whose KPIs were replaced.

    The corrections are committed last, so retrying an interrupted run reprocesses the same changes.
    """
    line_store = RawLineStore(warehouse)
    changes = line_store.changes(feed)
    affected_months = [month for month in get_affected_months(changes) if month]
    corrected_lines = cleaning.clean_lines(
        line_store.read(pending=changes, months=affected_months)
    )
    warehouse.replace_months(
        TOTALS_TABLE,
        materialize(countries.aggregate_country_monthly_totals(corrected_lines)),
        affected_months,
    )

    recomputed_kpis = materialize(
        countries.compute_kpis_from_country_totals(warehouse.read(TOTALS_TABLE))
    )
    stored_kpis = warehouse.read(KPIS_TABLE)
    stale_months = collect_distinct_months(
        recomputed_kpis.unionByName(stored_kpis)
        .groupBy(*KPIS_TABLE.columns)
        .count()
        .filter("count = 1")
    )
    warehouse.replace_months(
        KPIS_TABLE,
        recomputed_kpis.filter(F.col("year_month").isin(stale_months)),
        stale_months,
    )

    line_store.commit(changes)
    return stale_months
