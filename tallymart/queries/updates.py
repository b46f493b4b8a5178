"""Incremental table updates from the change feed, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.plans import country_refresh
from tallymart.plans.corrections import RawLineStore
from tallymart.queries.lines import read_raw_lines
from tallymart.sources.inputs import read_input
from tallymart.sources.warehouse import Warehouse


def apply_line_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the persisted raw lines and return the result."""
    line_store = RawLineStore(Warehouse(spark, out_dir))
    line_store.load(read_raw_lines(spark, data_dir))
    line_store.apply(read_input(spark, data_dir, "line_corrections"))
    return line_store.read()


def incremental_country_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the monthly country KPIs from the corrections, overwriting only the affected months."""
    warehouse = Warehouse(spark, out_dir)
    country_refresh.run_initial_load(read_raw_lines(spark, data_dir), warehouse)
    country_refresh.refresh(read_input(spark, data_dir, "line_corrections"), warehouse)
    return warehouse.read(country_refresh.KPIS_TABLE)
