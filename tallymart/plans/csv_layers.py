"""Jobs for teams that exchange the bronze and silver layers as CSV."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymart import folders, tables
from tallymart.errors import MartError
from tallymart.operators import cleaning
from tallymart.plans import gold, layers
from tallymart.scaling.staging import materialize
from tallymart.sources.csv_files import HEADER_NAMES, read_csv, write_csv
from tallymart.sources.exports import Exports, read_exports
from tallymart.sources.inputs import read_customer_table
from tallymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Locations of the CSV layers within a warehouse.
BRONZE_CSV = ("bronze", "lines.csv")
SILVER_CSV = ("silver", "transactions_base.csv")


def enrich_csv(
    input_location: str,
    output_folder: str,
    warehouse: Warehouse,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert CSV exports to the bronze CSV and read it back. Quarantined data is written to the warehouse.

    The output folder must be new, contain only a previous output, or be the input folder. Writing in place
    preserves all source data: rejected files stay where they are, and loaded files move to ``_replaced``.
    """
    exports = read_exports(warehouse.spark, input_location, date_formats)
    return _store_bronze_csv(exports, input_location, output_folder, warehouse)


def build_gold_from_exports(
    input_location: str, warehouse: Warehouse, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Build the company KPIs and summary from CSV exports via bronze and silver CSV, and return the KPIs."""
    exports = read_exports(warehouse.spark, input_location, date_formats)
    exports.require_columns(cleaning.NON_NULL_COLUMNS)
    bronze = _store_bronze_csv(
        exports, input_location, warehouse.location(*BRONZE_CSV), warehouse
    )
    silver = _round_trip_csv(
        cleaning.build_silver_transactions(bronze), warehouse.location(*SILVER_CSV)
    )
    kpis = gold.store_company_monthly_kpis(layers.conform(silver, warehouse), warehouse)
    gold.store_executive_summary(warehouse)
    return kpis


def build_customer_marts_from_csv(
    snapshot_location: str,
    monthly_location: str,
    warehouse: Warehouse,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the customer mart and retention table from two CSV tables, and return the mart.

    The snapshot requires ``customer_id``, ``recency_days``, ``frequency`` and ``monetary``; the monthly table
    requires ``customer_id``, ``year_month`` and ``net_sales``. If either input is missing, the outputs are
    computed from the conformed ``lines``, which default to the warehouse's transactions.
    """
    spark = warehouse.spark
    if folders.exists(spark, snapshot_location) and folders.exists(
        spark, monthly_location
    ):
        snapshot = read_customer_table(
            spark, snapshot_location, like=tables.CUSTOMER_KPIS
        )
        activity = read_customer_table(
            spark, monthly_location, like=tables.CUSTOMER_MONTHLY_KPIS
        )
        gold.store_customer_tables_from(materialize(snapshot), activity, warehouse)
    else:
        log.warning(
            "the silver customer tables are incomplete; computing the customer marts from transactions"
        )
        if lines is None:
            lines = cleaning.conform_transactions(
                warehouse.read(tables.TRANSACTIONS_BASE)
            )
        gold.store_customer_tables(lines, warehouse)
    return warehouse.read(tables.CUSTOMER_KPIS)


def _store_bronze_csv(
    exports: Exports, input_location: str, output_folder: str, warehouse: Warehouse
) -> DataFrame:
    spark, rejected_files = warehouse.spark, []
    if folders.qualify_path(spark, input_location) == folders.qualify_path(
        spark, output_folder
    ):
        exports.require_columns(cleaning.REQUIRED_RAW_COLUMNS)
        rejected_files = [
            file.name
            for file in exports.files.filter("NOT accepted").select("name").collect()
        ]
    elif not all(
        name.startswith("part-") for name in folders.children(spark, output_folder)
    ):
        raise MartError(
            f"{output_folder} holds other files than an earlier output, and will not be overwritten"
        )
    bronze = cleaning.enrich_lines(
        layers.quarantine_exports(exports, warehouse).lines()
    ).drop("line_seq")
    return _round_trip_csv(bronze, output_folder, keep=rejected_files)


def _round_trip_csv(
    lines: DataFrame, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    renamed = lines.withColumnsRenamed(HEADER_NAMES)
    write_csv(renamed, folder, keep)
    return read_csv(lines.sparkSession, folder, renamed.schema).toDF(*lines.columns)
