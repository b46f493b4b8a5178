"""Queries over the CSV invoice exports archived in a data directory's ``export_records`` input."""

from pyspark.sql import DataFrame, SparkSession

from tallymart import folders
from tallymart.plans import csv_layers, layers
from tallymart.sources.export_archive import restore_exports
from tallymart.sources.exports import read_exports
from tallymart.sources.inputs import read_input
from tallymart.sources.warehouse import Warehouse


def read_invoice_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all exports into typed invoice lines, quarantining rejected files and malformed records."""
    exports = read_exports(spark, _restore_exports(spark, data_dir))
    return layers.quarantine_exports(exports, Warehouse(spark, out_dir)).lines()


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each export file for header drift, malformed records and unparseable values."""
    return read_exports(spark, _restore_exports(spark, data_dir)).audit()


def bronze_csv_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich the exports with accounting columns, write the bronze CSV and read it back."""
    warehouse = Warehouse(spark, out_dir)
    bronze_dir = warehouse.location(*csv_layers.BRONZE_CSV)
    return csv_layers.enrich_csv(
        _restore_exports(spark, data_dir), bronze_dir, warehouse
    )


def csv_exports_to_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly company KPIs from the exports via the bronze and silver CSV layers."""
    return csv_layers.build_gold_from_exports(
        _restore_exports(spark, data_dir), Warehouse(spark, out_dir)
    )


def _restore_exports(spark: SparkSession, data_dir: str) -> str:
    export_dir = folders.join(folders.scratch(spark, "exports"), "files")
    restore_exports(read_input(spark, data_dir, "export_records"), export_dir)
    return export_dir
