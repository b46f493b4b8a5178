"""End-to-end builds. Each writes multiple tables and reports on the persisted output."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import folders, tables
from tallymart.operators import cleaning, dimensions
from tallymart.plans import extracts, gold, layers, marts, restatements
from tallymart.plans.corrections import RawLineStore
from tallymart.quality.mart_audits import control_total, table_overview
from tallymart.queries.lines import load_bronze_lines, read_raw_lines, load_silver_lines
from tallymart.scaling.staging import materialize, run_concurrently
from tallymart.sources import catalog
from tallymart.sources.csv_files import write_csv
from tallymart.sources.inputs import get_input_location, read_input
from tallymart.sources.warehouse import Warehouse, read_layer


def build_all_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all layers from the raw lines and return each gold table's row count and control total."""
    warehouse = Warehouse(spark, out_dir)
    marts.build_marts(
        spark, get_input_location(data_dir, "invoice_lines"), warehouse.root
    )
    return _compute_gold_control_totals(warehouse)


def build_selected_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    targets: Sequence[str] = ("executive_summary", "country_tables"),
) -> DataFrame:
    """Run only the target tasks and their dependencies, returning one row per table written."""
    warehouse = Warehouse(spark, out_dir)
    tasks = marts.build_marts(
        spark, get_input_location(data_dir, "invoice_lines"), warehouse.root, targets
    )
    summaries = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(task).alias("task"),
            F.lit(table.layer).alias("layer"),
            F.lit(not targets or task in targets).alias("requested"),
            F.count("*").alias("row_count"),
        )
        for task in tasks
        for table in marts.TASKS[task]
    )
    return reduce(DataFrame.union, summaries)


def build_silver_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build silver transactions and all seven downstream models, returning each model's row and column counts."""
    warehouse = Warehouse(spark, out_dir)
    models = layers.store_silver_models(
        layers.store_transactions(load_bronze_lines(spark, data_dir), warehouse),
        warehouse,
    )
    return table_overview(models).select("table_name", "row_count", "column_count")


def build_gold_from_silver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    targets: Sequence[str] = (
        "product_tables",
        "customer_monthly_kpis",
        "executive_summary",
    ),
) -> DataFrame:
    """Write silver (product dimension as CSV), build the gold targets from it alone and return per-table totals."""
    warehouse = Warehouse(spark, out_dir)
    transactions = layers.store_transactions(
        load_bronze_lines(spark, data_dir), warehouse
    )
    write_csv(
        dimensions.dim_product(transactions),
        warehouse.location("silver", "dim_product.csv"),
    )
    tasks = marts.build_from_silver(
        spark, warehouse.location("silver"), warehouse.location("gold"), targets
    )

    def summarize_table(table: tables.Table) -> DataFrame:
        df = warehouse.read(table)
        name_count = (
            F.count_distinct("description_mode")
            if "description_mode" in df.columns
            else F.lit(None)
        )
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            control_total(df),
            name_count.cast("long").alias("product_names"),
        )

    return reduce(
        DataFrame.union,
        (summarize_table(table) for task in tasks for table in marts.TASKS[task]),
    )


def rebuild_gold_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the gold layer, rebuild it in place from corrected lines and compare row counts and control totals."""
    warehouse = Warehouse(spark, out_dir)
    marts.build_from_lines(read_raw_lines(spark, data_dir), warehouse, gold_only=True)
    totals_before = materialize(_compute_gold_control_totals(warehouse))

    line_store = RawLineStore(warehouse)
    line_store.load(read_raw_lines(spark, data_dir))
    line_store.apply(read_input(spark, data_dir, "line_corrections"))
    marts.build_from_lines(line_store.read(), warehouse, gold_only=True)

    totals_after = _compute_gold_control_totals(warehouse).toDF(
        "table_name", "rows_after", "total_after"
    )
    return totals_before.toDF("table_name", "rows_before", "total_before").join(
        totals_after, "table_name"
    )


def kpi_restatements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly KPIs before and after corrections and return all added, removed or changed values."""
    warehouse = Warehouse(spark, out_dir)
    raw_lines = read_raw_lines(spark, data_dir)
    old_warehouse, new_warehouse = (
        Warehouse(spark, warehouse.location(build))
        for build in ("as_published", "as_corrected")
    )

    def store_corrected_kpis() -> None:
        line_store = RawLineStore(warehouse)
        line_store.load(raw_lines)
        line_store.apply(read_input(spark, data_dir, "line_corrections"))
        restatements.store_monthly_kpis(line_store.read(), new_warehouse)

    run_concurrently(
        spark,
        [
            lambda: restatements.store_monthly_kpis(raw_lines, old_warehouse),
            store_corrected_kpis,
        ],
    )
    return restatements.compare_builds(
        spark, old_warehouse.location("gold"), new_warehouse.location("gold")
    )


def publish_gold_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the gold layer, publish it twice (the second run overwrites the first) and summarize the published tables.

    If ``database`` is omitted, a new one is created so that a trial run never overwrites tables in use.
    """
    warehouse, database = (
        Warehouse(spark, out_dir),
        database or f"gold_{uuid.uuid4().hex}",
    )
    marts.build_from_lines(read_raw_lines(spark, data_dir), warehouse, gold_only=True)
    catalog.publish(
        spark,
        warehouse.location("gold"),
        database,
        location=warehouse.location("catalog"),
    )
    table_names = catalog.publish(spark, warehouse.location("gold"), database)
    published_tables = {
        name: spark.table(catalog.table_identifier(database, name))
        for name in table_names
    }
    return table_overview(published_tables).select(
        "table_name", "row_count", "column_count", "control_total"
    )


def product_kpis_with_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build product tables using the manually maintained catalog and return KPIs with a name count per stock code."""
    warehouse = Warehouse(spark, out_dir)
    transactions = load_silver_lines(spark, data_dir)
    has_catalog = folders.exists(spark, get_input_location(data_dir, "product_catalog"))
    product_catalog = (
        read_input(spark, data_dir, "product_catalog") if has_catalog else None
    )
    product_names = marts.resolve_product_names(transactions, product_catalog)
    gold.store_product_tables(
        cleaning.conform_transactions(transactions), warehouse, product_names
    )
    name_counts = product_names.selectExpr(
        "stock_code", "catalog_names" if has_catalog else "0L AS catalog_names"
    )
    return (
        warehouse.read(tables.PRODUCT_KPIS)
        .join(name_counts, "stock_code", "left")
        .fillna({"catalog_names": 0})
    )


def ledger_returns_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the four returns tables from the branch ledger and return the product-level table."""
    warehouse = Warehouse(spark, out_dir)
    extracts.build_returns_marts(
        spark, get_input_location(data_dir, "branch_ledger"), warehouse.root
    )
    return warehouse.read(tables.RETURNS_BY_PRODUCT)


def ledger_revenue_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly revenue bridge from the branch ledger, recomputing its amounts."""
    output_root = Warehouse(spark, out_dir).root
    return extracts.build_revenue_monthly(
        spark, get_input_location(data_dir, "branch_ledger"), output_root
    )


def _compute_gold_control_totals(warehouse: Warehouse) -> DataFrame:
    gold_tables = read_layer(warehouse.spark, warehouse.location("gold"))
    return table_overview(gold_tables).select(
        "table_name", "row_count", "control_total"
    )
