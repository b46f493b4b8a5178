"""Orchestrate the pipeline from raw invoice lines to the gold tables.

Every table is fully overwritten, so the same call handles an initial build, a full refresh after the
input changes, and recovery from an interrupted build.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymart import folders, tables
from tallymart.errors import MartError
from tallymart.operators import cleaning, dimensions, documents
from tallymart.plans import gold, layers
from tallymart.scaling.staging import materialize, run_concurrently
from tallymart.sources.silver_folder import SilverFolder
from tallymart.sources.warehouse import Warehouse
from tallymart.tables import Table

log = logging.getLogger(__name__)

# Available tasks and their output tables.
TASKS: dict[str, tuple[Table, ...]] = {
    "transactions_base": (tables.TRANSACTIONS_BASE,),
    "company_monthly_kpis": (tables.COMPANY_MONTHLY_KPIS,),
    "revenue_monthly": (tables.REVENUE_MONTHLY,),
    "country_tables": (tables.COUNTRY_MONTHLY_KPIS, tables.COUNTRY_KPIS),
    "product_tables": (
        tables.PRODUCT_MONTHLY_KPIS,
        tables.PRODUCT_KPIS,
        tables.PRODUCT_ABC,
    ),
    "customer_monthly_kpis": (tables.CUSTOMER_MONTHLY_KPIS,),
    "customer_tables": (tables.CUSTOMER_KPIS, tables.CUSTOMER_RETENTION_MONTHLY),
    "returns_tables": (
        tables.RETURNS_INVOICES,
        tables.RETURNS_BY_PRODUCT,
        tables.RETURNS_BY_COUNTRY,
        tables.RETURNS_MONTHLY,
    ),
    "executive_summary": (tables.EXECUTIVE_SUMMARY,),
}


@folders.scratch_scope()
def build_marts(
    spark: SparkSession,
    input_location: str,
    output_root: str,
    targets: Iterable[str] = (),
    date_formats: Sequence[str] = (),
    **options,
) -> list[str]:
    """Read raw lines from Parquet or CSV and run :func:`build_from_lines` with the given options."""
    warehouse = Warehouse(spark, output_root)
    tasks = resolve_task_dependencies(targets)
    raw = layers.load_raw_lines(input_location, warehouse, date_formats)
    return build_from_lines(raw, warehouse, tasks, **options)


@folders.scratch_scope()
def build_from_lines(
    raw: DataFrame,
    warehouse: Warehouse,
    targets: Iterable[str] = (),
    *,
    catalog: DataFrame | None = None,
    strict: bool = False,
    gold_only: bool = False,
    unordered: bool = False,
) -> list[str]:
    """Run the target tasks (all by default) and their dependencies, and return the tasks that ran.

    ``catalog`` supplies the product names. With ``strict``, any incomplete line fails the build before gold.
    ``gold_only`` skips writing the bronze lines and the product dimension; the gold tables are unaffected.
    ``unordered`` adds a shuffle to avoid small files in silver when the lines are not in chronological order.
    """
    tasks = resolve_task_dependencies(targets)
    cleaning.validate_required_columns(raw)
    bronze = (
        cleaning.enrich_lines(raw) if gold_only else layers.store_bronze(raw, warehouse)
    )
    transactions = layers.store_transactions(bronze, warehouse, unordered)
    lines = layers.conform(transactions, warehouse, strict)

    def store_product_tables() -> None:
        if gold_only:
            gold.store_product_tables(
                lines, warehouse, resolve_product_names(transactions, catalog)
            )
            return
        line_counts = dimensions.count_lines_by_description_and_price(transactions)
        steps = [
            lambda: warehouse.write(
                tables.DIM_PRODUCT, dimensions.dim_product(transactions, line_counts)
            ),
            lambda: gold.store_product_tables(
                lines,
                warehouse,
                resolve_product_names(line_counts, catalog, "line_count"),
            ),
        ]
        run_concurrently(warehouse.spark, steps)

    _store_gold(lines, warehouse, tasks, {"product_tables": store_product_tables})
    return tasks


@folders.scratch_scope()
def build_from_silver(
    spark: SparkSession,
    silver_folder: str,
    gold_folder: str,
    targets: Iterable[str] = (),
) -> list[str]:
    """Run the target gold tasks (all by default) against an existing silver folder without modifying it.

    Product names come from the silver product dimension if it exists. If both customer tables exist, the customer
    marts are built from them. Incomplete lines are written to ``_quarantine`` in the gold folder.
    Return the tasks that ran.
    """
    tasks = [
        task
        for task in resolve_task_dependencies(targets)
        if task != "transactions_base"
    ]
    silver = SilverFolder(spark, silver_folder)
    transactions = silver.transactions()
    dim_product = silver.product_dimension() if "product_tables" in tasks else None
    customer_tables = (
        silver.customer_tables()
        if {"customer_monthly_kpis", "customer_tables"} & set(tasks)
        else None
    )

    warehouse = Warehouse(
        spark,
        gold_folder,
        gold=gold_folder,
        quarantine=folders.join(gold_folder, "_quarantine"),
    )
    lines = layers.conform(transactions, warehouse)
    steps = {
        "product_tables": lambda: gold.store_product_tables(
            lines, warehouse, resolve_product_names(transactions, dim_product)
        )
    }
    if customer_tables:
        log.info(
            "building the customer marts from the customer tables in %s", silver_folder
        )
        steps["customer_monthly_kpis"] = lambda: gold.store_customer_monthly_kpis_from(
            customer_tables[1], warehouse
        )
        steps["customer_tables"] = lambda: gold.store_customer_tables_from(
            *customer_tables, warehouse
        )
    _store_gold(lines, warehouse, tasks, steps)
    return tasks


def resolve_task_dependencies(targets: Iterable[str]) -> list[str]:
    """Return the targets and their dependencies, deduplicated and in dependency order."""
    required_tasks = set(targets) or set(TASKS)
    unknown_tasks = sorted(required_tasks - set(TASKS))
    if unknown_tasks:
        raise MartError(
            f"unknown tasks {', '.join(unknown_tasks)}; choose from {', '.join(TASKS)}"
        )
    required_tasks.add("transactions_base")
    if "executive_summary" in required_tasks:
        required_tasks.add("company_monthly_kpis")
    return [task for task in TASKS if task in required_tasks]


def resolve_product_names(
    transactions: DataFrame, catalog: DataFrame | None, weight: str | None = None
) -> DataFrame:
    """Return product names from the catalog or product dimension if provided, otherwise from the transactions."""
    if catalog is None:
        return materialize(dimensions.get_product_names(transactions, weight))
    return materialize(dimensions.deduplicate_catalog_names(catalog))


def _store_gold(
    lines: DataFrame,
    warehouse: Warehouse,
    tasks: list[str],
    custom_steps: dict[str, Callable],
) -> None:
    """Run the gold tasks concurrently. Tasks without a custom step share one pre-aggregated copy of the lines."""
    default_steps = {
        "company_monthly_kpis": gold.store_company_monthly_kpis,
        "revenue_monthly": gold.store_revenue_monthly,
        "country_tables": gold.store_country_tables,
        "customer_monthly_kpis": partial(
            gold.store_customer_monthly_kpis, condensed=True
        ),
        "customer_tables": partial(gold.store_customer_tables, condensed=True),
        "returns_tables": lambda preaggregated, warehouse: gold.store_returns_tables(
            lines, warehouse, preaggregated
        ),
    }
    selected_default_steps = [
        step
        for task, step in default_steps.items()
        if task in tasks and task not in custom_steps
    ]

    def store_from_preaggregated_lines() -> None:
        if selected_default_steps:
            preaggregated = materialize(documents.preaggregate_lines(lines))
            run_concurrently(
                warehouse.spark,
                (
                    partial(step, preaggregated, warehouse)
                    for step in selected_default_steps
                ),
            )
        if "executive_summary" in tasks:
            gold.store_executive_summary(warehouse)

    selected_custom_steps = [
        step for task, step in custom_steps.items() if task in tasks
    ]
    run_concurrently(
        warehouse.spark, [*selected_custom_steps, store_from_preaggregated_lines]
    )
