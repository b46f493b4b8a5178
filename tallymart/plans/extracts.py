"""Build marts from an external transactions extract, such as a branch's ledger.

An extract is used as booked: only rows that violate the transactions contract are excluded, and every
line with a non-negative quantity is treated as a sale.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymart import folders, tables
from tallymart.errors import require_columns
from tallymart.functions.dates import format_month
from tallymart.operators import cleaning
from tallymart.plans import gold
from tallymart.quality import contracts
from tallymart.sources.inputs import read_table
from tallymart.sources.warehouse import Warehouse

DERIVABLE_COLUMNS = ("is_return", "year_month")
QUARANTINE = ("quarantine", "extract_rows")


@folders.scratch_scope()
def build_returns_marts(
    spark: SparkSession, input_location: str, output_root: str
) -> None:
    """Overwrite the four returns tables using an extract's booked amounts."""
    warehouse = Warehouse(spark, output_root)
    gold.store_returns_tables(
        load_extract(read_table(spark, input_location), warehouse), warehouse
    )


@folders.scratch_scope()
def build_revenue_monthly(
    spark: SparkSession, input_location: str, output_root: str
) -> DataFrame:
    """Overwrite and return the revenue bridge, recomputing the amounts and month of each line."""
    warehouse = Warehouse(spark, output_root)
    lines = cleaning.with_amounts(
        load_extract(read_table(spark, input_location), warehouse)
    )
    return gold.store_revenue_monthly(
        lines.withColumn("year_month", format_month("invoice_date")), warehouse
    )


def check_extract(extract: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine the rows that violate the contract and return every check with its failure count."""
    _, invalid_rows = contracts.split(extract, contracts.EXTRACT_CONTRACT)
    return contracts.run_contract_checks(
        warehouse.keep(*QUARANTINE, invalid_rows), contracts.EXTRACT_CONTRACT
    ).drop("rows_checked")


def load_extract(extract: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return an extract's valid rows as conformed transactions and quarantine the invalid rows."""
    required_columns = [
        name
        for name in contracts.EXTRACT_CONTRACT.columns
        if name not in DERIVABLE_COLUMNS
    ]
    require_columns(extract, required_columns, "extract")
    lines, invalid_rows = contracts.split(extract, contracts.EXTRACT_CONTRACT)
    warehouse.keep(*QUARANTINE, invalid_rows)

    derived_columns = dict(
        zip(
            DERIVABLE_COLUMNS,
            (cleaning.is_return(), format_month("invoice_date")),
            strict=True,
        )
    )
    lines = lines.withColumns(
        {
            name: expr
            for name, expr in derived_columns.items()
            if name not in extract.columns
        }
    )
    return cleaning.conform_transactions(
        cleaning.with_normalized_keys(tables.TRANSACTIONS_BASE.pad(lines))
    )
