"""Steps that write the bronze and silver layers."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymart import tables
from tallymart.errors import ContractViolation
from tallymart.operators import cleaning, dimensions, documents, monthly
from tallymart.quality import profiles
from tallymart.sources.csv_files import read_csv, write_csv
from tallymart.sources.exports import Exports, read_exports
from tallymart.sources.inputs import is_csv, read_parquet
from tallymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SILVER_MODELS = {
    tables.INVOICES_FACT: documents.invoices_fact,
    tables.CREDIT_NOTES_FACT: documents.credit_notes_fact,
    tables.DIM_CUSTOMER: dimensions.dim_customer,
    tables.DIM_PRODUCT: dimensions.dim_product,
    tables.COUNTRY_MONTHLY: monthly.country_monthly,
    tables.CUSTOMER_MONTHLY: monthly.customer_monthly,
    tables.PRODUCT_MONTHLY: monthly.product_monthly,
}


def load_raw_lines(
    location: str, warehouse: Warehouse, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Read raw lines from Parquet, or from CSV exports if the file or folder name ends in ``.csv``."""
    if not is_csv(location):
        return read_parquet(warehouse.spark, location)
    exports = read_exports(warehouse.spark, location, date_formats)
    exports.require_columns(cleaning.NON_NULL_COLUMNS)
    return quarantine_exports(exports, warehouse).numbered_lines()


def quarantine_exports(exports: Exports, warehouse: Warehouse) -> Exports:
    """Write the list of rejected files and append the records that cannot be loaded to the quarantine table."""
    warehouse.keep("quarantine", "rejected_files", exports.rejected_files())
    bad_records = exports.quarantined_records().withColumn(
        "quarantined_at", F.current_timestamp()
    )
    bad_records.write.mode("append").parquet(
        warehouse.location("quarantine", "export_records")
    )
    return exports


def store_bronze(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the bronze lines."""
    return warehouse.write(tables.BRONZE_LINES, cleaning.enrich_lines(raw))


def store_bronze_profile(bronze: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the single-row CSV profile of the bronze lines."""
    profile = profiles.profile_bronze(bronze)
    location = warehouse.location("reports", "bronze_profile")
    write_csv(profile, location)
    return read_csv(warehouse.spark, location, profile.schema)


def store_transactions(
    bronze: DataFrame, warehouse: Warehouse, unordered: bool = False
) -> DataFrame:
    """Overwrite and return the silver transactions, logging how many invalid sales were removed.

    Chronologically ordered lines need no shuffle. ``unordered`` lines are first rebalanced by month, splitting large
    months across partitions, since each task would otherwise write a small file for every month.
    """
    observation = Observation()
    observed = bronze.observe(
        observation, F.count_if(cleaning.is_invalid_sale()).alias("invalid_sales")
    )
    silver = cleaning.build_silver_transactions(observed)
    stored = warehouse.write(
        tables.TRANSACTIONS_BASE,
        silver.hint("rebalance", "year_month") if unordered else silver,
    )
    log.info(
        "transactions_base: removed %d invalid sales", observation.get["invalid_sales"]
    )
    return stored


def conform(
    transactions: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Quarantine transactions that gold cannot use and return the rest. With ``strict``, raise if any are rejected."""
    conformed = cleaning.conform_transactions(transactions)
    quarantined = warehouse.keep(
        "quarantine",
        "transactions",
        cleaning.get_quarantined_transactions(transactions),
    )
    if strict and not quarantined.isEmpty():
        location = warehouse.location("quarantine", "transactions")
        raise ContractViolation(
            f"transactions: {quarantined.count()} lines are incomplete, see {location}"
        )
    return cleaning.with_amount_overflow_check(conformed)


def store_silver_models(
    transactions: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the fact tables, dimensions and monthly rollups, and return them keyed by table name."""
    return warehouse.write_all(
        {table: partial(model, transactions) for table, model in SILVER_MODELS.items()}
    )
