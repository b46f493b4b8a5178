"""Check CSV exports against Python's csv module. All malformed input here is synthetic test data."""

import csv
import io
import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallymart.errors import MissingInput
from tallymart.plans import csv_layers
from tallymart.queries import exports
from tallymart.sources.warehouse import Warehouse
from tests.comparison import run_concurrently

ARCHIVE_SCHEMA = "file_name string, record_no bigint, record_text string"
NUMERIC_COLUMNS = ("Quantity", "UnitPrice", "MarginPct", "UnitCost")


def make_csv_record(invoice_no: str, description: str = "Plate") -> str:
    return f"{invoice_no},P,{description},1,2023-01-10,10,X,Norland,0.4,6"


def parse_field(name: str, text: str | None):
    if text is None or name not in (*NUMERIC_COLUMNS, "InvoiceDate"):
        return text
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            value = (
                float(text)
                if name in NUMERIC_COLUMNS
                else datetime.strptime(text, date_format).date()
            )
        except ValueError:
            continue
        return value if isinstance(value, date) or math.isfinite(value) else None
    return None


@pytest.fixture(scope="module")
def warehouse_of(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouses")
    return lambda query: Warehouse(spark, str(root / query.__name__))


@pytest.fixture(scope="module")
def results(spark, medium_dir, warehouse_of):
    queries = [
        exports.read_invoice_exports,
        exports.bronze_csv_enrichment,
        exports.csv_exports_to_gold,
    ]
    return run_concurrently(
        lambda query: query(spark, medium_dir, warehouse_of(query).root), queries
    )


def test_missing_exports_raise_error(warehouse, tmp_path):
    with pytest.raises(MissingInput):
        csv_layers.enrich_csv(
            str(tmp_path / "nowhere"), str(tmp_path / "bronze"), warehouse
        )
