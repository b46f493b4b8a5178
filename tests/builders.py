"""Builders for small test tables. All values are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymart import tables
from tallymart.operators import cleaning

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

CORRECTIONS_SCHEMA = (
    "correction_id bigint, corrected_at timestamp_ntz, is_delete boolean, "
    + (tables.INVOICE_LINES.schema.removesuffix(", received_at timestamp_ntz"))
)


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a DDL schema such as ``"name string, amount double"``."""
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_line(invoice_date: str | None = "2023-01-10", **overrides) -> dict:
    """Build an invoice line that defaults to a sale of one unit with price 10 and cost 6."""
    timestamp = datetime.fromisoformat(invoice_date) if invoice_date else None
    defaults = {
        "invoice_no": "1",
        "stock_code": "P",
        "description": "Plate",
        "quantity": 1.0,
        "invoice_date": timestamp,
        "unit_price": 10.0,
        "customer_id": "X",
        "country": "Norland",
        "margin_pct": 0.4,
        "unit_cost": 6.0,
        "received_at": timestamp or datetime(2023, 1, 10),
    }
    return defaults | overrides


def make_line_with_amount(
    amount: float, invoice_date: str = "2023-01-10", **overrides
) -> dict:
    """Build a sale line for the given amount, or a return line if the amount is not positive."""
    return make_line(
        invoice_date,
        quantity=1.0 if amount > 0 else -1.0,
        unit_price=abs(amount),
        **overrides,
    )


def make_correction(
    correction_id: int, line_seq: int, corrected_at: str, new_line: dict | None
) -> dict:
    """Build a correction that updates a line, or deletes it if ``new_line`` is None."""
    metadata = {
        "correction_id": correction_id,
        "line_seq": line_seq,
        "corrected_at": datetime.fromisoformat(corrected_at),
    }
    return (new_line or {}) | metadata | {"is_delete": new_line is None}


def add_line_seq(lines, start: int = 1) -> list[dict]:
    return [{"line_seq": line_seq} | line for line_seq, line in enumerate(lines, start)]


def create_raw_df(spark: SparkSession, lines) -> DataFrame:
    return create_dataframe(spark, tables.INVOICE_LINES.schema, add_line_seq(lines))


def create_silver_df(spark: SparkSession, lines) -> DataFrame:
    return cleaning.build_silver_transactions(
        cleaning.enrich_lines(create_raw_df(spark, lines))
    )


def conformed(spark: SparkSession, lines) -> DataFrame:
    return cleaning.clean_lines(create_raw_df(spark, lines))


def write_lines(path: Path, lines, start: int = 1) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(tables.INVOICE_LINES.schema, add_line_seq(lines, start)),
        path,
    )
    return str(path)


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, to verify that none was rewritten."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def generate_raw_lines(spark: SparkSession, count: int) -> DataFrame:
    """Generate three months of time-ordered raw lines: five per invoice, 200 products, every 50th invoice a return."""
    timestamp_expr = f"cast(date_add(DATE'2023-01-01', int(id DIV 5 * 450 DIV {count})) AS timestamp_ntz)"
    return spark.range(0, count, 1, 2).selectExpr(
        "id AS line_seq",
        "string(id DIV 5) AS invoice_no",
        "concat('P', pmod(hash(id), 200)) AS stock_code",
        "'Plate' AS description",
        "if(id DIV 5 % 50 = 49, -1D, 2D) AS quantity",
        f"{timestamp_expr} AS invoice_date",
        "10D AS unit_price",
        "string(id DIV 5 % 997) AS customer_id",
        "'Norland' AS country",
        "0.4D AS margin_pct",
        "6D AS unit_cost",
        f"{timestamp_expr} AS received_at",
    )
