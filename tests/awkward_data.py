"""Copy a dataset and add synthetic edge cases that mimic data quality issues in real exports."""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    make_correction,
    make_line,
    add_line_seq,
    make_line_with_amount,
)

FIRST_EDGE_CASE_LINE_SEQ = 10**12

NON_NULLABLE_COLUMNS = {
    "line_seq",
    "received_at",
    "correction_id",
    "corrected_at",
    "is_delete",
    "estimate_id",
}

EDGE_CASE_LINES = [
    make_line(
        stock_code="\N{IDEOGRAPHIC SPACE}straße\t",
        customer_id=" 0017850.0\N{NO-BREAK SPACE}",
        country=" Énnisar ",
    ),
    make_line(stock_code=" ", customer_id="1.0.0"),
    make_line(invoice_no="", description="", customer_id="", country=""),
    make_line(
        invoice_no=" ", description="\n", customer_id="\t", country="\N{EM SPACE}"
    ),
    make_line(None, customer_id="undated"),
    make_line(quantity=math.nan),
    make_line(quantity=math.inf),
    make_line(quantity=0.0),
    make_line(unit_price=-math.inf),
    make_line(unit_price=0.004),
    make_line(unit_price=1.015, unit_cost=-0.004, margin_pct=math.nan),
    make_line(unit_cost=-0.01),
    # A month that nets to exactly zero, long before all the others.
    *(
        make_line_with_amount(
            amount, "2020-02-29 23:59:59", customer_id="even", country="Nulland"
        )
        for amount in (0.1, 0.2, -0.3)
    ),
    # A month with only null customer IDs, and one with only returns, at positive and negative prices.
    make_line("2021-03-01", customer_id=None, stock_code="EARLY"),
    make_line(
        "2021-06-15",
        quantity=-1.0,
        customer_id="returner",
        stock_code="BACK",
        country="Backland",
    ),
    make_line(
        "2021-06-15",
        quantity=-1.0,
        unit_price=-4.0,
        customer_id="returner",
        stock_code="BACK",
        country="Backland",
    ),
    # One invoice spanning two years, two customers and two countries, with an erroneous quantity and its reversal.
    make_line("2022-12-31 23:00", invoice_no="SPAN", customer_id=None, country=None),
    make_line("2023-01-01 01:00", invoice_no="SPAN", customer_id="Z", country="b"),
    make_line(
        "2023-04-01", invoice_no="SPAN", customer_id="Z", country="B", quantity=80995.0
    ),
    make_line(
        "2023-04-01", invoice_no="SPAN", customer_id="A", country="B", quantity=-80995.0
    ),
    # Tied descriptions whose order by code point differs from their order in UTF-16.
    make_line(stock_code="TIE", description="\N{GRINNING FACE}"),
    make_line(stock_code="TIE", description="\N{FULLWIDTH TILDE}"),
    # Hot key: a third of all rows are duplicates of one line.
    *[
        make_line(
            "2023-05-18",
            invoice_no="HOT",
            stock_code="HOT",
            customer_id="hot",
            unit_price=0.1,
        )
    ]
    * 2000,
]

EDGE_CASE_ROWS = {
    "invoice_lines": add_line_seq(EDGE_CASE_LINES, FIRST_EDGE_CASE_LINE_SEQ),
    "line_corrections": [
        make_correction(10**9, FIRST_EDGE_CASE_LINE_SEQ + 15, "2024-12-01", None),
        make_correction(
            10**9 + 1,
            FIRST_EDGE_CASE_LINE_SEQ + 4,
            "2024-12-01",
            make_line("2022-08-15"),
        ),
        make_correction(
            10**9 + 2, FIRST_EDGE_CASE_LINE_SEQ, "2024-12-01", make_line(None)
        ),
        make_correction(10**9 + 3, -1, "2024-12-01", None),
    ],
    "branch_ledger": [
        {
            "invoice_no": "\N{NO-BREAK SPACE}",
            "quantity": "1e999",
            "invoice_date": "2023-02-29",
            "sales": "1d",
        },
        {
            "stock_code": "",
            "quantity": "\t1",
            "invoice_date": "2023-01-01 24:00:00",
            "cogs": "0x10",
        },
    ],
    "product_catalog": [
        {"stock_code": " hot", "catalog_name": name}
        for name in ("b", " b ", "B", " ", None)
    ],
    "cost_estimates": [
        {
            "estimate_id": 10**9 + i,
            "stock_code": "hot\t",
            "valid_from": valid_from,
            "unit_cost": cost,
        }
        for i, (valid_from, cost) in enumerate(
            [
                (date(1990, 1, 1), 1.0),
                (date(2023, 5, 18), 2.0),
                (date(2023, 5, 18), 2.675),
                (date(2023, 5, 18), -1.0),
            ]
        )
    ],
}


def write_edge_case_dataset(source_dir: Path, target_dir: Path) -> None:
    """Copy each table, setting about 1% of nullable values to null and appending ``EDGE_CASE_ROWS``."""
    rng = random.Random(7)
    for name, extra_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            {
                column: (
                    value
                    if column in NON_NULLABLE_COLUMNS or rng.random() > 0.01
                    else None
                )
                for column, value in row.items()
            }
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows + extra_rows, table.schema),
            target_dir / f"{name}.parquet",
        )
