"""Tests for FIFO return allocation against a reference implementation with one queue per account."""

import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from tallymart.operators.allocation import allocate_returns_fifo
from tallymart.queries import analysis
from tallymart.queries.lines import load_conformed_lines
from tests.builders import conformed, make_line
from tests.comparison import assert_same_rows


def compute_expected_allocations(lines_df) -> list[tuple]:
    open_sales, allocations = defaultdict(deque), []
    customer_lines = lines_df.filter("customer_id IS NOT NULL").collect()
    for line in sorted(
        customer_lines, key=lambda row: (row.invoice_date, row.is_return, row.line_seq)
    ):
        account = (line.customer_id, line.stock_code)
        units = abs(round(Decimal(line.quantity), 4))
        if not line.is_return:
            open_sales[account].append((line, units))
            continue
        while units:
            sale, available = (
                open_sales[account].popleft() if open_sales[account] else (None, units)
            )
            allocated = min(units, available)
            if allocated < available:
                open_sales[account].appendleft((sale, available - allocated))
            units -= allocated
            dates = line.invoice_date, sale and sale.invoice_date
            measures = (
                float(allocated),
                sale and (dates[0] - dates[1]).days,
                float(allocated) * line.unit_price,
            )
            allocations.append(
                (line.line_seq, sale and sale.line_seq, *account, *dates, *measures)
            )
    return allocations


def test_allocation_matches_reference_on_edge_case_data(spark, awkward_dir):
    assert_same_rows(
        analysis.returns_fifo_allocation(spark, awkward_dir),
        compute_expected_allocations(load_conformed_lines(spark, awkward_dir)),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_allocation_handles_skewed_account_with_unmatched_returns(spark):
    rng = random.Random(6)
    lines_df = conformed(
        spark,
        [
            make_line(
                f"2023-{rng.randint(1, 12):02}-{rng.randint(1, 9):02}",
                customer_id=rng.choice(["hot"] * 8 + ["a", "z", None]),
                stock_code=rng.choice("PPPQ"),
                quantity=rng.choice([0.1, 0.2, 1, 2, 7, -0.3, -1, -2, -8]),
            )
            for _ in range(1500)
        ],
    )
    expected = compute_expected_allocations(lines_df)
    assert any(sale_seq is None for _, sale_seq, *_ in expected)
    assert_same_rows(allocate_returns_fifo(lines_df), expected)
