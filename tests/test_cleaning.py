"""Tests for filtering, quarantining and normalizing invoice lines."""

import logging
from datetime import date

import pytest

from tallymart.errors import ContractViolation
from tallymart.operators import cleaning
from tallymart.plans import layers
from tests.builders import (
    create_dataframe,
    make_line,
    create_raw_df,
    create_silver_df,
    make_line_with_amount,
)
from tests.comparison import assert_same_rows


def test_prices_are_rounded_before_multiplication(spark):
    enriched_row = cleaning.enrich_lines(
        create_raw_df(
            spark, [make_line(quantity=-100.0, unit_price=1.015, unit_cost=0.125)]
        )
    ).first()
    assert (
        enriched_row.sales,
        enriched_row.cogs,
        enriched_row.gross_profit,
        enriched_row.is_return,
    ) == (-101, -12, -89, True)


def test_string_input_is_coerced_and_missing_string_columns_are_null(spark):
    schema = "quantity string, invoice_date string, unit_price string, margin_pct string, unit_cost string, till string"
    rows = [("2", "12/1/2023 8:05", "2.45", "x", "1", "T"), ("oops",) * 6]
    enriched_df = cleaning.enrich_lines(create_dataframe(spark, schema, rows))
    assert "till" not in enriched_df.columns
    assert_same_rows(
        enriched_df.select(
            "country", "invoice_date", "margin_pct", "sales", "is_return"
        ),
        [(None, date(2023, 12, 1), None, 4.9, False), (None, None, None, None, False)],
    )


def test_raw_lines_missing_required_columns_are_rejected(spark):
    with pytest.raises(ContractViolation, match="invoice_date, unit_cost"):
        cleaning.enrich_lines(
            create_raw_df(spark, [make_line()]).drop("unit_cost", "invoice_date")
        )


def test_transactions_missing_required_columns_are_rejected(spark):
    with pytest.raises(ContractViolation, match="invoice_no"):
        cleaning.clean_lines(create_raw_df(spark, [make_line()]).drop("invoice_no"))
    with pytest.raises(ContractViolation, match="sales"):
        cleaning.conform_transactions(
            create_silver_df(spark, [make_line()]).drop("sales")
        )


def test_each_line_is_conformed_or_rejected_with_first_failure_reason(spark):
    lines = create_raw_df(
        spark,
        [
            make_line(quantity=-1.0, unit_price=0.0, unit_cost=-1.0),
            make_line(unit_price=0.0, invoice_no=None),
            make_line(unit_price=None),
            make_line(quantity=0.0),
            make_line(None, stock_code="\t"),
        ],
    )
    assert_same_rows(cleaning.clean_lines(lines).select("line_seq"), [(1,)])
    assert_same_rows(
        cleaning.get_rejected_lines(lines).select("raw.line_seq", "stage", "reason"),
        [
            (2, "dropped", "price_not_positive"),
            (3, "quarantined", "unit_price_null"),
            (4, "dropped", "quantity_zero"),
            (5, "quarantined", "stock_code_null"),
        ],
    )


def test_logs_count_of_removed_sales(spark, warehouse, caplog):
    lines = [
        make_line(),
        make_line(unit_price=0.0),
        make_line(unit_cost=-1.0),
        make_line(quantity=0.0),
        make_line_with_amount(0),
    ]
    with caplog.at_level(logging.INFO, "tallymart"):
        stored_df = layers.store_transactions(
            cleaning.enrich_lines(create_raw_df(spark, lines)), warehouse
        )
    assert stored_df.count() == 2
    assert "removed 2 invalid sales" in caplog.text


def test_quarantine_lists_all_reasons_and_strict_mode_raises(spark, warehouse):
    transactions = create_silver_df(
        spark, [make_line(), make_line(None, invoice_no="")]
    )
    assert layers.conform(transactions, warehouse).count() == 1
    quarantined_df = spark.read.parquet(
        warehouse.location("quarantine", "transactions")
    )
    assert_same_rows(
        quarantined_df.select("line_seq", "reasons"),
        [(2, ["invoice_no_null", "invoice_date_null"])],
    )

    with pytest.raises(ContractViolation, match="1 lines"):
        layers.conform(transactions, warehouse, strict=True)
    assert (
        layers.conform(
            transactions.filter("line_seq = 1"), warehouse, strict=True
        ).count()
        == 1
    )
