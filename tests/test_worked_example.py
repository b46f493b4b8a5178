"""Test KPIs on six synthetic invoice lines against hand-calculated values."""

from datetime import date

import pytest

from tallymart.operators import (
    company,
    countries,
    customers,
    dimensions,
    products,
    retention,
)
from tests.builders import conformed, make_line
from tests.comparison import assert_same_rows, index_by_key

COLUMNS = "invoice_no stock_code description quantity day unit_price unit_cost customer_id country".split()
ROWS = [
    ("100", "A", "Alpha", 5, "2021-01-05", 20, 12, "C1", "UK"),
    ("101", "A", "Alpha", -2, "2021-02-02", 20, 12, "C1", "UK"),
    ("102", "A", "Alpha", 2, "2021-02-10", 20, 12, "C1", "UK"),
    ("103", "B", "Beta", 3, "2021-02-11", 30, 15, "C3", "UK"),
    ("104", "B", "Beta", 1, "2021-01-15", 30, 15, "C2", "France"),
    ("105", "C", "Gamma", 4, "2021-01-20", 25, 10, None, None),
]


@pytest.fixture(scope="module")
def lines(spark):
    return conformed(spark, [make_line(**dict(zip(COLUMNS, row))) for row in ROWS])


def test_company_monthly_kpis_and_executive_summary(lines):
    monthly_df = company.company_monthly_kpis(lines)
    assert sorted(map(tuple, monthly_df.collect())) == [
        (
            date(2021, 1, 1),
            "2021-01",
            3,
            2,
            10,
            230,
            0,
            0,
            230,
            115,
            115,
            0.5,
            0,
            76.67,
        ),
        (
            date(2021, 2, 1),
            "2021-02",
            2,
            2,
            5,
            130,
            40,
            0.3077,
            90,
            45,
            45,
            0.5,
            -0.6087,
            45,
        ),
    ]
    assert company.build_executive_summary(monthly_df).first() == (
        "2021-01",
        "2021-02",
        2,
        5,
        4,
        15,
        360,
        40,
        320,
        160,
        160,
        0.5,
    )


def test_country_kpis_count_distinct_buyers_across_months(lines):
    buyers_df = countries.country_kpis(lines).select("country", "buyers")
    assert_same_rows(buyers_df, [("UK", 2), ("France", 1), ("Unspecified", 0)])


def test_country_monthly_kpis_report_returned_units(lines):
    february_row = index_by_key(
        countries.compute_country_monthly_kpis(lines), "country", "year_month"
    )["UK", "2021-02"]
    assert (february_row.return_units_abs, february_row.return_rate_units) == (2, 0.4)


def test_product_kpis_count_distinct_buyers_and_abc_breaks_ties_by_stock_code(lines):
    kpis_df = products.product_kpis(lines, dimensions.get_product_names(lines))
    buyers_df = kpis_df.select("stock_code", "description_mode", "buyers")
    assert_same_rows(
        buyers_df, [("A", "Alpha", 1), ("B", "Beta", 2), ("C", "Gamma", 0)]
    )
    assert_same_rows(
        products.classify_product_abc(kpis_df),
        [("B", "A", 0.375), ("A", "A", 0.6875), ("C", "C", 1.0)],
    )


def test_order_count_excludes_returns(lines):
    kpis_df = customers.customer_monthly_kpis(
        customers.aggregate_customer_activity(lines)
    )
    february_row = index_by_key(kpis_df, "customer_id", "year_month")["C1", "2021-02"]
    assert (
        february_row.orders,
        february_row.items_sold,
        february_row.returns_value,
    ) == (1, 2, 40)


def test_customer_rfm_scores_and_clv(lines):
    kpis_df = customers.customer_kpis(
        customers.customer_snapshot(lines), customers.aggregate_customer_activity(lines)
    )
    assert_same_rows(
        kpis_df.select("customer_id", "recency_days", "rfm_score", "clv_12m_est"),
        [
            ("C1", 1, 454, 600.0),
            ("C2", 27, 111, 360.0),
            ("C3", 0, 512, 1080.0),
            (None, 22, 214, None),
        ],
    )


def test_monthly_customer_retention(lines):
    assert_same_rows(
        retention.compute_customer_retention_monthly(
            customers.aggregate_customer_activity(lines)
        ),
        [(date(2021, 1, 1), 2, 2, 0, 0, 0), (date(2021, 2, 1), 2, 1, 1, 0, 1)],
    )
