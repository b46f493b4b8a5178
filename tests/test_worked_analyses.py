"""Test the analyses on a small synthetic dataset against hand-calculated values."""

from datetime import date
from pathlib import Path

import pytest

from tallymart.errors import MissingInput
from tallymart.operators import history
from tallymart.plans import restatements
from tallymart.queries import analysis
from tests.builders import (
    conformed,
    make_line,
    create_raw_df,
    make_line_with_amount,
    write_lines,
)
from tests.comparison import assert_same_rows, index_by_key, run_concurrently

# Net sales and ABC class by product: P = 70 (A), Q = 22 (B), R = 8 (C).
LINES = [
    make_line_with_amount(50, "2023-01-01", invoice_no="1", customer_id="X"),
    make_line_with_amount(
        22, "2023-01-31", invoice_no="1", customer_id="X", stock_code="Q"
    ),
    make_line_with_amount(-10, "2023-03-01", invoice_no="C2", customer_id="X"),
    make_line_with_amount(
        8,
        "2023-01-30",
        invoice_no="3",
        customer_id="Y",
        stock_code="R",
        country="Sudland",
    ),
    make_line_with_amount(30, "2024-01-15", invoice_no="4", customer_id=None),
]


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = str(
        Path(
            write_lines(
                tmp_path_factory.mktemp("worked") / "invoice_lines.parquet", LINES
            )
        ).parent
    )
    queries = [
        analysis.kpi_cube,
        analysis.daily_trailing_kpis,
        analysis.cohort_retention,
        analysis.rfm_segment_migration,
        analysis.country_year_over_year,
        analysis.top_customers_by_country,
        analysis.top_products_by_country,
    ]
    futures = run_concurrently(lambda query: query(spark, data_dir), queries)
    return lambda query: futures[query].result()


def test_kpi_cube_counts_each_invoice_once_per_cell(result_of):
    cells = index_by_key(result_of(analysis.kpi_cube), "year_month", "country", "abc")
    assert cells[None, None, None][3:10] == (
        3,
        2,
        110,
        10,
        100,
        82,
        pytest.approx(100 / 3),
    )
    assert [cells["2023-01", "Norland", abc].orders for abc in ("A", "B", None)] == [
        1,
        1,
        1,
    ]
    assert cells["2023-03", None, None][3:] == (0, 0, 0, 10, -10, -4, 0, 0.4)


def test_trailing_kpis_cover_exactly_thirty_days(result_of):
    kpis_by_date = index_by_key(result_of(analysis.daily_trailing_kpis), "invoice_date")
    assert len(kpis_by_date) == 380
    assert kpis_by_date[date(2023, 1, 30)][1:] == (8, 58, 58, 2, 2, 0)
    assert kpis_by_date[date(2023, 1, 31)][1:] == (22, 30, 30, 2, 2, 0)
    assert kpis_by_date[date(2023, 3, 1)][1:] == (
        -10,
        12,
        22,
        1,
        1,
        pytest.approx(10 / 22),
    )
    assert kpis_by_date[date(2023, 3, 2)][1:] == (0, -10, 0, 0, 0, 0)


def test_cohort_retention_includes_inactive_months(result_of):
    retention_by_age = index_by_key(result_of(analysis.cohort_retention), "age_months")
    # The table ends in March because the only later line has a null customer_id.
    assert sorted(retention_by_age) == [0, 1, 2]
    assert [retention_by_age[age][2:] for age in range(3)] == [
        (2, 2, 1, 80, 40),
        (2, 0, 0, 0, 40),
        (2, 1, 0.5, -10, 35),
    ]


def test_rfm_migration_starts_customers_as_new_and_counts_them_every_quarter(result_of):
    transitions = result_of(analysis.rfm_segment_migration).collect()
    quarters = sorted({row.quarter_start for row in transitions})
    by_quarter = [
        [row for row in transitions if row.quarter_start == quarter]
        for quarter in quarters
    ]
    assert [
        sum(row.customers for row in quarter_rows) for quarter_rows in by_quarter
    ] == [2] * 5
    # X leads on recency and monetary value but ties with Y on frequency, so their RFM scores are 515 and 111.
    assert {row[1:] for row in by_quarter[0]} == {
        ("New", "Big Spenders", 1, 0.5),
        ("New", "At Risk", 1, 0.5),
    }
    for previous_rows, current_rows in zip(by_quarter, by_quarter[1:]):
        assert {row.to_segment for row in previous_rows} == {
            row.from_segment for row in current_rows
        }


def test_year_over_year_compares_same_month_of_prior_year(result_of):
    by_country_month = index_by_key(
        result_of(analysis.country_year_over_year), "country", "period"
    )
    assert len(by_country_month) == 26
    assert by_country_month["Norland", date(2023, 12, 1)][2:] == (
        0,
        62,
        None,
        None,
        None,
    )
    assert by_country_month["Norland", date(2024, 1, 1)][2:] == (
        30,
        30,
        72,
        72,
        pytest.approx(-42 / 72),
    )
    assert by_country_month["Sudland", date(2024, 1, 1)][2:] == (0, 0, 8, 8, -1)


def test_customer_share_includes_anonymous_sales_in_denominator(result_of):
    top_customers_df = result_of(analysis.top_customers_by_country).drop("segment")
    expected = [
        ("Norland", 1, "X", 62.0, 56.0, 1, 62 / 92),
        ("Sudland", 1, "Y", 8.0, 2.0, 1, 1.0),
    ]
    assert_same_rows(top_customers_df, [(*row, "Very High") for row in expected])


def test_products_are_ranked_by_each_measure(result_of):
    top_products_df = result_of(analysis.top_products_by_country).filter(
        "country = 'Norland'"
    )
    amounts_by_measure = {
        "units_sold": (2.0, 1.0),
        "net_sales": (70.0, 22.0),
        "gp_net": (64.0, 16.0),
    }
    expected = [
        (measure, 1 + i, "PQ"[i], amounts[i], "AB"[i])
        for measure, amounts in amounts_by_measure.items()
        for i in range(2)
    ]
    assert_same_rows(
        top_products_df.select("measure", "rank_no", "stock_code", "amount", "abc"),
        expected,
    )


def test_country_history_adds_version_when_customer_returns_to_previous_country(spark):
    countries_by_day = {
        1: [None],
        2: ["B", "A"],
        3: ["B", "B", "A", None, None, None],
        4: [None],
        5: ["A"],
    }
    lines = [
        make_line(f"2023-01-0{day}", country=country)
        for day, countries in countries_by_day.items()
        for country in countries
    ]
    lines += [
        make_line(customer_id="nowhere", country=None),
        make_line(customer_id=None),
    ]
    assert_same_rows(
        history.build_customer_country_history(conformed(spark, lines)),
        [
            ("X", 1, "A", date(2023, 1, 1), date(2023, 1, 3), False, 3, 30.0),
            ("X", 2, "B", date(2023, 1, 3), date(2023, 1, 5), False, 7, 70.0),
            ("X", 3, "A", date(2023, 1, 5), None, True, 1, 10.0),
            ("nowhere", 1, "Unspecified", date(2023, 1, 10), None, True, 1, 10.0),
        ],
    )


def test_compare_builds_is_empty_for_identical_builds_and_raises_on_missing_build(
    spark, warehouse, tmp_path
):
    restatements.store_monthly_kpis(create_raw_df(spark, LINES), warehouse)
    assert restatements.compare_builds(
        spark, warehouse.location("gold"), warehouse.location("gold")
    ).isEmpty()
    with pytest.raises(MissingInput):
        restatements.compare_builds(
            spark, warehouse.location("gold"), str(tmp_path / "nowhere")
        )
