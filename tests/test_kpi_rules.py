"""Edge-case tests for the KPI definitions, each using a minimal dataset."""

from datetime import date

import pytest

from tallymart.errors import MissingInput
from tallymart.operators import (
    company,
    countries,
    customers,
    documents,
    products,
    retention,
    returns,
    rfm,
)
from tallymart.queries.lines import load_conformed_lines
from tests.builders import (
    conformed,
    create_dataframe,
    make_line,
    create_silver_df,
    make_line_with_amount,
)
from tests.comparison import assert_same_rows, index_by_key

ACTIVITY_SCHEMA = "customer_id string, year_month string, net_sales double"
PROFILE_SCHEMA = "recency_days bigint, frequency double, monetary double"


def column(df, column_name, sort_column):
    return [
        row[column_name]
        for row in sorted(df.collect(), key=lambda row: row[sort_column])
    ]


def test_negative_price_return_offsets_in_kpis_but_adds_in_returns_tables(spark):
    lines = conformed(
        spark, [make_line(quantity=-1.0), make_line(quantity=-1.0, unit_price=-4.0)]
    )
    assert company.company_monthly_kpis(lines).first().returns_value == 6
    assert returns.aggregate_returns_by_month(lines).first().returns_value == 14


@pytest.mark.parametrize(
    ("numbering", "customer"), [({}, "Z"), ({"line_seq": None}, "A")]
)
def test_invoice_uses_first_non_null_customer_or_min_id_without_line_seq(
    spark, numbering, customer
):
    lines = [
        make_line(customer_id=customer_id, **numbering)
        for customer_id in (None, "Z", "A")
    ]
    assert (
        documents.invoices_fact(create_silver_df(spark, lines)).first().customer_id
        == customer
    )


def test_mom_growth_skips_gaps_preserves_sign_and_is_null_only_for_customers(spark):
    amounts = {"2023-01-01": -10, "2023-03-01": 10, "2023-04-01": 0, "2023-05-01": 5}
    lines = conformed(
        spark, [make_line_with_amount(amount, day) for day, amount in amounts.items()]
    )
    customer_kpis = customers.customer_monthly_kpis(
        customers.aggregate_customer_activity(lines)
    )
    assert column(
        countries.compute_country_monthly_kpis(lines), "net_sales_mom", "period"
    ) == [0, -2, -1, 0]
    assert column(customer_kpis, "net_sales_mom", "period") == [None, -2, -1, None]


def test_executive_summary_raises_on_empty_input(spark):
    with pytest.raises(MissingInput):
        company.build_executive_summary(
            company.company_monthly_kpis(conformed(spark, []))
        )


@pytest.mark.parametrize(
    ("net_sales", "classes"),
    [([80, 15, 5, -3], "ABCC"), ([90, 10], "BC"), ([-1, -2], "AA")],
)
def test_abc_thresholds_are_inclusive_and_cumulative_share_includes_current_product(
    spark, net_sales, classes
):
    df = create_dataframe(
        spark, "stock_code string, net_sales double", zip("pqrs", net_sales)
    )
    assert column(products.classify_product_abc(df), "abc", "stock_code") == list(
        classes
    )


@pytest.mark.parametrize(
    ("values", "scores"),
    [
        ([1, 2, 3, 4, 5, 6], [1, 1, 2, 3, 4, 5]),
        ([1, 1, 1, 1, 9], [1, 1, 1, 1, 5]),
        ([3, 3], [1, 1]),
        ([7], [1]),
    ],
)
def test_tied_values_get_equal_rfm_scores(spark, values, scores):
    scored_df = rfm.with_rfm_scores(
        create_dataframe(
            spark, PROFILE_SCHEMA, [(-value, value, value) for value in values]
        )
    )
    assert column(scored_df, "rfm_score", "monetary") == [
        111 * score for score in scores
    ]


def test_null_recency_is_scored_as_max_recency_days(spark):
    profiles = create_dataframe(
        spark,
        PROFILE_SCHEMA,
        [(None, 0, 0), (None, 0, 1), (None, 0, 2), (400, 1, 3), (5, 1, 4)],
    )
    assert column(rfm.with_rfm_scores(profiles), "r_score", "monetary") == [
        1,
        1,
        1,
        1,
        5,
    ]


def test_churn_band_upper_bounds_are_inclusive(spark):
    recency_df = create_dataframe(
        spark, "days bigint", [(30,), (31,), (90,), (91,), (180,), (181,), (None,)]
    )
    bands = [
        row[0] for row in recency_df.select(customers.churn_risk("days")).collect()
    ]
    assert bands == ["Low", "Medium", "Medium", "High", "High", "Very High", None]


def test_lifetime_value_uses_last_three_active_months(spark):
    history = [
        ("a", "2020-01", 100),
        ("a", "2021-05", 10),
        ("a", "2023-01", 20),
        ("a", "2023-02", 30),
    ]
    activity = create_dataframe(
        spark, ACTIVITY_SCHEMA, [*history, ("b", "2023-01", -5), (None, "2023-01", 9)]
    )
    assert_same_rows(
        customers.compute_customer_clv(activity), [("a", 20.0, 240.0), ("b", -5.0, 0.0)]
    )


def test_month_with_only_null_customer_ids_does_not_count_as_churn(spark):
    months_by_customer = {"X": ["01", "04"], "Y": ["01", "02", "04"], None: ["03"]}
    rows = [
        (customer_id, f"2023-{month}", 1)
        for customer_id, months in months_by_customer.items()
        for month in months
    ]
    activity = create_dataframe(spark, ACTIVITY_SCHEMA, rows)
    retention_by_month = index_by_key(
        retention.compute_customer_retention_monthly(activity), "period"
    )
    assert [period.month for period in sorted(retention_by_month)] == [1, 2, 4]
    assert retention_by_month[date(2023, 2, 1)].churned == 1
    assert retention_by_month[date(2023, 4, 1)][1:] == (2, 0, 1, 1, 0)

    matrix = retention.build_activity_matrix(activity)
    assert matrix.columns == ["customer_id", "2023-01", "2023-02", "2023-04"]
    assert_same_rows(matrix, [("X", 1, 0, 1), ("Y", 1, 1, 1)])


def test_preaggregation_preserves_kpis_with_barcode_scanned_as_quantity(spark):
    normal_lines = [
        make_line(quantity=quantity, unit_price=price)
        for quantity in (0.25, -1.0)
        for price in (0.07, 3.33, -4.0)
    ]
    outlier_lines = [
        make_line(quantity=quantity, unit_price=512.0)
        for quantity in (4006381333931.0, -4006381333931.0)
    ]
    lines = conformed(spark, normal_lines * 3 + outlier_lines)
    preaggregated_df = documents.preaggregate_lines(lines)
    assert preaggregated_df.count() == 5
    assert company.company_monthly_kpis(lines).first().net_sales == 4.35
    for operator in (company.company_monthly_kpis, company.revenue_monthly):
        assert operator(preaggregated_df).collect() == operator(lines).collect()


def test_preaggregation_is_exact_beyond_double_precision(spark):
    large_sales = [make_line(quantity=9_999_999.0, unit_price=9_999.99)] * 400
    cancellations = [
        line | {"quantity": -line["quantity"], "invoice_no": f"C{n}"}
        for n, line in enumerate(large_sales)
    ]
    preaggregated_df = documents.preaggregate_lines(
        conformed(
            spark,
            [*large_sales, make_line(quantity=0.01, unit_price=0.07), *cancellations],
        )
    )
    assert (
        float(customers.aggregate_customer_activity(preaggregated_df).first().net_sales)
        == 0.0007
    )


def test_out_of_range_amount_error_identifies_source_line(spark):
    with pytest.raises(
        Exception, match="invoice 77, product P, on 2023-01-10: .* is too large"
    ):
        company.company_monthly_kpis(
            conformed(spark, [make_line(), make_line(invoice_no="77", quantity=1e20)])
        ).collect()


def test_unrounded_sums_are_independent_of_partitioning(spark, awkward_dir):
    lines = load_conformed_lines(spark, awkward_dir)
    original_rows, repartitioned_rows = (
        customers.customer_snapshot(df).collect()
        for df in (lines, lines.repartition(7))
    )
    assert set(original_rows) == set(repartitioned_rows)
