"""Test edge cases in the price and cost analyses."""

import math
from datetime import date

from tallymart.operators import pricing
from tests.builders import conformed, create_dataframe, make_line
from tests.comparison import assert_same_rows


def test_price_outlier_thresholds_are_exclusive(spark):
    sales = [make_line(unit_price=price) for price in (0.09, 0.1, 0.9, 0.91)]
    lines_df = conformed(
        spark,
        [
            *sales,
            make_line(quantity=-1.0, unit_price=50.0),
            make_line(stock_code="FREE"),
        ],
    )
    medians_df = create_dataframe(
        spark, "stock_code string, median_price double", [("P", 0.3), ("FREE", 0.0)]
    )
    outliers_df = pricing.find_price_outliers(lines_df, medians_df)
    assert_same_rows(
        outliers_df.select("unit_price", "direction"), [(0.09, "low"), (0.91, "high")]
    )


def test_elasticity_recovers_power_law_and_is_zero_for_constant_quantities(spark):
    prices = [1.0, 2.0, 5.0] * 10
    lines = [
        *(
            make_line(stock_code="ELASTIC", unit_price=price, quantity=100 / price**2)
            for price in prices
        ),
        *(
            make_line(stock_code="STEADY", unit_price=price, quantity=3.0)
            for price in prices
        ),
        *(make_line(stock_code="RARE", unit_price=price) for price in prices[1:]),
        *(make_line(stock_code="FIXED", quantity=quantity) for quantity in prices),
    ]
    assert_same_rows(
        pricing.estimate_price_elasticity(conformed(spark, lines)),
        [
            ("ELASTIC", 30, 3, -2.0, math.log(100), 1.0),
            ("STEADY", 30, 3, 0.0, math.log(3), None),
        ],
    )


def test_recosting_uses_latest_valid_estimate_as_of_invoice_date(spark):
    estimates_df = create_dataframe(
        spark,
        "estimate_id bigint, stock_code string, valid_from date, unit_cost double",
        [
            (1, "p", date(2023, 1, 15), 9.0),
            (2, " P", date(2023, 1, 15), 1.0),
            (3, "P", date(2023, 2, 1), math.nan),
            (4, "P", date(2023, 3, 2), 0.0),
        ],
    )
    lines_df = conformed(
        spark,
        [
            make_line(day)
            for day in ("2023-01-14", "2023-01-15", "2023-03-01", "2023-03-02")
        ],
    )
    restated_df = pricing.recost_product_margins(lines_df, estimates_df)
    assert_same_rows(
        restated_df.select(
            "year_month", "line_count", "recosted_lines", "cogs_restated"
        ),
        [("2023-01", 2, 1, 7.0), ("2023-03", 2, 2, 1.0)],
    )


def test_price_volume_bridge_splits_change_into_volume_price_and_assortment(spark):
    january_lines = [
        make_line(quantity=10.0),
        make_line(stock_code="GONE", unit_price=7.0),
    ]
    march_lines = [
        make_line("2023-03-01", quantity=12.0, unit_price=11.0),
        make_line("2023-03-01", stock_code="NEW", unit_price=5.0),
    ]
    bridge_df = pricing.compute_price_volume_bridge(
        conformed(spark, january_lines + march_lines)
    )
    assert_same_rows(
        bridge_df, [(date(2023, 3, 1), 107.0, 20.0, 12.0, 5.0, 7.0, 137.0)]
    )
