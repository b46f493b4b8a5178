"""Check that approximate results stay within their stated error bounds."""

import math

import numpy as np

from tallymart.operators import rfm, sketches
from tallymart.queries import estimates
from tallymart.queries.definitions import load_query_sql
from tests.builders import create_dataframe
from tests.comparison import index_by_key, run_sql


def test_buyer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    lines = spark.range(600_000).selectExpr(
        "false AS is_return",
        "'Norland' AS country",
        "string(id DIV 200000) AS year_month",
        "string(id % 250000) AS customer_id",
        "string(id) AS invoice_no",
    )
    buyer_sketches = sketches.build_buyer_sketches(lines)
    grand_total = index_by_key(
        sketches.estimate_buyer_rollups(buyer_sketches), "country", "year_month"
    )[None, None]
    assert (
        abs(grand_total.buyers_est / 250_000 - 1) < 0.05
        and abs(grand_total.orders_est / 600_000 - 1) < 0.05
    )
    assert buyer_sketches.selectExpr("max(length(orders))").first()[0] < 33_000


def test_quantile_sketches_stay_accurate_when_merged_across_partitions(spark):
    row_count = 1_000_000
    lines = spark.range(row_count, numPartitions=70).selectExpr(
        "date_add(DATE '2023-01-01', int(id % 59)) AS invoice_date",
        "double(id) AS sales",
        "double(NULL) AS cogs",
        "double(NULL) AS gross_profit",
    )
    overall_quantiles = (
        sketches.estimate_amount_quantiles(lines).where("year_month = 'all'").collect()
    )
    assert [(row.measure, row.value_count) for row in overall_quantiles] == [
        ("sales", row_count)
    ] * len(sketches.PROBABILITIES)
    assert all(
        abs(row.estimate / row_count - row.probability) < 0.001
        for row in overall_quantiles
    )


def test_approx_rfm_scores_are_within_tolerance_and_cut_points_score_new_customers(
    spark, medium_dir, warehouse
):
    scored_pdf = estimates.approx_rfm_scores(
        spark, medium_dir, warehouse.root
    ).toPandas()
    customer_count = len(
        run_sql(load_query_sql("customer_snapshot"), medium_dir).fetchall()
    )
    assert len(scored_pdf) == customer_count
    recency = -scored_pdf.recency_days.fillna(scored_pdf.recency_days.max())
    for score_column, values in {
        "r_score": recency,
        "f_score": scored_pdf.frequency,
        "m_score": scored_pdf.monetary,
    }.items():
        scores = scored_pdf[score_column]
        percentile_rank, tolerance = (
            values.rank(method="min") - 1
        ) / customer_count, 0.01 + 2 / customer_count
        lower_bound, upper_bound = (
            np.ceil(5 * (percentile_rank + error)).clip(1, 5)
            for error in (-tolerance, tolerance)
        )
        assert scores.between(lower_bound, upper_bound).all()
        assert (
            scores.groupby(values).nunique().max() == 1
            and scores.groupby(values).min().is_monotonic_increasing
        )

    cut_points = spark.read.parquet(warehouse.location("models", "rfm_cut_points"))
    schema = "recency_days bigint, frequency double, monetary double"
    new_customers = create_dataframe(spark, schema, [(0, 1e6, math.inf), (None, 0, -1)])
    assert cut_points.count() == 12
    assert [
        row.segment for row in rfm.apply_cut_points(new_customers, cut_points).collect()
    ] == ["Champions", "At Risk"]
