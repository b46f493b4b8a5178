"""Test that models outperform simple baselines on a holdout period without data leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from tallymart.learning import anomalies, clusters, customer_outlook, recommendations
from tallymart.operators import dimensions
from tallymart.queries import gold, predictions
from tallymart.queries.definitions import load_query_sql
from tests.builders import conformed, create_dataframe, make_line
from tests.comparison import assert_same_rows, index_by_key, run_sql

SNAPSHOT_SCHEMA = "customer_id string, orders bigint, recency_days bigint, frequency double, monetary double"


def to_indexed_pandas(df, key: str) -> pd.DataFrame:
    return df.toPandas().set_index(key, verify_integrity=True).sort_index()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_predict_churn_returns_probabilities_with_insufficient_history(spark):
    result_df, _ = customer_outlook.predict_churn(
        conformed(spark, [make_line(), make_line("2023-05-01", customer_id=None)])
    )
    customer = index_by_key(result_df, "customer_id")["X"]
    assert (
        customer.churned
        and customer.cutoff == date(2023, 1, 31)
        and 0 < customer.churn_probability < 1
    )


def test_recommends_only_remaining_unpurchased_products(spark):
    products_by_customer = {"all": "ABC", "most": "AB"}
    training_lines = [
        make_line(stock_code=code, customer_id=customer_id)
        for customer_id, codes in products_by_customer.items()
        for code in codes
    ]
    holdout_lines = [
        make_line("2023-12-01", stock_code=code, customer_id="most")
        for code in ("C", "NEW")
    ]
    result_df = recommendations.recommend_products(
        conformed(spark, training_lines + holdout_lines)
    )
    assert_same_rows(result_df, [("most", 1, "C", 0.5, True)])


def test_clusters_have_lower_inertia_than_grouping_by_any_single_rfm_score(
    spark, medium_dir, warehouse
):
    result = to_indexed_pandas(
        predictions.customer_clusters(spark, medium_dir, warehouse.root), "customer_id"
    )
    buyers = (
        run_sql(load_query_sql("customer_kpis"), medium_dir)
        .df()
        .query("orders > 0")
        .dropna(subset="customer_id")
    )
    buyers = buyers.set_index("customer_id").sort_index()
    log_features = np.log1p(
        buyers[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    features = result[list(clusters.RFM_FEATURES)]
    assert np.allclose(
        features, (log_features - log_features.mean()) / log_features.std(ddof=0)
    )

    centroids = features.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(
        result.distance, distances[range(len(result)), result.cluster_no - 1]
    )
    assert (distances.argmin(axis=1) + 1 == result.cluster_no).mean() >= 0.95
    for score_col in ("r_score", "f_score", "m_score"):
        residuals = features - features.groupby(buyers[score_col]).transform("mean")
        assert (result.distance**2).sum() < (residuals**2).sum().sum()

    saved_model = PipelineModel.load(warehouse.location("models", "customer_clusters"))
    rescored_df = saved_model.transform(
        gold.customer_snapshot(spark, medium_dir).where(
            "orders > 0 AND customer_id IS NOT NULL"
        )
    )
    assert (
        to_indexed_pandas(
            rescored_df.select("customer_id", "prediction"), "customer_id"
        ).prediction
        + 1
        == result.cluster_no
    ).all()


@pytest.mark.parametrize("recencies", [[3, 3], [3, 3, 40, 500]])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, recencies):
    snapshot_df = create_dataframe(
        spark,
        SNAPSHOT_SCHEMA,
        [(str(i), 1, days, 1, -5) for i, days in enumerate(recencies)],
    )
    result = clusters.customer_clusters(snapshot_df)[0].toPandas()
    assert sorted(set(result.cluster_no)) == list(range(1, len(set(recencies)) + 1))
    assert np.allclose(result[["z_frequency", "z_monetary", "distance"]], 0)


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = random.Random(9)
    base_quantities = {"small": 2, "wholesale": 500}
    normal_lines = [
        make_line(
            invoice_no=f"{customer_id}-{i}",
            customer_id=customer_id,
            quantity=round(base_quantity * rng.uniform(0.8, 1.2), 1),
        )
        for customer_id, base_quantity in base_quantities.items()
        for i in range(200)
    ]
    anomalous_lines = [
        make_line(invoice_no="size", customer_id="small", quantity=500.0),
        make_line(
            invoice_no="price",
            customer_id="small",
            quantity=0.2,
            unit_price=100.0,
            unit_cost=60.0,
        ),
        make_line(
            invoice_no="margin", customer_id="small", quantity=2.0, unit_cost=19.0
        ),
        make_line(invoice_no="returns", customer_id="wholesale", quantity=-500.0),
    ]
    lines_df = conformed(
        spark,
        [
            *normal_lines,
            *anomalous_lines,
            make_line(invoice_no="anonymous", customer_id=None, quantity=30.0),
        ],
    )
    ranked = (
        anomalies.score_invoice_anomalies(
            lines_df, dimensions.compute_product_price_percentiles(lines_df)
        )
        .toPandas()
        .sort_values("rank_no")
    )
    assert (
        list(ranked.rank_no) == list(range(1, 406))
        and ranked.anomaly_score.is_monotonic_decreasing
    )
    assert dict(zip(ranked.invoice_no[:4], ranked.main_reason[:4])) == {
        feature: feature for feature in anomalies.FEATURES
    }
