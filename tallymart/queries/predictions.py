"""ML queries for segmentation, prediction and ranking. Models are saved under ``models`` in the warehouse."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.measures import SALE_CONDITION
from tallymart.learning import (
    anomalies,
    clusters,
    customer_outlook,
    demand,
    recommendations,
)
from tallymart.learning.history import HORIZON_DAYS, get_holdout_cutoff
from tallymart.operators import cleaning, customers, dimensions
from tallymart.plans import scoring
from tallymart.queries.lines import load_conformed_lines, load_silver_lines
from tallymart.sources.warehouse import Warehouse


def customer_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    assignments, model = clusters.customer_clusters(
        customers.customer_snapshot(load_conformed_lines(spark, data_dir))
    )
    _store_model(model, "customer_clusters", Warehouse(spark, out_dir))
    return assignments


def churn_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each customer's 90-day churn probability, alongside the actual outcome for the last 90 days."""
    predictions, model = customer_outlook.predict_churn(
        load_conformed_lines(spark, data_dir)
    )
    _store_model(model, "churn", Warehouse(spark, out_dir))
    return predictions


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each customer's actual net sales in the last 90 days with the CLV baseline and the model forecast."""
    forecast, model = customer_outlook.forecast_spend(
        load_conformed_lines(spark, data_dir)
    )
    _store_model(model, "spend", Warehouse(spark, out_dir))
    return forecast


def score_current_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the churn and spend models, then score customers as of the training cutoff and the latest sale."""
    warehouse = Warehouse(spark, out_dir)
    lines = load_conformed_lines(spark, data_dir)
    cutoff = get_holdout_cutoff(lines.filter(SALE_CONDITION))
    scoring.train_models(lines, cutoff, warehouse.location("models"))
    for as_of in (cutoff, cutoff + timedelta(days=HORIZON_DAYS)):
        scoring.score_customers(warehouse.location("models"), lines, as_of, warehouse)
    return scoring.read_scores(warehouse)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's unit demand for the last complete month from the preceding months."""
    return demand.forecast_product_demand(load_conformed_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer as of the 90-day holdout cutoff and flag those purchased since."""
    return recommendations.recommend_products(load_conformed_lines(spark, data_dir))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices and credit notes by an anomaly score based on size, prices, margin and returns."""
    transactions = load_silver_lines(spark, data_dir)
    lines = cleaning.conform_transactions(transactions)
    price_percentiles = dimensions.compute_product_price_percentiles(transactions)
    return anomalies.score_invoice_anomalies(lines, price_percentiles)


def _store_model(model: PipelineModel, name: str, warehouse: Warehouse) -> None:
    scoring.store_model(warehouse.spark, model, warehouse.location("models", name))
