"""Train the customer models periodically and use them to batch score customers as of any date."""

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import folders
from tallymart.learning import customer_outlook
from tallymart.scaling.staging import run_concurrently
from tallymart.sources.warehouse import Warehouse, write_parquet

MODEL_TRAINERS = {
    "churn": customer_outlook.fit_churn_model,
    "spend": customer_outlook.fit_spend_model,
}
SCORES = ("scores", "customers")
_SCORES_SCHEMA = "as_of date, customer_id string, recency_days bigint, churn_probability double, predicted_spend double"


def store_model(spark: SparkSession, model: PipelineModel, location: str) -> None:
    """Save a model, overwriting any existing model at the location."""
    with folders.replacing(spark, location) as staging_location:
        model.save(staging_location)


@folders.scratch_scope()
def train_models(lines: DataFrame, cutoff: date, models_folder: str) -> None:
    """Fit and save the churn and spend models using conformed lines up to and including the cutoff."""
    daily_activity = customer_outlook.aggregate_customer_days(
        lines.filter(F.col("invoice_date") <= cutoff)
    )

    def train(name: str) -> None:
        store_model(
            lines.sparkSession,
            MODEL_TRAINERS[name](daily_activity, cutoff),
            folders.join(models_folder, name),
        )

    run_concurrently(
        lines.sparkSession, (partial(train, name) for name in MODEL_TRAINERS)
    )


@folders.scratch_scope()
def score_customers(
    models_folder: str, lines: DataFrame, as_of: date, warehouse: Warehouse
) -> None:
    """Write predictions for the 90 days after ``as_of`` for every customer with a purchase by that date.

    Only that date's partition is overwritten. No model is trained, and later lines are ignored.
    A missing model raises an error.
    """
    spark = lines.sparkSession
    locations = [folders.join(models_folder, name) for name in MODEL_TRAINERS]
    for location in locations:
        folders.require_exists(spark, location)
    churn_model, spend_model = run_concurrently(
        spark, (partial(PipelineModel.load, location) for location in locations)
    )
    with folders.replacing(
        spark, folders.join(warehouse.location(*SCORES), f"as_of={as_of}")
    ) as staging_location:
        write_parquet(
            customer_outlook.outlook(lines, as_of, churn_model, spend_model),
            staging_location,
        )


def read_scores(warehouse: Warehouse) -> DataFrame:
    """Read the customer scores for all ``as_of`` dates."""
    folders.require_exists(warehouse.spark, warehouse.location(*SCORES))
    scores = warehouse.spark.read.schema(_SCORES_SCHEMA).parquet(
        warehouse.location(*SCORES)
    )
    return scores.select(
        "as_of", "customer_id", "recency_days", "churn_probability", "predicted_spend"
    )
