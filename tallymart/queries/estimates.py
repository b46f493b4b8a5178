"""Approximate queries with known error bounds, for when exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import customers, rfm, sketches
from tallymart.queries.lines import load_bronze_lines, load_conformed_lines
from tallymart.sources.warehouse import Warehouse


def approx_buyer_rollups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers and orders at every country and month rollup level from persisted sketches."""
    buyer_sketches = sketches.build_buyer_sketches(
        load_conformed_lines(spark, data_dir)
    )
    return sketches.estimate_buyer_rollups(
        Warehouse(spark, out_dir).keep("analysis", "buyer_sketches", buyer_sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall quantiles of line sales, cost and profit."""
    return sketches.estimate_amount_quantiles(load_bronze_lines(spark, data_dir))


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign RFM scores and segments using approximate cut points, which are saved for scoring future customers."""
    snapshot = customers.customer_snapshot(load_conformed_lines(spark, data_dir))
    cut_points = Warehouse(spark, out_dir).keep(
        "models", "rfm_cut_points", rfm.compute_approx_cut_points(snapshot)
    )
    scored_df = rfm.apply_cut_points(snapshot, cut_points)
    return scored_df.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        *rfm.SCORE_COLUMNS.values(),
        "segment"
    )
