"""Anomaly detection that ranks invoices and credit notes for review against per-customer baselines.

A document's size, prices and margin are compared with the same customer's other documents of its type. The
leave-one-out baseline prevents an outlier from masking itself, and shrinkage toward the document type's average
gives new and infrequent customers a baseline too. Returns are measured against the customer's total purchases.
Anonymous documents are compared with each other.

The features have very different tails, so each z-score is converted to an empirical tail probability. This makes
all four comparable in the ranking.
"""

import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.measures import RETURN_CONDITION, build_measures
from tallymart.functions.numbers import exact_sum, round_to, with_doubles
from tallymart.operators.documents import aggregate_by_document
from tallymart.scaling.joins import join_summary, join_dimension
from tallymart.scaling.running import assign_range_partitions, with_running_aggregates
from tallymart.scaling.staging import materialize

# Features compared with the customer's baseline.
BASELINE_FEATURES = {
    "size": "log1p(usual_value)",
    "price": "zeroifnull(largest_price_gap)",
    "margin": "zeroifnull(try_divide(usual_value - cost, greatest(usual_value, cost)))",
}
FEATURES = (*BASELINE_FEATURES, "returns")
BASELINE_KEYS = ("account", "document_type")
# Prior weight: the number of average documents added to each customer's baseline as pseudo-observations.
PRIOR_DOCUMENTS = 5
# Standard deviation floor, so that a zero-variance baseline still tolerates changes of a few percent.
MIN_DEVIATION = 0.05
# Z-scores are counted in log-scale bins about 3% wide. The range of doubles limits these to a few thousand.
BINS_PER_LOG_UNIT = 32


def score_invoice_anomalies(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Rank all documents by descending anomaly score, with per-feature z-scores and the top-scoring feature.

    ``prices`` provides each product's ``median_price``. An ``anomaly_score`` of n means that one document in 10**n
    is at least as extreme in that feature. ``returns_z`` is the returned share of the customer's purchases, in
    units of five percent.
    """
    documents = materialize(_build_document_features(lines, prices))
    sums = [
        F.expr(f"sum(power({feature}, {power})) AS {feature}_sum_{power}")
        for feature in BASELINE_FEATURES
        for power in (1, 2)
    ]
    means = [
        F.expr(f"avg(power({feature}, {power})) AS {feature}_mean_{power}")
        for feature in BASELINE_FEATURES
        for power in (1, 2)
    ]
    baselines = documents.groupBy(*BASELINE_KEYS).agg(
        F.count("*").alias("documents"), F.sum("gmv").alias("bought"), *sums
    )
    baselines = baselines.withColumn(
        "bought", F.expr("sum(bought) OVER (PARTITION BY account)")
    )
    priors = documents.groupBy("document_type").agg(*means)
    joined = join_summary(
        join_dimension(documents, baselines, BASELINE_KEYS, spread_by="invoice_no"),
        priors,
        ["document_type"],
    )

    typical_value = documents.agg(F.expm1(F.avg("size"))).scalar()
    returned_share = F.zeroifnull(
        F.try_divide("returns_value", F.col("bought") + typical_value)
    )
    z_scores = {f"{feature}_z": _z_score(feature) for feature in BASELINE_FEATURES} | {
        "returns_z": returned_share / MIN_DEVIATION
    }
    report_cols = [
        "invoice_no",
        "document_type",
        "invoice_date",
        "customer_id",
        "line_count",
        "net_sales",
        "returns_value",
    ]
    rounded = (round_to(name, 4).alias(name) for name in z_scores)
    with_z_scores = materialize(
        joined.withColumns(z_scores).select(*report_cols, *rounded)
    )

    with_top_feature = with_z_scores.withColumn(
        "rarest", _score_rarest_feature(with_z_scores)
    )
    scored = with_top_feature.select(
        *with_z_scores.columns, "rarest.anomaly_score", "rarest.main_reason"
    )
    order_by = [
        F.desc("anomaly_score"),
        F.desc(sum(F.col(name) ** 2 for name in z_scores)),
        F.col("invoice_no"),
    ]
    ranked = with_running_aggregates(
        assign_range_partitions(scored, [], order_by),
        [],
        order_by,
        sums={"rank_no": F.lit(1)},
    )
    return ranked.select("rank_no", *scored.columns)


def _build_document_features(lines: DataFrame, prices: DataFrame) -> DataFrame:
    medians = prices.select("stock_code", "median_price").filter("median_price > 0")
    document_type_sql = f"""
        CASE WHEN every({RETURN_CONDITION} AND unit_price = 0) THEN 'write_off' WHEN every({RETURN_CONDITION}) THEN 'credit_note'
             WHEN any({RETURN_CONDITION}) THEN 'mixed' ELSE 'invoice' END
    """
    documents = aggregate_by_document(
        join_dimension(
            lines, medians, ["stock_code"], spread_by="line_seq", how="left"
        ),
        *build_measures(
            "line_count", "net_sales", "gmv", returns_value="gross_return_value"
        ),
        F.expr(document_type_sql).alias("document_type"),
        # Compute size and margin at median prices, so that a pricing error affects only the price feature.
        exact_sum("abs(quantity * coalesce(median_price, unit_price))").alias(
            "usual_value"
        ),
        exact_sum("abs(cogs)").alias("cost"),
        F.expr("max(abs(ln(unit_price / median_price))) AS largest_price_gap"),
    )
    features = {feature: F.expr(expr) for feature, expr in BASELINE_FEATURES.items()}
    return with_doubles(documents).withColumns(
        features | {"account": F.coalesce("customer_id", F.lit(""))}
    )


def _z_score(feature: str) -> Column:
    mean, mean_square = (
        f"(({feature}_sum_{power} - power({feature}, {power}) + {PRIOR_DOCUMENTS} * {feature}_mean_{power})"
        f" / (documents - 1 + {PRIOR_DOCUMENTS}))"
        for power in (1, 2)
    )
    variance = f"greatest({mean_square} - power({mean}, 2), power({MIN_DEVIATION}D, 2))"
    return F.expr(f"({feature} - {mean}) / sqrt({variance})")


def _score_rarest_feature(documents: DataFrame) -> Column:
    """Return ``anomaly_score`` and ``main_reason`` for a document's most extreme feature, using z-score histograms."""
    bin_exprs = {
        feature: F.floor(F.log1p(F.abs(f"{feature}_z")) * BINS_PER_LOG_UNIT)
        for feature in FEATURES
    }
    binned = documents.select(
        *(bin_expr.alias(feature) for feature, bin_expr in bin_exprs.items())
    )
    histograms = defaultdict(dict)
    for feature, bin_id, count in (
        binned.unpivot([], FEATURES, "trait", "band")
        .groupBy("trait", "band")
        .count()
        .collect()
    ):
        histograms[feature][bin_id] = count

    def score_feature(feature: str) -> Column:
        counts = histograms[feature] or {0: 1}
        tail_counts = list(
            accumulate(counts.get(bin_id, 0) for bin_id in range(max(counts), -1, -1))
        )[::-1]
        scores = F.expr(
            f"array({', '.join(f'{math.log10(tail_counts[0] / count):.4f}D' for count in tail_counts)})"
        )
        return F.struct(
            scores[bin_exprs[feature]].alias("anomaly_score"),
            F.lit(feature).alias("main_reason"),
        )

    return F.greatest(*map(score_feature, FEATURES))
