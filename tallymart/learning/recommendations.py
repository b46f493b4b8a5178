"""Recommend products that a customer has not bought yet but is likely to buy.

A product's score is its share of all buyers plus the strength of every association rule that links one of
the customer's purchases to it. A product with no matching rule is scored on popularity alone, so the exact
top N is always among the rule-based candidates and the customer's most popular unpurchased products. This
avoids a cross join between customers and the full catalog.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.functions.numbers import safe_divide
from tallymart.learning.history import get_holdout_cutoff
from tallymart.operators.baskets import mine_pair_rules
from tallymart.scaling.grouping import aggregate_by_key
from tallymart.scaling.joins import join_dimension
from tallymart.scaling.ranking import get_top_n_per_group
from tallymart.scaling.running import assign_range_partitions, with_running_aggregates
from tallymart.scaling.staging import materialize, run_concurrently

CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]

MIN_RULE_BASKETS = 3
# A rule must raise the probability that a product is in a basket by at least this much. Confidences
# sum to at most the mean basket size, so this also bounds the number of rules per antecedent.
MIN_STRENGTH = 0.05
# Smoothing term added to the confidence denominator to down-weight rules for rare products.
PRIOR_BASKETS = 10
# Scores are summed as fixed-point integers so that ranks do not depend on summation order.
SCORE_SCALE = 1e9


def recommend_products(
    lines: DataFrame, count: int = 10, cutoff: date | None = None
) -> DataFrame:
    """Return each customer's top unpurchased products as of the cutoff, flagging those bought after it."""
    sales = lines.filter(f"{SALE_CONDITION} AND customer_id IS NOT NULL")
    purchases = materialize(
        sales.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
            *build_measures("first_day", invoice_date="last_day")
        )
    )
    cutoff = cutoff or get_holdout_cutoff(purchases)
    past_purchases = purchases.filter(F.col("first_day") <= cutoff).select(
        *CUSTOMER_PRODUCT_KEYS
    )

    popularity, rules = run_concurrently(
        lines.sparkSession,
        [
            lambda: _rank_by_popularity(past_purchases),
            lambda: _mine_association_rules(
                sales.filter(F.col("invoice_date") <= cutoff)
            ),
        ],
    )
    # Join buyer counts onto the rules up front: the evidence is many times larger than the rules and products.
    buyer_counts = popularity.selectExpr("stock_code AS suggests", "buyers")
    rule_candidates = join_dimension(
        past_purchases,
        join_dimension(rules, buyer_counts, ["suggests"], "stock_code"),
        ["stock_code"],
        "customer_id",
    )
    evidence = (
        past_purchases.selectExpr(
            *CUSTOMER_PRODUCT_KEYS, "bigint(NULL) AS points", "bigint(NULL) AS buyers"
        )
        .union(rule_candidates.select("customer_id", "suggests", "points", "buyers"))
        .union(
            _get_popular_candidates(past_purchases, popularity, count).selectExpr(
                *CUSTOMER_PRODUCT_KEYS, "0", "buyers"
            )
        )
    )
    select_top_products = partial(
        _top_unpurchased_products,
        customers=past_purchases.select("customer_id").distinct().count(),
        count=count,
    )
    return (
        aggregate_by_key(
            evidence, "customer_id", select_top_products, select_top_products
        )
        .join(
            purchases.filter(F.col("first_day") > cutoff), CUSTOMER_PRODUCT_KEYS, "left"
        )
        .select(
            "customer_id",
            "rank_no",
            "stock_code",
            "score",
            F.isnotnull("first_day").alias("bought_later"),
        )
    )


def _top_unpurchased_products(
    evidence: DataFrame, customers: int, count: int
) -> DataFrame:
    totals = evidence.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
        F.sum("points").alias("points"),
        F.max("buyers").alias("buyers"),
        F.expr("any(points IS NULL) AS is_owned"),
    )
    score = F.col("points") / SCORE_SCALE + safe_divide("buyers", F.lit(customers))
    scored = totals.filter("NOT is_owned").select(
        *CUSTOMER_PRODUCT_KEYS, score.alias("score")
    )
    return get_top_n_per_group(
        scored, ["customer_id"], [F.desc("score"), "stock_code"], count
    )


def _mine_association_rules(history: DataFrame) -> DataFrame:
    strength = F.expr(
        f"pair_baskets / (antecedent_baskets + {PRIOR_BASKETS}) - confidence / lift"
    )
    return (
        mine_pair_rules(history, MIN_RULE_BASKETS, min_confidence=MIN_STRENGTH)
        .filter(strength >= MIN_STRENGTH)
        .select("antecedent", "consequent", (strength * SCORE_SCALE).cast("long"))
        .toDF("stock_code", "suggests", "points")
    )


def _rank_by_popularity(past_purchases: DataFrame) -> DataFrame:
    """Return each product's buyer count (``buyers``) and 1-based popularity rank (``place``)."""
    order = [F.desc("buyers"), F.col("stock_code")]
    products = assign_range_partitions(
        past_purchases.groupBy("stock_code").agg(F.count("*").alias("buyers")),
        [],
        order,
    )
    ranked = with_running_aggregates(products, [], order, sums={"place": F.lit(1)})
    return materialize(ranked.select("stock_code", "place", "buyers"))


def _get_popular_candidates(
    past_purchases: DataFrame, popularity: DataFrame, count: int, stride: int = 1000
) -> DataFrame:
    """Return enough of the most popular products per customer to guarantee ``count`` unpurchased ones."""
    depths = materialize(
        past_purchases.groupBy("customer_id").agg((F.count("*") + count).alias("depth"))
    )
    starts = depths.selectExpr("*", f"explode(sequence(1L, depth, {stride})) AS start")
    # Repartition explicitly, or Spark would size tasks by customer count rather than by the exploded row count.
    starts = starts.repartition(
        past_purchases.sparkSession.sparkContext.defaultParallelism,
        "customer_id",
        "start",
    )
    ranks = starts.selectExpr(
        "customer_id",
        f"explode(sequence(start, least(start + {stride - 1}, depth))) AS place",
    )
    top_products = popularity.filter(
        F.col("place") <= depths.agg(F.max("depth")).scalar()
    )
    return join_dimension(ranks, top_products, ["place"], spread_by="customer_id")
