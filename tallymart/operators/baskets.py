"""Market basket analysis. A basket is the set of products on an invoice's sale lines."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.functions.numbers import safe_divide, with_doubles
from tallymart.scaling.components import connected_components
from tallymart.scaling.cooccurrence import count_cooccurrences
from tallymart.scaling.joins import join_dimension
from tallymart.scaling.staging import materialize

# The low bits of a product's numeric id encode log2 of its basket count, quantised to steps of 1/8.
_STEPS_PER_DOUBLING, _LEVELS = 8, 512


def mine_pair_rules(
    lines: DataFrame, min_baskets: int = 5, min_confidence: float = 0.0
) -> DataFrame:
    """Mine association rules, in both directions, for product pairs that share at least ``min_baskets`` baskets."""
    basket_items = _get_basket_items(lines)
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    both_directions_expr = """
        stack(2, item, partner, shared, item_baskets, partner_baskets,
                 partner, item, shared, partner_baskets, item_baskets)
        AS (antecedent, consequent, pair_baskets, antecedent_baskets, consequent_baskets)
    """
    confidence = safe_divide("pair_baskets", "antecedent_baskets")
    rule_metrics = {
        "support": safe_divide("pair_baskets", total_baskets),
        "confidence": confidence,
        "lift": safe_divide(confidence * total_baskets, "consequent_baskets"),
    }
    rules = _find_frequent_pairs(
        basket_items, min_baskets, min_share_of_rarer=min_confidence
    ).selectExpr(both_directions_expr)
    return rules.filter(confidence >= min_confidence).withColumns(rule_metrics)


def find_product_families(
    lines: DataFrame, min_baskets: int = 5, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products have an edge when they share at least ``min_baskets`` baskets and the Jaccard similarity
    of their basket sets is at least ``min_jaccard``. A family's id is its smallest stock code.
    """
    union_size = F.expr("item_baskets + partner_baskets - shared")
    meets_min_jaccard = (
        F.col("shared") * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    pairs = _find_frequent_pairs(
        _get_basket_items(lines), min_baskets, float(min_jaccard), float(min_jaccard)
    )
    edges = materialize(pairs.filter(meets_min_jaccard).select("item", "partner"))
    endpoints = edges.selectExpr("explode(array(item, partner)) AS stock_code")

    products = materialize(
        lines.groupBy("stock_code")
        .agg(*build_measures("net_sales"))
        .join(
            endpoints.groupBy("stock_code").agg(F.count("*").alias("links")),
            "stock_code",
            "left",
        )
        .join(
            connected_components(edges).toDF("stock_code", "family_id"),
            "stock_code",
            "left",
        )
        .withColumns(
            {
                "family_id": F.coalesce("family_id", "stock_code"),
                "links": F.zeroifnull("links"),
            }
        )
    )
    families = products.groupBy("family_id").agg(
        F.count("*").alias("family_size"), F.sum("net_sales").alias("family_net_sales")
    )
    family_members = join_dimension(
        products, families, ["family_id"], spread_by="stock_code"
    )
    return with_doubles(
        family_members.select(
            "stock_code", "family_id", "family_size", "links", "family_net_sales"
        )
    )


def mine_frequent_itemsets(
    lines: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 10
) -> DataFrame:
    """Mine the itemsets of any size that meet both ``min_support`` and ``min_baskets``.

    Itemsets grow by one item per iteration. A basket is represented only by the frequent prefixes it contains,
    each with the suffix items that can still extend it. ``min_support`` bounds the length of these arrays
    regardless of data size and, unlike in FP-growth, no task has to hold all of a product's baskets.
    """
    basket_items = _get_basket_items(lines)
    total_baskets = basket_items.select("basket").distinct().count()
    is_frequent = F.col("baskets") >= max(
        min_baskets, math.ceil(min_support * total_baskets)
    )

    frequent_items = materialize(
        _count_baskets_per_item(basket_items).filter(is_frequent)
    )
    frequent_itemsets = frequent_items.select(
        F.array("item").alias("stock_codes"), "baskets"
    )
    open_sets = materialize(
        join_dimension(
            basket_items, frequent_items, ["item"], spread_by="basket", how="semi"
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("later"))
        .select(
            F.array().cast("array<string>").alias("stem"),
            "later",
            F.lit(1).alias("baskets"),
        )
        .transform(_filter_extendable)
    )
    while not open_sets.isEmpty():
        extended_itemsets = _extend_itemsets(open_sets)
        candidates = extended_itemsets.select(
            "stem", F.explode("later").alias("item"), "baskets"
        )
        level_itemsets = materialize(
            candidates.groupBy("stem", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(is_frequent)
        )
        frequent_itemsets = frequent_itemsets.unionByName(
            level_itemsets.selectExpr(
                "array_append(stem, item) AS stock_codes", "baskets"
            )
        )
        open_sets = materialize(
            _filter_extendable(
                _prune_infrequent_extensions(extended_itemsets, level_itemsets)
            )
        )
    return frequent_itemsets.select(
        "stock_codes",
        F.size("stock_codes").cast("long").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def _extend_itemsets(open_sets: DataFrame) -> DataFrame:
    """Emit one row per item in ``later``, appending it to the prefix ``stem`` and keeping the items after it."""
    return open_sets.select(
        "*", F.posexplode("later").alias("position", "item")
    ).selectExpr(
        "array_append(stem, item) AS stem",
        "slice(later, position + 2, size(later)) AS later",
        "baskets",
    )


def _prune_infrequent_extensions(
    extended_itemsets: DataFrame, level_itemsets: DataFrame
) -> DataFrame:
    """Drop suffix items that are infrequent with the prefix, since no superset can be frequent (Apriori property)."""
    extensions = (
        level_itemsets.groupBy("stem")
        .agg(F.collect_list("item").alias("viable"))
        .filter("size(viable) > 1")
    )
    matched = join_dimension(
        extended_itemsets.filter("size(later) > 1"),
        extensions,
        ["stem"],
        spread_by="later",
    )
    return matched.withColumn(
        "later", F.sort_array(F.array_intersect("viable", "later"))
    )


def _filter_extendable(open_sets: DataFrame) -> DataFrame:
    """Keep rows that can yield a larger itemset in the next iteration, summing the basket counts of duplicates."""
    return (
        open_sets.filter("size(later) > 1")
        .groupBy("stem", "later")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _get_basket_items(lines: DataFrame) -> DataFrame:
    return materialize(
        lines.filter(SALE_CONDITION)
        .selectExpr("invoice_no AS basket", "stock_code AS item")
        .distinct()
    )


def _count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def _find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    min_share_of_rarer: float = 0.0,
    min_share_of_commoner: float = 0.0,
) -> DataFrame:
    """Return each frequent pair once, with its co-occurrence count and each product's basket count.

    Most pairs that cannot reach the given shares of their products' baskets are pruned: before the shuffle if
    the products' counts differ too much, and otherwise before those counts are joined.
    """
    products = _count_baskets_per_item(basket_items).filter(
        F.col("baskets") >= min_baskets
    )
    # Pairs far outnumber lines, so count them by numeric id instead of by stock code.
    item_id = F.monotonically_increasing_id() * _LEVELS + F.floor(
        F.log2("baskets") * _STEPS_PER_DOUBLING
    )
    products = materialize(products.withColumn("number", item_id))
    encoded_items = join_dimension(
        basket_items, products, ["item"], spread_by="basket"
    ).selectExpr("basket", "number AS item")

    log_counts = f"item % {_LEVELS}, partner % {_LEVELS}"
    rarer_count_lower_bound = (
        f"power(2, (least({log_counts}) - 1) / {_STEPS_PER_DOUBLING})"
    )
    max_log_gap = (
        2 - _STEPS_PER_DOUBLING * math.log2(min_share_of_commoner)
        if min_share_of_commoner
        else _LEVELS
    )
    pair_counts = count_cooccurrences(
        encoded_items,
        min_baskets,
        wanted=f"greatest({log_counts}) - least({log_counts}) <= {int(max_log_gap)}",
    )
    candidate_pairs = pair_counts.filter(
        F.col("shared") >= min_share_of_rarer * F.expr(rarer_count_lower_bound)
    )
    pairs = materialize(candidate_pairs.toDF("item_no", "partner_no", "shared"))
    for side, other_side in (("item", "partner"), ("partner", "item")):
        product_lookup = products.toDF(side, f"{side}_baskets", f"{side}_no")
        pairs = join_dimension(
            pairs, product_lookup, [f"{side}_no"], spread_by=f"{other_side}_no"
        )
    return pairs
