"""Exact co-occurrence counts: the number of baskets that contain both items of a pair.

Regular baskets are exploded into pairs, which has a bounded cost per item. Each item's
``min_shared - 1`` largest oversized baskets are deferred instead. A pair that reaches ``min_shared``
must also co-occur in a basket that neither item deferred (the prefix filter of Chaudhuri et al., ICDE 2006),
so it becomes a candidate there, and the deferred baskets are probed only for candidate pairs. The remaining
oversized baskets are exploded one block pair at a time, balanced over partitions sized by the pair count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.scaling.joins import join_dimension
from tallymart.scaling.ranking import get_top_n_per_group
from tallymart.scaling.staging import materialize

# Baskets with more items than this are oversized. Also the approximate maximum number of items in one row.
BLOCK_SIZE = 512
PAIRS_PER_TASK = 4_000_000


def count_cooccurrences(
    basket_items: DataFrame,
    min_shared: int,
    block_size: int = BLOCK_SIZE,
    wanted: str = "true",
) -> DataFrame:
    """Count the ``shared`` baskets of each pair ``item`` < ``partner``, given distinct (``basket``, ``item``) rows.

    ``wanted`` is a SQL predicate on ``item`` and ``partner`` that filters pairs before the shuffle.
    """
    sizes = materialize(
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    is_oversized = F.col("size") > block_size
    regular_pair_count = F.sum(F.when(~is_oversized, F.expr("size * (size - 1) / 2")))
    has_oversized, num_pairs = sizes.agg(
        F.bool_or(is_oversized), regular_pair_count
    ).first()
    if has_oversized:
        counts = _count_with_deferral(
            basket_items, sizes.filter(is_oversized), min_shared, block_size, wanted
        )
    else:
        repartitioned = basket_items.repartition(
            _estimate_num_partitions(basket_items, num_pairs), "basket"
        )
        counts = _count_pairs(
            _generate_intra_block_pairs(
                _hash_into_blocks(repartitioned.withColumn("blocks", F.lit(1)))
            ),
            wanted,
        )
    return counts.filter(F.col("shared") >= min_shared)


def _count_with_deferral(
    basket_items: DataFrame,
    oversized_baskets: DataFrame,
    min_shared: int,
    block_size: int,
    wanted: str,
) -> DataFrame:
    """Return pair counts that are exact for pairs that reach ``min_shared`` and a lower bound for the rest."""
    basket_items = join_dimension(
        basket_items, oversized_baskets, ["basket"], spread_by="item", how="left"
    )
    oversized_rows = materialize(basket_items.filter("size IS NOT NULL"))
    deferred = materialize(
        get_top_n_per_group(
            oversized_rows, ["item"], [F.desc("size"), "basket"], min_shared - 1
        )
    )

    non_deferred = basket_items.filter("size IS NULL").unionByName(
        oversized_rows.join(deferred, ["basket", "item"], "anti")
    )
    blocks = materialize(
        _hash_into_blocks(
            non_deferred.withColumn(
                "blocks", F.expr(f"coalesce(ceil(size / {block_size}), 1)")
            )
        )
    )
    candidates = materialize(_count_pairs(generate_balanced_pairs(blocks), wanted))

    deferred_matches = _find_deferred_cooccurrences(
        candidates, deferred, oversized_rows, min_shared
    )
    return (
        candidates.filter(F.col("shared") >= min_shared)
        .unionByName(deferred_matches, allowMissingColumns=True)
        .groupBy("item", "partner")
        .agg((F.max("shared") + F.count("basket")).alias("shared"))
    )


def _find_deferred_cooccurrences(
    candidates: DataFrame,
    deferred: DataFrame,
    oversized_rows: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Return one row per candidate pair and ``basket`` that contains both items but was deferred by at least one.

    A pair is probed only from an item whose deferred baskets could still bring the count up to ``min_shared``.
    """
    deferred_baskets = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("reserve")
    )
    directed_pairs = candidates.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)", "shared"
    )
    can_reach_min = f"shared + size(reserve) >= {min_shared}"
    probes = join_dimension(
        directed_pairs,
        deferred_baskets,
        ["item"],
        spread_by="partner",
        condition=can_reach_min,
    ).select("item", "partner", "shared", F.explode("reserve").alias("basket"))
    partners = oversized_rows.selectExpr("basket", "item AS partner")
    return _normalize_pair_order(
        join_dimension(
            probes, partners, ["basket", "partner"], spread_by="item", how="semi"
        )
    ).distinct()


def _hash_into_blocks(basket_items: DataFrame) -> DataFrame:
    """Hash each basket's items into ``blocks`` blocks and collect each block into a sorted array."""
    block = F.pmod(F.xxhash64("item"), "blocks").alias("block")
    return basket_items.groupBy("basket", "blocks", block).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _generate_intra_block_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("position", "item"))
    return exploded.selectExpr(
        "item", "explode(slice(items, position + 2, size(items))) AS partner"
    )


def generate_balanced_pairs(blocks: DataFrame) -> DataFrame:
    """Generate all intra-block and cross-block pairs of each basket, balanced across tasks.

    Spark would otherwise size partitions by the small input blocks, not by the pairs they explode into.
    """
    preceding_blocks = blocks.filter("block + 1 < blocks").selectExpr(
        "basket", "items AS others", "explode(sequence(block + 1, blocks - 1)) AS block"
    )
    block_pairs = preceding_blocks.join(blocks, ["basket", "block"]).unionByName(
        blocks, allowMissingColumns=True
    )
    num_pairs = blocks.agg(F.expr("sum(power(size(items), 2) * blocks / 2)")).first()[0]
    repartitioned = block_pairs.select("items", "others").repartition(
        _estimate_num_partitions(blocks, num_pairs)
    )
    exploded = repartitioned.select(
        "*", F.posexplode("items").alias("position", "item")
    )
    partners_sql = "coalesce(others, slice(items, position + 2, size(items)))"
    return _normalize_pair_order(
        exploded.selectExpr("item", f"explode({partners_sql}) AS partner")
    )


def _estimate_num_partitions(df: DataFrame, num_pairs: float | None) -> int:
    return max(
        math.ceil((num_pairs or 0) / PAIRS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"item": F.least("item", "partner"), "partner": F.greatest("item", "partner")}
    )


def _count_pairs(pairs: DataFrame, wanted: str) -> DataFrame:
    return (
        pairs.filter(wanted)
        .groupBy("item", "partner")
        .agg(F.count("*").alias("shared"))
    )
