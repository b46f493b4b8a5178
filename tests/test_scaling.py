"""Test the distributed primitives against single-node reference implementations."""

import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymart import folders
from tallymart.errors import MartError
from tallymart.scaling.components import connected_components
from tallymart.scaling.cooccurrence import count_cooccurrences, generate_balanced_pairs
from tallymart.scaling.joins import join_summary, join_null_safe, join_dimension
from tallymart.scaling.ranking import compute_mode, compute_order_statistics
from tallymart.scaling.running import assign_range_partitions, with_running_aggregates
from tallymart.scaling.staging import materialize, run_concurrently
from tests.builders import create_dataframe
from tests.comparison import assert_same_rows, index_by_key


def get_max_partition_rows(df) -> int:
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_aggregates_match_window_and_split_skewed_key(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 41) AS key",
        "if(id % 7 = 0, NULL, hash(id) % 100) AS amount",
    )
    partitioned_df = assign_range_partitions(df, ["key"], ["id"])
    running_df = with_running_aggregates(
        partitioned_df,
        ["key"],
        ["id"],
        sums={"total": "amount"},
        maxima={"peak": "amount"},
    )

    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "id", F.zeroifnull(F.sum("amount").over(window)), F.max("amount").over(window)
    )
    assert_same_rows(running_df.select("id", "total", "peak"), expected_df)
    assert partitioned_df.filter("key = 0").select("slice").distinct().count() >= 3


def test_order_statistics_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(997)],
        "ties": [float(rng.choice([0, 0, 0, 1, 5])) for _ in range(400)],
        "narrow": [1e6 + rng.random() for _ in range(101)],
        "pair": [-3.0, 1e9],
        "single": [4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = [0, 20, 50, 95, 100]
    stats_by_group = index_by_key(
        compute_order_statistics(
            create_dataframe(spark, "name string, x double", rows),
            ["name"],
            "x",
            percentiles,
        ),
        "name",
    )
    for name, values in groups.items():
        for percentile in percentiles:
            statistic = stats_by_group[name][f"p{percentile}"]
            assert (
                statistic.lower == sorted(values)[percentile * (len(values) - 1) // 100]
            )
            assert statistic.interpolated == pytest.approx(
                np.percentile(values, percentile)
            )


def test_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    rows = [(1, None)] * 3 + [
        (1, "b"),
        (1, "a"),
        (1, "B"),
        (2, "z"),
        (2, "z"),
        (2, "a"),
        (3, None),
        (None, "n"),
    ]
    modes_df = compute_mode(
        create_dataframe(spark, "key bigint, word string", rows),
        ["key"],
        "word",
        "mode",
    )
    assert_same_rows(modes_df, [(1, "B"), (2, "z"), (None, "n")])


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(spark, how):
    fact_df = spark.range(6000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 301 END AS key", "id"
    )
    dimension_df = spark.range(200).selectExpr("id AS key", "id * 2 AS label")
    joined_df = join_dimension(fact_df, dimension_df, ["key"], spread_by="id", how=how)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", how))
    assert get_max_partition_rows(joined_df) < 1500


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_dataframe(spark, "key string", [(None,), ("a",)])
    right_df = create_dataframe(spark, "key string, n bigint", [(None, 1)])
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"]), [(None, 1), ("a", None)]
    )


def test_join_summary_adds_summary_to_every_row(spark):
    df = spark.range(3)
    assert_same_rows(
        join_summary(df, df.agg(F.max("id").alias("top"))), [(0, 2), (1, 2), (2, 2)]
    )


@pytest.mark.parametrize(("min_shared", "block_size"), [(3, 1000), (3, 4), (1, 4)])
def test_cooccurrence_counts_match_brute_force(spark, min_shared, block_size):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 33, 20, 12, 9, 9, 6, 5] + [1, 2, 3, 4] * 40
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = create_dataframe(spark, "basket bigint, item bigint", rows)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    ]
    assert_same_rows(
        count_cooccurrences(basket_items_df, min_shared, block_size), expected
    )


def test_pairs_from_oversized_baskets_are_balanced_across_partitions(spark):
    items_expr = "sequence(id % 3 * 500, id % 3 * 500 + 499) AS items"
    blocks_df = spark.range(0, 120, 1, 1).selectExpr(
        "id DIV 3 AS basket", "3 AS blocks", "id % 3 AS block", items_expr
    )
    partition_sizes = [
        row["count"]
        for row in generate_balanced_pairs(blocks_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 40 * 1500 * 1499 // 2
    assert len(partition_sizes) >= 12 and max(partition_sizes) < 2 * sum(
        partition_sizes
    ) / len(partition_sizes)


def test_cooccurrence_counting_avoids_pair_explosion_for_large_basket(spark):
    large_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = create_dataframe(
        spark,
        "basket bigint, item bigint",
        [(basket_id, item) for basket_id in range(4) for item in (7, 99_999, 10**6)],
    )
    assert_same_rows(
        count_cooccurrences(large_basket_df.union(small_baskets_df), min_shared=5),
        [(7, 99_999, 5)],
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(4).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((30, leaf) for leaf in range(20, 30)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (chain, range(20, 31), (1, 2, 3))
        for node in nodes
    ]
    assert_same_rows(
        connected_components(create_dataframe(spark, "a bigint, b bigint", edges)),
        expected,
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    staged_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(folders.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MartError, match=folders.CHECKPOINT_DIR_KEY):
        folders.scratch(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    unscoped_files = materialize(spark.range(1)).inputFiles()
    with folders.scratch_scope():
        (scoped_files,) = run_concurrently(
            spark, [lambda: materialize(spark.range(1)).inputFiles()]
        )
        assert all(folders.exists(spark, path) for path in scoped_files)
    assert not any(folders.exists(spark, path) for path in scoped_files)
    assert all(folders.exists(spark, path) for path in unscoped_files)


def test_run_concurrently_preserves_order_and_completes_other_tasks_on_failure(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]
