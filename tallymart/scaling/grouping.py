"""Aggregations that gain little from partial aggregation, such as distinct counts per product or per invoice.

Spark would keep a full aggregation buffer for every distinct value in an input split, and shuffle those
buffers twice. Here the raw rows are shuffled once, into partitions whose size does not grow with the table.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.numbers import FIXED_POINT_SCALE, to_fixed_point
from tallymart.scaling.staging import materialize

ROWS_PER_TASK = 500_000
# A key is hot if it exceeds both ROWS_PER_TASK and this fraction of all rows, which bounds the number of hot keys.
HOT_KEY_FRACTION = 1e-4

Aggregator = Callable[[DataFrame], DataFrame]


def aggregate_by_key(
    df: DataFrame,
    key: str,
    aggregate_regular: Aggregator,
    aggregate_hot: Aggregator,
    amount_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by key, including the null key, using one of two equivalent aggregators depending on skew.

    ``aggregate_regular`` receives the regular keys, partitioned by key. ``aggregate_hot`` receives the hot keys
    without repartitioning and must pre-aggregate before it shuffles. ``amount_cols`` are columns used only in exact
    sums; they are shuffled as fixed-point integers, which compress better.
    """
    key_counts = materialize(df.groupBy(key).agg(F.count("*").alias("key_rows")))
    total_rows, max_key_rows = key_counts.agg(
        F.zeroifnull(F.sum("key_rows")), F.zeroifnull(F.max("key_rows"))
    ).first()
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    def repartition_by_key(subset: DataFrame) -> DataFrame:
        encoded = subset.withColumns(
            {name: to_fixed_point(name) for name in amount_cols}
        ).repartition(num_partitions, key)
        return encoded.withColumns(
            {name: F.col(name) / FIXED_POINT_SCALE for name in amount_cols}
        )

    hot_key_threshold = max(ROWS_PER_TASK, total_rows * HOT_KEY_FRACTION)
    if max_key_rows <= hot_key_threshold:
        return aggregate_regular(repartition_by_key(df))
    hot_keys = [
        value
        for (value,) in key_counts.filter(F.col("key_rows") > hot_key_threshold)
        .select(key)
        .collect()
    ]
    non_null_hot_keys = [value for value in hot_keys if value is not None]
    is_hot_key = F.when(F.isnull(key), None in hot_keys).otherwise(
        F.col(key).isin(non_null_hot_keys)
    )
    return aggregate_regular(repartition_by_key(df.filter(~is_hot_key))).unionByName(
        aggregate_hot(df.filter(is_hot_key))
    )


def is_first_occurrence(
    key: str, column: str, then: Sequence[str] = (), within: Sequence[str] = ()
) -> Column:
    """Flag the first row of each non-null ``column`` value per key, so that counting flags gives a distinct count.

    Rows are ordered by ``then``. If ``within``, a prefix of ``then``, is given, one row is flagged per value of it.
    """
    window = Window.partitionBy(key).orderBy(column, *then)
    is_duplicate = F.lit(True)
    for name in (column, *within):
        is_duplicate &= F.lag(name).over(window).eqNullSafe(F.col(name))
    return F.isnotnull(column) & ~is_duplicate
