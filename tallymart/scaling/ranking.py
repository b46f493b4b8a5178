"""Exact modes, top-N rows and order statistics, computed without shuffling a large group to a single task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import ColumnOrName
from tallymart.scaling.grouping import aggregate_by_key
from tallymart.scaling.joins import join_null_safe

# Values are bucketed on a logarithmic scale; one bucket spans 0.4% of its values' magnitude.
BUCKETS_PER_LOG_UNIT = 256


def compute_mode(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's most frequent non-null value as ``output_col``, breaking ties by the smallest value.

    ``weight`` names a column of row counts if the input is pre-aggregated. Groups with only null
    values are omitted.
    """
    return (
        _negated_value_counts(df, group_cols, column, weight)
        .groupBy(*group_cols)
        .agg(_mode_from_negated_counts(column).alias(output_col))
    )


def with_mode(
    summary: DataFrame,
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add the result of :func:`compute_mode` to a summary of the same groups. Null keys match each other.

    The join key is a single struct. A null-safe join on the individual keys would add a shuffle, and would
    compute the mode even if ``output_col`` is never read.
    """
    struct_key = {"group_key": F.struct(*group_cols)}
    modes = (
        _negated_value_counts(df, group_cols, column)
        .withColumns(struct_key)
        .groupBy("group_key")
        .agg(_mode_from_negated_counts(column).alias(output_col))
    )
    return (
        summary.withColumns(struct_key)
        .join(modes, "group_key", "left")
        .drop("group_key")
    )


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group in the given order, numbered from 1 in ``rank_no``.

    Spark also applies the limit before the shuffle, so each task emits at most ``count`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_n = df.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)
    return top_n.withColumn("rank_no", F.col("rank_no").cast("long"))


def compute_order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact percentiles of a numeric column in groups of any size, counting each row ``weight`` times.

    Percentile p lies at the zero-based position p% * (n - 1) of a group's n sorted non-null values.
    The result has one row per group and one struct ``p<percentile>`` per percentile: ``lower`` is the value
    at or just before the position and ``interpolated`` is the linear interpolation towards the next value.

    A histogram identifies the value buckets that contain the positions; only those buckets are sorted.
    """
    bucket = F.floor(F.signum("value") * F.log1p(F.abs("value")) * BUCKETS_PER_LOG_UNIT)
    counts = _value_counts(df, group_cols, column, weight).withColumn("band", bucket)
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        counts.groupBy(*group_cols, "band")
        .agg(F.sum("copies").alias("band_size"))
        .withColumns(
            {
                "band_end": F.sum("band_size").over(group_window.orderBy("band")),
                "n": F.sum("band_size").over(group_window),
            }
        )
        .withColumn("band_start", F.col("band_end") - F.col("band_size"))
    )
    # A bucket is needed if it contains the value at a percentile position, or the next value.
    is_needed = (
        _percentile_position(p).between(F.col("band_start") - 1, F.col("band_end") - 1)
        for p in percentiles
    )
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy("value")
    ranked = join_null_safe(
        counts, histogram.filter(reduce(or_, is_needed)), [*group_cols, "band"], "inner"
    ).withColumn(
        "smaller",
        F.col("band_start") + F.sum("copies").over(bucket_window) - F.col("copies"),
    )
    return ranked.groupBy(*group_cols).agg(
        *(_percentile(p).alias(f"p{p}") for p in percentiles)
    )


def compute_order_statistics_per_key(
    counts: DataFrame, key: str, column: str, percentiles: Sequence[int], weight: str
) -> DataFrame:
    """Compute the same result as :func:`compute_order_statistics` for pre-aggregated rows with a high-cardinality key.

    Buckets would hold about one value each, so regular keys are fully sorted after a single shuffle instead.
    """

    def aggregate_regular(df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(key)
        preceding_count = F.sum("copies").over(group_window.orderBy("value")) - F.col(
            "copies"
        )
        rank_cols = {
            "smaller": preceding_count,
            "n": F.sum("copies").over(group_window),
        }
        ranked = _value_counts(df, [key], column, weight).withColumns(rank_cols)
        return ranked.groupBy(key).agg(
            *(_percentile(p).alias(f"p{p}") for p in percentiles)
        )

    return aggregate_by_key(
        counts,
        key,
        aggregate_regular,
        lambda df: compute_order_statistics(df, [key], column, percentiles, weight),
    )


def _value_counts(
    df: DataFrame, group_cols: Sequence[str], column: str, weight: str | None
) -> DataFrame:
    return (
        df.select(
            *group_cols,
            F.col(column).alias("value"),
            F.expr(weight or "1").alias("copies"),
        )
        .dropna(subset="value")
        .groupBy(*group_cols, "value")
        .agg(F.sum("copies").alias("copies"))
    )


def _negated_value_counts(
    df: DataFrame, group_cols: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    row_count = F.sum(weight) if weight else F.count("*")
    return (
        df.filter(F.isnotnull(column))
        .groupBy(*group_cols, column)
        .agg((-row_count).alias("rarity"))
    )


def _mode_from_negated_counts(column: str) -> Column:
    return F.min(F.struct("rarity", column))[column]


def _percentile_position(percentile: int) -> Column:
    return F.expr(f"{percentile} * (n - 1) DIV 100")


def _percentile(percentile: int) -> Column:
    lower, upper = (
        F.max(
            F.when(
                F.col("smaller") <= _percentile_position(percentile) + offset,
                F.col("value"),
            )
        )
        for offset in (0, 1)
    )
    fraction = F.expr(f"max({percentile} * (n - 1) % 100) / 100")
    return F.struct(
        lower.alias("lower"), (lower + (upper - lower) * fraction).alias("interpolated")
    )
