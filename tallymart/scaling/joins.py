"""Null-safe joins, broadcast joins for small summaries and salted joins for skewed fact tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import folders
from tallymart.scaling.staging import materialize

# A hot key is salted into buckets of about a quarter of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4
# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets in its word.
FILTER_WORDS = 2**20
BITS_PER_KEY = 3


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe equality on the join keys."""
    return _join(left, right, keys, how, equals="<=>")


def join_summary(
    df: DataFrame, summary: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of a summary to every row. The summary has a single row, or one per calendar period."""
    if period_cols:
        return df.join(F.broadcast(summary), list(period_cols), "left")
    with_summary = df.withColumn("attached", summary.select(F.struct("*")).scalar())
    return with_summary.select(*df.columns, "attached.*")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join facts to a dimension of any size, avoiding skew from hot keys.

    The dimension is materialized first, so its size is known. Within the session's broadcast threshold Spark
    broadcasts it. Above that, the facts of each hot key are salted by a hash of ``spread_by``, a
    column that varies within a key, and only those keys' dimension rows are replicated per salt.
    ``how`` may be inner, left, semi or anti; ``condition`` is an additional SQL join predicate.
    """
    spark, keys = facts.sparkSession, list(keys)
    staging_dir = folders.scratch(spark, "dimension")
    dimension = materialize(dimension, staging_dir)
    if folders.size_in_bytes(spark, staging_dir) <= _get_broadcast_threshold(spark):
        return _join(facts, dimension, keys, how, condition)

    hot_keys = F.broadcast(materialize(_compute_hot_key_salts(facts, keys)))
    num_salts = F.coalesce("salts", F.lit(1))
    facts = facts.join(hot_keys, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    dimension = dimension.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(
        facts.drop("salts"), dimension.drop("salts"), [*keys, "salt"], how, condition
    ).drop("salt")


def split_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``wanted`` and rows whose keys definitely are not (null-safe).

    Only the first DataFrame has to be shuffled for a join. The split uses a broadcast Bloom filter of bounded
    size, so a larger ``wanted`` only raises the false positive rate.
    """
    cast_keys_sql = ", ".join(
        f"cast({key} AS {dtype})" for key, dtype in df.select(*keys).dtypes
    )
    hash_sql = f"xxhash64({cast_keys_sql})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 32), {FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
    )
    bloom_filter = materialize(
        wanted.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(bitmask).alias("filter_bits")
        )
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    may_match = F.zeroifnull("filter_bits").bitwiseAND(bitmask) == bitmask
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str = "true",
    equals: str = "=",
) -> DataFrame:
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = " AND ".join(
        [
            *(f"{key} {equals} {right_key}" for key, right_key in right_keys.items()),
            f"({condition})",
        ]
    )
    return left.join(
        right.withColumnsRenamed(right_keys), F.expr(join_condition), how
    ).drop(*right_keys.values())


def _compute_hot_key_salts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the salt count of each key that exceeds one bucket; there are fewer such keys than buckets."""
    num_buckets = SALT_BUCKETS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = facts.groupBy(*keys).agg(F.count("*").alias("key_rows"))
    num_salts = F.ceil(
        F.col("key_rows") / key_counts.agg(F.sum("key_rows")).scalar() * num_buckets
    )
    return key_counts.select(*keys, num_salts.alias("salts")).filter("salts > 1")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
