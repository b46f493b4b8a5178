"""Spark config defaults for individual steps. The session's config takes precedence and is restored afterwards."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without concurrent writers (one open file per partition), a task sorts all its rows before writing.
# Spark still falls back to sorting the remaining rows once a task reaches this many partitions.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
# Each open file buffers one row group.
SMALL_ROW_GROUP_CONF = {"parquet.block.size": str(16 * 2**20)}

_LOCK = threading.Lock()
_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults for unset config keys, and unset them when the last thread using them exits the context."""
    with _LOCK:
        applied_keys = [
            key
            for key in settings
            if _REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _LOCK:
            for key in applied_keys:
                _REF_COUNTS[spark, key] -= 1
                if not _REF_COUNTS[spark, key]:
                    del _REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if set, otherwise zstd, which compresses better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
