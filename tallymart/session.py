"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Most joins here feed an aggregation, in which case AQE skips skew join optimization by default.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full build generates several hundred classes, many of them shared between tables.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile larger methods, so above this size whole-stage codegen is slower than the fallback.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher (such as spark-submit) sets it."""
    builder = SparkSession.builder.appName("tallymart").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
