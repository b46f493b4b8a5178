"""Publish gold tables to the session's catalog for dashboards and SQL users."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymart.scaling.staging import run_concurrently
from tallymart.sources.warehouse import read_layer

log = logging.getLogger(__name__)


def publish(
    spark: SparkSession,
    gold_dir: str,
    database: str,
    location: str | None = None,
    table_format: str = "parquet",
) -> dict[str, int]:
    """Overwrite one catalog table per gold table and return the row counts by table name.

    Other tables in the database are not modified. ``location`` is used if the database has to be created.
    """
    marts = read_layer(spark, gold_dir)
    location_clause = (
        f" LOCATION {_quote_string_literal(str(location))}" if location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(*database.split('.'))}{location_clause}"
    )

    def publish_table(name: str, df: DataFrame) -> int:
        df.write.format(table_format).mode("overwrite").saveAsTable(
            table_identifier(database, name)
        )
        row_count = spark.table(table_identifier(database, name)).count()
        log.info("published %d rows to %s.%s", row_count, database, name)
        return row_count

    row_counts = run_concurrently(
        spark, (partial(publish_table, name, df) for name, df in marts.items())
    )
    return dict(zip(marts, row_counts, strict=True))


def table_identifier(database: str, name: str) -> str:
    """Return the quoted identifier of a published table. The database may be catalog-qualified."""
    return _quote_identifier(*database.split("."), name)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
