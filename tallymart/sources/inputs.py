"""Readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymart import folders
from tallymart.errors import require_columns
from tallymart.functions.text import trim_to_null
from tallymart.sources.csv_files import read_csv_by_name
from tallymart.tables import Table


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or directory, raising if it does not exist."""
    folders.require_exists(spark, location)
    return spark.read.parquet(str(location))


def is_csv(location: str) -> bool:
    """Return whether a file or directory has a ``.csv`` extension."""
    return str(location).rstrip("/").lower().endswith(".csv")


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table, or CSV with string columns if the location ends in ``.csv``."""
    return (
        read_csv_by_name(spark, location)
        if is_csv(location)
        else read_parquet(spark, location)
    )


def read_customer_table(spark: SparkSession, location: str, like: Table) -> DataFrame:
    """Read a CSV table with whichever columns of ``like`` it has. ``customer_id`` is required and trimmed."""
    df = read_csv_by_name(spark, location, like)
    require_columns(df, ["customer_id"], location)
    return df.withColumn("customer_id", trim_to_null("customer_id"))


def get_input_location(data_dir: str, name: str) -> str:
    """Return the path of an input table in a data directory."""
    return folders.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table."""
    return read_parquet(spark, get_input_location(data_dir, name))
