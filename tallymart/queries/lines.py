"""Loaders for invoice lines at each cleaning stage. All are lazily evaluated and write no output."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import cleaning
from tallymart.sources.inputs import read_input


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_input(spark, data_dir, "invoice_lines")


def load_bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all invoice lines with typed columns and computed amounts."""
    return cleaning.enrich_lines(read_raw_lines(spark, data_dir))


def load_silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoice lines that pass the validity checks, with normalised keys."""
    return cleaning.build_silver_lines(read_raw_lines(spark, data_dir))


def load_conformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, complete invoice lines used to build the gold tables."""
    return cleaning.clean_lines(read_raw_lines(spark, data_dir))
