"""Warehouse storage: each table is written as Parquet to ``<root>/<layer>/<name>``."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import folders, settings
from tallymart.errors import IncompleteTable, MissingInput
from tallymart.quality import contracts
from tallymart.scaling.staging import run_concurrently
from tallymart.tables import Table

log = logging.getLogger(__name__)


class Warehouse:
    """Reads and writes tables. Without a ``root``, it uses scratch storage that lasts until the application ends.

    Keyword arguments override the directory of individual layers, such as ``gold="hdfs:///marts"``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, **layer_folders: str
    ):
        self.spark = spark
        self._layer_folders = layer_folders
        self.root = str(root) if root else folders.scratch(spark, "warehouse")

    def location(self, layer: str, name: str = "") -> str:
        """Return the path of a layer, or of a table in it."""
        return folders.join(
            self._layer_folders.get(layer) or folders.join(self.root, layer), name
        ).rstrip("/")

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. Existing data is kept if the write or contract validation fails."""
        with folders.replacing(
            self.spark, self.location(table.layer, table.name)
        ) as staging_dir:
            write_parquet(
                table.in_stored_order(df.select(*table.columns)),
                staging_dir,
                table.partitioned_by,
            )
            if table.name in contracts.GOLD_CONTRACTS:
                contract = replace(
                    contracts.GOLD_CONTRACTS[table.name], columns=table.columns
                )
                staged_df = self.spark.read.schema(
                    df.select(*table.columns).schema
                ).parquet(staging_dir)
                for check, failure_count in contracts.enforce_contract(
                    staged_df, contract
                ).items():
                    log.warning("%s: %d rows fail %s", table.name, failure_count, check)
        return self.read(table)

    def write_all(
        self, builders: Mapping[Table, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and overwrite several tables concurrently, and return the written tables by name."""

        def build_and_write(table: Table) -> DataFrame:
            return self.write(table, builders[table]())

        written_dfs = run_concurrently(
            self.spark, (partial(build_and_write, table) for table in builders)
        )
        return {table.name: df for table, df in zip(builders, written_dfs, strict=True)}

    def replace_months(
        self, table: Table, df: DataFrame, months: Iterable[str]
    ) -> None:
        """Overwrite selected partitions of a month-partitioned table, leaving the others untouched.

        A listed month with no rows is deleted. Nothing changes until all the new rows are written.
        """
        location = self.location(table.layer, table.name)
        with folders.drafting(self.spark, location) as staging_dir:
            write_parquet(df.select(*table.columns), staging_dir, ["year_month"])
            partitions = [
                *folders.children(self.spark, staging_dir),
                *(f"year_month={month}" for month in months),
            ]
            folders.replace_subpaths(self.spark, location, staging_dir, partitions)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, raising if it is missing or partially written."""
        location = self.location(table.layer, table.name)
        require_complete(self.spark, location)
        return (
            self.spark.read.schema(table.schema)
            .parquet(location)
            .select(*table.columns)
        )

    def keep(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output with no declared schema, such as a report or quarantine table, and read it back."""
        location = self.location(layer, name)
        with folders.replacing(self.spark, location) as staging_dir:
            write_parquet(df, staging_dir)
        return self.spark.read.schema(df.schema).parquet(location)


def write_parquet(
    df: DataFrame, output_dir: str, partition_cols: Iterable[str] = ()
) -> None:
    """Write Parquet to a new directory with a success marker, regardless of the session's config."""
    spark = df.sparkSession
    partition_cols = list(partition_cols)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_cols:
        writer = writer.options(**settings.SMALL_ROW_GROUP_CONF)
    with settings.defaults(
        spark, settings.CONCURRENT_WRITER_CONF if partition_cols else {}
    ):
        writer.parquet(
            output_dir,
            partitionBy=partition_cols,
            compression=settings.get_parquet_codec(spark),
        )


def require_complete(spark: SparkSession, location: str) -> None:
    """Raise unless the location is a file, or a directory with a success marker."""
    folders.require_exists(spark, location)
    if not _is_complete(spark, location):
        raise IncompleteTable(
            f"{location} is only partly written; run the job that makes it again"
        )


def collect_distinct_months(df: DataFrame) -> list[str]:
    """Return the sorted, distinct non-null ``year_month`` values, which are few enough to collect to the driver."""
    return sorted(
        df.select("year_month").distinct().agg(F.collect_list("year_month")).first()[0]
    )


def incomplete_tables(spark: SparkSession, layer_dir: str) -> list[str]:
    """Return the names of the partially written tables in a layer directory."""
    locations = {
        entry: folders.join(layer_dir, entry)
        for entry in folders.children(spark, layer_dir)
    }
    incomplete = {
        entry: location
        for entry, location in locations.items()
        if not _is_complete(spark, location)
    }
    return [
        entry
        for entry, location in incomplete.items()
        if _is_table(spark, location) or not folders.children(spark, location)
    ]


def read_layer(
    spark: SparkSession, layer_dir: str, skip_incomplete: bool = False
) -> dict[str, DataFrame]:
    """Read every table in a layer directory, keyed by name, inferring each schema from its files."""
    incomplete = incomplete_tables(spark, layer_dir)
    if incomplete and not skip_incomplete:
        raise IncompleteTable(
            f"{layer_dir} holds half-written tables: {', '.join(incomplete)}"
        )
    complete = [
        entry for entry in folders.children(spark, layer_dir) if entry not in incomplete
    ]
    entries = [
        entry for entry in complete if _is_table(spark, folders.join(layer_dir, entry))
    ]
    if not entries:
        raise MissingInput(f"{layer_dir} holds no table")
    dfs = run_concurrently(
        spark,
        (
            partial(spark.read.parquet, folders.join(layer_dir, entry))
            for entry in entries
        ),
    )
    return {
        entry.removesuffix(".parquet"): df
        for entry, df in zip(entries, dfs, strict=True)
    }


def _is_complete(spark: SparkSession, location: str) -> bool:
    return folders.is_file(spark, location) or folders.exists(
        spark, folders.join(location, folders.SUCCESS_MARKER)
    )


def _is_table(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a Parquet file, or a directory of Parquet files or partitions."""
    return any(
        name.endswith(".parquet") or "=" in name
        for name in folders.children(spark, location)
    )
