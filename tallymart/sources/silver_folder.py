"""Reader for a silver layer written by this library or by another tool."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymart import folders, tables
from tallymart.errors import MissingInput, require_columns
from tallymart.quality import contracts
from tallymart.scaling.staging import materialize
from tallymart.sources.csv_files import read_csv_by_name
from tallymart.sources.inputs import is_csv, read_customer_table
from tallymart.sources.warehouse import require_complete
from tallymart.tables import Table


@dataclass(frozen=True)
class SilverFolder:
    """Reads each table as Parquet from ``<name>`` or ``<name>.parquet``, or as CSV from ``<name>.csv``."""

    spark: SparkSession
    folder: str

    def transactions(self) -> DataFrame:
        """Read the transactions table, which must exist, be fully written and have every column in its contract."""
        table = tables.TRANSACTIONS_BASE
        location = self._find(table.name)
        if location is None:
            raise MissingInput(f"{self.folder} holds no {table.name}")
        df = self._read(location, table)
        require_columns(df, contracts.TRANSACTIONS_CONTRACT.columns, table.name)
        return table.shape(table.pad(df))

    def product_dimension(self) -> DataFrame | None:
        """Read the product dimension, or return None if it is missing."""
        location = self._find(tables.DIM_PRODUCT.name)
        if location is None:
            return None
        df = self._read(location, tables.DIM_PRODUCT)
        require_columns(df, ["stock_code", "description_mode"], tables.DIM_PRODUCT.name)
        return df

    def customer_tables(self) -> tuple[DataFrame, DataFrame] | None:
        """Read the customer snapshot and monthly activity, or return None if either is missing."""
        snapshot_location = self._find("customer_snapshot")
        activity_location = self._find("customer_activity")
        if snapshot_location is None or activity_location is None:
            return None
        return (
            materialize(
                self._read(snapshot_location, tables.CUSTOMER_KPIS, read_customer_table)
            ),
            self._read(
                activity_location, tables.CUSTOMER_MONTHLY_KPIS, read_customer_table
            ),
        )

    def _find(self, name: str) -> str | None:
        for location in (
            folders.join(self.folder, name + suffix)
            for suffix in ("", ".parquet", ".csv")
        ):
            if folders.exists(self.spark, location):
                require_complete(self.spark, location)
                return location
        return None

    def _read(
        self, location: str, table: Table, read_csv=read_csv_by_name
    ) -> DataFrame:
        if is_csv(location):
            return read_csv(self.spark, location, table)
        # An empty partitioned table has no files to infer a schema from.
        has_files = folders.children(self.spark, location)
        return (
            self.spark.read if has_files else self.spark.read.schema(table.schema)
        ).parquet(location)
