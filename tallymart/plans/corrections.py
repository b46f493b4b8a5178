"""Storage for raw invoice lines, updated incrementally from a change feed.

The table tracks the last correction applied to each line and keeps deleted lines as tombstones. Feeds
can therefore arrive out of order, be batched arbitrarily or be replayed, and the latest version always wins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart import folders, tables
from tallymart.errors import MartError, MissingInput
from tallymart.functions.dates import format_month
from tallymart.scaling.joins import split_by_keys
from tallymart.scaling.ranking import get_top_n_per_group
from tallymart.scaling.staging import materialize
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.warehouse import Warehouse

STORED_LINES = tables.Table(
    "raw",
    "invoice_lines",
    {
        "line_seq": tables.BIGINT,
        **tables.SOURCE_COLUMNS,
        "was_loaded": tables.BOOLEAN,
        "correction_id": tables.BIGINT,
        "corrected_at": tables.TIMESTAMP_NTZ,
        "is_delete": tables.BOOLEAN,
        "year_month": tables.STRING,
    },
    partitioned_by=("year_month",),
)


class RawLineStore:
    """Raw lines in a warehouse. Each feed is applied atomically and rewrites only the affected month partitions."""

    def __init__(self, warehouse: Warehouse):
        self._location = warehouse.location(STORED_LINES.layer, STORED_LINES.name)
        self._table = PartitionedTable(
            warehouse.spark, self._location, STORED_LINES.schema, "year_month"
        )

    def load(self, raw_lines: DataFrame) -> None:
        """Run the initial load. Reloading identical lines is a no-op; different lines raise ``MartError``."""
        lines = _cast_to_stored_schema(
            raw_lines.withColumns(
                {"was_loaded": F.lit(True), "is_delete": F.lit(False)}
            )
        )
        if not self._table.versions():
            self._table.append(lines, 0)
        elif _checksum(lines) != _checksum(self._table.read(before=1)):
            raise MartError(
                f"{self._location} was loaded with other lines; send further ones as corrections"
            )

    @folders.scratch_scope()
    def apply(self, feed: DataFrame) -> None:
        """Apply the inserts, updates and deletes from a corrections feed."""
        self.commit(self.changes(feed))

    def changes(self, feed: DataFrame) -> DataFrame:
        """Return each line's latest correction, if newer than the stored version, with its ``previous_month``."""
        if not self._table.versions():
            raise MissingInput(f"{self._location} holds no lines to correct")
        latest_corrections = materialize(
            get_top_n_per_group(
                feed, ["line_seq"], [F.desc("corrected_at"), F.desc("correction_id")], 1
            )
        )
        candidates, _ = split_by_keys(
            self._table.read(), latest_corrections, ["line_seq"]
        )
        stored_versions = candidates.join(
            latest_corrections, "line_seq", "semi"
        ).selectExpr(
            "line_seq",
            "was_loaded",
            "year_month AS previous_month",
            "struct(corrected_at, correction_id) AS held",
        )
        newer_versions = (
            latest_corrections.join(stored_versions, "line_seq", "left")
            .filter(
                "held.correction_id IS NULL OR struct(corrected_at, correction_id) > held"
            )
            .fillna({"was_loaded": False})
        )
        return materialize(_cast_to_stored_schema(newer_versions, "previous_month"))

    def commit(self, changes: DataFrame) -> None:
        """Upsert the result of :meth:`changes` into the table."""
        if months := get_affected_months(changes):
            self._table.replace(
                _merge_changes(self._table.read(months), changes),
                months,
                self._table.versions()[-1] + 1,
            )

    def read(
        self, pending: DataFrame | None = None, months: list[str] | None = None
    ) -> DataFrame:
        """Return current lines with their ``origin``, optionally merging uncommitted changes or filtering by month."""
        lines = (
            self._table.read(months)
            if pending is None
            else _merge_changes(self._table.read(months), pending)
        )
        if months is not None:
            lines = lines.filter(F.col("year_month").isin(months))
        origin = "CASE WHEN correction_id IS NULL THEN 'original' WHEN was_loaded THEN 'updated' ELSE 'inserted' END"
        return lines.filter("NOT is_delete").selectExpr(
            "line_seq", *tables.SOURCE_COLUMNS, f"{origin} AS origin", "correction_id"
        )


def get_affected_months(changes: DataFrame) -> list[str | None]:
    """Return the distinct old and new months of the changed lines; None represents lines without a date."""
    return [
        month
        for (month,) in changes.selectExpr("explode(array(previous_month, year_month))")
        .distinct()
        .collect()
    ]


def _merge_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    candidates, unchanged = split_by_keys(lines, changes, ["line_seq"])
    merged = candidates.join(changes, "line_seq", "anti").unionByName(
        changes.select(*lines.columns)
    )
    return unchanged.unionByName(merged.hint("rebalance", "year_month"))


def _checksum(lines: DataFrame) -> tuple:
    return tuple(
        lines.agg(
            F.count("*"), F.sum(F.xxhash64(*lines.columns).cast("decimal(20)"))
        ).first()
    )


def _cast_to_stored_schema(lines: DataFrame, *extra_columns: str) -> DataFrame:
    padded = STORED_LINES.pad(
        lines.withColumn("year_month", format_month(F.to_date("invoice_date")))
    )
    return padded.select(
        *(
            column_type.convert(name)
            for name, column_type in STORED_LINES.columns.items()
        ),
        *extra_columns,
    )
