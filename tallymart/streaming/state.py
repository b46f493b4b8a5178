"""Skew-resistant streaming state for exact distinct counts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart import folders
from tallymart.functions.measures import SALE_CONDITION, build_measures
from tallymart.scaling.joins import join_null_safe
from tallymart.scaling.staging import materialize
from tallymart.sources.versioned import UpsertTable


def aggregate_with_first_seen_flag(
    stream_df: DataFrame, group_columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate a stream, setting ``is_first_sighting`` in the micro-batch where each group first appears.

    This replaces ``dropDuplicates``, which shuffles every duplicate of a row to the same task, whereas
    partial aggregation combines duplicates before the shuffle. In a stream, ``current_timestamp`` is the
    batch's logged start time, so it does not change when a batch is replayed.
    """
    is_first_seen = F.expr("min(batch_time) = max(batch_time) AS is_first_sighting")
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*group_columns)
        .agg(is_first_seen, *aggregations)
    )


@dataclass(frozen=True)
class RunningTotals:
    """Maintain a table of measures per key, with exact distinct counts over the sale lines.

    ``totals`` maps table columns to measures, and ``distinct`` maps table columns to the source columns they
    count. Each distinct value has its own state row, so no state row grows large, and increments the stored
    count when first seen.
    """

    table: UpsertTable
    totals: Mapping[str, str]
    distinct: Mapping[str, str]

    def updates(self, lines: DataFrame) -> DataStreamWriter:
        """Return a stream writer for the changed state rows. Pass its micro-batches to :meth:`upsert`."""
        stack_entries = [
            "'totals', ''",
            *(
                f"'{name}', if({SALE_CONDITION}, {column}, NULL)"
                for name, column in self.distinct.items()
            ),
        ]
        unpivoted = lines.selectExpr(
            "*",
            f"stack({len(stack_entries)}, {', '.join(stack_entries)}) AS (counter, member)",
        )
        group_columns = [*self.table.key, "counter", "member"]
        state_updates = aggregate_with_first_seen_flag(
            unpivoted.filter("member IS NOT NULL"),
            group_columns,
            *build_measures(**self.totals),
        )
        return state_updates.writeStream.outputMode("update")

    @folders.scratch_scope()
    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the keys changed by a micro-batch. Replaying the same batch is idempotent."""
        key_columns = self.table.key
        total_exprs = (
            f"max(if(counter = 'totals', {name}, NULL)) AS {name}"
            for name in self.totals
        )
        increment_exprs = (
            f"count_if(counter = '{name}' AND is_first_sighting) AS new_{name}"
            for name in self.distinct
        )
        changes = materialize(
            batch_df.groupBy(*key_columns).agg(
                *map(F.expr, (*total_exprs, *increment_exprs))
            )
        )
        previous_counts = self.table.read_matching(
            changes, key_columns, before=batch_id
        ).select(*key_columns, *self.distinct)
        updated_counts = {
            name: F.expr(f"zeroifnull({name}) + new_{name}") for name in self.distinct
        }
        self.table.upsert(
            join_null_safe(changes, previous_counts, key_columns).withColumns(
                updated_counts
            ),
            batch_id,
        )
