"""Running sums and maxima over groups of any size, up to the whole table.

A plain window processes a whole group in one task. Here the rows are range-partitioned, the window runs
within each partition, and the aggregates of the preceding partitions are joined in from a small table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import ColumnOrName
from tallymart.scaling.staging import materialize


def assign_range_partitions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows about evenly by group and sort order, and add the partition ID as ``slice``.

    The result is materialized, because range boundaries are sampled and would differ between evaluations.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def with_running_aggregates(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add named running sums and maxima, including the current row, to the result of :func:`assign_range_partitions`.

    Group keys must not be null, and ``order_by`` must have no ties within a group.
    """
    sums, maxima = sums or {}, maxima or {}
    input_cols = {**sums, **maxima}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    partition_cols = [*group_cols, "slice"]

    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_aggs = F.struct(
        *(
            agg_func(name).over(preceding_window).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carryover = (
        partitioned_df.groupBy(*partition_cols)
        .agg(
            *(
                agg_func(input_cols[name]).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )
        .withColumns(
            {"carried": preceding_aggs, "piece_no": F.row_number().over(group_window)}
        )
        .filter("piece_no > 1")
        .select(*partition_cols, "carried")
    )

    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggs = {
        name: agg_func(input_cols[name]).over(local_window)
        for name, agg_func in agg_funcs.items()
    }
    running_aggs = {
        name: F.zeroifnull(local_aggs[name]) + F.zeroifnull(f"carried.{name}")
        for name in sums
    }
    running_aggs |= {
        name: F.greatest(local_aggs[name], f"carried.{name}") for name in maxima
    }
    return (
        partitioned_df.join(carryover, partition_cols, "left")
        .withColumns(running_aggs)
        .drop("carried")
    )
