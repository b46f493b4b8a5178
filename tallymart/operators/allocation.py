"""Allocate returned units to their original sales in FIFO order.

For each customer and product, every sale covers an interval of the cumulative quantity purchased, and every
return covers the next interval that has not been returned yet. Both kinds of interval are derived from
running totals, and each overlap between a sale and a return is an allocation. This avoids
simulating a queue or joining every return to every sale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import days_between
from tallymart.functions.measures import RETURN_CONDITION, SALE_CONDITION
from tallymart.functions.numbers import FIXED_POINT_SCALE, to_fixed_point
from tallymart.scaling.joins import join_dimension
from tallymart.scaling.running import assign_range_partitions, with_running_aggregates
from tallymart.scaling.staging import materialize

ACCOUNT_KEYS = ("customer_id", "stock_code")


def allocate_returns_fifo(lines: DataFrame) -> DataFrame:
    """Produce one row per matched return and sale line, plus a row with a null sale for any unmatched remainder."""
    intervals = materialize(
        _with_quantity_intervals(_filter_accounts_with_returns(lines))
    )
    unmatched = intervals.filter("unmatched > 0").selectExpr(
        *ACCOUNT_KEYS,
        "line_seq AS return_seq",
        "invoice_date AS return_date",
        "unit_price",
        "unmatched AS length",
    )
    units = F.col("length") / FIXED_POINT_SCALE
    return (
        _find_interval_overlaps(intervals.filter("stop > start"))
        .unionByName(unmatched, allowMissingColumns=True)
        .select(
            "return_seq",
            "sale_seq",
            *ACCOUNT_KEYS,
            "return_date",
            "sale_date",
            units.alias("units"),
            days_between("sale_date", "return_date").alias("days_to_return"),
            (units * F.col("unit_price")).alias("refund_value"),
        )
    )


def _filter_accounts_with_returns(lines: DataFrame) -> DataFrame:
    length = to_fixed_point(F.abs("quantity")).cast("long").alias("length")
    customer_lines = lines.filter("customer_id IS NOT NULL").select(
        *ACCOUNT_KEYS, "invoice_date", "is_return", "line_seq", "unit_price", length
    )
    accounts_with_returns = (
        customer_lines.filter(RETURN_CONDITION).select(*ACCOUNT_KEYS).distinct()
    )
    return materialize(
        join_dimension(
            customer_lines,
            accounts_with_returns,
            ACCOUNT_KEYS,
            spread_by="line_seq",
            how="semi",
        )
    )


def _with_quantity_intervals(lines: DataFrame) -> DataFrame:
    """Add each line's interval (``start``, ``stop``) and ``unmatched`` return quantity, in fixed-point units.

    The cumulative unmatched quantity (``lost``) is the running maximum of the excess of returns over purchases.
    """
    order_by = ["invoice_date", "is_return", "line_seq"]
    quantities = {
        "bought": F.expr(f"if({SALE_CONDITION}, length, 0)"),
        "returned": F.expr(f"if({RETURN_CONDITION}, length, 0)"),
    }
    excess_returns = {
        "lost": F.expr("greatest(returned - bought, 0)"),
        "lost_before": F.expr(
            f"greatest(returned - bought + if({SALE_CONDITION}, length, -length), 0)"
        ),
    }
    totals = with_running_aggregates(
        assign_range_partitions(lines, ACCOUNT_KEYS, order_by),
        ACCOUNT_KEYS,
        order_by,
        sums=quantities,
    )
    return with_running_aggregates(
        totals, ACCOUNT_KEYS, order_by, maxima=excess_returns
    ).selectExpr(
        *ACCOUNT_KEYS,
        *order_by,
        "unit_price",
        f"if({SALE_CONDITION}, bought - length, returned - length - lost_before) AS start",
        f"if({SALE_CONDITION}, bought, returned - lost) AS stop",
        "lost - lost_before AS unmatched",
    )


def _find_interval_overlaps(intervals: DataFrame) -> DataFrame:
    """Find overlaps by intersecting the most recently started sale and return intervals at each interval start."""
    order_by = ["start", "is_return"]
    interval = "struct(stop, line_seq, invoice_date, unit_price)"
    latest_intervals = {
        "sale": F.expr(f"if({SALE_CONDITION}, {interval}, NULL)"),
        "refund": F.expr(f"if({RETURN_CONDITION}, {interval}, NULL)"),
    }
    return (
        with_running_aggregates(
            assign_range_partitions(intervals, ACCOUNT_KEYS, order_by),
            ACCOUNT_KEYS,
            order_by,
            maxima=latest_intervals,
        )
        .filter("sale.stop > start AND refund.stop > start")
        .selectExpr(
            *ACCOUNT_KEYS,
            "refund.line_seq AS return_seq",
            "refund.invoice_date AS return_date",
            "refund.unit_price",
            "sale.line_seq AS sale_seq",
            "sale.invoice_date AS sale_date",
            "least(sale.stop, refund.stop) - start AS length",
        )
    )
