"""Validate each return against the customer's recent purchases of the same product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart import folders
from tallymart.functions.dates import format_month
from tallymart.functions.measures import (
    RETURN_CONDITION,
    SALE_CONDITION,
    build_measures,
)
from tallymart.functions.numbers import DECIMAL_TYPE
from tallymart.operators.cleaning import clean_lines
from tallymart.scaling.joins import join_dimension, split_by_keys
from tallymart.scaling.staging import materialize
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.warehouse import collect_distinct_months
from tallymart.streaming.job import StreamJob

CUSTOMER_PRODUCT_KEY = ("customer_id", "stock_code")
RETURN_COLUMNS = ("return_seq", *CUSTOMER_PRODUCT_KEY, "return_date", "return_units")

_PURCHASES_SCHEMA = f"""
    customer_id string, stock_code string, day date, line_count bigint, units_sold {DECIMAL_TYPE}, year_month string
"""
_CHECKS_SCHEMA = """
    return_seq bigint, customer_id string, stock_code string, return_date date, return_units double,
    purchase_lines bigint, units_bought double, last_sale_date date, is_covered boolean, year_month string
"""


class ReturnChecks(StreamJob):
    """Detect returns without a matching sale, and recheck them when a sale arrives after its return.

    A stream-stream join would have to keep every line in state, since lateness is unbounded.
    Purchases are stored as daily totals instead. Each micro-batch checks only the returns it affects, and reads
    only the monthly partitions of purchases and checks within ``lookback_days`` of its dates.
    """

    name = "return_checks"
    lookback_days = 90

    def sinks(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"checks": raw_df.writeStream.foreachBatch(self._process)}

    def result(self) -> DataFrame:
        """Return one check result per return line that has a customer ID."""
        return self._table("checks", _CHECKS_SCHEMA).read().drop("year_month")

    @folders.scratch_scope()
    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = clean_lines(batch_df).filter("customer_id IS NOT NULL")
        purchases_table = self._table("purchases", _PURCHASES_SCHEMA)
        checks_table = self._table("checks", _CHECKS_SCHEMA)
        sales_by_day = lines.filter(SALE_CONDITION).groupBy(
            *CUSTOMER_PRODUCT_KEY, F.col("invoice_date").alias("day"), "year_month"
        )
        new_purchases = materialize(
            sales_by_day.agg(*build_measures("line_count", "units_sold"))
        )
        purchases_table.append(new_purchases.hint("rebalance", "year_month"), batch_id)

        candidate_checks = checks_table.read(
            _collect_months_in_window(new_purchases, "day", after=self.lookback_days),
            before=batch_id,
        )
        candidate_purchases, _ = split_by_keys(
            new_purchases, candidate_checks, CUSTOMER_PRODUCT_KEY
        )
        date_ranges = candidate_purchases.groupBy(*CUSTOMER_PRODUCT_KEY).agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day")
        )
        range_condition = f"return_date BETWEEN first_day AND date_add(last_day, {self.lookback_days})"
        affected_checks = join_dimension(
            candidate_checks,
            date_ranges,
            CUSTOMER_PRODUCT_KEY,
            "return_seq",
            "semi",
            range_condition,
        )
        new_returns = lines.filter(RETURN_CONDITION).selectExpr(
            "line_seq", *CUSTOMER_PRODUCT_KEY, "invoice_date", "-quantity"
        )
        returns = materialize(
            affected_checks.select(*RETURN_COLUMNS).union(new_returns)
        )

        recent_purchases = purchases_table.read(
            _collect_months_in_window(returns, "return_date", before=self.lookback_days)
        )
        check_results = check_returns(returns, recent_purchases, self.lookback_days)
        affected_months = _collect_months_in_window(returns, "return_date")
        unchanged_checks = checks_table.read(affected_months, before=batch_id).join(
            returns, "return_seq", "anti"
        )
        updated_checks = check_results.withColumn(
            "year_month", format_month("return_date")
        ).select(*unchanged_checks.columns)
        checks_table.replace(
            unchanged_checks.union(updated_checks).hint("rebalance", "year_month"),
            affected_months,
            batch_id,
        )

    def _table(self, name: str, schema: str) -> PartitionedTable:
        return PartitionedTable(self.spark, self.location(name), schema, "year_month")


def check_returns(
    returns: DataFrame, daily_purchases: DataFrame, lookback_days: int
) -> DataFrame:
    """Check each return independently against purchases on its date or in the preceding ``lookback_days``.

    Purchases and returns are merged into one row per customer, product and day, so the number of calendar days
    bounds the size of each window partition.
    """
    return_keys = returns.select(*CUSTOMER_PRODUCT_KEY).distinct()
    candidate_purchases, _ = split_by_keys(
        daily_purchases, returns, CUSTOMER_PRODUCT_KEY
    )
    matched_purchases = candidate_purchases.join(
        return_keys, list(CUSTOMER_PRODUCT_KEY), "semi"
    )
    return_days = returns.selectExpr(
        *CUSTOMER_PRODUCT_KEY, "return_date AS day", "true AS has_return"
    )
    timeline = matched_purchases.unionByName(
        return_days, allowMissingColumns=True
    ).groupBy(*CUSTOMER_PRODUCT_KEY, "day")
    timeline = timeline.agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units_sold").alias("units_sold"),
        F.max("has_return").alias("has_return"),
    )
    lookback_window = (
        Window.partitionBy(*CUSTOMER_PRODUCT_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, 0)
    )
    rolling_totals = timeline.select(
        *CUSTOMER_PRODUCT_KEY,
        F.col("day").alias("return_date"),
        "has_return",
        F.zeroifnull(F.sum("line_count").over(lookback_window)).alias("purchase_lines"),
        F.zeroifnull(F.sum("units_sold").over(lookback_window))
        .cast("double")
        .alias("units_bought"),
        F.max(F.expr("if(line_count > 0, day, NULL)"))
        .over(lookback_window)
        .alias("last_sale_date"),
    )
    joined = join_dimension(
        returns,
        rolling_totals.filter("has_return"),
        [*CUSTOMER_PRODUCT_KEY, "return_date"],
        spread_by="return_seq",
    )
    return joined.withColumn("is_covered", F.expr("units_bought >= return_units"))


def _collect_months_in_window(
    df: DataFrame, date_column: str, before: int = 0, after: int = 0
) -> list[str]:
    """Return the distinct months from ``before`` days before to ``after`` days after each row's date."""
    month_starts = F.expr(
        f"sequence(trunc({date_column} - {before}, 'month'), {date_column} + {after}, INTERVAL 1 MONTH)"
    )
    months = (
        df.select(date_column).distinct().select(F.explode(month_starts).alias("start"))
    )
    return collect_distinct_months(
        months.select(format_month("start").alias("year_month"))
    )
