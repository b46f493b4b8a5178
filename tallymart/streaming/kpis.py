"""Streaming jobs that maintain KPI tables. Each micro-batch upserts only the keys it changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart import tables
from tallymart.functions.measures import (
    RETURN_CONDITION,
    SALE_CONDITION,
    TRADING_AMOUNTS,
)
from tallymart.functions.numbers import DECIMAL_TYPE, exact_sum
from tallymart.operators import company, customers
from tallymart.operators.cleaning import clean_lines
from tallymart.sources.versioned import UpsertTable
from tallymart.streaming.job import StreamJob
from tallymart.streaming.state import RunningTotals


class CompanyMonthlyKpis(StreamJob):
    """Maintain monthly company KPIs. A late line updates its invoice month and the next month's growth rate."""

    name = "company_monthly_kpis"

    def sinks(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "kpis": self._totals()
            .updates(clean_lines(raw_df))
            .foreachBatch(self._process)
        }

    def result(self) -> DataFrame:
        """Return the current KPI table."""
        return self._kpis().read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        totals, kpi_table = self._totals(), self._kpis()
        totals.upsert(batch_df, batch_id)
        current_kpis = company.compute_kpis_from_monthly_totals(totals.table.read())
        kpi_table.upsert(
            current_kpis.subtract(kpi_table.read(before=batch_id)), batch_id
        )

    def _totals(self) -> RunningTotals:
        amount_fields = ", ".join(f"{name} {DECIMAL_TYPE}" for name in TRADING_AMOUNTS)
        schema = f"year_month string, orders bigint, customers bigint, {amount_fields}"
        table = UpsertTable(self.spark, self.location("totals"), schema, ["year_month"])
        return RunningTotals(
            table,
            TRADING_AMOUNTS,
            distinct={"orders": "invoice_no", "customers": "customer_id"},
        )

    def _kpis(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            self.location("kpis"),
            tables.COMPANY_MONTHLY_KPIS.schema,
            ["year_month"],
        )


class CustomerSnapshot(StreamJob):
    """Maintain each customer's running profile and churn risk."""

    name = "customer_snapshot"

    def sinks(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        profiles = self._profiles()
        return {
            "customers": profiles.updates(clean_lines(raw_df)).foreachBatch(
                profiles.upsert
            )
        }

    def result(self) -> DataFrame:
        """Return the customer profiles. Recency is computed on read, so inactive customers need no rewrite."""
        return customers.with_recency(self._profiles().table.read())

    def _profiles(self) -> RunningTotals:
        schema = """
            customer_id string, first_purchase date, last_purchase date, orders bigint, gmv double, net_sales double
        """
        table = UpsertTable(
            self.spark, self.location("customers"), schema, ["customer_id"]
        )
        totals = {
            name: name
            for name in ("first_purchase", "last_purchase", "gmv", "net_sales")
        }
        return RunningTotals(table, totals, distinct={"orders": "invoice_no"})


class DailyCountrySales(StreamJob):
    """Aggregate daily sales and returns by country, reporting lines received after the grace period separately.

    Lateness is computed from each line's own timestamps. A watermark would make it depend on batch boundaries.
    """

    name = "daily_country_sales"
    grace_days = 2

    def sinks(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = F.datediff(F.to_date("received_at"), "invoice_date") > self.grace_days
        lines = clean_lines(raw_df, keep=["received_at"]).withColumn("is_late", is_late)
        daily_totals = lines.groupBy("invoice_date", "country").agg(
            F.expr("count_if(NOT is_late) AS line_count"),
            exact_sum("sales", f"NOT is_late AND {SALE_CONDITION}").alias("gmv"),
            F.abs(exact_sum("sales", f"NOT is_late AND {RETURN_CONDITION}")).alias(
                "returns_value"
            ),
            exact_sum("sales", "NOT is_late").alias("net_sales"),
            F.count_if("is_late").alias("late_lines"),
            exact_sum("sales", "is_late").alias("late_net_sales"),
        )
        return {
            "days": daily_totals.writeStream.outputMode("update").foreachBatch(
                self._days().upsert
            ),
            "late_lines": self.file_sink(
                lines.filter("is_late").drop("is_late"), "late_lines"
            ),
        }

    def result(self) -> DataFrame:
        """Return one row per invoice date and country."""
        return self._days().read()

    def _days(self) -> UpsertTable:
        schema = """
            invoice_date date, country string, line_count bigint, gmv double, returns_value double,
            net_sales double, late_lines bigint, late_net_sales double
        """
        return UpsertTable(
            self.spark, self.location("days"), schema, ["invoice_date", "country"]
        )
