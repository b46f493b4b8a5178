"""Streaming ingestion jobs that clean invoice lines into the silver table and deduplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart import folders, tables
from tallymart.functions.dates import format_month
from tallymart.functions.numbers import exact_sum, with_doubles
from tallymart.operators import cleaning
from tallymart.scaling.joins import split_by_keys
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.versioned import AppendLog
from tallymart.streaming.job import StreamJob

_LINE_SCHEMA = tables.INVOICE_LINES.narrowed(tables.SOURCE_COLUMNS).schema


class TransactionsIngest(StreamJob):
    """Write each incoming line exactly once: conformed and partitioned by month, or rejected with stage and reason."""

    name = "transactions"

    def sinks(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        conformed = cleaning.clean_lines(raw, keep=["received_at"])
        rejected = cleaning.get_rejected_lines(raw).withColumn(
            "received_at", F.col("raw.received_at")
        )
        return {
            "conformed": self.file_sink(conformed, "conformed").partitionBy(
                "year_month"
            ),
            "rejected": self.file_sink(rejected, "rejected"),
        }

    def conformed(self) -> DataFrame:
        """Read the conformed lines written so far."""
        schema = f"{tables.TRANSACTIONS_BASE.schema}, received_at timestamp_ntz"
        return self.spark.read.schema(schema).parquet(self.location("conformed"))

    def result(self) -> DataFrame:
        """Return the kept, dropped and quarantined line counts and the kept lines' net sales per arrival date."""
        rejected = self.spark.read.schema(
            "received_at timestamp_ntz, stage string"
        ).parquet(self.location("rejected"))
        conformed = self.conformed().selectExpr(
            "received_at", "'kept' AS stage", "sales"
        )
        return with_doubles(
            conformed.unionByName(rejected, allowMissingColumns=True)
            .groupBy(F.to_date("received_at").alias("received_day"))
            .agg(
                F.count("*").alias("received"),
                *(
                    F.count_if(F.col("stage") == stage).alias(stage)
                    for stage in ("kept", "dropped", "quarantined")
                ),
                exact_sum("sales").alias("net_sales"),
            )
        )


class LineDeduplicator(StreamJob):
    """Deduplicate on the ten source columns, emitting each line once and unchanged however late its duplicates arrive.

    Nearly every line is new, so a state store would cost a lookup and a write per line. Seen lines go to a
    month-partitioned table instead: duplicates share an invoice and date, so a micro-batch is compared only
    with earlier lines of the same invoices.
    """

    name = "distinct_lines"

    def sinks(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "lines": raw.select(*tables.SOURCE_COLUMNS).writeStream.foreachBatch(
                self._process
            )
        }

    def result(self) -> DataFrame:
        """Return all deduplicated lines written so far."""
        output = self._output()
        return output.read(output.versions())

    @folders.scratch_scope()
    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        output = self._output()
        month_col = format_month(F.to_date("invoice_date"))
        seen = PartitionedTable(
            self.spark,
            self.location("seen"),
            f"{_LINE_SCHEMA}, year_month string",
            "year_month",
        )
        months = [month for (month,) in batch_df.select(month_col).distinct().collect()]
        existing_df, _ = split_by_keys(
            seen.read(months, before=batch_id), batch_df, ["invoice_no", "invoice_date"]
        )
        combined_df = batch_df.selectExpr("*", "true AS is_new").union(
            existing_df.selectExpr(*batch_df.columns, "false")
        )
        output.write(
            combined_df.groupBy(*batch_df.columns)
            .agg(F.every("is_new").alias("is_new"))
            .filter("is_new"),
            batch_id,
        )
        seen.append(
            output.read([batch_id]).withColumn("year_month", month_col), batch_id
        )

    def _output(self) -> AppendLog:
        return AppendLog(self.spark, self.location("lines"), _LINE_SCHEMA)
