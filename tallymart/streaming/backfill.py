"""Backfill a new streaming job with historical invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart import folders, tables
from tallymart.errors import MartError
from tallymart.streaming.job import StreamJob


def backfill(job: StreamJob, raw_df: DataFrame, deliveries: int = 3) -> DataFrame:
    """Replay historical lines into the job's landing directory in arrival order, and return the job's result.

    The history is split into ``deliveries`` equal date ranges. The job processes one range and stops, then
    restarts from its checkpoint for the next.
    """
    if folders.children(job.spark, job.inbox):
        raise MartError(
            f"{job.inbox} already holds lines; a backfill would deliver them twice"
        )
    received_day = F.unix_date(F.to_date("received_at"))
    first_day, last_day = raw_df.agg(
        F.zeroifnull(F.min(received_day)), F.zeroifnull(F.max(received_day))
    ).first()
    remaining = tables.INVOICE_LINES.shape(raw_df)
    for delivery_no in range(1, deliveries + 1):
        cutoff = F.date_from_unix_date(
            F.lit(first_day + (last_day + 1 - first_day) * delivery_no // deliveries)
        ).cast("timestamp_ntz")
        is_due = (F.col("received_at") < cutoff) | F.isnull("received_at")
        remaining.filter(is_due).write.mode("append").parquet(job.inbox)
        remaining = remaining.filter(~is_due)
        job.run()
    return job.result()
