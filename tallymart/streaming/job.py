"""Base class for streaming jobs, covering the file source, checkpointing and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymart import folders, settings, tables
from tallymart.sources.warehouse import Warehouse

# State never expires, so store it on disk rather than on the heap. The session's config takes precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup per write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A job that reads a landing directory (``inbox``) and writes its tables and checkpoints to a warehouse.

    Instances are stateless: a new instance with the same directories resumes from the last checkpoint.
    """

    name: str

    def __init__(
        self, inbox: str, warehouse: Warehouse, max_files_per_batch: int = 1000
    ):
        self.spark = warehouse.spark
        self.inbox = str(inbox)
        self.warehouse = warehouse
        self.max_files_per_batch = max_files_per_batch

    @abstractmethod
    def sinks(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's sinks, keyed by name, from the stream of raw lines."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def location(self, *parts: str) -> str:
        """Return a path under this job's directory."""
        return folders.join(self.warehouse.location("streams", self.name), *parts)

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        reader = self.spark.readStream.schema(tables.INVOICE_LINES.schema)
        raw = reader.option("maxFilesPerTrigger", self.max_files_per_batch).parquet(
            self.inbox
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Each query copies the session's config when it starts.
        with settings.defaults(self.spark, STATE_SETTINGS):
            return [
                sink.option("checkpointLocation", self.location("progress", name))
                .trigger(**trigger)
                .start()
                for name, sink in self.sinks(raw).items()
            ]

    def run(self, interval: str | None = None) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        # A file sink reads the live session config on every micro-batch, not its query's copy.
        with settings.defaults(self.spark, settings.CONCURRENT_WRITER_CONF):
            queries = self.start(interval)
            try:
                while not all([query.awaitTermination(timeout=1) for query in queries]):
                    continue
            finally:
                for query in queries:
                    query.stop()

    def file_sink(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build an exactly-once Parquet sink that appends to a directory under this job's location."""
        writer = df.writeStream.format("parquet").options(
            **settings.SMALL_ROW_GROUP_CONF
        )
        return writer.options(
            path=self.location(name), compression=settings.get_parquet_codec(self.spark)
        )
