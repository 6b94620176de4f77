"""Folder layout, configuration and startup logic shared by all streaming jobs."""

from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.session import changed_settings
from ledgerloom.sources.files import coalesce_small_files
from ledgerloom.storage.batch_table import BatchTable, append_only
from ledgerloom.storage.workspace import scratch_scope

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and state partitioning settings for a streaming query.

    With an `interval` such as `"1 minute"` the query runs until it is stopped; without one it
    processes the available data and terminates. `state_partitions` defaults to the session's
    shuffle partitions and cannot change after the first start.
    """

    interval: str | None = None
    state_partitions: int | None = None


class StreamJob:
    """A streaming job that maintains `<folder>/table` and resumes from `<folder>/checkpoint`.

    Subclasses declare the table's `schema` and `merge`, and transform their inputs in `changes`.
    """

    schema: str
    merge = staticmethod(append_only)
    sorted_by: str | None = None
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def table(self) -> BatchTable:
        path = f"{self.folder}/table"
        return BatchTable(self.spark, path, self.schema, self.merge, self.sorted_by)

    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `apply`."""
        (stream,) = streams
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure it is retried with the same rows and batch ID."""
        self.table.write(batch_id, batch)

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def start(
        self, *streams: DataFrame, pace: StreamConfig = StreamConfig()
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": pace.interval}
            if pace.interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(scratch_scope()(self.apply))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        settings = dict(_STATE_SETTINGS)
        if pace.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
        # A streaming query keeps a copy of the session settings it was started with.
        with _START_LOCK, changed_settings(self.spark, settings):
            return writer.start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the result."""
        with coalesce_small_files(self.spark):
            self.start(
                *streams, pace=StreamConfig(state_partitions=state_partitions)
            ).awaitTermination()
        return self.read()
