"""Streaming jobs over the files that arrive in a folder.

Spark's file source skips empty, hidden and overwritten files. These jobs therefore list the folder
themselves, record new files in small Parquet manifests under `notices`, and stream the manifests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.files import LISTING_SCHEMA, Folder, build_file_stream_reader
from ledgerloom.storage import folders
from ledgerloom.storage.workspace import scratch_scope, write_snapshot
from ledgerloom.streaming.job import StreamConfig, StreamJob

FILES_PER_BATCH = 200


class FolderJob(StreamJob):
    """A job whose batches are listings of files in `inbox`. Files must appear atomically.

    A file is new if no manifest entry matches it on all the `identity` columns.
    """

    suffix = ""
    identity = ["file_path"]

    def __init__(self, spark: SparkSession, input_dir: str, folder: str):
        folders.check_no_overlap(spark, input_dir, folder)
        super().__init__(spark, folder)
        self.inbox = Folder(spark, input_dir)

    @scratch_scope()
    def poll(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Record the files added since the last call and return the stream of all manifests."""
        manifest_dir = folders.make_folder(self.spark, f"{self.folder}/notices")
        seen_files = self.spark.read.schema(LISTING_SCHEMA).parquet(manifest_dir)
        new_files = self.inbox.listing(self.suffix).join(
            seen_files, self.identity, "anti"
        )
        new_files = write_snapshot(new_files, n_files="count(*)")
        if new_files.metrics["n_files"]:
            writer = new_files.rows.orderBy("modified_at", "file_path").write.mode(
                "append"
            )
            writer.option("maxRecordsPerFile", files_per_batch).parquet(manifest_dir)
        return (
            build_file_stream_reader(self.spark, files_per_batch=1)
            .schema(LISTING_SCHEMA)
            .parquet(manifest_dir)
        )

    def follow(
        self,
        files_per_batch: int = FILES_PER_BATCH,
        pace: StreamConfig = StreamConfig(),
    ) -> StreamingQuery:
        """Start or resume the job. With an interval, a rate stream triggers each poll and run."""
        if not pace.interval:
            return self.start(self.poll(files_per_batch), pace=pace)
        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return (
            rate_stream.writeStream.trigger(processingTime=pace.interval)
            .foreachBatch(lambda *_: self.follow(files_per_batch).awaitTermination())
            .start(checkpointLocation=f"{self.folder}/clock")
        )
