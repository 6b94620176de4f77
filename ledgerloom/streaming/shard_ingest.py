"""Incremental ingestion of new and replaced shards into the graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, unix_micros
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.documents import GraphFormat
from ledgerloom.plans.shard_graph import ShardGraph
from ledgerloom.plans.shard_repair import run_shard_repair
from ledgerloom.sources.archive import RestoredFolder, restore_folder
from ledgerloom.sources.shards import SHARD_SUFFIX, filter_shards
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.folders import check_no_overlap
from ledgerloom.storage.workspace import materialize, new_folder
from ledgerloom.streaming.feeds import replay_batch_size
from ledgerloom.streaming.folder_job import FILES_PER_BATCH, FolderJob
from ledgerloom.streaming.job import StreamConfig


class ShardIngest(FolderJob):
    """Keeps a `ShardGraph` up to date with a folder of shards.

    The ledger records the size and modification time of each completed or failed shard. A shard
    delivered twice is processed once, even if the stream's checkpoint was lost. A modified shard
    is reprocessed, overwriting its documents, rejected lines and error record.
    Each batch merges only the ledger entries for its own shards.
    """

    suffix = SHARD_SUFFIX
    identity = ["file_path", "modified_at", "file_size"]

    def __init__(
        self,
        spark: SparkSession,
        shard_dir: str,
        output_dir: str,
        progress_dir: str,
        style: GraphFormat = GraphFormat(),
    ):
        check_no_overlap(spark, shard_dir, output_dir, progress_dir)
        super().__init__(spark, shard_dir, progress_dir)
        self.graph = ShardGraph(spark, output_dir, progress_dir, style)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        version = format_string(
            "%d bytes at %d", "file_size", unix_micros("modified_at")
        )
        self.graph.build(self.inbox, batch.withColumn("version", version), again=False)

    def read(self) -> DataFrame:
        return self.graph.counts()


def start_shard_ingest(
    spark: SparkSession,
    shard_dir: str,
    output_dir: str,
    progress_dir: str,
    shards_per_batch: int = FILES_PER_BATCH,
    stream_config: StreamConfig = StreamConfig(),
    style: GraphFormat = GraphFormat(),
) -> StreamingQuery:
    """Start or resume building the graph from the `.gz` files that arrive under `shard_dir`."""
    job = ShardIngest(spark, shard_dir, output_dir, progress_dir, style)
    return job.follow(shards_per_batch, stream_config)


def ingest_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived shard bucket in several batches and return element counts per shard."""
    bucket, job = _prepare_dry_run(spark, data_dir)
    return bucket.named(job.catch_up(job.poll(replay_batch_size(bucket.n_files))))


def repair_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a copy of the bucket, repair it, ingest it again and compare the counts per shard."""
    bucket, job = _prepare_dry_run(spark, data_dir)

    def ingest_and_count(suffix: str) -> DataFrame:
        counts = job.catch_up(job.poll(replay_batch_size(bucket.n_files)))
        return counts.groupBy("file_path").agg(
            expr(f"sum(if(label = 'rejected', 0, elements)) as elements_{suffix}"),
            expr(f"sum(if(label = 'rejected', elements, 0)) as rejected_{suffix}"),
        )

    counts_before = materialize(ingest_and_count("before"))
    outcomes = run_shard_repair(spark, bucket.path)
    comparison = outcomes.join(counts_before, "file_path").join(
        ingest_and_count("after"), "file_path"
    )
    metric_columns = (
        "elements_before",
        "elements_after",
        "rejected_before",
        "rejected_after",
    )
    return bucket.named(comparison.select("file_path", "outcome", *metric_columns))


def _prepare_dry_run(
    spark: SparkSession, data_dir: str
) -> tuple[RestoredFolder, ShardIngest]:
    bucket = restore_folder(
        filter_shards(read_table(spark, data_dir, "shard_objects")), SHARD_SUFFIX
    )
    graph_dir = new_folder(spark, "graph")
    progress_dir = new_folder(spark, "progress")
    return bucket, ShardIngest(spark, bucket.path, graph_dir, progress_dir)
