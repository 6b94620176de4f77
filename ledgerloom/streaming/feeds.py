"""Streaming sources that read table rows from incoming files or replay a stored table."""

from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from ledgerloom.sources.files import build_file_stream_reader
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.storage import folders
from ledgerloom.storage.workspace import new_folder, run_concurrently
from ledgerloom.streaming.job import StreamJob

REPLAY_BATCHES = 3

# Bounds on the replayed bytes per state partition. Each partition costs a commit in every batch.
_MIN_BYTES = 4 * 2**20
_MAX_BYTES = 512 * 2**20


@dataclass(frozen=True)
class _Replay:
    stream: DataFrame
    n_bytes: int


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the schema of `table_name`."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(folder)
    )


def replay_batch_size(n_files: int) -> int:
    """Return the number of files per micro-batch for a replay of `n_files` files."""
    return max(ceil(n_files / REPLAY_BATCHES), 1)


def backfill(job: StreamJob, *tables: DataFrame) -> DataFrame:
    """Replay stored tables through a new job in several micro-batches and return its result."""
    replays = run_concurrently(
        job.spark, [partial(_create_replay, table) for table in tables]
    )
    n_bytes = sum(replay.n_bytes for replay in replays)
    max_partitions = max(
        job.spark.sparkContext.defaultParallelism, ceil(n_bytes / _MAX_BYTES)
    )
    n_partitions = min(n_bytes // _MIN_BYTES + 1, max_partitions)
    return job.catch_up(
        *(replay.stream for replay in replays), state_partitions=n_partitions
    )


def _create_replay(rows: DataFrame) -> _Replay:
    spark = rows.sparkSession
    folder = new_folder(spark, "feed")
    batched_rows = rows.withColumn(
        "delivery", monotonically_increasing_id() % REPLAY_BATCHES
    )
    batched_rows.write.partitionBy("delivery").parquet(folder)
    n_files, n_bytes = folders.count_files_and_bytes(spark, folder)
    # Exclude Spark's _SUCCESS marker from the file count.
    stream = (
        build_file_stream_reader(spark, replay_batch_size(n_files - 1))
        .schema(rows.schema)
        .parquet(folder)
    )
    return _Replay(stream, n_bytes)
