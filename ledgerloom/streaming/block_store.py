"""A deduplicated table of raw blocks, ingested from a node's folder of block files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ledgerloom.operators.decode import decode_blocks
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.decoded import rebalance_records
from ledgerloom.sources.archive import RestoredFolder, restore_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.batch_table import BatchTable
from ledgerloom.storage.workspace import materialize, new_folder, run_concurrently
from ledgerloom.streaming.feeds import replay_batch_size
from ledgerloom.streaming.folder_job import FolderJob

_LOCATION_COLUMNS = ["file_path", "byte_offset"]


class BlockStore(FolderJob):
    """Keeps the copy of each block with the lowest file path and offset, and counts all copies.

    The job's table is a narrow index. Payloads are stored separately and are never shuffled or
    rewritten. Failed files and undecodable records are written to the `problems` table.
    """

    schema = """
        block_hash string, file_path string, byte_offset bigint, block_time timestamp,
        n_txs bigint, copies bigint"""
    sorted_by = "block_hash"

    def __init__(self, spark: SparkSession, input_dir: str, folder: str):
        super().__init__(spark, input_dir, folder)
        record_schema = "file_path string, byte_offset bigint, payload binary"
        self._payloads = BatchTable(
            spark, f"{folder}/payloads", record_schema, folders_per_merge=1
        )
        self.problems = BatchTable(
            spark, f"{folder}/problems", f"{record_schema}, message string"
        )

    @staticmethod
    def merge(rows: DataFrame) -> DataFrame:
        entry_struct = struct(*_LOCATION_COLUMNS, "block_time", "n_txs", "batch_id")
        return (
            rows.groupBy("block_hash")
            .agg(F.min(entry_struct).alias("kept"), F.sum("copies").alias("copies"))
            .select("block_hash", "kept.*", "copies")
        )

    def records(self, files: DataFrame) -> DataFrame:
        """Read the records from a batch's files."""
        return rebalance_records(self.inbox.open(files))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records = self.records(batch_df).where(
            "fault is not null or length(payload) > 0"
        )
        decoded_df = materialize(
            decode_blocks(records, "payload", keep_source=True).selectExpr(
                "block_hash",
                *_LOCATION_COLUMNS,
                "block_time",
                "bigint(size(txs)) as n_txs",
                "1L as copies",
                "payload",
                "coalesce(fault, message) as message",
            )
        )
        errors = decoded_df.where("block_hash is null").select(
            *_LOCATION_COLUMNS, "payload", "message"
        )
        blocks = decoded_df.where("block_hash is not null")
        index_entries = blocks.drop("payload", "message")
        existing_entries = self.table.lookup(
            index_entries.select("block_hash"), before=batch_id
        )
        min_locations = (
            index_entries.unionByName(existing_entries)
            .groupBy("block_hash")
            .agg(F.min(struct(*_LOCATION_COLUMNS)))
        )
        canonical_locations = min_locations.toDF("block_hash", "place").select(
            "place.*"
        )
        payloads = lookup_join(
            blocks.select(*_LOCATION_COLUMNS, "payload"),
            canonical_locations,
            _LOCATION_COLUMNS,
            "semi",
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.problems.write(batch_id, errors),
                lambda: self._payloads.write(batch_id, payloads),
            ],
        )
        self.table.write_merged(batch_id, index_entries)

    def with_payloads(self, index_entries: DataFrame) -> DataFrame:
        """Join block payloads onto a subset of the rows returned by `read()`."""
        joined_df = lookup_join(self._payloads.read(), index_entries, _LOCATION_COLUMNS)
        return joined_df.select(*index_entries.columns, "payload")


class _ArchiveStore(BlockStore):
    """A block store that identifies restored files by their original names in the archive."""

    def __init__(self, spark: SparkSession, restored_folder: RestoredFolder):
        super().__init__(spark, restored_folder.path, new_folder(spark, "blocks"))
        self._restored = restored_folder

    def records(self, files: DataFrame) -> DataFrame:
        return self._restored.named(super().records(files))


def stream_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived block files into a block store in several batches and return its index."""
    restored_folder = restore_folder(read_table(spark, data_dir, "block_files"))
    store = _ArchiveStore(spark, restored_folder)
    return store.catch_up(store.poll(replay_batch_size(restored_folder.n_files)))
