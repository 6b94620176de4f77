"""Decode blocks once and reuse the result in jobs that write several outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, nullif, unhex, when

from ledgerloom.functions.binary import hex_text
from ledgerloom.operators.decode import decode_blocks
from ledgerloom.operators.flatten import transaction_rows
from ledgerloom.sources.block_files import read_block_records
from ledgerloom.sources.files import Volume, coalesce_small_files
from ledgerloom.sources.shards import decompress_shards_in_parts, decompress_shards
from ledgerloom.storage.workspace import materialize

# Files up to this size are too small to cause straggler tasks.
_SMALL_FILE_BYTES = 2**20


def rebalance_records(files: DataFrame) -> DataFrame:
    """Read block file records, rebalancing them only if file sizes are skewed."""
    records = read_block_records(files)
    return (
        records.hint("rebalance", "file_path", "byte_offset")
        if _uneven(files)
        else records
    )


def rebalance_lines(shards: DataFrame) -> DataFrame:
    """Decompress shards into lines, rebalancing them only if shard sizes are skewed."""
    lines = decompress_shards(shards)
    if not _uneven(shards):
        return lines
    return _unpack_hex_lines(
        _pack_hex_lines(lines).hint("rebalance", "file_path", "line_no")
    )


def rebalance_parts(shards: DataFrame, volume: Volume, part_bytes: int) -> DataFrame:
    """Decompress shards in parts, repartitioning only if an oversized shard causes skew."""
    lines = decompress_shards_in_parts(shards, part_bytes)
    spark = shards.sparkSession
    if volume.largest <= part_bytes or not _holds_up(volume, spark):
        return lines
    repartitioned = _pack_hex_lines(lines).repartition(
        volume.n_bytes // part_bytes * 4, "file_path", "part"
    )
    return _unpack_hex_lines(
        repartitioned.sortWithinPartitions(
            "file_path", "part", asc_nulls_last("line_no")
        )
    )


def _pack_hex_lines(lines: DataFrame) -> DataFrame:
    """Convert lowercase hex lines to binary to halve their shuffle size; leave others unchanged."""
    return (
        lines.withColumn("bytes", unhex("line_text"))
        .withColumn("line_text", nullif(col("line_text"), hex_text("bytes")))
        .withColumn("bytes", when(col("line_text").isNull(), col("bytes")))
    )


def _unpack_hex_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_text", coalesce("line_text", hex_text("bytes"))).drop(
        "bytes"
    )


def _uneven(files: DataFrame) -> bool:
    return _holds_up(Volume.of(files), files.sparkSession)


def _holds_up(volume: Volume, spark: SparkSession) -> bool:
    """Return whether a file exceeds both the small-file limit and twice the mean bytes per core."""
    n_cores = spark.sparkContext.defaultParallelism
    return volume.largest > max(_SMALL_FILE_BYTES, 2 * volume.n_bytes / n_cores)


@dataclass(frozen=True)
class Decoded:
    """A scratch table with one row per transaction, plus one per source row that produced none.

    Transaction-level rows stay small regardless of block size, and let consumers read only the
    inputs, only the outputs or neither.
    """

    rows: DataFrame

    @classmethod
    def of(cls, source_df: DataFrame, column: str) -> "Decoded":
        """Decode the blocks in `column`, keeping the other columns for lineage."""
        rows = transaction_rows(decode_blocks(source_df, column), keep_empty=True)
        with coalesce_small_files(rows.sparkSession):
            return cls(materialize(rows))

    @classmethod
    def of_block_files(cls, files: DataFrame) -> "Decoded":
        """Decode every record of the block files."""
        return cls.of(rebalance_records(files), "payload")

    @classmethod
    def of_shards(cls, shards: DataFrame) -> "Decoded":
        """Decode every non-empty line of the shards."""
        return cls.of(rebalance_lines(shards), "line_text")

    def headers(self) -> DataFrame:
        """Return one row per successfully decoded block."""
        return self.rows.where(
            "block_hash is not null and (tx_index = 0 or tx_index is null)"
        )

    def transactions(self) -> DataFrame:
        """Return one row per transaction in the decoded blocks."""
        return self.rows.where("tx_index is not null")

    def rejects(self) -> DataFrame:
        """Return one row per line or record that failed to decode, with `reason` and `message`."""
        return self.rows.where("reason is not null")

    def failed_files(self) -> DataFrame:
        """Return `file_path, reason` for each unreadable file or shard."""
        return self.rows.where("fault is not null").selectExpr(
            "file_path", "fault as reason"
        )
