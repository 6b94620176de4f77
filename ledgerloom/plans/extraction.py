"""Extract block files into hex shards, and audit and reconcile the results."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    length,
    lit,
    regexp_extract,
)

from ledgerloom.functions.binary import hex_text
from ledgerloom.operators.joins import skew_join
from ledgerloom.plans.shard_dealing import INDEX_METRICS, write_shards
from ledgerloom.sources.archive import restore_folder
from ledgerloom.sources.block_files import (
    audit_files,
    read_block_records,
    index_records,
)
from ledgerloom.sources.files import (
    Folder,
    Volume,
    coalesce_small_files,
    assign_files_to_tasks,
)
from ledgerloom.sources.shards import SHARD_PREFIX, filter_shards, decompress_shards
from ledgerloom.sources.tables import read_table, table_path, write_table
from ledgerloom.sources.text_lines import scan_lines
from ledgerloom.storage.folders import make_folder, check_no_overlap
from ledgerloom.storage.text_files import read_lines, write_lines
from ledgerloom.storage.workspace import (
    new_folder,
    run_concurrently,
    scratch_scope,
    write_snapshot,
)

DEFAULT_SHARDS = 1800


@scratch_scope()
def run_extraction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    error_dir: str,
    shards: int = DEFAULT_SHARDS,
) -> None:
    """Split the files under `input_dir` into blocks and write them as balanced hex shards.

    Failed files produce no blocks and are reported in `error_dir`. The report comes from an
    indexing pass that reads only record lengths. The index also tells each shard's task what to
    read, so blocks are shuffled only when tasks cannot access the storage directly.
    """
    check_no_overlap(spark, input_dir, output_dir, error_dir)
    source = Folder(spark, input_dir)
    files = source.open(source.listing())
    index = write_snapshot(index_records(files), **INDEX_METRICS)
    if source.is_direct and Folder(spark, make_folder(spark, output_dir)).is_direct:
        write = partial(write_shards, source, index, output_dir, shards)
    else:
        n_partitions = max(min(shards, index.metrics["n_blocks"]), 1)
        blocks = (
            read_block_records(files)
            .where("fault is null")
            .select("payload")
            .repartition(n_partitions)
        )
        lines = blocks.select(hex_text("payload"))
        write = partial(write_lines, lines, output_dir, compression="gzip")
    failures = index.rows.where("reason is not null")
    with coalesce_small_files(spark):
        run_concurrently(spark, [write, partial(write_failures, failures, error_dir)])


def write_failures(failures: DataFrame, error_dir: str) -> None:
    """Write one text file with a `(path,Failure(reason))` line per failed file."""
    lines = failures.select(format_string("(%s,Failure(%s))", "file_path", "reason"))
    write_lines(lines.repartition(1), error_dir)


def read_failures(spark: SparkSession, error_dir: str) -> DataFrame:
    """Parse `file_path` and `reason` from each line written by `write_failures`."""
    pattern = r"^\((.*),Failure\((.*)\)\)$"
    return read_lines(spark, error_dir).select(
        regexp_extract("line_text", pattern, 1).alias("file_path"),
        regexp_extract("line_text", pattern, 2).alias("reason"),
    )


def write_manifest(
    listing: DataFrame, manifest_dir: str, prefix: str = SHARD_PREFIX
) -> int:
    """Write the shards in a bucket listing to the `manifest` table and return the shard count."""
    observation = Observation()
    shards = filter_shards(listing, prefix).select("file_path", "file_size")
    write_table(
        shards.observe(observation, count("*").alias("n_shards")),
        manifest_dir,
        "manifest",
    )
    return observation.get["n_shards"]


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Read `file_path, file_size` for each shard recorded by `write_manifest`."""
    reader = spark.read.schema("file_path string, file_size bigint")
    return reader.parquet(table_path(manifest_dir, "manifest"))


def extract_blocks(
    spark: SparkSession, data_dir: str, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Extract the archived block files and list the written blocks and errors.

    Each shard line is identified by its SHA-256 and length, and each failed file by its path.
    """
    restored = restore_folder(read_table(spark, data_dir, "block_files"))
    shard_dir = new_folder(spark, "shards")
    error_dir = new_folder(spark, "errors")
    run_extraction(spark, restored.path, shard_dir, error_dir, shards)

    blocks = read_lines(spark, shard_dir).selectExpr(
        "'block' as kind",
        "sha2(line_text, 256) as item",
        "bigint(length(line_text)) as hex_length",
    )
    failures = restored.named(read_failures(spark, error_dir))
    errors = failures.selectExpr("'error' as kind", "file_path as item")
    return blocks.unionByName(errors, allowMissingColumns=True)


def hex_shard_sizes(
    spark: SparkSession, data_dir: str, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Extract the archived block files and return the block and hex digit counts per shard."""
    restored = restore_folder(read_table(spark, data_dir, "block_files"))
    shard_dir = new_folder(spark, "shards")
    run_extraction(spark, restored.path, shard_dir, new_folder(spark, "errors"), shards)
    lines_by_shard = scan_lines(spark, shard_dir).groupBy(
        col("file_path").alias("shard")
    )
    return lines_by_shard.agg(
        count("*").alias("n_blocks"), F.sum(length("line_text")).alias("n_digits")
    )


def plan_block_file_scan(
    spark: SparkSession, data_dir: str, n_tasks: int = 8
) -> DataFrame:
    """Return each block file's planned scan task, with that task's file count and total bytes."""
    listing = read_table(spark, data_dir, "block_files").select(
        "file_path", "file_size"
    )
    assignments = assign_files_to_tasks(listing, Volume.of(listing), n_tasks)
    task_totals = assignments.groupBy("task").agg(
        count("*").alias("task_files"), F.sum("file_size").alias("task_bytes")
    )
    return skew_join(assignments, task_totals, "task").select(
        *assignments.columns, "task_files", "task_bytes"
    )


def dispatch_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shard bucket's work manifest and return its entries with the total shard count."""
    manifest_dir = new_folder(spark, "dispatch")
    n_shards = write_manifest(
        read_table(spark, data_dir, "shard_objects"), manifest_dir
    )
    manifest = read_manifest(spark, manifest_dir)
    return manifest.withColumn("shards_sent", lit(n_shards).cast("bigint"))


def split_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw block record with its file path and byte offset, skipping failed files."""
    records = read_block_records(read_table(spark, data_dir, "block_files")).where(
        "fault is null"
    )
    return records.selectExpr(
        "file_path", "byte_offset", "bigint(length(payload)) as size_bytes", "payload"
    )


def audit_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which block files fail and why, and the bytes silently ignored in the others."""
    return audit_files(read_table(spark, data_dir, "block_files"))


def read_hex_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw non-empty line with its path and line number, skipping corrupt shards."""
    lines = decompress_shards(
        filter_shards(read_table(spark, data_dir, "shard_objects"))
    )
    return lines.where("line_no is not null").drop("fault")


def reconcile_files_and_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payload counts in the block files and shards to find missing or duplicate blocks.

    Only digests are shuffled, never the blocks.
    """
    file_payloads = split_blocks(spark, data_dir).selectExpr(
        "payload", "true as is_file"
    )
    shard_payloads = read_hex_blocks(spark, data_dir).selectExpr(
        "if(octet_length(line_text) % 2 = 0, unhex(line_text), null) as payload",
        "false as is_file",
    )
    digests = file_payloads.union(shard_payloads).selectExpr(
        "sha2(payload, 256) as payload_sha256",
        "bigint(length(payload)) as size",
        "is_file",
    )
    counts = digests.groupBy("payload_sha256").agg(
        expr("max(size) as size_bytes"),
        expr("count_if(is_file) as in_files"),
        expr("count_if(not is_file) as in_shards"),
    )
    status = """
        case when in_shards = 0 then 'files_only'
             when in_files = 0 then 'shards_only'
             when in_files = in_shards then 'matched'
             else 'count_differs' end"""
    return counts.where("size_bytes > 0").withColumn("status", expr(status))
