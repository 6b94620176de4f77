"""Build the property graph as JSON lines from hex shards or directly from block files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.functions.binary import hex_text
from ledgerloom.operators.documents import (
    GraphFormat,
    build_graph_documents,
    nullify_arbitrary_ids,
)
from ledgerloom.plans.decoded import Decoded
from ledgerloom.plans.hex_blocks import REJECT_COLUMNS
from ledgerloom.sources.archive import restore_folder
from ledgerloom.sources.files import scan_files
from ledgerloom.sources.graph_lines import read_elements
from ledgerloom.sources.shards import SHARD_SUFFIX, filter_shards
from ledgerloom.sources.tables import read_table, table_path, write_table
from ledgerloom.storage.folders import check_no_overlap
from ledgerloom.storage.text_files import write_graph
from ledgerloom.storage.workspace import new_folder, run_concurrently, scratch_scope


@scratch_scope()
def run_graph_build(
    spark: SparkSession,
    shard_dir: str,
    output_dir: str,
    rejects_dir: str,
    style: GraphFormat = GraphFormat(),
) -> None:
    """Convert the `.gz` shards under `shard_dir` to graph files, overwriting existing output.

    Malformed lines and corrupt shards are skipped without affecting other data. They are recorded
    in the `bad_lines` and `broken_shards` tables in `rejects_dir`.
    """
    check_no_overlap(spark, shard_dir, output_dir, rejects_dir)
    decoded = Decoded.of_shards(scan_files(spark, shard_dir, SHARD_SUFFIX))
    documents = build_graph_documents(decoded.headers(), decoded.transactions(), style)
    bad_lines = decoded.rejects().select(*REJECT_COLUMNS)
    run_concurrently(
        spark,
        [
            lambda: write_graph(documents, output_dir),
            lambda: write_table(bad_lines, rejects_dir, "bad_lines"),
            lambda: write_table(decoded.failed_files(), rejects_dir, "broken_shards"),
        ],
    )


@scratch_scope()
def run_direct_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    error_dir: str,
    style: GraphFormat = GraphFormat(origin=True),
) -> None:
    """Convert the block files under `input_dir` directly to graph files, skipping the hex stage.

    Failures are recorded in the `failed_files` and `rejected_blocks` tables in `error_dir`.
    Empty records are skipped, like empty shard lines.
    """
    check_no_overlap(spark, input_dir, output_dir, error_dir)
    decoded = Decoded.of_block_files(scan_files(spark, input_dir))
    documents = build_graph_documents(decoded.headers(), decoded.transactions(), style)
    rejected_blocks = (
        decoded.rejects()
        .where("length(payload) > 0")
        .select(
            "file_path",
            "byte_offset",
            hex_text("payload").alias("block_hex"),
            "message",
        )
    )
    run_concurrently(
        spark,
        [
            lambda: write_graph(documents, output_dir),
            lambda: write_table(rejected_blocks, error_dir, "rejected_blocks"),
            lambda: write_table(decoded.failed_files(), error_dir, "failed_files"),
        ],
    )


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph from the archived shard bucket and list every element that was written."""
    bucket = restore_folder(
        filter_shards(read_table(spark, data_dir, "shard_objects")), SHARD_SUFFIX
    )
    graph_dir = new_folder(spark, "graph")
    run_graph_build(spark, bucket.path, graph_dir, new_folder(spark, "rejects"))
    return nullify_arbitrary_ids(read_elements(spark, graph_dir)).drop("origin")


def files_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph from the archived block files and list each file's elements and errors."""
    restored = restore_folder(read_table(spark, data_dir, "block_files"))
    graph_dir = new_folder(spark, "graph")
    error_dir = new_folder(spark, "errors")
    run_direct_build(spark, restored.path, graph_dir, error_dir)

    elements = nullify_arbitrary_ids(read_elements(spark, graph_dir))
    report = elements.selectExpr("origin as file_path", "label", "id", "src", "dst")
    for table, label in (
        ("failed_files", "failed_file"),
        ("rejected_blocks", "rejected"),
    ):
        errors = spark.read.schema("file_path string").parquet(
            table_path(error_dir, table)
        )
        labelled_errors = errors.withColumn("label", lit(label))
        report = report.unionByName(labelled_errors, allowMissingColumns=True)
    return restored.named(report)
