"""Export block files as summary nodes in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, struct, to_json

from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.summary import NODE_SCHEMA, all_nodes
from ledgerloom.plans.decoded import Decoded
from ledgerloom.plans.extraction import read_failures, write_failures
from ledgerloom.sources.archive import restore_folder
from ledgerloom.sources.files import scan_files
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.folders import check_no_overlap
from ledgerloom.storage.text_files import read_json_lines, write_lines
from ledgerloom.storage.workspace import (
    materialize,
    new_folder,
    run_concurrently,
    scratch_scope,
)

DEFAULT_NUM_FILES = 50


@scratch_scope()
def run_summary_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    error_dir: str,
    max_files: int = DEFAULT_NUM_FILES,
) -> None:
    """Write one node per block and per transaction in the block files under `input_dir`.

    The export is strict: a file with any undecodable record produces no nodes and is listed in
    `error_dir` with its first error.
    """
    check_no_overlap(spark, input_dir, output_dir, error_dir)
    decoded = Decoded.of_block_files(scan_files(spark, input_dir))
    first_error = (
        "min_by(format_string('record at %d: %s', byte_offset, message), byte_offset)"
    )
    undecodable = (
        decoded.rejects().groupBy("file_path").agg(expr(first_error).alias("reason"))
    )
    failures = materialize(decoded.failed_files().unionByName(undecodable))

    valid_blocks = Decoded(skew_join(decoded.rows, failures, "file_path", "anti"))
    nodes = all_nodes(valid_blocks.headers(), valid_blocks.transactions())
    # Shuffle before coalescing so the file limit does not also cap upstream parallelism.
    lines = nodes.select(to_json(struct("*")).alias("line"))
    lines = lines.hint("rebalance", "line").coalesce(max_files)
    run_concurrently(
        spark,
        [
            lambda: write_lines(lines, output_dir),
            lambda: write_failures(failures, error_dir),
        ],
    )


def files_to_summary_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived block files and return a row per node property and per failed file."""
    restored = restore_folder(read_table(spark, data_dir, "block_files"))
    node_dir = new_folder(spark, "nodes")
    error_dir = new_folder(spark, "errors")
    run_summary_export(spark, restored.path, node_dir, error_dir)

    nodes = read_json_lines(spark, NODE_SCHEMA, node_dir)
    properties = nodes.select(
        "label", "id", explode("props").alias("prop_name", "prop_value")
    )
    failures = restored.named(read_failures(spark, error_dir))
    errors = failures.selectExpr("'error' as label", "file_path as id")
    return properties.unionByName(errors, allowMissingColumns=True)
