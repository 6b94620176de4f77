"""Manifest-driven jobs that build, verify and prune a sharded graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from ledgerloom.operators.documents import GraphFormat, nullify_arbitrary_ids
from ledgerloom.operators.joins import skew_join
from ledgerloom.plans.extraction import read_manifest, write_manifest
from ledgerloom.plans.shard_graph import ShardGraph
from ledgerloom.sources.archive import RestoredFolder, restore_folder
from ledgerloom.sources.files import Folder
from ledgerloom.sources.shards import SHARD_SUFFIX, filter_shards
from ledgerloom.sources.tables import read_table
from ledgerloom.storage import folders
from ledgerloom.storage.workspace import materialize, new_folder, scratch_scope

MANIFEST_CUTOFF = "2024-03-01 00:00:00Z"


@scratch_scope()
def run_manifest_build(
    spark: SparkSession,
    manifest_dir: str,
    bucket_dir: str,
    output_dir: str,
    rejects_dir: str,
    style: GraphFormat = GraphFormat(),
) -> None:
    """Build exactly the shards listed in a manifest, into a graph that other runs may share.

    A listed shard that is missing from the bucket is recorded as `broken`.
    """
    folders.check_no_overlap(spark, bucket_dir, output_dir, rejects_dir)
    shards = read_manifest(spark, manifest_dir).dropDuplicates(["file_path"])
    versioned = materialize(shards.withColumn("version", lit(manifest_dir)))
    ShardGraph(spark, output_dir, rejects_dir, style).build(
        Folder(spark, bucket_dir), versioned
    )


def build_from_manifest(
    spark: SparkSession, data_dir: str, cutoff: str = MANIFEST_CUTOFF
) -> DataFrame:
    """Build one graph from separate manifests of older and newer shards; list each one's output."""
    bucket, manifests, graph = _prepare_dry_run(spark, data_dir, cutoff)
    ledger = graph.committed()
    empty_or_broken = ledger.where("size(files) = 0")
    empty_or_broken = empty_or_broken.selectExpr(
        "file_path", "nvl2(fault, 'broken', 'empty')"
    )
    diagnostics = (
        graph.bad_lines()
        .selectExpr("file_path", "'rejected' as label")
        .union(empty_or_broken)
    )
    rows = nullify_arbitrary_ids(graph.elements()).unionByName(
        diagnostics, allowMissingColumns=True
    )
    manifest_no = (
        array_position(lit(manifests), col("version")).cast("int").alias("manifest_no")
    )
    report = skew_join(rows, ledger.select("file_path", manifest_no), "file_path")
    return bucket.named(report).select("manifest_no", *rows.columns)


def verify_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archived shards and verify the checksum of each file listed in the ledger."""
    bucket, _, graph = _prepare_dry_run(spark, data_dir, MANIFEST_CUTOFF)
    return bucket.named(graph.read_back())


def retire_graph_labels(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = ("address", "LOCKED_AT"),
    cutoff: str = MANIFEST_CUTOFF,
) -> DataFrame:
    """Build the archived shards, remove `labels` from older ones and return before/after counts."""
    bucket, (older_manifest, _), graph = _prepare_dry_run(spark, data_dir, cutoff)
    before = materialize(
        graph.counts().withColumnRenamed("elements", "elements_before")
    )
    graph.retire(read_manifest(spark, older_manifest), labels)
    after = graph.counts().withColumnRenamed("elements", "elements_after")
    return bucket.named(before.join(after, ["file_path", "label"]))


def _prepare_dry_run(
    spark: SparkSession, data_dir: str, cutoff: str
) -> tuple[RestoredFolder, list[str], ShardGraph]:
    shards = filter_shards(read_table(spark, data_dir, "shard_objects"))
    bucket = restore_folder(shards, SHARD_SUFFIX)
    listing = shards.withColumnRenamed("file_path", "archived_path").join(
        bucket.names.rows, "archived_path"
    )
    is_before_cutoff = col("modified_at") < lit(cutoff).cast("timestamp")
    graph_dir = new_folder(spark, "graph")
    rejects_dir = new_folder(spark, "rejects")
    manifests = [new_folder(spark, "dispatch") for _ in range(2)]
    for manifest_dir, predicate in zip(
        manifests, (is_before_cutoff, ~is_before_cutoff)
    ):
        write_manifest(listing.where(predicate), manifest_dir, prefix="")
        run_manifest_build(spark, manifest_dir, bucket.path, graph_dir, rejects_dir)
    return bucket, manifests, ShardGraph(spark, graph_dir, rejects_dir)
