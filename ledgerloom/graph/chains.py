"""Reconstruct chains from unordered blocks.

A block references its parent by `prev_block_hash`. A *root* has no stored parent and forms a tree
with its descendants. The tree's *tip* is the block with the most cumulative work from the root. The
tip and its ancestors are the *best chain*, and all other blocks are *stale*.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit, min_by, struct

from ledgerloom.functions.binary import with_hex_text
from ledgerloom.functions.headers import block_work
from ledgerloom.operators.forest import find_ancestors, trace_roots
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.storage.workspace import materialize


def resolve_best_chain(graph: StoredGraph) -> DataFrame:
    """Apply `resolve_best_chain_from_headers` to the blocks of a stored graph."""
    return resolve_best_chain_from_headers(graph.blocks("prev_block_hash", "bits"))


def resolve_best_chain_from_headers(headers: DataFrame) -> DataFrame:
    """Return each distinct block's `height`, `chain_work`, root, tip and `on_best` flag."""
    blocks = headers.selectExpr(
        "block_hash as node", "prev_block_hash as parent", "bits"
    )
    paths = trace_roots(blocks.withColumn("amount", block_work("bits"))).drop("parent")
    # Subtracting from zero is exact, whereas Spark rounds a negated decimal to 34 digits.
    best_tip = min_by(struct("node", "depth"), struct(0 - col("amount"), "node"))
    tips = paths.groupBy("root").agg(best_tip.alias("tip"))
    height_counts = paths.groupBy("root", "depth").agg(count("*").alias("width"))

    # The best chain has a block at every height up to the tip, so the only block at such a height
    # must be on it. The few ambiguous blocks are resolved by following parents from known members.
    annotated = paths.join(blocks.drop("bits"), "node")
    annotated = skew_join(
        skew_join(annotated, height_counts, ["root", "depth"]), tips, "root"
    )
    is_known_best = expr("node = tip.node or width = 1 and depth <= tip.depth")
    annotated = materialize(annotated.withColumn("is_sure", is_known_best))
    ambiguous = annotated.where("not is_sure").select("node", "parent")
    seeds = ambiguous.join(
        annotated.where("is_sure").selectExpr("parent as node"), "node", "semi"
    )
    best_chain_ancestors = find_ancestors(ambiguous, seeds).withColumn(
        "has_won", lit(True)
    )

    chain_status = annotated.join(best_chain_ancestors, "node", "left").selectExpr(
        "node as block_hash",
        "parent as prev_block_hash",
        "depth as height",
        "amount as chain_work",
        "root as root_hash",
        "tip.node as tip_hash",
        "tip.depth as tip_height",
        "is_sure or has_won is not null as on_best",
    )
    return materialize(chain_status)


def block_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's root, height above that root and child count."""
    blocks = (
        StoredGraph(spark, data_dir).blocks("prev_block_hash").toDF("node", "parent")
    )
    child_counts = blocks.groupBy(col("parent").alias("node")).agg(
        count("*").alias("children")
    )
    heights = (
        trace_roots(blocks)
        .join(child_counts, "node", "left")
        .fillna({"children": 0})
        .selectExpr(
            "node as block_hash", "root as root_hash", "depth as height", "children"
        )
    )
    return with_hex_text(heights, "block_hash", "root_hash")


def best_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmations for best-chain blocks and fork points for stale blocks."""
    chain_status = resolve_best_chain(StoredGraph(spark, data_dir))

    # In the subgraph of stale blocks, each branch is a tree whose root's parent is the fork point.
    stale_blocks = chain_status.where("not on_best").select(
        "block_hash", "prev_block_hash"
    )
    forks = trace_roots(stale_blocks.toDF("node", "parent")).selectExpr(
        "node as block_hash", "parent as fork_hash", "depth + 1 as fork_depth"
    )
    result = chain_status.join(forks, "block_hash", "left").selectExpr(
        "block_hash",
        "chain_work",
        "tip_hash",
        "on_best",
        "if(on_best, tip_height - height + 1, 0) as confirmations",
        "fork_hash",
        "fork_depth",
    )
    return with_hex_text(result, "block_hash", "tip_hash", "fork_hash")


def verify_header_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag blocks whose time is not after the median time past of their 11 nearest ancestors."""
    blocks = StoredGraph(spark, data_dir).blocks("prev_block_hash", "block_time")
    times_1 = materialize(
        blocks.withColumn("times", array("block_time")).drop("block_time")
    )
    times_4 = materialize(_extend_ancestor_times(times_1, times_1, times_1, times_1))
    times_12 = _extend_ancestor_times(times_4, times_4, times_4)

    medians = times_12.selectExpr(
        "block_hash",
        "times[0] as block_time",
        "size(times) - 1 as ancestors",
        "get(sort_array(slice(times, 2, 11)), int(ancestors div 2)) as median_time",
    )
    return with_hex_text(medians, "block_hash").selectExpr(
        "* except (block_time)",
        "coalesce(block_time <= median_time, false) as too_early",
    )


def _extend_ancestor_times(df: DataFrame, *ancestor_dfs: DataFrame) -> DataFrame:
    """Extend each block's `times` (newest first) with the next ancestors' times from each table."""
    for ancestor_df in ancestor_dfs:
        ancestor_times = ancestor_df.selectExpr(
            "block_hash as prev_block_hash",
            "prev_block_hash as beyond",
            "times as older_times",
        )
        df = skew_join(df, ancestor_times, "prev_block_hash", "left").selectExpr(
            "block_hash",
            "coalesce(beyond, prev_block_hash) as prev_block_hash",
            "coalesce(concat(times, older_times), times) as times",
        )
    return df
