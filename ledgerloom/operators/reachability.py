"""Find the minimum ancestor and minimum descendant of each node in a directed graph.

Payment graphs have a wide, shallow core with long chains attached. A breadth-first search (BFS)
from the minimum node labels the core in a few iterations, provided that node is in it. The rest is
partitioned into connected subgraphs, so a label propagates along a whole chain in one iteration.

Both directions are searched at once, over *arcs* `forward, node, next`: each edge and its reverse.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, nvl2

from ledgerloom.operators import skew
from ledgerloom.operators.components import EDGES_PER_CHUNK, connected_components
from ledgerloom.operators.joins import snapshot_lookup_join, skew_join
from ledgerloom.storage.workspace import Snapshot, materialize, write_snapshot

_NODE_KEY = ["forward", "node"]

# BFS continues while the frontier exceeds this fraction of all visited nodes.
_WIDE_FRONTIER_FRACTION = 1 / 8

# Small components are bundled into tasks of roughly this many arcs.
_ARCS_PER_BUNDLE = 100_000


def find_min_reachable_nodes(
    edges: DataFrame, arcs_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return `node, least_before, least_after`: minimum ancestor and descendant, including itself.

    Edges run from `a` to `b`, both bigints, and are read many times. This is fastest when a
    high-degree node has the minimum ID and the other IDs are in random order.
    """
    arcs = edges.selectExpr(
        "stack(2, true, a, b, false, b, a) as (forward, node, next)"
    )
    labels, remaining = _flood_fill_from_min_node(arcs)
    if remaining.metrics["n_rows"]:
        labels = labels.union(
            _propagate_labels(_assign_bundles(remaining, arcs_per_chunk))
        )
    # A node with no incoming arcs in one direction may have no row for that direction.
    return labels.groupBy("node").agg(
        expr("coalesce(min(label) filter (where forward), node) as least_before"),
        expr("coalesce(min(label) filter (where not forward), node) as least_after"),
    )


def _flood_fill_from_min_node(arcs: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Return `forward, node, label` for nodes visited by BFS, and the arcs into unvisited nodes.

    The search starts at the minimum node, which replaces every visited node in the returned arcs.
    """
    start = arcs.groupBy("forward").agg(expr("min(least(node, next)) as node"))
    frontier = write_snapshot(start.withColumn("label", col("node")), n_rows="count(*)")
    visited = frontier.rows
    n_visited = frontier.metrics["n_rows"]
    while frontier.metrics["n_rows"] > _WIDE_FRONTIER_FRACTION * n_visited:
        neighbors = snapshot_lookup_join(arcs, frontier, _NODE_KEY).selectExpr(
            "forward", "next as node", "label"
        )
        frontier = write_snapshot(
            neighbors.distinct().join(visited, _NODE_KEY, "anti"), n_rows="count(*)"
        )
        visited = visited.union(frontier.rows)
        n_visited = n_visited + frontier.metrics["n_rows"]
    remaining = arcs.join(
        visited.withColumnRenamed("node", "next"), ["forward", "next"], "anti"
    )
    remaining = snapshot_lookup_join(remaining, frontier, _NODE_KEY, "left")
    remaining = remaining.selectExpr("forward", "coalesce(label, node) as node", "next")
    return visited, write_snapshot(remaining, n_rows="count(*)")


def _assign_bundles(arcs: Snapshot, arcs_per_chunk: int) -> DataFrame:
    """Assign connected arcs to the same size-bounded `bundle`. This only affects performance.

    High-degree nodes are ignored for connectivity. Components still too large are split by hash.
    """
    edges = arcs.rows.selectExpr(
        "*", "xxhash64(forward, node) as a", "xxhash64(forward, next) as b"
    )
    degrees = edges.selectExpr("stack(2, a, b) as end").groupBy("end").count()
    hubs = write_snapshot(
        degrees.where(col("count") > skew.ROWS_PER_TILE_SIDE), n_rows="count(*)"
    )
    for endpoint, opposite in ("ab", "ba") if hubs.metrics["n_rows"] else ():
        flagged = snapshot_lookup_join(
            edges.withColumn("end", col(endpoint)), hubs, "end", "left"
        )
        edges = flagged.withColumn(endpoint, nvl2("count", opposite, endpoint)).select(
            edges.columns
        )

    components = connected_components(edges.select("a", "b")).toDF("b", "piece")
    assigned = materialize(skew_join(edges, components, "b").drop("a", "b"))
    chunk_counts = assigned.groupBy("piece").agg(
        ceil(count("*") / arcs_per_chunk).alias("n_cuts")
    )
    n_bundles = arcs.metrics["n_rows"] // min(arcs_per_chunk, _ARCS_PER_BUNDLE) + 1
    chunk_expr = "pmod(xxhash64(node, next), coalesce(n_cuts, 1))"
    bundle_expr = f"pmod(xxhash64(piece, {chunk_expr}), {n_bundles}) as bundle"
    with_counts = skew_join(assigned, chunk_counts.where("n_cuts > 1"), "piece", "left")
    return materialize(with_counts.selectExpr(*arcs.rows.columns, bundle_expr))


def _propagate_labels(arcs: DataFrame) -> DataFrame:
    """Return `forward, node, label`, where the label is the minimum ancestor in the bundled arcs.

    Each iteration propagates updated labels through whole bundles and applies pointer jumping, so
    a node can also adopt its label's label.
    """
    nodes = arcs.selectExpr("forward", "stack(2, node, next) as node").distinct()
    labels = nodes.selectExpr("*", "node as label", "true as is_new")
    snapshot = None
    while True:
        updated = labels.where("is_new").drop("is_new")
        bundles = skew_join(arcs, updated, _NODE_KEY, "left").groupBy(
            "forward", "bundle"
        )
        candidates = bundles.applyInArrow(
            _propagate_within_bundle, "forward boolean, node long, label long"
        )
        if snapshot:
            shortcuts = labels.selectExpr("forward", "label as node", "node as next")
            shortcut_labels = skew_join(
                shortcuts.where("node != next"), updated, _NODE_KEY
            )
            candidates = candidates.union(
                shortcut_labels.select("forward", "next", "label")
            )
        current_labels = labels.selectExpr(*_NODE_KEY, "label", "label as held")
        min_labels = (
            current_labels.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*_NODE_KEY)
            .agg(
                F.min("label").alias("label"), expr("min(label) < min(held) as is_new")
            )
        )
        snapshot = write_snapshot(min_labels, snapshot, n_new="count_if(is_new)")
        labels = snapshot.rows
        if not snapshot.metrics["n_new"]:
            return labels.drop("is_new")


def _propagate_within_bundle(arcs: pa.Table) -> pa.Table:
    """Search depth-first from each labeled node in ascending label order, visiting nodes once."""
    endpoints = np.concatenate([arcs["node"].to_numpy(), arcs["next"].to_numpy()])
    nodes, node_indexes = np.unique(endpoints, return_inverse=True)
    sources, targets = node_indexes.reshape(2, -1)
    neighbors = targets[np.argsort(sources)].tolist()
    offsets = [0, *np.bincount(sources, minlength=len(nodes)).cumsum().tolist()]
    seeds = (
        pa.table({"node": sources, "label": arcs["label"]}).drop_null().sort_by("label")
    )

    labels = [None] * len(nodes)
    for seed, label in zip(*(column.to_numpy().tolist() for column in seeds.columns)):
        stack = [seed]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = label
                stack += neighbors[offsets[node] : offsets[node + 1]]
    forward = pa.repeat(arcs["forward"][0], len(nodes))
    labels = pa.array(labels, pa.int64())
    return pa.table({"forward": forward, "node": nodes, "label": labels}).drop_null()
