"""Traverse parent pointers to any depth using pointer jumping.

Each node tracks a partial path towards its root. Every pass appends the paths of three successive
jump targets, so path lengths grow fourfold and a chain of a million nodes takes ten passes. No
chain is ever collected into a single task.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerloom.operators.joins import skew_join
from ledgerloom.storage.workspace import Snapshot, write_snapshot

POINTER_JUMPS_PER_PASS = 3


def trace_roots(nodes: DataFrame) -> DataFrame:
    """Return `node, root, depth`, the cumulative `amount` from the root, and the root's `parent`.

    `nodes` has a unique `node`, its `parent` and an optional `amount`. A root's parent is null or
    missing from `nodes`. The parent pointers must not form a cycle.
    """
    latest = None
    for snapshot in _run_pointer_jumping(nodes):
        if latest:
            latest.discard()
        latest = snapshot
    return latest.rows.selectExpr("node", "top as root", "depth", "amount", "parent")


def find_ancestors(nodes: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return each `node` in `leaves` and all its ancestors in `nodes`, without duplicates.

    The longest jumps visit a few widely spaced ancestors, then shorter jumps fill in the gaps.
    """
    *earlier_snapshots, final_snapshot = _run_pointer_jumping(nodes)
    visited = leaves.select("node")
    for snapshot in reversed(earlier_snapshots):
        jumps = snapshot.rows.where("not finished").select("node", "parent")
        frontier = visited.selectExpr("node", "array(node) as passed")
        for _ in range(POINTER_JUMPS_PER_PASS):
            frontier = skew_join(frontier, jumps, "node", "left").selectExpr(
                "coalesce(parent, node) as node",
                "if(parent is null, passed, array_append(passed, parent)) as passed",
            )
        visited = frontier.selectExpr("explode(passed) as node").distinct()
        visited = write_snapshot(visited, replacing=snapshot).rows
    return final_snapshot.rows.select("node").join(visited, "node", "semi")


def _run_pointer_jumping(nodes: DataFrame) -> Iterator[Snapshot]:
    """Yield a snapshot of every node's path for each pass, until all paths reach their roots."""
    if "amount" not in nodes.columns:
        nodes = nodes.withColumn("amount", lit(0))
    paths = nodes.selectExpr(
        "node",
        "node as top",
        "parent",
        "0L as depth",
        "amount",
        "parent is null as finished",
    )
    path_length = 1
    while True:
        snapshot = write_snapshot(
            paths, n_nodes="count(*)", n_open="count_if(not finished)"
        )
        yield snapshot
        if not snapshot.metrics["n_open"]:
            return
        if path_length > snapshot.metrics["n_nodes"]:
            raise ValueError("The parent pointers form a cycle.")
        paths = _extend_paths(snapshot.rows)
        path_length = path_length * (POINTER_JUMPS_PER_PASS + 1)


def _extend_paths(paths: DataFrame) -> DataFrame:
    path_lookup = paths.selectExpr(
        "node as next", "struct(top, parent, depth, amount, finished) as beyond"
    )
    active_paths = paths.where("not finished")
    for _ in range(POINTER_JUMPS_PER_PASS):
        # Newly finished paths use their own node as the join key to avoid skew on the root.
        keyed = active_paths.withColumn("next", expr("if(finished, node, parent)"))
        joined = skew_join(keyed, path_lookup, "next", "left")
        active_paths = joined.withColumn(
            "stops", expr("finished or beyond is null")
        ).selectExpr(
            "node",
            "if(stops, top, beyond.top) as top",
            "if(stops, parent, beyond.parent) as parent",
            "if(stops, depth, depth + 1 + beyond.depth) as depth",
            "if(stops, amount, amount + beyond.amount) as amount",
            "stops or beyond.finished as finished",
        )
    return active_paths.unionByName(paths.where("finished"))
