"""Strongly connected components (SCCs) by iterative graph partitioning.

Nodes get random IDs and are labeled with their minimum ancestor and minimum descendant. Nodes in an
SCC share both labels, so edges between differently labeled nodes can be dropped, and a subgraph
whose two labels are equal is an SCC. This is forward-backward search (Fleischer et al., 2000) from
many pivots at once. It repeats on the remaining subgraphs, solving small ones within a single task.
The best-connected node gets the minimum ID, since its search is likely to resolve the most nodes.
"""

from collections import defaultdict
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct, xxhash64

from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.reachability import find_min_reachable_nodes
from ledgerloom.storage.workspace import materialize, write_snapshot

SMALL_PART_EDGES = 20_000
MIN_NODE_ID = -(2**63)


def strong_components(
    edges: DataFrame, max_local_edges: int = SMALL_PART_EDGES
) -> DataFrame:
    """Return `node, component` for the graph of edges from `a` to `b`, both bigints.

    Each component is identified by one of its nodes; the best-connected node identifies its own.
    Single-node components may be omitted.
    """
    results = []
    for iteration in count():
        internal_edges = materialize(_partition_edges_by_labels(edges, iteration))
        is_scc = F.expr("part.least_before = part.least_after")
        members = (
            internal_edges.where(is_scc).selectExpr("a as node", "part").distinct()
        )
        roots = (
            internal_edges.where(is_scc)
            .where("leads")
            .selectExpr("a as component", "part")
        )
        results.append(skew_join(members, roots.distinct(), "part").drop("part"))

        remaining = materialize(
            _trim_sources_and_sinks(internal_edges.where(~is_scc).drop("leads"))
        )
        is_small = f"count <= {max_local_edges}"
        with_counts = skew_join(remaining, remaining.groupBy("part").count(), "part")
        with_counts = write_snapshot(
            with_counts, n_small=f"count_if({is_small})", n_all="count(*)"
        )
        n_bundles = with_counts.metrics["n_small"] // max_local_edges + 1
        local_edges = with_counts.rows.where(is_small)
        bundles = local_edges.selectExpr(
            "a", "b", f"pmod(xxhash64(part), {n_bundles}) as bundle"
        )
        results.append(
            bundles.groupBy("bundle").applyInArrow(
                _run_kosaraju, "node long, component long"
            )
        )
        if with_counts.metrics["n_small"] == with_counts.metrics["n_all"]:
            return reduce(DataFrame.union, results)
        edges = with_counts.rows.where(f"not {is_small}")


def randomize_node_id(node_col: str, pivot: int | None, seed: int = 0) -> Column:
    """Map each bigint in `node_col` to a pseudorandom bigint, and `pivot` to `MIN_NODE_ID`."""
    # Hashing a single bigint is one-to-one, so the new IDs cannot collide.
    node_hash, pivot_hash = (
        xxhash64(lit(seed), col) for col in (node_col, lit(pivot).cast("bigint"))
    )
    return node_hash.bitwiseXOR(pivot_hash).bitwiseXOR(lit(MIN_NODE_ID))


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges from sources and into sinks, since they cannot be part of a cycle."""
    has_incoming, has_outgoing = (
        edges.selectExpr(expr).distinct() for expr in ("b as a", "a as b")
    )
    return skew_join(
        skew_join(edges, has_incoming, "a", "semi"), has_outgoing, "b", "semi"
    )


def _find_pivot_node(edges: DataFrame) -> int | None:
    """Return the node with the largest product of in-degree and out-degree."""
    endpoints = edges.selectExpr("stack(2, a, 1D, b, 0D) as (node, leaves)")
    scores = endpoints.groupBy("node").agg(
        F.expr("sum(leaves) * sum(1 - leaves) as n_pairs")
    )
    return scores.agg(max_by("node", struct("n_pairs", xxhash64("node")))).first()[0]


def _partition_edges_by_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Return `a, b, part` for edges whose endpoints share both labels; `leads` flags `a` as root."""
    pivot = _find_pivot_node(edges)
    id_cols = {
        f"{endpoint}_name": randomize_node_id(endpoint, pivot, iteration)
        for endpoint in "ab"
    }
    relabeled = edges.select("a", "b").withColumns(id_cols)
    labels = find_min_reachable_nodes(relabeled.select(*id_cols).toDF("a", "b"))
    subgraphs = materialize(
        labels.selectExpr("node", "struct(least_before, least_after) as part")
    )
    for endpoint in "ab":
        relabeled = skew_join(
            relabeled,
            subgraphs.toDF(f"{endpoint}_name", f"{endpoint}_part"),
            f"{endpoint}_name",
        )
    is_root = "a_name = a_part.least_before as leads"
    return relabeled.where("a_part = b_part").selectExpr(
        "a", "b", "a_part as part", is_root
    )


def _run_kosaraju(edges: pa.Table) -> pa.Table:
    """Find SCCs in memory with Kosaraju's two-pass depth-first search."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        successors[src].append(dst)
        predecessors[dst].append(src)

    postorder, visited = [], set()
    stack = [(node, False) for node in successors]
    while stack:
        node, is_done = stack.pop()
        if is_done:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack += [
                (node, True),
                *((neighbor, False) for neighbor in successors[node]),
            ]

    components = {}
    for root in reversed(postorder):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += predecessors[node]
    return pa.table({"node": list(components), "component": list(components.values())})
