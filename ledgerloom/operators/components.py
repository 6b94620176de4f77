"""Connected components by iterative graph contraction.

Each level shuffles the edges, and every task contracts each of its local components to a single
representative, much like a partial aggregation. Representatives that share a node form the edges
of the next level. They are chosen using a new random order per level, which removes a constant
fraction of the nodes on any graph, including long paths (Boegeholz et al., "In-database connected
component analysis", 2020). No task needs to hold an entire component or neighbourhood.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest

from ledgerloom.operators.joins import skew_join
from ledgerloom.storage.workspace import write_snapshot

EDGES_PER_CHUNK = 1_000_000

# At or below this edge count, finish in a single chunk instead of running more distributed levels.
FINAL_CHUNK_EDGES = 200_000


def connected_components(
    edges: DataFrame, edges_per_piece: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return `node, component` for each endpoint of the edges `a, b`.

    Each component is identified by one of its nodes. Edge direction and duplicates are ignored. A
    self-loop adds its node without connecting it to any other.
    """
    levels = []
    for level in count():
        edge_snapshot = write_snapshot(edges, n_edges="count(*)")
        ranked_edges = edge_snapshot.rows.selectExpr(
            "a",
            "b",
            f"xxhash64(a, {level}) as a_rank",
            f"xxhash64(b, {level}) as b_rank",
        )
        if edge_snapshot.metrics["n_edges"] <= min(edges_per_piece, FINAL_CHUNK_EDGES):
            final_labels = _contract(ranked_edges.coalesce(1), edges_per_piece)
            levels.append(
                write_snapshot(final_labels, edge_snapshot).rows.toDF(
                    "node", "component"
                )
            )
            break
        rebalanced = ranked_edges.withColumn("home", greatest("a_rank", "b_rank")).hint(
            "rebalance", "home"
        )
        local_labels = write_snapshot(
            _contract(rebalanced.drop("home"), edges_per_piece), edge_snapshot
        )
        labels = local_labels.rows.groupBy("node").agg(
            F.min("leader").alias("component"),
            expr("min(leader) != max(leader) as is_shared"),
        )
        label_snapshot = write_snapshot(labels, n_shared="count_if(is_shared)")
        levels.append(label_snapshot.rows.drop("is_shared"))
        if not label_snapshot.metrics["n_shared"]:
            break
        shared_nodes = local_labels.rows.join(
            label_snapshot.rows.where("is_shared"), "node"
        )
        edges = shared_nodes.where("leader != component").selectExpr(
            "leader as a", "component as b"
        )

    components = levels.pop()
    for level_labels in reversed(levels):
        label_mapping = components.selectExpr(
            "node as component", "component as merged"
        )
        components = skew_join(
            level_labels, label_mapping, "component", "left"
        ).selectExpr("node", "coalesce(merged, component) as component")
    return components


def _contract(ranked_edges: DataFrame, edges_per_piece: int) -> DataFrame:
    """Return one `node, leader` row per node and chunk. A high-degree node may span many chunks."""
    schema = ranked_edges.selectExpr("a as node", "a as leader").schema.toNullable()
    return ranked_edges.mapInArrow(
        partial(_contract_batches, limit=edges_per_piece), schema
    )


def _contract_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, limit):
            chunk.append(batch.slice(start, limit))
            n_edges += chunk[-1].num_rows
            if n_edges >= limit:
                yield _contract_chunk(pa.Table.from_batches(chunk))
                chunk, n_edges = [], 0
    if chunk:
        yield _contract_chunk(pa.Table.from_batches(chunk))


def _contract_chunk(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(rank)
    nodes = endpoints.dictionary.take(rank_order)

    a, b = np.argsort(rank_order)[codes].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (needs_union := parent[a] != parent[b]).any():
        a = parent[a[needs_union]]
        b = parent[b[needs_union]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return pa.record_batch({"node": nodes, "leader": nodes.take(parent)})
