"""Strongly connected components of the address graph, within which funds can circulate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    when,
)

from ledgerloom.graph.payments import get_payers_and_payees
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.reachability import find_min_reachable_nodes
from ledgerloom.operators.strong_components import (
    MIN_NODE_ID,
    randomize_node_id,
    strong_components,
)
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.storage.workspace import materialize


def address_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's strongly connected component, labelled by its minimum address.

    The largest component is the `core`. Other addresses are `in` if they can reach it, `out` if
    they are reachable from it, and `other` otherwise. Paths go through transaction nodes, which
    avoids generating address pairs.
    """
    addresses, edges = _build_indexed_graph(
        *get_payers_and_payees(StoredGraph(spark, data_dir))
    )
    members = addresses.join(strong_components(edges), "node", "left")
    members = materialize(
        members.selectExpr("node", "address", "nvl(component, node) as leader")
    )
    agg_exprs = F.min("address").alias("component"), count("*").alias("component_size")
    components = materialize(members.groupBy("leader").agg(*agg_exprs))
    core = components.orderBy(desc("component_size"), "component").first()

    def remap_node_id(node_col: str) -> Column:
        """Give the core's representative the minimum ID so its label propagates along all paths."""
        return randomize_node_id(node_col, core["leader"] if core else None).alias(
            node_col
        )

    labels = find_min_reachable_nodes(
        edges.select(remap_node_id("a"), remap_node_id("b"))
    )
    from_core, to_core = (
        col(label) == MIN_NODE_ID for label in ("least_before", "least_after")
    )
    region = (
        when(from_core & to_core, "core")
        .when(to_core, "in")
        .when(from_core, "out")
        .otherwise("other")
    )
    remapped = skew_join(members, components, "leader").withColumn(
        "node", remap_node_id("node")
    )
    labelled = remapped.join(labels, "node")
    return labelled.select(
        "address", "component", "component_size", region.alias("region")
    )


def _build_indexed_graph(
    payers: DataFrame, payees: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `address, node` and edges `a, b` over address (even) and transaction (odd) node IDs.

    A transaction with a single payer is merged into that payer's node to shorten paths.
    """
    endpoints = payers.selectExpr("txid", "src as address", "true as pays").union(
        payees.selectExpr("txid", "dst", "false")
    )
    even_id = 2 * monotonically_increasing_id()
    addresses = materialize(
        endpoints.select("address").distinct().withColumn("node", even_id)
    )
    endpoints = materialize(skew_join(endpoints, addresses, "address").drop("address"))
    sole_payer = expr("if(count(*) = 1, min(node), null) as tx")
    txs = endpoints.where("pays").groupBy("txid").agg(sole_payer)
    txs = materialize(txs.withColumn("tx", coalesce("tx", even_id + 1)))
    indexed_endpoints = skew_join(endpoints, txs, "txid").where("node != tx")
    edges = indexed_endpoints.selectExpr(
        "if(pays, node, tx) as a", "if(pays, tx, node) as b"
    )
    return addresses, materialize(edges)
