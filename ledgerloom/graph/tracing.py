"""Trace funds from watchlist addresses over a limited number of hops."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from ledgerloom.functions.binary import with_hex_text
from ledgerloom.graph.payments import get_payers_and_payees
from ledgerloom.operators.joins import (
    snapshot_lookup_join,
    lookup_join,
    sized_snapshot,
    skew_join,
)
from ledgerloom.sources.stored_graph import (
    OUTPOINT,
    OUTPUT_KEY,
    StoredGraph,
    as_outpoint,
)
from ledgerloom.sources.watchlist import read_watchlist_addresses, read_watchlist_cases
from ledgerloom.storage.workspace import materialize, write_snapshot

MAX_HOPS = 6
TAINT_DEPTH = 10


def find_shortest_paths(
    payers: DataFrame, payees: DataFrame, cases: DataFrame, max_hops: int
) -> DataFrame:
    """Run a breadth-first search from each case's addresses.

    Returns `case_name, address, hops, via`. Each hop traverses a transaction and propagates only
    its minimum payer in the frontier. Every hop shuffles one row per case and edge endpoint, so
    the search uses numeric IDs and maps them back to addresses at the end.
    """
    addresses, payers, payees = _assign_node_ids(payers, payees)
    source_nodes = lookup_join(addresses, cases, "address")
    frontier = sized_snapshot(source_nodes.select("case_name", "node"))
    visited = frontier.rows.selectExpr("*", "0 as hops", "bigint(null) as via_node")
    for hops in range(1, max_hops + 1):
        frontier_payers = snapshot_lookup_join(payers, frontier, "node")
        frontier_txs = frontier_payers.groupBy("case_name", "tx").agg(
            F.min("node").alias("src")
        )
        new_nodes = (
            lookup_join(payees, frontier_txs, "tx")
            .groupBy("case_name", "node")
            .agg(lit(hops).alias("hops"), F.min("src").alias("via_node"))
            .join(visited, ["case_name", "node"], "anti")
        )
        frontier = sized_snapshot(new_nodes)
        if not frontier.metrics["n_rows"]:
            break
        visited = visited.unionByName(frontier.rows)

    paths = skew_join(visited, addresses.toDF("via", "via_node"), "via_node")
    paths = skew_join(paths, addresses, "node").drop("node", "via_node")
    return cases.selectExpr("*", "0 as hops", "string(null) as via").unionByName(paths)


def _assign_node_ids(
    payers: DataFrame, payees: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign numeric node IDs that preserve the sort order of the addresses.

    Returns the `address, node` mapping, followed by the payers and payees as `tx, node`.
    """
    endpoints = payers.selectExpr("txid", "src as address", "true as pays").union(
        payees.selectExpr("txid", "dst", "false")
    )
    row_id = monotonically_increasing_id()
    addresses = endpoints.select("address").distinct().orderBy("address")
    addresses = materialize(addresses.withColumn("node", row_id))
    txs = materialize(payers.select("txid").distinct().withColumn("tx", row_id))
    endpoints = skew_join(skew_join(endpoints, txs, "txid"), addresses, "address")
    endpoints = materialize(endpoints.select("tx", "node", "pays"))
    return (
        addresses,
        endpoints.where("pays").drop("pays"),
        endpoints.where("not pays").drop("pays"),
    )


def watchlist_hops(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return each reachable address's hop count and predecessor (`via`) per watchlist case."""
    graph = StoredGraph(spark, data_dir)
    return find_shortest_paths(
        *get_payers_and_payees(graph), read_watchlist_cases(spark, data_dir), max_hops
    )


def taint_shares(
    spark: SparkSession, data_dir: str, depth: int = TAINT_DEPTH
) -> DataFrame:
    """Compute the share of each output traceable to the watchlist within `depth` transactions.

    An output to a watchlist address is fully tainted. Any other output gets the value-weighted
    mean taint of its transaction's inputs, so taint is tracked per transaction. Propagation is
    linear: each iteration propagates only the previous delta, and the deltas are summed at the end.
    """
    if depth < 1:
        raise ValueError("The depth must be at least 1.")
    graph = StoredGraph(spark, data_dir)
    watched = read_watchlist_addresses(spark, data_dir).withColumn(
        "is_watched", lit(True)
    )
    outputs = skew_join(graph.output_rows, watched, "address", "left").fillna(
        {"is_watched": False}
    )
    outputs = graph.gathered(
        outputs.select(*OUTPUT_KEY, "satoshi", "is_watched"), OUTPUT_KEY
    )
    outputs = outputs.distinct()

    inputs = graph.join(
        graph.spends(), as_outpoint(outputs.where("satoshi > 0")), OUTPOINT
    )
    inputs = materialize(inputs.drop("prev_index"))
    totals = inputs.groupBy("txid").agg(F.sum("satoshi").alias("total_in"))
    weights = graph.join(inputs, totals, "txid").selectExpr(
        "txid", "prev_txid", "is_watched", "satoshi / total_in as weight"
    )
    weights = materialize(weights)

    tainted_inputs = weights.where("is_watched").withColumn("share", lit(1.0))
    deltas = []
    for _ in range(depth):
        tx_taint = tainted_inputs.groupBy("txid").agg(
            expr("sum(weight * share) as share")
        )
        delta = write_snapshot(tx_taint, n_txs="count(*)")
        deltas.append(delta.rows)
        if not delta.metrics["n_txs"]:
            break
        upstream_taint = delta.rows.toDF("prev_txid", "share")
        tainted_inputs = skew_join(
            weights.where("not is_watched"), upstream_taint, "prev_txid"
        )

    shares = (
        reduce(DataFrame.union, deltas)
        .groupBy("txid")
        .agg(F.sum("share").alias("share"))
    )
    tainted_outputs = (
        graph.join(graph.with_unspent(outputs), shares, "txid", "left")
        .withColumn("share", expr("if(is_watched, 1D, share)"))
        .where("share > 0")
    )
    return with_hex_text(tainted_outputs, "txid").selectExpr(
        "txid",
        "int(output_index) as output_index",
        "share",
        "share * satoshi as tainted_satoshi",
        "unspent",
    )
