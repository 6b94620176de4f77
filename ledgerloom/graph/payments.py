"""Payment edges between addresses.

A transaction *pays* from each of its input addresses to every other address among its outputs. Each
such ordered pair is one *edge* of the address graph. When the pairs themselves are needed, those of
a very large transaction are generated across many tasks. Traversals use `get_payers_and_payees`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, floor, lit

from ledgerloom.functions.times import WEEK
from ledgerloom.operators import skew
from ledgerloom.operators.joins import tiled_join
from ledgerloom.sources.stored_graph import HAS_ADDRESS, TXID, StoredGraph
from ledgerloom.storage.workspace import materialize


def build_payment_edges(graph: StoredGraph) -> DataFrame:
    """Return the distinct `txid, src, dst` payment edges."""
    payers = (
        graph.gathered(graph.sending_addresses(), TXID).distinct().toDF("txid", "src")
    )
    payees = (
        graph.gathered(graph.receiving_addresses(), TXID).distinct().toDF("txid", "dst")
    )
    return _join_payers_to_payees(graph, payers, payees)


def build_address_edges(graph: StoredGraph) -> DataFrame:
    """Return the distinct `src, dst` address edges."""
    return build_payment_edges(graph).select("src", "dst").distinct()


def get_payers_and_payees(graph: StoredGraph) -> tuple[DataFrame, DataFrame]:
    """Return the address graph in bipartite form, materialized as `txid, src` and `txid, dst`.

    Traversing from payer to transaction to payee yields exactly the address edges, plus possible
    self-loops. Every row is an endpoint of at least one edge.
    """
    payers = graph.sending_addresses().withColumn("pays", lit(True))
    payees = graph.receiving_addresses().withColumn("pays", lit(False))
    endpoints = graph.gathered(payers.union(payees), TXID).distinct()
    # An address has a counterparty unless the opposite side's min and max address both equal it.
    address_bounds = endpoints.groupBy("txid", "pays").agg(
        F.min("address"), F.max("address")
    )
    opposite_bounds = address_bounds.toDF("txid", "others_pay", "least", "greatest")
    has_counterparty = "pays != others_pay and coalesce(address != least or address != greatest, false)"
    connected = graph.join(endpoints, opposite_bounds, "txid").where(has_counterparty)
    connected = materialize(connected.select(endpoints.columns))
    return (
        connected.where("pays").selectExpr("txid", "address as src"),
        connected.where("not pays").selectExpr("txid", "address as dst"),
    )


def address_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's transaction count and value, splitting outputs pro rata by input value."""
    graph = StoredGraph(spark, data_dir)
    inputs = graph.gathered(graph.resolve(graph.spends(), "satoshi", "address"), TXID)
    sent = inputs.groupBy("txid", col("address").alias("src")).agg(
        F.sum("satoshi").alias("sent")
    )
    input_totals = sent.groupBy("txid").agg(F.sum("sent").alias("total_in"))
    payers = graph.join(sent, input_totals, "txid").selectExpr(
        "txid", "src", "coalesce(try_divide(sent, total_in), 0) as share"
    )
    payees = (
        graph.outputs("satoshi", "address", where=HAS_ADDRESS, by=TXID)
        .groupBy("txid", col("address").alias("dst"))
        .agg(F.sum("satoshi").alias("received"))
    )
    return (
        _join_payers_to_payees(graph, payers, payees)
        .groupBy("src", "dst")
        .agg(expr("count(*) as n_txs"), expr("sum(received * share) as satoshi"))
    )


def round_trips(
    spark: SparkSession, data_dir: str, within_seconds: int = WEEK
) -> DataFrame:
    """Find address pairs where another transaction pays back within `within_seconds`."""
    graph = StoredGraph(spark, data_dir)
    pair_cols = ["low", "high"]
    counts_per_second = (
        graph.dated(build_payment_edges(graph))
        .selectExpr(
            "least(src, dst) as low",
            "greatest(src, dst) as high",
            "unix_seconds(block_time) as second",
            "txid",
            "src < dst as goes_up",
        )
        .groupBy(*pair_cols, "second", "txid")
        .agg(expr("some(goes_up) as up"), expr("not every(goes_up) as down"))
        .groupBy(*pair_cols, "second")
        .agg(
            expr("count(*) as n_txs"),
            expr("count_if(up) as n_up"),
            expr("count_if(down) as n_down"),
        )
    )

    # A return payment falls in the same period or the next, so each row is replicated into the
    # previous period. This bounds each window partition to one row per second of two periods.
    period = floor(col("second") / within_seconds)
    lookahead_window = (
        Window.partitionBy(*pair_cols, "period")
        .orderBy(desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_cols = {
        f"gap_{direction}": F.min(expr(f"if(n_{direction} > 0, second, null)")).over(
            lookahead_window
        )
        - col("second")
        for direction in ("up", "down")
    }
    directed_counts = (
        counts_per_second.withColumn("period", explode(array(period, period - 1)))
        .withColumns(gap_cols)
        .where(col("period") == period)
        .selectExpr(
            "n_up + n_down - n_txs as n_both",
            """stack(2, low, high, n_up, n_down, gap_down, high, low, n_down, n_up, gap_up)
               as (src, dst, n_forth, n_back, gap)""",
        )
    )

    # A transaction that pays in both directions does not count as its own return payment.
    delays = directed_counts.selectExpr(
        "src",
        "dst",
        """stack(2, n_forth - n_both, if(n_back > 0, 0, gap), n_both, if(n_back > 1, 0, gap))
           as (n, delay)""",
    )
    returned_filter = f"filter (where delay <= {within_seconds})"
    return (
        delays.where("n > 0")
        .groupBy("src", "dst")
        .agg(
            expr("sum(n) as n_payments"),
            expr(f"sum(n) {returned_filter} as n_returned"),
            expr(f"min(delay) {returned_filter} as min_delay"),
            expr(f"max(delay) {returned_filter} as max_delay"),
        )
        .where("n_returned > 0")
    )


def _join_payers_to_payees(
    graph: StoredGraph, payers: DataFrame, payees: DataFrame
) -> DataFrame:
    if graph.most_rows_per_txid <= 3 * skew.ROWS_PER_TILE_SIDE:
        pairs = payers.join(payees, TXID)
    else:
        pairs = tiled_join(materialize(payers), materialize(payees), TXID)
    # Without coalesce, predicate pushdown would alter the payers' shuffle and prevent its reuse.
    return pairs.where("coalesce(src != dst, false)")
