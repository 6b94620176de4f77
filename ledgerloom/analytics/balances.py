"""Per-address received totals, balances and statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from ledgerloom.functions.amounts import to_decimal, decimal_sum
from ledgerloom.functions.binary import with_hex_text
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.stored_graph import CHAIN_ORDER, HAS_ADDRESS, TXID, StoredGraph
from ledgerloom.storage.workspace import materialize


def compute_lifetime_totals(graph: StoredGraph) -> DataFrame:
    """Aggregate all stored outputs into `address, n_outputs, received, n_unspent, balance`."""
    outputs = graph.with_unspent(graph.outputs("satoshi", "address", where=HAS_ADDRESS))
    return outputs.groupBy("address").agg(
        count("*").alias("n_outputs"),
        decimal_sum("satoshi").alias("received"),
        count_if("unspent").alias("n_unspent"),
        decimal_sum(expr("if(unspent, satoshi, null)")).alias("balance"),
    )


def address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's received total and balance, ranked by balance; ties share a rank."""
    totals = materialize(compute_lifetime_totals(StoredGraph(spark, data_dir)))
    balance_counts = running_totals(
        totals.groupBy("balance").count(), [], [desc("balance")], at_least=col("count")
    )
    ranks = balance_counts.selectExpr("balance", "at_least - count + 1 as balance_rank")
    return skew_join(totals, ranks, "balance").select(*totals.columns, "balance_rank")


def address_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's timestamped transactions in chain order, with a running balance.

    The balance can be negative: block times are not monotonic, and all conflicting spends count.
    """
    graph = StoredGraph(spark, data_dir)
    credits = graph.outputs("satoshi", "address", where=HAS_ADDRESS)
    debits = graph.resolve(graph.spends(), "satoshi", "address", where=HAS_ADDRESS)
    transfers = credits.selectExpr(
        "address", "txid", "satoshi as received", "0L as sent"
    ).union(debits.selectExpr("address", "txid", "0L", "satoshi"))
    entries = (
        graph.gathered(transfers, TXID)
        .groupBy("address", "txid")
        .agg(F.sum("received").alias("received"), F.sum("sent").alias("sent"))
    )
    statements = running_totals(
        graph.join(entries, graph.transactions(), "txid"),
        ["address"],
        CHAIN_ORDER,
        entry_no=lit(1),
        balance=to_decimal(expr("received - sent")),
    )
    return with_hex_text(statements, "txid").select(
        "address", "txid", "entry_no", "block_time", "received", "sent", "balance"
    )
