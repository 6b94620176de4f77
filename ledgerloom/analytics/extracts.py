"""Extract small subgraphs and samples from the stored graph for analysts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat, count, lit, url_encode

from ledgerloom.functions.binary import hex_text, with_hex_text
from ledgerloom.functions.ids import dashed_id
from ledgerloom.functions.times import utc_month
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.stored_graph import (
    HAS_ADDRESS,
    OUTPOINT,
    OUTPUT_KEY,
    StoredGraph,
    as_outpoint,
    as_output_key,
)
from ledgerloom.sources.tables import GRAPH_KEYS, read_table, write_table
from ledgerloom.sources.watchlist import read_watchlist_cases
from ledgerloom.storage.workspace import materialize, new_folder, run_concurrently

SAMPLE_ONE_IN = 20


def case_edges(graph: StoredGraph, cases: DataFrame) -> DataFrame:
    """Return `case_name, label, src, dst` edges for all transactions involving a case's addresses.

    Each step is materialized before the next, so Spark can tell when it is small enough to
    broadcast and the large tables are scanned without a shuffle.
    """
    outputs = graph.output_rows.select(*OUTPUT_KEY, "address")
    spends = graph.spend_rows.select("txid", *OUTPOINT)
    received = skew_join(outputs.where(HAS_ADDRESS), cases, "address").drop("address")
    received = materialize(received.distinct())
    sent = skew_join(spends, as_outpoint(received), OUTPOINT)
    case_txs = received.select("case_name", "txid").union(
        sent.select("case_name", "txid")
    )
    case_txs = materialize(case_txs.distinct())

    spent = materialize(skew_join(spends, case_txs, "txid").distinct())
    produced = skew_join(outputs, case_txs, "txid")
    consumed = as_output_key(spent.drop("txid").distinct())
    locked = produced.unionByName(skew_join(outputs, consumed, OUTPUT_KEY)).where(
        HAS_ADDRESS
    )

    txid = hex_text("txid")
    output_id = dashed_id(txid, "output_index")
    outpoint_id = dashed_id(hex_text("prev_txid"), "prev_index")
    return (
        spent.select("case_name", lit("SPENT"), outpoint_id, txid)
        .union(produced.select("case_name", lit("PRODUCED"), txid, output_id))
        .union(locked.select("case_name", lit("LOCKED_AT"), output_id, "address"))
        .toDF("case_name", "label", "src", "dst")
        .distinct()
    )


def write_case_graphs(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the `case_edges` table, partitioned by watchlist case, and return it."""
    edges = case_edges(
        StoredGraph(spark, data_dir), read_watchlist_cases(spark, data_dir)
    )
    # Case names are arbitrary strings, so URL-encode them for the partition directory name.
    keyed_edges = edges.withColumn(
        "case", concat(lit("graph-"), url_encode("case_name"))
    )
    return write_table(keyed_edges, output_dir, "case_edges", "case").drop("case")


def write_sample(
    spark: SparkSession, data_dir: str, output_dir: str, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Write a sample graph of complete transactions, stratified by month and coinbase flag.

    Takes the lowest txids in each stratum. Txids are hashes, so the sample is unbiased and
    deterministic. Returns the sampled transactions with their sampling `weight`.
    """
    stratum = ["block_month", "is_coinbase"]
    transactions = StoredGraph(spark, data_dir).transactions("is_coinbase")
    transactions = transactions.select(
        "txid", utc_month("block_time").alias("block_month"), "is_coinbase"
    )
    ranked = running_totals(transactions, stratum, ["txid"], position=lit(1))
    quotas = (
        ranked.groupBy(*stratum)
        .count()
        .selectExpr("*", f"ceil(count / {one_in}) as quota")
    )
    sampled = (
        ranked.join(broadcast(quotas), stratum)  # Two rows per calendar month.
        .where("position <= quota")
        .selectExpr("txid", *stratum, "count / quota as weight")
    )
    sampled = materialize(with_hex_text(sampled, "txid"))

    def write_subset(name: str, keys: DataFrame) -> DataFrame:
        table = read_table(spark, data_dir, name)
        subset = skew_join(table, keys, keys.columns, "semi").select(table.columns)
        return write_table(subset.dropDuplicates(GRAPH_KEYS[name]), output_dir, name)

    table_names = ["graph_txs", "graph_txouts", "graph_spends"]
    writes = [
        partial(write_subset, name, sampled.select("txid")) for name in table_names
    ]
    txs, outputs, spends = run_concurrently(spark, writes)
    write_subset("graph_blocks", txs.select("block_hash").distinct())

    for df, name in ((outputs, "n_outputs"), (spends, "n_spends")):
        sampled = sampled.join(
            df.groupBy("txid").agg(count("*").alias(name)), "txid", "left"
        )
    return sampled.fillna({"n_outputs": 0, "n_spends": 0})


def watchlist_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each case's subgraph to a scratch directory and return the edges."""
    return write_case_graphs(spark, data_dir, new_folder(spark, "cases"))


def sample_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 5% sample to a scratch directory and return its transactions."""
    return write_sample(spark, data_dir, new_folder(spark, "sample"))
