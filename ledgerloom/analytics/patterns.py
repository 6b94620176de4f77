"""Heuristics for detecting change outputs, dusting attacks and peel chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from ledgerloom.functions.amounts import decimal_sum
from ledgerloom.functions.binary import with_hex_text
from ledgerloom.operators.forest import trace_roots
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.stored_graph import (
    CHAIN_ORDER,
    HAS_ADDRESS,
    OUTPOINT,
    TXID,
    StoredGraph,
    as_outpoint,
)
from ledgerloom.storage.workspace import materialize

DUST_SATOSHI = 1000
DUST_CAMPAIGN_ADDRESSES = 10
PEEL_RATIO = 9
MIN_PEEL_CHAIN_LENGTH = 3


def change_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each transaction's likely change output: the only one that pays a new address.

    The heuristic applies only to transactions with multiple outputs, all of which have an address
    and none of which pays one of the transaction's senders.
    """
    graph = StoredGraph(spark, data_dir)

    # Aggregate to one row per transaction and recipient address.
    outputs = graph.outputs("satoshi", "address")
    address_activity = outputs.unionByName(
        graph.sending_addresses(), allowMissingColumns=True
    )
    recipients = (
        graph.gathered(address_activity, TXID)
        .groupBy("txid", "address")
        .agg(
            expr("count(output_index) as n_paid"),
            expr("count(output_index) < count(*) as is_sender"),
            expr("int(max(output_index)) as output_index"),
            expr("max(satoshi) as satoshi"),
        )
        .where("n_paid > 0")
    )
    recipients = materialize(
        graph.join(recipients, graph.transactions("is_coinbase"), "txid", "left")
    )

    # Carry each address's first payment through the aggregation as a struct to avoid a self-join.
    first_payment_expr = (
        f"min(struct({', '.join(CHAIN_ORDER)}, txid, n_paid, output_index, satoshi))"
    )
    by_address = recipients.where(HAS_ADDRESS).groupBy("address")
    first_payments = by_address.agg(
        expr(f"{first_payment_expr} filter (where block_time is not null) as debut"),
        expr("count(*) > 1 as used_again"),
    )
    change_candidates = first_payments.where("debut is not null").selectExpr(
        "debut.txid",
        "debut.n_paid as n_new",
        "struct(debut.output_index, address, debut.satoshi, used_again) as change",
    )
    is_eligible = (
        "coalesce(address is not null and not is_sender and not is_coinbase, false)"
    )
    change_by_tx = (
        recipients.selectExpr("txid", "n_paid", f"{is_eligible} as is_plain")
        .unionByName(change_candidates, allowMissingColumns=True)
        .groupBy("txid")
        .agg(
            expr(
                "every(is_plain) and sum(n_paid) > 1 and sum(n_new) = 1 as has_change"
            ),
            F.max("change").alias("change"),
        )
    )
    return with_hex_text(
        change_by_tx.where("has_change").select("txid", "change.*"), "txid"
    )


def dust_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that send dust to many addresses, and count the addresses exposed.

    An address is exposed once its dust is co-spent with an input from another address.
    """
    graph = StoredGraph(spark, data_dir)
    is_dust = f"{HAS_ADDRESS} and satoshi between 1 and {DUST_SATOSHI}"
    dust = as_outpoint(graph.output_rows.where(is_dust)).select(
        *OUTPOINT, "satoshi", "address"
    )
    dust = materialize(dust.distinct())

    spends = graph.spend_rows.select("txid", *OUTPOINT)
    dust_spends = materialize(skew_join(spends, dust, OUTPOINT, "semi").distinct())
    co_spent_inputs = materialize(
        skew_join(spends, dust_spends.select("txid").distinct(), "txid", "semi")
    )
    exposure_by_tx = (
        graph.resolve_few(co_spent_inputs, "address")
        .groupBy("txid")
        .agg(expr("min(address) != max(address) as exposes"))
    )
    exposure_by_outpoint = (
        skew_join(dust_spends, exposure_by_tx, "txid")
        .groupBy(*OUTPOINT)
        .agg(expr("some(exposes) as exposes"))
    )

    campaigns = (
        dust.join(exposure_by_outpoint, OUTPOINT, "left")
        .groupBy(col("prev_txid").alias("txid"))
        .agg(
            expr("count(*) as n_dust"),
            expr("count(distinct address) as n_addresses"),
            expr("sum(satoshi) as satoshi"),
            expr("count(exposes) as n_spent"),
            expr("count(distinct address) filter (where exposes) as n_exposed"),
        )
        .where(col("n_addresses") >= DUST_CAMPAIGN_ADDRESSES)
    )
    return with_hex_text(campaigns, "txid")


def peel_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrarily long chains in which each transaction splits a small payment off a UTXO."""
    peels = materialize(_find_peel_transactions(StoredGraph(spark, data_dir)))

    # If several peels double-spend an output, only the lowest txid continues the chain.
    successors = peels.groupBy(*OUTPOINT).agg(F.min("txid").alias("node"))
    change_outpoints = peels.selectExpr(
        "txid as prev_txid", "larger_index as prev_index"
    )
    parent_edges = successors.join(change_outpoints, OUTPOINT).selectExpr(
        "node", "prev_txid as parent"
    )

    # Most peels are isolated, so only trace those with a parent. Each traced root is therefore the
    # second transaction in its chain, and its parent is the first.
    members = trace_roots(parent_edges).selectExpr(
        "parent as first_txid",
        "stack(2, node, depth + 1, if(depth = 0, parent, null), 0L) as (txid, step)",
    )
    chains = (
        members.dropna()
        .join(peels, "txid")
        .groupBy("first_txid")
        .agg(
            max_by("txid", "step").alias("last_txid"),
            count("*").alias("n_peels"),
            decimal_sum("smaller").alias("peeled_satoshi"),
            max_by("larger", "step").alias("remaining_satoshi"),
        )
        .where(col("n_peels") >= MIN_PEEL_CHAIN_LENGTH)
    )
    return with_hex_text(chains, "first_txid", "last_txid")


def _find_peel_transactions(graph: StoredGraph) -> DataFrame:
    """Return transactions with one input and two outputs whose ratio exceeds `PEEL_RATIO`."""
    candidates = (
        graph.outputs("satoshi", by=TXID)
        .groupBy("txid")
        .agg(
            count("*").alias("n_outputs"),
            F.min("satoshi").alias("smaller"),
            F.max("satoshi").alias("larger"),
            max_by("output_index", "satoshi").alias("larger_index"),
        )
        .where(f"n_outputs = 2 and larger > {PEEL_RATIO} * smaller")
    )
    outpoint = struct(*OUTPOINT)
    single_spends = (
        graph.spend_rows.groupBy("txid")
        .agg(F.min(outpoint).alias("first"), F.max(outpoint).alias("last"))
        .where("first = last")
        .select("txid", "first.*")
    )
    return candidates.join(single_spends, "txid").drop("n_outputs")
