"""Internal consistency checks for the stored graph."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr, lit, min_by, struct

from ledgerloom.functions.amounts import to_decimal
from ledgerloom.functions.binary import with_hex_text
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.stored_graph import OUTPOINT, TXID, StoredGraph
from ledgerloom.storage.workspace import materialize


def audit_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partially stored transactions, whose outputs or spends differ from the vertex totals."""
    graph = StoredGraph(spark, data_dir)
    expected_totals = expr("""struct(bigint(n_outputs) as expected_outputs,
                  bigint(if(is_coinbase, 0, n_inputs)) as expected_spends,
                  total_out as expected_satoshi)""")
    expected = (
        graph.tx_rows.groupBy("txid")
        .agg(min_by(expected_totals, struct("block_hash", "tx_index")).alias("claims"))
        .select("txid", "claims.*")
    )
    outputs = (
        graph.outputs("satoshi", by=TXID)
        .groupBy("txid")
        .agg(count("*").alias("found_outputs"), F.sum("satoshi").alias("found_satoshi"))
    )
    spends = graph.spends(by=TXID).groupBy("txid").agg(count("*").alias("found_spends"))

    column_pairs = [
        (f"expected_{name}", f"found_{name}")
        for name in ("outputs", "spends", "satoshi")
    ]
    mismatches = (
        expected.join(outputs, "txid", "full")
        .join(spends, "txid", "full")
        .select("txid", *chain(*column_pairs))
        .fillna({found_col: 0 for _, found_col in column_pairs})
        .where(
            " or ".join(
                f"{expected_col} is distinct from {found_col}"
                for expected_col, found_col in column_pairs
            )
        )
    )
    return with_hex_text(mismatches, "txid")


def conflicting_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all spends of each double-spent output, ranked earliest first."""
    graph = StoredGraph(spark, data_dir)
    spend_counts = graph.spends().groupBy(*OUTPOINT).agg(count("*").alias("rivals"))
    double_spent = materialize(spend_counts.where("rivals > 1"))

    spends = skew_join(
        graph.spend_rows.select("txid", *OUTPOINT), double_spent, OUTPOINT
    ).distinct()
    spends = graph.dated(graph.resolve_few(materialize(spends), "satoshi"), "left")
    ranked = running_totals(
        spends, OUTPOINT, [asc_nulls_last("block_time"), "txid"], claim_rank=lit(1)
    )
    return with_hex_text(ranked, "prev_txid", "txid").selectExpr(
        *OUTPOINT, "txid", "rivals", "block_time as spend_time", "claim_rank", "satoshi"
    )


def signer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the signer inferred from an input matches the spent output's address."""
    graph = StoredGraph(spark, data_dir)
    verdict_sql = """
        case when satoshi is null then 'unresolved'
             when address is null and signer_address is null then 'neither'
             when address is null then 'signer_only'
             when signer_address is null then 'address_only'
             when address = signer_address then 'agree'
             else 'differ' end"""
    return (
        graph.resolve(graph.spends("signer_address"), "satoshi", "address", how="left")
        .groupBy(expr(verdict_sql).alias("verdict"))
        .agg(
            count("*").alias("n_spends"), F.sum(to_decimal("satoshi")).alias("satoshi")
        )
        .withColumn(
            "share", expr("n_spends / sum(n_spends) over ()")
        )  # Six rows at most.
    )
