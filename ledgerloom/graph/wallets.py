"""Cluster addresses into wallets using the common-input-ownership heuristic.

Addresses that sign inputs of the same transaction are assumed to share an owner. A wallet's ID is
its minimum address.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from ledgerloom.functions.amounts import decimal_sum
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.enrich import with_signer
from ledgerloom.operators.flatten import spend_rows, transaction_rows
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.stored_graph import HAS_ADDRESS, StoredGraph
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.batch_table import BatchTable, upsert_by
from ledgerloom.storage.workspace import materialize, new_folder, scratch_scope


def get_stored_signers(graph: StoredGraph) -> DataFrame:
    """Return `txid, address` for each stored spend with a known signer."""
    return graph.spend_rows.selectExpr("txid", "signer_address as address").where(
        HAS_ADDRESS
    )


def extract_block_signers(blocks: DataFrame) -> DataFrame:
    """Return `txid, address` for each spend with a known signer in the decoded blocks."""
    spends = with_signer(spend_rows(transaction_rows(blocks)))
    signers = spends.selectExpr("unhex(txid) as txid", "signed_by_address as address")
    return materialize(signers).where(HAS_ADDRESS)


def select_anchor_signers(signers: DataFrame) -> DataFrame:
    """Return the minimum signer address of each transaction as `txid, anchor`."""
    return signers.groupBy("txid").agg(F.min("address").alias("anchor"))


def cluster_addresses(signers: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return `address, wallet, wallet_size` for all signers and their transactions' anchors.

    Linking each signer to one anchor gives the same connected components as linking all pairs.
    """
    return _assign_wallets(skew_join(signers, anchors, "txid"))


def with_wallet(df: DataFrame, wallets: DataFrame, column: str) -> DataFrame:
    """Replace the addresses in `column` with wallet IDs, leaving unmatched addresses unchanged."""
    wallet_lookup = wallets.selectExpr(f"address as {column}", "wallet as _wallet")
    joined = skew_join(df, wallet_lookup, column, "left")
    return joined.withColumn(column, coalesce("_wallet", column)).select(df.columns)


class WalletTable:
    """An incrementally updated `address, wallet` table stored in a folder.

    An update looks up only the wallets affected by the new transactions and upserts only the
    addresses whose wallet changes. One anchor per transaction is also stored to handle
    late-arriving signers. A batch is committed when its wallets are written, so a partially
    written batch can be safely retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._anchors = BatchTable(
            spark, f"{folder}/anchors", "txid binary, anchor string", sorted_by="txid"
        )
        self._wallets = BatchTable(
            spark,
            f"{folder}/wallets",
            "address string, wallet string",
            upsert_by("address"),
            sorted_by="address",
        )
        # Secondary index by wallet. Retired wallet IDs are never reused, so rows under an
        # active ID are never stale.
        self._members = BatchTable(
            spark,
            f"{folder}/members",
            "address string, wallet string",
            sorted_by="wallet",
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later updates."""
        return self._wallets.read()

    @scratch_scope()
    def update(self, signers: DataFrame) -> None:
        """Update the wallets from `txid, address` rows. Reprocessing rows is idempotent."""
        batch_id = self._wallets.next_batch_id()
        if batch_id == 0:
            self._anchors.write(batch_id, select_anchor_signers(signers))
            changes = cluster_addresses(signers, self._anchors.changes(batch_id)).drop(
                "wallet_size"
            )
        else:
            existing = materialize(
                self._anchors.lookup(signers.select("txid"), batch_id)
            )
            self._anchors.write(
                batch_id, select_anchor_signers(signers).join(existing, "txid", "anti")
            )
            anchors = existing.union(self._anchors.changes(batch_id).drop("batch_id"))
            changes = self._changes(skew_join(signers, anchors, "txid"), batch_id)
        self._members.write(batch_id, changes)
        self._wallets.write(batch_id, self._members.changes(batch_id))

    def _changes(self, edges: DataFrame, batch_id: int) -> DataFrame:
        """Return wallet assignments for new addresses and members of wallets whose ID changes."""
        edges = materialize(edges.select("address", "anchor").distinct())
        affected_addresses = edges.selectExpr("stack(2, address, anchor) as address")
        existing = materialize(self._wallets.lookup(affected_addresses, batch_id))
        merged = _assign_wallets(
            with_wallet(with_wallet(edges, existing, "address"), existing, "anchor")
        )
        merged = materialize(merged.drop("wallet_size"))

        existing_ids = existing.selectExpr("wallet as address").distinct()
        id_mapping = merged.where("address != wallet").join(
            existing_ids, "address", "semi"
        )
        id_mapping = id_mapping.toDF("wallet", "new_wallet")
        members = self._members.lookup(id_mapping.select("wallet"), batch_id)
        reassigned = skew_join(members, id_mapping, "wallet").select(
            "address", "new_wallet"
        )
        return merged.join(existing_ids, "address", "anti").union(reassigned)


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallet ID and wallet size for each signing address."""
    signers = get_stored_signers(StoredGraph(spark, data_dir))
    return cluster_addresses(signers, select_anchor_signers(signers))


def merge_wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wallet table from the stored graph, apply the decoded blocks and report merges."""
    table = WalletTable(spark, new_folder(spark, "wallets"))
    table.update(get_stored_signers(StoredGraph(spark, data_dir)))
    old_wallets = table.read().toDF("address", "old_wallet")
    table.update(extract_block_signers(read_table(spark, data_dir, "parsed_blocks")))

    joined = table.read().join(old_wallets, "address", "left")
    merges = joined.groupBy("wallet").agg(
        expr("count_if(address = old_wallet) as merged_wallets")
    )
    return skew_join(joined, merges, "wallet").select(
        "address", "old_wallet", *merges.columns
    )


def wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by source and destination wallet, including change paid to the sender."""
    graph = StoredGraph(spark, data_dir)
    signers = get_stored_signers(graph)
    anchors = materialize(select_anchor_signers(signers))
    wallets = materialize(
        cluster_addresses(signers, anchors).where("address != wallet")
    )

    senders = with_wallet(anchors, wallets, "anchor").toDF("txid", "src_wallet")
    receipts = (
        with_wallet(
            graph.outputs("satoshi", "address", where=HAS_ADDRESS), wallets, "address"
        )
        .groupBy("txid", col("address").alias("dst_wallet"))
        .agg(count("*").alias("n_outputs"), F.sum("satoshi").alias("satoshi"))
    )
    return (
        skew_join(receipts, senders, "txid")
        .groupBy("src_wallet", "dst_wallet")
        .agg(
            count("*").alias("n_txs"),
            F.sum("n_outputs").alias("n_outputs"),
            decimal_sum("satoshi").alias("satoshi"),
        )
    )


def _assign_wallets(edges: DataFrame) -> DataFrame:
    components = connected_components(edges.selectExpr("address as a", "anchor as b"))
    members = materialize(components.toDF("address", "component"))
    wallets = members.groupBy("component").agg(
        F.min("address").alias("wallet"), count("*").alias("wallet_size")
    )
    return skew_join(members, wallets, "component").drop("component")
