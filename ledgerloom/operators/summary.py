"""Summary nodes: a lightweight view of blocks and transactions with string properties, no edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, map_from_arrays

from ledgerloom.functions.times import format_weekday_first
from ledgerloom.functions.transactions import is_time_locked

NODE_SCHEMA = "id string, label string, graph array<string>, props map<string, string>"


def block_nodes(headers: DataFrame) -> DataFrame:
    """Build one node per block. `Difficulty` holds the compact target (`bits`), not the ratio."""
    properties = {
        "PreviousBlockHash": col("prev_block_hash"),
        "Nonce": col("nonce"),
        "Difficulty": col("bits"),
        "Version": col("block_version"),
        "MerkleRoot": col("merkle_root"),
        "Time": format_weekday_first("block_time"),
    }
    return _build_nodes(headers, "block_hash", "block", properties)


def transaction_nodes(transactions: DataFrame) -> DataFrame:
    """Build one node per transaction. `memo` is null, as wallet notes are not stored on-chain."""
    properties = {
        "isCoinBase": col("is_coinbase"),
        "isTimeLocked": is_time_locked(col("lock_time"), col("inputs")),
        "memo": lit(None),
        "version": col("tx_version"),
    }
    return _build_nodes(transactions, "txid", "transaction", properties)


def all_nodes(headers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the union of block and transaction nodes."""
    return block_nodes(headers).unionByName(transaction_nodes(transactions))


def _build_nodes(
    df: DataFrame, id_col: str, label: str, properties: dict[str, Column]
) -> DataFrame:
    values = array(*(value.cast("string") for value in properties.values()))
    return df.select(
        col(id_col).alias("id"),
        lit(label).alias("label"),
        array().cast("array<string>").alias("graph"),
        map_from_arrays(lit(list(properties)), values).alias("props"),
    )
