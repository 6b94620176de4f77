"""Flatten nested blocks into transaction, input and output rows. Indices are zero-based."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, posexplode_outer

from ledgerloom.functions.transactions import is_coinbase

HEADER_COLUMNS = [
    "block_hash",
    "prev_block_hash",
    "merkle_root",
    "block_version",
    "block_time",
    "bits",
    "nonce",
]


def transaction_rows(blocks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per transaction: block columns, `tx_index`, its fields and `is_coinbase`.

    If `keep_empty` is set, rows without transactions are retained with a null `tx_index`.
    """
    transactions = _unnest(blocks, "txs", "tx_index", keep_empty)
    return transactions.withColumn("is_coinbase", is_coinbase(col("inputs")))


def input_rows(transactions: DataFrame) -> DataFrame:
    """Return one row per input: transaction columns, `input_index` and the input's fields."""
    return _unnest(transactions.drop("outputs"), "inputs", "input_index")


def spend_rows(transactions: DataFrame) -> DataFrame:
    """Return the inputs that spend an output, i.e. all non-coinbase inputs."""
    return input_rows(transactions.where("not is_coinbase"))


def output_rows(transactions: DataFrame) -> DataFrame:
    """Return one row per output: transaction columns, `output_index`, `satoshi` and `script`."""
    return _unnest(transactions.drop("inputs"), "outputs", "output_index")


def _unnest(
    df: DataFrame, array_col: str, index_col: str, keep_empty: bool = False
) -> DataFrame:
    explode = posexplode_outer if keep_empty else posexplode
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(*other_cols, explode(array_col).alias(index_col, "item"))
    return exploded.select(*other_cols, index_col, "item.*")
