"""Indexing and validation jobs for the `hex_lines` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    length,
    lit,
    min_by,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from ledgerloom.functions.binary import double_sha256, reverse_bytes
from ledgerloom.functions.headers import (
    HEADER_BYTES,
    header_fields,
    meets_target,
    merkle_root,
)
from ledgerloom.operators.decode import decode_blocks
from ledgerloom.operators.enrich import with_block_totals
from ledgerloom.operators.flatten import transaction_rows
from ledgerloom.sources.tables import read_table, write_table
from ledgerloom.storage.workspace import new_folder

REJECT_COLUMNS = ["file_path", "line_no", "line_text", "reason", "message"]

# Script prefix of the coinbase output that holds the witness commitment (BIP 141).
_COMMITMENT_PREFIX = bytes.fromhex("6a24aa21a9ed")


def decode_hex_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per decodable line, with its header fields and nested transactions."""
    return (
        _read_decode_results(spark, data_dir)
        .where("reason is null")
        .drop("line_text", "reason", "message")
    )


def quarantine_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that fail to decode to a rejects table and return it."""
    rejects = (
        _read_decode_results(spark, data_dir)
        .where("reason is not null")
        .select(*REJECT_COLUMNS)
    )
    return write_table(rejects, new_folder(spark, "quarantine"), "rejects")


def identify_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and hash each line's header and check its proof of work, ignoring the block body."""
    n_digits = 2 * HEADER_BYTES
    header_hex = substring("line_text", 1, n_digits)
    headers = (
        read_table(spark, data_dir, "hex_lines")
        .where(header_hex.rlike(f"^[0-9a-fA-F]{{{n_digits}}}"))
        .select("file_path", "line_no", unhex(header_hex).alias("header"))
    )
    parsed = headers.withColumns(header_fields(col("header"))).drop("header")
    return parsed.withColumn(
        "meets_target", meets_target(col("block_hash"), col("bits"))
    )


def identify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the txid, wtxid, size and weight of every transaction in the decodable lines."""
    return transaction_rows(decode_hex_lines(spark, data_dir)).select(
        "file_path",
        "line_no",
        "tx_index",
        "block_hash",
        "txid",
        "wtxid",
        "size_bytes",
        "weight",
    )


def block_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction, input, output and satoshi totals from each block's first occurrence."""
    metric_columns = ["n_txs", "n_inputs", "n_outputs", "n_witness_txs", "satoshi"]
    first_occurrence = min_by(struct(*metric_columns), struct("file_path", "line_no"))
    return (
        with_block_totals(decode_hex_lines(spark, data_dir))
        .groupBy("block_hash", "block_time")
        .agg(count("*").alias("copies"), first_occurrence.alias("figures"))
        .select("block_hash", "block_time", "copies", "figures.*")
    )


def verify_block_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each decoded block's Merkle root and witness commitment to detect corruption."""
    checked = with_commitment_checks(decode_hex_lines(spark, data_dir))
    return checked.select(
        "file_path", "line_no", "block_hash", "merkle_ok", "witness_ok"
    )


def with_commitment_checks(blocks: DataFrame) -> DataFrame:
    """Add `merkle_ok` and `witness_ok`; the latter is null if a block has no witness commitment."""

    def to_wire_order(display_hash: Column | str) -> Column:
        return reverse_bytes(unhex(display_hash))

    def is_commitment(script: Column) -> Column:
        has_min_length = length(script) >= len(_COMMITMENT_PREFIX) + 32
        return has_min_length & (
            substring(script, 1, len(_COMMITMENT_PREFIX)) == _COMMITMENT_PREFIX
        )

    computed_root = merkle_root(transform("txs.txid", to_wire_order))

    coinbase = get("txs", 0)
    script = try_element_at(
        F.filter(coinbase["outputs"]["script"], is_commitment), lit(-1)
    )
    commitment = substring(script, len(_COMMITMENT_PREFIX) + 1, 32)
    leaves = transform(
        "txs.wtxid",
        lambda wtxid, i: when(i == 0, bytes(32)).otherwise(to_wire_order(wtxid)),
    )
    reserved_value = get(get(coinbase["inputs"], 0)["witness"], 0)
    expected = double_sha256(concat(merkle_root(leaves), reserved_value))

    return blocks.select(
        "*",
        computed_root.eqNullSafe(to_wire_order("merkle_root")).alias("merkle_ok"),
        when(commitment.isNotNull(), expected.eqNullSafe(commitment)).alias(
            "witness_ok"
        ),
    )


def _read_decode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "hex_lines").where("line_text != ''")
    return decode_blocks(lines, "line_text")
