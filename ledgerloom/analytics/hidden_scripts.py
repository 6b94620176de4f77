"""Recover the redeem and witness scripts of script-hash outputs from transaction inputs.

A *lock* is a `p2sh` or `p2wsh` locking script, which holds only a hash of the spending conditions.
Spending such an output reveals the underlying script for every other output with the same lock.
Inputs are joined to locks by hash alone, so spends do not need to be resolved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    explode,
    length,
    lit,
    sha2,
    try_element_at,
    unhex,
    when,
)

from ledgerloom.functions.addresses import hash160
from ledgerloom.functions.amounts import decimal_sum
from ledgerloom.functions.binary import hex_text
from ledgerloom.functions.scripts import (
    is_script_type,
    last_push,
    parse_multisig,
    script_type,
)
from ledgerloom.operators.flatten import output_rows, spend_rows, transaction_rows
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.workspace import materialize


def extract_revealed_scripts(transactions: DataFrame) -> DataFrame:
    """Return `lock, script` rows pairing each candidate script with its `p2sh` and `p2wsh` locks.

    The candidates are an input's last witness item and the last push of a push-only input script.
    They are deduplicated before hashing.
    """
    candidates = array(try_element_at("witness", lit(-1)), last_push("script"))
    scripts = (
        spend_rows(transactions)
        .select(explode(candidates).alias("script"))
        .dropna()
        .distinct()
    )
    locks = array(
        concat(lit(b"\xa9\x14"), hash160("script"), lit(b"\x87")),
        concat(lit(b"\x00\x20"), unhex(sha2("script", 256))),
    )
    return scripts.select(explode(locks).alias("lock"), "script")


def aggregate_outputs_by_lock(transactions: DataFrame) -> DataFrame:
    """Deduplicate script-hash outputs and aggregate them into `lock, n_outputs, satoshi`."""
    script_hex = hex_text("script")
    is_script_hash = is_script_type(script_hex, "p2sh") | is_script_type(
        script_hex, "p2wsh"
    )
    outputs = output_rows(transactions).where(
        length("script").isin(23, 34) & is_script_hash
    )
    deduplicated = outputs.select(
        unhex("txid"), "output_index", "script", "satoshi"
    ).distinct()
    return deduplicated.groupBy(F.col("script").alias("lock")).agg(
        count("*").alias("n_outputs"), decimal_sum("satoshi").alias("satoshi")
    )


def reveal_hidden_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lock with its output totals, revealed script (if known) and multisig keys.

    For `p2wsh` nested in `p2sh`, the inner witness script is returned if it was also revealed.
    """
    transactions = transaction_rows(read_table(spark, data_dir, "parsed_blocks"))
    revealed = materialize(extract_revealed_scripts(transactions))
    locks = aggregate_outputs_by_lock(transactions).join(revealed, "lock", "left")
    is_nested = is_script_type(hex_text("lock"), "p2sh") & is_script_type(
        hex_text("script"), "p2wsh"
    )
    locks = locks.withColumn(
        "inner_lock", coalesce(when(is_nested, F.col("script")), "lock")
    )
    unwrapped = skew_join(
        locks, revealed.toDF("inner_lock", "inner"), "inner_lock", "left"
    )

    script_hex = F.col("script_hex")
    is_multisig = F.col("script_type") == "multisig"
    multisig_columns = {
        name: when(is_multisig, col) for name, col in parse_multisig(script_hex).items()
    }
    return (
        unwrapped.withColumn("script_hex", hex_text(coalesce("inner", "script")))
        .select(
            hex_text("lock").alias("lock_hex"), "n_outputs", "satoshi", "script_hex"
        )
        .withColumn(
            "script_type", when(script_hex.isNotNull(), script_type(script_hex))
        )
        .withColumns(multisig_columns)
    )
