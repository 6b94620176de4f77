"""Derived columns for blocks, transactions, outputs and inputs.

None of these transformations shuffle, and Spark prunes any added columns that are not used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, flatten, get, length, lit, size, when

from ledgerloom.functions.addresses import input_signer, output_address, public_key
from ledgerloom.functions.amounts import to_decimal
from ledgerloom.functions.binary import hex_text
from ledgerloom.functions.scripts import ADDRESS_TYPES, script_text, script_type
from ledgerloom.functions.transactions import has_witness, total_out


def with_block_totals(blocks: DataFrame) -> DataFrame:
    """Add `n_txs, n_inputs, n_outputs, n_witness_txs, satoshi` to nested blocks."""
    amounts = flatten("txs.outputs")["satoshi"]
    counts = {
        "n_txs": size("txs"),
        "n_inputs": size(flatten("txs.inputs")),
        "n_outputs": size(amounts),
        "n_witness_txs": size(F.filter("txs.inputs", has_witness)),
    }
    total_satoshi = aggregate(amounts, to_decimal(lit(0)), lambda acc, x: acc + x)
    with_counts = blocks.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return with_counts.withColumn("satoshi", total_satoshi)


def with_totals(transactions: DataFrame) -> DataFrame:
    """Add `has_witness`, `n_inputs`, `n_outputs`, `total_out` and the coinbase script columns."""
    inputs = col("inputs")
    outputs = col("outputs")
    coinbase_script = when(col("is_coinbase"), get(inputs, 0)["script"])
    return transactions.withColumns(
        {
            "has_witness": has_witness(inputs),
            "n_inputs": size(inputs),
            "n_outputs": size(outputs),
            "total_out": total_out(outputs),
            "coinbase_script": hex_text(coinbase_script),
            "coinbase_script_length": length(coinbase_script),
        }
    )


def with_script_hex(df: DataFrame) -> DataFrame:
    """Add `script_hex` and `script_length` to inputs or outputs."""
    if "script_hex" in df.columns:
        return df
    return df.withColumns(
        {"script_hex": hex_text("script"), "script_length": length("script")}
    )


def with_script_text(outputs: DataFrame) -> DataFrame:
    """Add `script_text`, the locking script disassembled into searchable text."""
    text = script_text(col("script"), col("script_hex"))
    return with_script_hex(outputs).withColumn("script_text", text)


def with_address(outputs: DataFrame) -> DataFrame:
    """Add `script_type` (`p2pk`, `p2pkh` or `other`), `address` and `public_key`."""
    script_hex = col("script_hex")
    type_col = col("script_type")
    return (
        with_script_hex(outputs)
        .withColumn("script_type", script_type(script_hex, ADDRESS_TYPES))
        .withColumn("address", output_address(col("script"), type_col))
        .withColumn("public_key", public_key(script_hex, type_col))
    )


def with_signer(inputs: DataFrame) -> DataFrame:
    """Add `signed_by` and `signed_by_address`, both null if the script identifies no signer."""
    signer_df = with_script_hex(inputs).withColumn("signer", input_signer("script"))
    return signer_df.select("*", "signer.*").drop("signer")
