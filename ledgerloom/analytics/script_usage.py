"""Usage statistics for the locking scripts in parsed blocks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, length, substring

from ledgerloom.functions.amounts import decimal_sum
from ledgerloom.functions.binary import hex_text
from ledgerloom.functions.scripts import extract_data_payload, script_type
from ledgerloom.functions.times import utc_week
from ledgerloom.operators.enrich import with_script_hex
from ledgerloom.operators.flatten import output_rows, transaction_rows
from ledgerloom.sources.tables import read_table


def script_type_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate output count and value by week and script type, including types with no address."""
    blocks = read_table(spark, data_dir, "parsed_blocks")
    outputs = (
        blocks.selectExpr("block_hash", "block_time", "flatten(txs.outputs) as outputs")
        .dropDuplicates(["block_hash"])
        .select(utc_week("block_time").alias("block_week"), inline("outputs"))
    )
    return (
        with_script_hex(outputs)
        .withColumn("script_type", script_type(col("script_hex")))
        .groupBy("block_week", "script_type")
        .agg(count("*").alias("n_outputs"), decimal_sum("satoshi").alias("satoshi"))
        .withColumn(
            "share",
            col("n_outputs")
            / F.sum("n_outputs").over(Window.partitionBy("block_week")),
        )
    )


def data_carrier_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate OP_RETURN outputs by the four-byte payload prefix that identifies the protocol."""
    outputs = output_rows(
        transaction_rows(read_table(spark, data_dir, "parsed_blocks"))
    )
    op_return_outputs = (
        outputs.where("substring(script, 1, 1) = x'6a'")
        .withColumn("data", extract_data_payload("script"))
        .groupBy(
            "txid",
            "output_index",
            "satoshi",
            hex_text(substring("data", 1, 4)).alias("prefix"),
            length("data").cast("bigint").alias("size"),
        )
        .agg(F.min("block_time").alias("block_time"))
    )
    return op_return_outputs.groupBy("prefix").agg(
        count("*").alias("n_outputs"),
        F.sum("size").alias("payload_bytes"),
        F.max("size").alias("longest"),
        decimal_sum("satoshi").alias("burnt_satoshi"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
    )
