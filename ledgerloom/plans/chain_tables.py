"""Load raw blocks into typed tables: flat tables partitioned by month, or one nested table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, struct, substring

from ledgerloom.functions.amounts import to_decimal
from ledgerloom.functions.times import utc_month
from ledgerloom.operators.decode import decode_blocks
from ledgerloom.operators.flatten import HEADER_COLUMNS, input_rows, output_rows
from ledgerloom.operators.joins import skew_join
from ledgerloom.plans.decoded import Decoded, rebalance_records
from ledgerloom.plans.hex_blocks import REJECT_COLUMNS
from ledgerloom.sources.tables import read_table, write_table
from ledgerloom.storage.workspace import (
    materialize,
    new_folder,
    run_concurrently,
    scratch_scope,
)

_LINE_KEY = ["file_path", "line_no"]
_TX_POSITION_COLUMNS = ["block_month", "block_hash", "tx_index", "txid"]


@scratch_scope()
def write_chain_tables(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite `blocks`, `transactions`, `inputs`, `outputs` and `rejects`; return them by name.

    Blocks are deduplicated by keeping the first line for each. If the lines come from
    `decompress_shards`, corrupt shards are also recorded in `rejects`.
    """
    # The two high bytes of the header timestamp. Partitioning by them limits the months each task
    # writes, and so the number of output files, at the cost of one shuffle shared by all tables.
    time_bucket = lower(substring("line_text", 141, 4))
    error_col = col("fault") if "fault" in lines.columns else lit(None).cast("string")
    bucketed = lines.select(
        *_LINE_KEY, "line_text", error_col.alias("fault"), time_bucket.alias("period")
    )
    bucketed = bucketed.where("line_text != '' or fault is not null")
    decoded = Decoded.of(
        bucketed.hint("rebalance", "period").drop("period"), "line_text"
    )

    first_records = skew_join(
        decoded.rows, _find_duplicate_lines(decoded), _LINE_KEY, "anti"
    )
    deduplicated = Decoded(
        first_records.withColumn("block_month", utc_month("block_time"))
    )
    txs = deduplicated.transactions()
    partitioned_tables = {
        "blocks": deduplicated.headers().select(
            "block_month", *HEADER_COLUMNS, *_LINE_KEY
        ),
        "transactions": txs.select(
            *_TX_POSITION_COLUMNS,
            "wtxid",
            "tx_version",
            "lock_time",
            "is_coinbase",
            "size_bytes",
            "weight"
        ),
        "inputs": input_rows(
            txs.select(*_TX_POSITION_COLUMNS, "is_coinbase", "inputs")
        ),
        "outputs": output_rows(txs.select(*_TX_POSITION_COLUMNS, "outputs")),
    }
    writes = {
        name: partial(write_table, df, output_dir, name, "block_month")
        for name, df in partitioned_tables.items()
    }
    reject_exprs = "file_path", "null", "null", "'broken_shard'", "reason as message"
    corrupt_shards = decoded.failed_files().selectExpr(*reject_exprs)
    rejects = decoded.rejects().select(*REJECT_COLUMNS).union(corrupt_shards)
    writes["rejects"] = partial(write_table, rejects, output_dir, "rejects")
    return dict(zip(writes, run_concurrently(lines.sparkSession, writes.values())))


@scratch_scope()
def write_parsed_blocks(files: DataFrame, data_dir: str) -> DataFrame:
    """Decode block files, overwrite `parsed_blocks` and `parse_problems`, and return the former."""
    decoded = materialize(decode_blocks(rebalance_records(files), "payload"))
    parse_errors = decoded.where("block_hash is null").selectExpr(
        "file_path", "byte_offset", "payload", "coalesce(fault, message) as message"
    )
    write_table(parse_errors, data_dir, "parse_problems")
    blocks = decoded.where("block_hash is not null").select(*HEADER_COLUMNS, "txs")
    return write_table(blocks, data_dir, "parsed_blocks")


def load_chain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hex lines into the typed tables; return monthly row counts and output satoshi totals."""
    lines = read_table(spark, data_dir, "hex_lines")
    tables = write_chain_tables(lines, new_folder(spark, "chain"))
    del tables["rejects"]
    tagged_dfs = [
        table.select(
            lit(name).alias("table_name"),
            "block_month",
            to_decimal("satoshi" if name == "outputs" else lit(None)).alias("satoshi"),
        )
        for name, table in tables.items()
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("table_name", "block_month")
        .agg(count("*").alias("row_count"), F.sum("satoshi").alias("satoshi"))
    )


def _find_duplicate_lines(decoded: Decoded) -> DataFrame:
    """Return the keys of duplicate lines. They are rare, so dropping them seldom needs a shuffle."""
    block_lines = decoded.headers().select(
        "block_hash", struct(*_LINE_KEY).alias("line")
    )
    first_lines = block_lines.groupBy("block_hash").agg(
        F.min("line").alias("first_line")
    )
    duplicates = skew_join(block_lines, first_lines, "block_hash").where(
        "line != first_line"
    )
    return materialize(duplicates.select("line.*"))
