"""Daily and weekly reports on chain activity and mining."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    decode,
    expr,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    unhex,
)

from ledgerloom.functions.amounts import decimal_sum
from ledgerloom.functions.binary import ONE_BYTE_CHARSET
from ledgerloom.functions.headers import difficulty
from ledgerloom.functions.times import DAY, seconds_between, utc_day, utc_week
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.stored_graph import StoredGraph

# Matches the tag that mining pools embed among the arbitrary bytes of a coinbase script.
MINER_TAG = "/([A-Za-z0-9 ._-]{3,20})/"
UNKNOWN_MINER = "(unknown)"

_EXPECTED_HASHES_PER_DIFFICULTY = 2**32


def daily_chain_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily block, transaction, value and witness metrics, including inactive days."""
    graph = StoredGraph(spark, data_dir)
    day = utc_day("block_time").alias("block_day")
    blocks = graph.blocks("block_time").select(day, lit(True).alias("is_block"))
    tx_columns = ["is_coinbase", "has_witness", "total_out"]
    transactions = graph.transactions(*tx_columns).select(day, *tx_columns)
    rolling_window = Window.orderBy("block_day").rowsBetween(
        -6, 0
    )  # One row per calendar day.
    return (
        graph.days()
        .unionByName(blocks, allowMissingColumns=True)
        .unionByName(transactions, allowMissingColumns=True)
        .groupBy("block_day")
        .agg(
            count("is_block").alias("n_blocks"),
            count("is_coinbase").alias("n_txs"),
            decimal_sum(expr("if(is_coinbase, null, total_out)")).alias("moved"),
            decimal_sum(expr("if(is_coinbase, total_out, null)")).alias("mined"),
            expr("avg(int(has_witness)) as witness_share"),
        )
        .withColumn("txs_7_days", F.sum("n_txs").over(rolling_window))
    )


def daily_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily counts of receiving, sending, active and first-seen addresses."""
    graph = StoredGraph(spark, data_dir)
    receivers = graph.receiving_addresses().selectExpr("*", "true as receives")
    senders = graph.sending_addresses().selectExpr("*", "false as receives")
    address_days = (
        graph.dated(receivers.union(senders))
        .groupBy("address", utc_day("block_time").alias("block_day"))
        .agg(expr("some(receives) as receives"), expr("not every(receives) as sends"))
    )
    first_day = F.min("block_day").over(
        Window.partitionBy("address")
    )  # At most one row per day.
    return (
        address_days.withColumn("first_day", first_day)
        .groupBy("block_day")
        .agg(
            expr("count_if(receives) as receivers"),
            expr("count_if(sends) as senders"),
            expr("count(*) as active"),
            expr("count_if(block_day = first_day) as first_seen"),
        )
    )


def miner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mining pool's weekly share of blocks, based on the coinbase script tag."""
    graph = StoredGraph(spark, data_dir)
    script = decode(unhex("coinbase_script"), ONE_BYTE_CHARSET)
    tag = nullif(lower(regexp_extract(script, MINER_TAG, 1)), lit(""))
    miners = (
        graph.tx_rows.where("is_coinbase")
        .groupBy("block_hash")
        .agg(min_by(tag, "tx_index").alias("miner"))
    )
    week = utc_week("block_time").alias("block_week")
    miner_counts = (
        graph.blocks("block_time")
        .join(miners, "block_hash", "left")
        .fillna({"miner": UNKNOWN_MINER})
        .groupBy(week, "miner")
        .agg(count("*").alias("n_blocks"))
    )
    weekly_totals = graph.blocks("block_time").groupBy(week).count()
    with_total = miner_counts.join(
        broadcast(weekly_totals), "block_week"
    )  # One row per week.
    return with_total.selectExpr(*miner_counts.columns, "n_blocks / count as share")


def daily_hash_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the daily network hash rate (hashes per second) and block intervals from headers."""
    blocks = StoredGraph(spark, data_dir).blocks(
        "prev_block_hash", "block_time", "bits"
    )
    parents = blocks.selectExpr(
        "block_hash as prev_block_hash", "block_time as parent_time"
    )
    block_difficulty = difficulty(col("bits"))
    interval = seconds_between("parent_time", "block_time")
    return (
        skew_join(blocks, parents, "prev_block_hash", "left")
        .groupBy(utc_day("block_time").alias("block_day"))
        .agg(
            count("*").alias("n_blocks"),
            avg(block_difficulty).alias("mean_difficulty"),
            (F.sum(block_difficulty) * _EXPECTED_HASHES_PER_DIFFICULTY / DAY).alias(
                "hash_rate"
            ),
            avg(interval).alias("mean_interval"),
            F.max(interval).alias("max_interval"),
            count_if(interval < 0).alias("backward_blocks"),
        )
    )
