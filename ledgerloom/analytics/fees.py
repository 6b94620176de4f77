"""Resolve spend values and derive transaction fees and block rewards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, lit

from ledgerloom.functions.amounts import to_decimal, decimal_sum
from ledgerloom.functions.binary import with_hex_text
from ledgerloom.functions.times import DAY, seconds_between, utc_day
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.stored_graph import OUTPOINT, StoredGraph

SATOSHI_PER_COIN = 100_000_000
FEE_PERCENTILES = (10, 50, 90, 99)


def with_fees(graph: StoredGraph, *columns: str) -> DataFrame:
    """Return timestamped non-coinbase transactions with `resolved_inputs`, `total_in` and `fee`.

    The fee is never estimated: it is null unless all of the transaction's inputs are stored and
    resolved. `columns` are additional transaction columns to include.
    """
    input_totals = (
        graph.resolve(graph.spends(), "satoshi", how="left")
        .groupBy("txid")
        .agg(
            count("*").alias("n_spends"),
            count("satoshi").cast("int").alias("resolved_inputs"),
            F.sum("satoshi").alias("total_in"),
        )
    )
    fee_sql = "if(n_spends = n_inputs and resolved_inputs = n_inputs, total_in - total_out, null)"
    return (
        graph.transactions("is_coinbase", "n_inputs", "total_out", *columns)
        .where("not is_coinbase")
        .join(input_totals, "txid", "left")
        .withColumn("fee", expr(fee_sql))
        .fillna({"resolved_inputs": 0, "total_in": 0})
    )


def get_spends_with_age(graph: StoredGraph, how: str, *columns: str) -> DataFrame:
    """Return spends with the spent output's `columns`, `spend_time, created_time, age_seconds`."""
    spends = graph.resolve(graph.spends(), *columns, how=how)
    tx_times = graph.times()
    spends = graph.join(
        spends, tx_times.toDF("prev_txid", "created_time"), "prev_txid", how
    )
    spends = graph.join(spends, tx_times.toDF("txid", "spend_time"), "txid", how)
    return spends.withColumn(
        "age_seconds", seconds_between("created_time", "spend_time")
    )


def resolve_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every spend with the value, address and age of the spent output, where known."""
    spends = get_spends_with_age(
        StoredGraph(spark, data_dir), "left", "satoshi", "address"
    )
    return with_hex_text(spends, "txid", "prev_txid").selectExpr(
        "txid",
        *OUTPOINT,
        "satoshi is not null as resolved",
        "satoshi",
        "address",
        "spend_time",
        "created_time",
        "age_seconds",
    )


def coin_days_destroyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value spent each day, weighted by the age of the spent outputs."""
    satoshi_days = col("satoshi") * (greatest("age_seconds", lit(0)) / DAY)
    return (
        get_spends_with_age(StoredGraph(spark, data_dir), "inner", "satoshi")
        .groupBy(utc_day("spend_time").alias("block_day"))
        .agg(
            count("*").alias("n_spends"),
            decimal_sum("satoshi").alias("satoshi"),
            F.sum(satoshi_days).alias("satoshi_days"),
        )
        .selectExpr(
            "* except (satoshi_days)",
            f"satoshi_days / {SATOSHI_PER_COIN} as coin_days",
            "try_divide(satoshi_days, double(satoshi)) as mean_age_days",
        )
    )


def transaction_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input value and fee of every timestamped non-coinbase transaction."""
    return with_hex_text(with_fees(StoredGraph(spark, data_dir)), "txid").select(
        "txid",
        "block_time",
        "n_inputs",
        "resolved_inputs",
        "total_in",
        "total_out",
        "fee",
    )


def block_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's claimed reward, split into fees and subsidy if all fees are known."""
    graph = StoredGraph(spark, data_dir)
    block_txs = graph.tx_rows.select(
        "block_hash", "tx_index", "txid", "is_coinbase", "total_out"
    )
    rewards = (
        skew_join(
            block_txs.distinct(), with_fees(graph).select("txid", "fee"), "txid", "left"
        )
        .groupBy("block_hash")
        .agg(
            expr("sum(total_out) filter (where is_coinbase) as claimed"),
            expr("sum(fee) filter (where not is_coinbase) as fees"),
            expr("count_if(not is_coinbase and fee is null) as unknown_fees"),
        )
    )
    blocks = (
        graph.blocks("block_time")
        .join(rewards, "block_hash", "left")
        .fillna({"fees": 0, "unknown_fees": 0})
        .withColumn("minted", expr("if(unknown_fees = 0, claimed - fees, null)"))
    )
    return with_hex_text(blocks, "block_hash")


def daily_fee_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily fee percentiles from cumulative counts over each day's distinct fees."""
    fees = with_fees(StoredGraph(spark, data_dir)).where("fee is not null")
    fee_counts = fees.groupBy(utc_day("block_time").alias("block_day"), "fee").count()
    fee_counts = running_totals(
        fee_counts, ["block_day"], ["fee"], position=col("count")
    )
    daily_totals = fee_counts.groupBy("block_day").agg(F.sum("count").alias("n_txs"))
    return (
        fee_counts.join(
            broadcast(daily_totals), "block_day"
        )  # One row per calendar day.
        .groupBy("block_day", "n_txs")
        .agg(
            decimal_sum(to_decimal("fee") * col("count")).alias("total_fee"),
            *(
                expr(f"min(fee) filter (where 100 * position >= {p} * n_txs) as p{p}")
                for p in FEE_PERCENTILES
            ),
            F.max("fee").alias("max_fee"),
        )
    )
