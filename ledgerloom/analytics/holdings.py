"""Point-in-time reports on address balances and UTXO age.

An output is *held* from its creation until its first timestamped spend. These reports sum deltas
at the start and end of each holding period instead of exploding each output by day or month.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    when,
)

from ledgerloom.functions.amounts import to_decimal, decimal_sum
from ledgerloom.functions.times import utc_day, utc_month
from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.stored_graph import (
    HAS_ADDRESS,
    OUTPOINT,
    OUTPUT_KEY,
    StoredGraph,
    as_output_key,
)

# Lower bound of each age band, in days.
AGE_BANDS = (0, 1, 7, 30, 90, 365)


def with_first_spend(graph: StoredGraph, outputs: DataFrame) -> DataFrame:
    """Add the `spend_time` of each output's first timestamped spend, or null if it has none."""
    spends = graph.dated(graph.spend_rows.select("txid", *OUTPOINT))
    first_spends = spends.groupBy(*OUTPOINT).agg(
        F.min("block_time").alias("spend_time")
    )
    return outputs.join(as_output_key(first_spends), OUTPUT_KEY, "left")


def get_holding_periods(
    graph: StoredGraph, *columns: str, where: str = "true"
) -> DataFrame:
    """Return timestamped outputs with their holding period, from `block_time` to `spend_time`."""
    return graph.dated(with_first_spend(graph, graph.outputs(*columns, where=where)))


def compute_month_end_balances(graph: StoredGraph) -> DataFrame:
    """Return `block_month, address, balance` for every positive month-end balance."""
    holding_periods = get_holding_periods(
        graph, "satoshi", "address", where=HAS_ADDRESS
    ).select(
        "address",
        "satoshi",
        utc_month("block_time").alias("made"),
        utc_month("spend_time").alias("spent"),
    )
    deltas = (
        holding_periods.where("spent is null or spent > made")
        .selectExpr(
            "address", "stack(2, made, satoshi, spent, -satoshi) as (month, change)"
        )
        .where("month is not null")
        .groupBy("address", "month")
        .agg(decimal_sum("change").alias("change"))
    )
    # Skew is not a concern here: after aggregation, each address has at most one row per month.
    address_window = Window.partitionBy("address").orderBy("month")
    last_month = graph.block_rows.select(utc_month(F.max("block_time"))).scalar()
    balance_periods = deltas.select(
        "address",
        "month",
        F.sum("change").over(address_window).alias("balance"),
        add_months(lead("month").over(address_window), -1).alias("until"),
    ).where("balance > 0")
    max_offset = months_between(coalesce("until", last_month), "month").cast("int")
    return balance_periods.select(
        "*", explode(sequence(lit(0), max_offset)).alias("n")
    ).selectExpr("add_months(month, n) as block_month", "address", "balance")


def richest_addresses(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` addresses by month-end balance, with their rank in the previous month."""
    # Spark applies the rank limit per task before the shuffle, so no task sorts an entire month.
    rank_window = Window.partitionBy("block_month").orderBy(desc("balance"), "address")
    address_window = Window.partitionBy("address").orderBy("block_month")
    was_ranked = lag("block_month").over(address_window) == add_months(
        "block_month", -1
    )
    return (
        compute_month_end_balances(StoredGraph(spark, data_dir))
        .withColumn("balance_rank", row_number().over(rank_window))
        .where(col("balance_rank") <= top_n)
        .select("block_month", "balance_rank", "address", "balance")
        .withColumn(
            "previous_rank", when(was_ranked, lag("balance_rank").over(address_window))
        )
    )


def wealth_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gini coefficient and the top 1% of holders' share at each month end."""
    balances = compute_month_end_balances(StoredGraph(spark, data_dir))
    balance_counts = balances.groupBy("block_month", "balance").count()
    balance_counts = running_totals(
        balance_counts, ["block_month"], ["balance"], position=col("count")
    )
    holder_counts = balance_counts.groupBy("block_month").agg(
        F.sum("count").alias("holders")
    )

    # Each row represents `count` holders with equal balances, ending at ascending rank `position`.
    gini_weight = "2 * position - count - holders"
    n_top_holders = (
        "greatest(0, least(count, position - holders + (holders + 99) div 100))"
    )
    return (
        balance_counts.join(
            broadcast(holder_counts), "block_month"
        )  # One row per month.
        .groupBy("block_month", "holders")
        .agg(
            expr("sum(balance * count) as satoshi"),
            expr(f"double(sum(balance * count * ({gini_weight}))) as spread"),
            expr(f"double(sum(balance * {n_top_holders})) as richest"),
        )
        .selectExpr(
            "block_month",
            "holders",
            "satoshi",
            "spread / holders / double(satoshi) as gini",
            "richest / double(satoshi) as top_share",
        )
    )


def unspent_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day count and value of unspent outputs by age band."""
    graph = StoredGraph(spark, data_dir)
    cohorts = (
        get_holding_periods(graph, "satoshi")
        .groupBy(
            utc_day("block_time").alias("made"), utc_day("spend_time").alias("spent")
        )
        .agg(count("*").alias("n"), decimal_sum("satoshi").alias("satoshi"))
    )
    bands = arrays_zip(lit(list(AGE_BANDS)), lit(list(AGE_BANDS[1:])))
    band_periods = (
        cohorts.select("*", inline(bands).alias("band_from", "band_until"))
        .selectExpr(
            "*",
            "made + band_from as enters",
            "least(made + band_until, spent) as leaves",
        )
        .where("leaves is null or leaves > enters")
    )
    deltas = band_periods.selectExpr(
        "band_from",
        "stack(2, enters, n, satoshi, leaves, -n, -satoshi) as (block_day, n, satoshi)",
    )
    calendar = graph.days().withColumns(
        {"band_from": explode(lit(list(AGE_BANDS))), "shown": lit(True)}
    )
    # Each window partition (age band) has only one row per day.
    cumulative_window = Window.partitionBy("band_from").orderBy("block_day")
    return (
        deltas.where("block_day is not null")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("block_day", "band_from")
        .agg(
            F.sum(F.sum("n")).over(cumulative_window).alias("n_outputs"),
            to_decimal(F.sum(F.sum("satoshi")).over(cumulative_window)).alias(
                "satoshi"
            ),
            F.max("shown").alias("shown"),
        )
        .where("shown and n_outputs > 0")
        .drop("shown")
    )
