"""Chain-level streaming views: hourly volume, tips, forks and missing parents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerloom.functions.times import utc_hour
from ledgerloom.operators.enrich import with_block_totals
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.batch_table import upsert_by
from ledgerloom.storage.workspace import new_folder
from ledgerloom.streaming.feeds import backfill
from ledgerloom.streaming.job import StreamJob


class HourlyVolume(StreamJob):
    """Aggregates decoded blocks into block, transaction, output and value totals per UTC hour."""

    schema = """
        hour_start timestamp, n_blocks bigint, n_txs bigint, n_outputs bigint,
        satoshi decimal(38,0)"""
    merge = staticmethod(upsert_by("hour_start"))
    output_mode = "update"

    def changes(self, blocks: DataFrame) -> DataFrame:
        metric_cols = ["n_txs", "n_outputs", "satoshi"]
        return (
            with_block_totals(blocks)
            .select(
                "block_hash", utc_hour("block_time").alias("hour_start"), *metric_cols
            )
            .dropDuplicates(["block_hash"])
            .groupBy("hour_start")
            .agg(
                count("*").alias("n_blocks"),
                *(F.sum(name).alias(name) for name in metric_cols)
            )
        )


class ChainTips(StreamJob):
    """Tracks tips, forks and missing parents in a stream of block headers."""

    schema = "block_hash string, status string, children bigint, block_time timestamp"
    merge = staticmethod(upsert_by("block_hash"))
    output_mode = "update"

    def read(self) -> DataFrame:
        """Return current rows, excluding null-status tombstones that retract an earlier status."""
        return self.table.read().where("status is not null")

    def changes(self, headers: DataFrame) -> DataFrame:
        """Return the latest state of every block hash referenced in a batch."""
        status_sql = """
            case when block_time is null then 'missing'
                 when children = 0 then 'tip'
                 when children > 1 then 'fork' end"""
        return (
            headers.select("block_hash", "prev_block_hash", "block_time")
            .dropDuplicates(["block_hash"])
            .selectExpr("stack(2, block_hash, 0, block_time, prev_block_hash, 1, null)")
            .toDF("block_hash", "children", "block_time")
            .groupBy("block_hash")
            .agg(
                F.sum("children").alias("children"),
                F.max("block_time").alias("block_time"),
            )
            .withColumn("status", expr(status_sql))
        )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the decoded blocks through the hourly volume job and return its final state."""
    job = HourlyVolume(spark, new_folder(spark, "volume"))
    return backfill(job, read_table(spark, data_dir, "parsed_blocks"))


def stream_chain_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored headers and return the tips, forks and missing parents that remain."""
    job = ChainTips(spark, new_folder(spark, "tips"))
    return backfill(job, read_table(spark, data_dir, "graph_blocks"))
