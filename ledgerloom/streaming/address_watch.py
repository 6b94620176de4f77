"""Per-address streaming views: watchlist alerts, and activity sessions for all addresses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, inline

from ledgerloom.functions.amounts import decimal_sum
from ledgerloom.functions.times import HOUR, period_number, seconds_between
from ledgerloom.operators.enrich import with_address, with_signer
from ledgerloom.operators.flatten import output_rows, spend_rows, transaction_rows
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.workspace import new_folder
from ledgerloom.streaming.feeds import backfill
from ledgerloom.streaming.job import StreamJob

SESSION_GAP_SECONDS = 6 * HOUR

_ALERT_KEY = ["case_name", "address", "block_hash", "txid", "direction"]


class WatchlistAlerts(StreamJob):
    """Emits an alert for each transaction in a new block to or from a watched address."""

    schema = """
        case_name string, address string, block_hash string, txid string, direction string,
        n_matches bigint, satoshi bigint"""

    def __init__(self, spark: SparkSession, folder: str, watchlist: DataFrame):
        super().__init__(spark, folder)
        self.watchlist = watchlist

    def changes(self, blocks: DataFrame) -> DataFrame:
        """Return matching outputs and inputs, deduplicated per case. State holds only matches."""
        transactions = transaction_rows(blocks)
        tx_cols = ["block_hash", "block_time", "txid"]
        received_df = with_address(output_rows(transactions)).selectExpr(
            *tx_cols,
            "'in' as direction",
            "output_index as position",
            "address",
            "satoshi"
        )
        sent_df = with_signer(spend_rows(transactions)).selectExpr(
            *tx_cols, "'out'", "input_index", "signed_by_address", "null"
        )
        return (
            received_df.union(sent_df)
            .join(self.watchlist, "address")
            .where("added_at is null or added_at <= block_time")
            .select(*_ALERT_KEY, "position", "satoshi")
            .dropDuplicates([*_ALERT_KEY, "position"])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A block is never split across batches, so all matches for an alert are in the same batch.
        agg_exprs = count("*").alias("n_matches"), F.sum("satoshi").alias("satoshi")
        self.table.write(batch_id, batch_df.groupBy(*_ALERT_KEY).agg(*agg_exprs))


class AddressSessions(StreamJob):
    """Sessionizes each address's received outputs using a six-hour inactivity gap.

    Spark's session windows only emit once a watermark closes them, which would drop late blocks.
    Instead, each batch writes its own sessions without reading earlier ones, and the table merges
    those that overlap or fall within the gap.
    """

    schema = """
        address string, first_time timestamp, last_time timestamp, n_outputs bigint,
        satoshi decimal(38,0)"""

    @staticmethod
    def merge(rows: DataFrame) -> DataFrame:
        """Merge an address's sessions that overlap or are at most six hours apart."""
        address_window = Window.partitionBy("address").orderBy("first_time")
        prev_end_time = F.max("last_time").over(
            address_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            seconds_between(prev_end_time, "first_time") > SESSION_GAP_SECONDS
        )
        return (
            rows.withColumn("opens", is_new_session)
            .withColumn("session", count_if("opens").over(address_window))
            .groupBy("address", "session")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("n_outputs").alias("n_outputs"),
                F.sum("satoshi").alias("satoshi"),
                F.max("batch_id").alias("batch_id"),
            )
            .drop("session")
        )

    def changes(self, blocks: DataFrame) -> DataFrame:
        projected_df = blocks.selectExpr(
            "block_hash", "block_time", "flatten(txs.outputs) as outputs"
        )
        return projected_df.dropDuplicates(["block_hash"]).select(
            "block_time", inline("outputs")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Outputs received in the same six-hour bucket always share a session. Pre-aggregating them
        # reduces even the busiest address to four rows per day.
        partial_sessions = (
            with_address(batch_df)
            .where("script_type != 'other'")
            .groupBy(
                "address",
                period_number("block_time", SESSION_GAP_SECONDS).alias("period"),
            )
            .agg(
                F.min("block_time").alias("first_time"),
                F.max("block_time").alias("last_time"),
                count("*").alias("n_outputs"),
                decimal_sum("satoshi").alias("satoshi"),
            )
            .drop("period")
        )
        self.table.write_merged(batch_id, partial_sessions)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the decoded blocks against the watchlist and return all alerts."""
    watchlist = read_table(spark, data_dir, "watchlist")
    job = WatchlistAlerts(spark, new_folder(spark, "alerts"), watchlist)
    return backfill(job, read_table(spark, data_dir, "parsed_blocks"))


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the decoded blocks and return every address's sessions, including open ones."""
    job = AddressSessions(spark, new_folder(spark, "sessions"))
    return backfill(job, read_table(spark, data_dir, "parsed_blocks"))
