"""Streaming jobs for unspent outputs (UTXOs), address balances and quick respends."""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    flatten,
    floor,
    inline,
    struct,
    transform,
    unhex,
    unix_seconds,
)

from ledgerloom.functions.amounts import decimal_sum
from ledgerloom.functions.binary import with_hex_text
from ledgerloom.functions.times import DAY
from ledgerloom.functions.transactions import is_coinbase
from ledgerloom.operators.enrich import with_address
from ledgerloom.operators.flatten import output_rows, spend_rows, transaction_rows
from ledgerloom.sources.stored_graph import (
    HAS_ADDRESS,
    OUTPOINT,
    OUTPUT_KEY,
    StoredGraph,
    as_output_key,
    with_compact_keys,
)
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.batch_table import BatchTable
from ledgerloom.storage.workspace import materialize, new_folder
from ledgerloom.streaming.feeds import backfill
from ledgerloom.streaming.job import StreamJob

_COIN_COLUMNS = [*OUTPUT_KEY, "satoshi", "address"]

# Local property through which Spark exposes the micro-batch ID to streaming tasks.
_BATCH_ID_PROPERTY = "streaming.sql.batchId"


class UnspentOutputs(StreamJob):
    """Maintains the UTXO set, seeded from the stored graph and updated from decoded blocks.

    The table stores unspent outputs as inserts and deletes that cancel when batches are merged.
    Each spend also writes a key-only tombstone to a second table, which readers never query. This
    lets a spend arrive before its output and stops a redelivered block from restoring spent outputs.
    """

    schema = "txid binary, output_index bigint, satoshi bigint, address string, change bigint"
    sorted_by = "txid"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._tombstones = BatchTable(
            spark,
            f"{folder}/tombstones",
            "txid binary, output_index bigint",
            sorted_by="txid",
        )

    @staticmethod
    def merge(df: DataFrame) -> DataFrame:
        """Net inserts (`change` = 1) against deletes (-1). An output is inserted at most once."""
        aggregations = F.sum("change").alias("change"), F.max("batch_id").alias(
            "batch_id"
        )
        return df.groupBy(*_COIN_COLUMNS).agg(*aggregations).where("change != 0")

    def seed(self, graph: StoredGraph) -> None:
        """Write the initial table from a stored graph."""
        if self.table.next_batch_id():
            raise ValueError("Only an empty table of unspent outputs can be seeded.")
        self._tombstones.write(
            0, as_output_key(graph.spend_rows.select(*OUTPOINT)).distinct()
        )
        outputs = graph.outputs("satoshi", "address")
        unspent = outputs.join(self._tombstones.changes(0), OUTPUT_KEY, "anti")
        self.table.write(0, unspent.selectExpr(*_COIN_COLUMNS, "1L as change"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        table_batch_id = batch_id + 1
        transactions = transaction_rows(batch)
        outputs = with_compact_keys(with_address(output_rows(transactions)))
        events = materialize(
            _build_coin_events(outputs, with_compact_keys(spend_rows(transactions)))
            .groupBy(*OUTPUT_KEY)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("satoshi", "address", "is_spend")
                )
            )
        )
        tombstones = self._tombstones.lookup(
            events.select(*OUTPUT_KEY), before=table_batch_id
        )
        new_events = materialize(events.join(tombstones, OUTPUT_KEY, "anti"))
        unspent = materialize(
            self.table.lookup(new_events.select(*OUTPUT_KEY), before=table_batch_id)
        )

        spends = new_events.where("is_spend").select(*OUTPUT_KEY)
        inserts = new_events.where("not is_spend").join(unspent, OUTPUT_KEY, "anti")
        deletes = unspent.join(spends, OUTPUT_KEY, "semi").selectExpr(
            *_COIN_COLUMNS, "-1L"
        )
        self._tombstones.write(table_batch_id, spends)
        self.table.write(
            table_batch_id,
            inserts.selectExpr(*_COIN_COLUMNS, "1L as change").union(deletes),
        )

    def read(self) -> DataFrame:
        unspent = with_hex_text(self.table.read(), "txid")
        return unspent.selectExpr(
            "txid", "int(output_index) as output_index", "satoshi", "address"
        )


class AddressBalances(StreamJob):
    """Maintains each address's UTXO count and balance from separate output and spend streams.

    Each batch writes balance deltas, so it never needs to read the table.
    """

    schema = "address string, n_unspent bigint, balance decimal(38,0)"
    sorted_by = "address"
    output_mode = "update"

    @staticmethod
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("address").agg(
            F.sum("n_unspent").alias("n_unspent"),
            decimal_sum("balance").alias("balance"),
            F.max("batch_id").alias("batch_id"),
        )

    def changes(self, outputs: DataFrame, spends: DataFrame) -> DataFrame:
        """Return each updated output with the batch IDs in which it was first created and spent."""

        @arrow_udf("bigint")
        def get_batch_id(values: pa.Array) -> pa.Array:
            return pa.repeat(
                int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY)), len(values)
            )

        outputs_with_address = outputs.where(HAS_ADDRESS)
        return (
            _build_coin_events(
                with_compact_keys(outputs_with_address), with_compact_keys(spends)
            )
            .withColumn("number", get_batch_id("output_index"))
            .groupBy(*OUTPUT_KEY)
            .agg(
                expr("max(address) as address"),
                expr("max(satoshi) as satoshi"),
                expr("min(if(is_spend, null, number)) as made_in"),
                expr("min(if(is_spend, number, null)) as spent_in"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        was_unspent = (
            f"made_in < {batch_id} and coalesce(spent_in, {batch_id}) = {batch_id}"
        )
        deltas = batch.where("made_in is not null").selectExpr(
            "address",
            f"int(spent_in is null) - int({was_unspent}) as n_unspent",
            "n_unspent * satoshi as balance",
        )
        self.table.write_merged(batch_id, deltas)


class QuickRespends(StreamJob):
    """Finds outputs spent within a day of their creation in a stream of decoded blocks."""

    schema = """
        spend_block string, txid string, created_block string, prev_txid string, prev_index bigint,
        satoshi bigint, delay_seconds bigint"""

    def changes(self, blocks: DataFrame) -> DataFrame:
        """Match spends to outputs with a stream-stream self-join, so either side may arrive first.

        The join key includes a two-day time bucket, which spreads conflicting spends of one output
        across tasks. Each output is replicated to both buckets that its spends can fall in.
        """

        def extract_inputs(tx: Column) -> Column:
            return transform(
                tx["inputs"],
                lambda i: struct(
                    unhex(i["prev_txid"]), i["prev_index"], unhex(tx["txid"])
                ),
            )

        def extract_outputs(tx: Column) -> Column:
            return transform(
                tx["outputs"],
                lambda o, index: struct(
                    unhex(tx["txid"]), index.cast("bigint"), o["satoshi"]
                ),
            )

        def deduplicate_and_explode(items: Column) -> DataFrame:
            projected = blocks.select(
                unhex("block_hash").alias("block"),
                unix_seconds("block_time").alias("second"),
                flatten(items).alias("items"),
            )
            return projected.dropDuplicates(["block"]).select(
                "block", "second", inline("items")
            )

        non_coinbase_txs = F.filter("txs", lambda tx: ~is_coinbase(tx["inputs"]))
        spends = deduplicate_and_explode(transform(non_coinbase_txs, extract_inputs))
        outputs = deduplicate_and_explode(transform("txs", extract_outputs))
        first_bucket = floor((col("made_at") - DAY) / (2 * DAY))
        bucketed_outputs = outputs.toDF(
            "created_block", "made_at", *OUTPOINT, "satoshi"
        ).withColumn("period", explode(array(first_bucket, first_bucket + 1)))
        matches = (
            spends.toDF("spend_block", "spent_at", *OUTPOINT, "txid")
            .withColumn("period", floor(col("spent_at") / (2 * DAY)))
            .join(bucketed_outputs, [*OUTPOINT, "period"])
            .drop("period")
            .selectExpr(
                "* except (spent_at, made_at)", "spent_at - made_at as delay_seconds"
            )
            .where(F.abs("delay_seconds") <= DAY)
        )
        return with_hex_text(
            matches, "spend_block", "txid", "created_block", "prev_txid"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Duplicate matches only come from duplicates within a block, so they are in the same batch.
        self.table.write(batch_id, batch.distinct())


def update_unspent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed from the stored graph, apply the decoded blocks in batches and return the UTXO set."""
    job = UnspentOutputs(spark, new_folder(spark, "unspent"))
    job.seed(StoredGraph(spark, data_dir))
    return backfill(job, read_table(spark, data_dir, "parsed_blocks"))


def stream_address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored outputs and spends as two streams and return the final balances."""
    outputs = read_table(spark, data_dir, "graph_txouts").select(
        *OUTPUT_KEY, "satoshi", "address"
    )
    spends = read_table(spark, data_dir, "graph_spends").select(*OUTPOINT)
    return backfill(
        AddressBalances(spark, new_folder(spark, "balances")), outputs, spends
    )


def stream_quick_respends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the decoded blocks and return every output spent within a day of its creation."""
    job = QuickRespends(spark, new_folder(spark, "respends"))
    return backfill(job, read_table(spark, data_dir, "parsed_blocks"))


def _build_coin_events(outputs: DataFrame, spends: DataFrame) -> DataFrame:
    """Union outputs and spends into events keyed by output, with an `is_spend` flag."""
    output_events = outputs.selectExpr(
        *OUTPUT_KEY, "satoshi", "address", "false as is_spend"
    )
    return output_events.union(spends.selectExpr(*OUTPOINT, "null", "null", "true"))
