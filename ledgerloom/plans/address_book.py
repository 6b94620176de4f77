"""Maintain one vertex per address, updated incrementally as blocks arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerloom.operators.enrich import with_address
from ledgerloom.operators.flatten import output_rows, transaction_rows
from ledgerloom.sources.stored_graph import HAS_ADDRESS, StoredGraph, with_compact_keys
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.batch_table import BatchTable
from ledgerloom.storage.workspace import materialize, new_folder, scratch_scope

_RECEIPT_KEY = ["address", "txid", "output_index"]


class AddressBook:
    """An `address, public_key, n_outputs` table, stored in a folder with the outputs it counts.

    Tracking those outputs (receipts) makes reprocessing a block idempotent. A batch commits when
    its addresses are written, so a partially applied batch can simply be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._receipts = BatchTable(
            spark,
            f"{folder}/receipts",
            "address string, txid binary, output_index bigint, public_key string, n_outputs bigint",
            sorted_by="txid",
        )
        self._addresses = BatchTable(
            spark,
            f"{folder}/addresses",
            "address string, public_key string, n_outputs bigint, n_starting bigint",
            _aggregate_changes,
        )

    def seed(self, graph: StoredGraph) -> None:
        """Initialize an empty address book from the outputs of a stored graph."""
        if self._addresses.next_batch_id():
            raise ValueError("Only an empty address book can be seeded.")
        # A 35- or 67-byte script with an address is P2PK: <length> <public key> OP_CHECKSIG.
        public_key_expr = (
            "if(script_length in (35, 67), substring_index(script_text, ' ', 1), null)"
        )
        outputs = graph.output_rows.where(HAS_ADDRESS)
        receipts = _deduplicate_receipts(
            outputs.withColumn("public_key", expr(public_key_expr))
        )
        self._write(0, receipts.selectExpr("*", "1L as n_outputs"))

    @scratch_scope()
    def upsert(self, blocks: DataFrame) -> None:
        """Count previously unseen outputs in decoded blocks and record newly revealed public keys."""
        batch_id = max(self._addresses.next_batch_id(), 1)
        outputs = with_compact_keys(with_address(output_rows(transaction_rows(blocks))))
        incoming = materialize(
            _deduplicate_receipts(outputs.where("script_type != 'other'"))
        )
        counted = self._receipts.lookup(incoming.select("txid"), batch_id).where(
            "n_outputs = 1"
        )
        existing = counted.selectExpr(
            *_RECEIPT_KEY, "public_key as known_key", "0L as n_outputs"
        )
        joined = incoming.join(existing, _RECEIPT_KEY, "left").fillna({"n_outputs": 1})
        changes = joined.where("n_outputs = 1 or public_key > coalesce(known_key, '')")
        self._write(batch_id, changes.drop("known_key"))

    def read(self) -> DataFrame:
        """Return each address with its `outcome` since seeding: `inserted`, `updated` or `kept`."""
        outcome = "if(n_starting = 0, 'inserted', if(n_outputs > n_starting, 'updated', 'kept'))"
        return (
            self._addresses.read()
            .withColumn("outcome", expr(outcome))
            .drop("n_starting")
        )

    def _write(self, batch_id: int, receipts: DataFrame) -> None:
        self._receipts.write(batch_id, receipts)
        batch_receipts = self._receipts.changes(batch_id)
        changes = batch_receipts.withColumn(
            "n_starting", expr("if(batch_id = 0, n_outputs, 0)")
        )
        self._addresses.write(batch_id, _aggregate_changes(changes))


def upsert_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an address book from stored outputs, upsert the decoded blocks and return the result."""
    address_book = AddressBook(spark, new_folder(spark, "addresses"))
    address_book.seed(StoredGraph(spark, data_dir))
    address_book.upsert(read_table(spark, data_dir, "parsed_blocks"))
    return address_book.read()


def _deduplicate_receipts(outputs: DataFrame) -> DataFrame:
    return outputs.groupBy(*_RECEIPT_KEY).agg(F.max("public_key").alias("public_key"))


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("address").agg(
        expr("max(public_key) as public_key"),
        expr("sum(n_outputs) as n_outputs"),
        expr("sum(n_starting) as n_starting"),
        expr("max(batch_id) as batch_id"),
    )
