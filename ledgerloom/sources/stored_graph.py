"""Access to the four stored graph tables, and the terminology shared by all reports.

The tables are raw: they contain duplicate rows, blocks from stale forks and dangling references.
The methods here deduplicate blocks, outputs and spends.

- A transaction is *dated* if it is in a stored block. Its first such row in *chain order* (block
  time, block hash, position) determines its fields and time; its outputs and spends share that time.
- A spend *references* an output, and is *resolved* if that output is stored. Several spends may
  reference the same output. An output that no spend references is *unspent*.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from ledgerloom.functions.times import utc_day
from ledgerloom.operators import skew
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.tables import read_table

TXID = ["txid"]
OUTPUT_KEY = ["txid", "output_index"]
OUTPOINT = ["prev_txid", "prev_index"]
CHAIN_ORDER = ["block_time", "block_hash", "tx_index"]
HAS_ADDRESS = "address is not null"

_COMPACT_KEY_EXPRS = {
    "block_hash": "unhex(block_hash)",
    "prev_block_hash": "unhex(prev_block_hash)",
    "txid": "unhex(txid)",
    "prev_txid": "unhex(prev_txid)",
    "output_index": "bigint(output_index)",
}


def as_outpoint(outputs: DataFrame) -> DataFrame:
    """Rename the output key columns to the outpoint columns used by spends."""
    return outputs.withColumnsRenamed(dict(zip(OUTPUT_KEY, OUTPOINT)))


def as_output_key(outpoints: DataFrame) -> DataFrame:
    """Rename the outpoint columns used by spends to the output key columns."""
    return outpoints.withColumnsRenamed(dict(zip(OUTPOINT, OUTPUT_KEY)))


def with_compact_keys(df: DataFrame) -> DataFrame:
    """Convert hash columns to binary, and cast `output_index` to bigint to match `prev_index`.

    Binary hashes sort like hex strings at half the shuffle size. Reports convert back at the end.
    """
    return df.selectExpr(
        *(f"{_COMPACT_KEY_EXPRS.get(name, name)} as {name}" for name in df.columns)
    )


class StoredGraph:
    """The stored graph in a data folder. `*_rows` are its raw tables with compact keys."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    @cached_property
    def block_rows(self) -> DataFrame:
        return with_compact_keys(self._table("graph_blocks"))

    @cached_property
    def tx_rows(self) -> DataFrame:
        return with_compact_keys(self._table("graph_txs"))

    @cached_property
    def output_rows(self) -> DataFrame:
        return with_compact_keys(self._table("graph_txouts"))

    @cached_property
    def spend_rows(self) -> DataFrame:
        return with_compact_keys(self._table("graph_spends"))

    @cached_property
    def most_rows_per_txid(self) -> float:
        """The estimated output and spend row count of the hottest txid, including duplicates."""
        outputs = self._table("graph_txouts")
        spends = self._table("graph_spends")
        txids = outputs.select("txid").union(
            spends.selectExpr("stack(2, txid, prev_txid)")
        )
        return (
            skew.estimate_key_counts(txids, ["txid"]).agg(F.max("n_rows")).first()[0]
            or 0
        )

    def gathered(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Repartition outputs or spends by txid or output key so that later steps share a shuffle.

        Skipped if any txid is a hot key, so that each step can aggregate map-side first.
        """
        return df if self.most_rows_per_txid > skew.HOT_ROWS else df.repartition(*keys)

    def join(
        self, df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Join outputs or spends to a lookup table on txid or output key.

        Reuses the partitioning of both sides, unless a hot txid requires a skew join.
        """
        if self.most_rows_per_txid > skew.HOT_ROWS:
            return skew_join(df, lookup, on, how)
        return df.join(lookup, on, how)

    def blocks(self, *columns: str) -> DataFrame:
        """Return deduplicated blocks with `block_hash` and the given columns."""
        return self.block_rows.select("block_hash", *columns).distinct()

    def outputs(
        self, *columns: str, where: str = "true", by: list[str] = OUTPUT_KEY
    ) -> DataFrame:
        """Return deduplicated outputs matching `where`, partitioned `by` the next step's key."""
        df = self.output_rows.where(where).select(*OUTPUT_KEY, *columns)
        return self.gathered(df, by).dropDuplicates(OUTPUT_KEY)

    def spends(self, *columns: str, by: list[str] = OUTPOINT) -> DataFrame:
        """Return deduplicated spends and their outpoints, partitioned `by` the next step's key."""
        return self.gathered(
            self.spend_rows.select("txid", *OUTPOINT, *columns), by
        ).distinct()

    def transactions(self, *columns: str) -> DataFrame:
        """Return one row per dated transaction: `txid`, `CHAIN_ORDER` and the given columns."""
        first = F.min(struct(*CHAIN_ORDER, *columns)).alias("first")
        return self._mined().groupBy("txid").agg(first).select("txid", "first.*")

    def times(self) -> DataFrame:
        """Return `txid, block_time` for each dated transaction."""
        return (
            self._mined().groupBy("txid").agg(F.min("block_time").alias("block_time"))
        )

    def dated(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the `block_time` of each row's `txid`; a left join keeps undated rows."""
        return self.join(df, self.times(), "txid", how)

    def resolve(
        self, spends: DataFrame, *columns: str, where: str = "true", how: str = "inner"
    ) -> DataFrame:
        """Add columns from each spend's referenced output; a left join keeps unresolved spends."""
        return self.join(
            spends, as_outpoint(self.outputs(*columns, where=where)), OUTPOINT, how
        )

    def resolve_few(self, spends: DataFrame, *columns: str) -> DataFrame:
        """Like `resolve` with a left join, for a scratch table holding a small subset of spends.

        A semi join first filters the outputs to those referenced. If the spends are small enough
        to broadcast, the outputs table is scanned without a shuffle.
        """
        outputs = as_outpoint(self.output_rows.select(*OUTPUT_KEY, *columns))
        referenced = skew_join(
            outputs, spends.select(*OUTPOINT).distinct(), OUTPOINT, "semi"
        )
        return skew_join(spends, referenced.distinct(), OUTPOINT, "left")

    def sending_addresses(self) -> DataFrame:
        """Return `txid, address` for each resolved spend with an address, including duplicates."""
        spends = self.spend_rows.select("txid", *OUTPOINT)
        return self.resolve(spends, "address", where=HAS_ADDRESS).select(
            "txid", "address"
        )

    def receiving_addresses(self) -> DataFrame:
        """Return `txid, address` for each output with an address, including duplicates."""
        return self.output_rows.where(HAS_ADDRESS).select("txid", "address")

    def with_unspent(self, outputs: DataFrame) -> DataFrame:
        """Add an `unspent` flag to outputs, which must already be deduplicated."""
        spent_keys = as_output_key(self.spend_rows.select(*OUTPOINT).distinct())
        flagged = outputs.join(
            spent_keys.withColumn("unspent", lit(False)), OUTPUT_KEY, "left"
        )
        return flagged.fillna({"unspent": True})

    def days(self) -> DataFrame:
        """Return a date spine with every `block_day` from the first block to the last."""
        date_range = self.block_rows.agg(
            utc_day(F.min("block_time")).alias("first"),
            utc_day(F.max("block_time")).alias("last"),
        )
        offsets = date_range.selectExpr(
            "first", "explode(sequence(0, datediff(last, first))) as n"
        )
        return offsets.selectExpr("first + n as block_day")

    def _mined(self) -> DataFrame:
        return skew_join(self.tx_rows, self.blocks("block_time"), "block_hash")

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)
