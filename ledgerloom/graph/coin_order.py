"""Trace individual satoshi through transactions in first-in, first-out (FIFO) order.

A transaction concatenates its inputs' satoshi in order and allocates them to its outputs in order;
the remainder is the fee (Anderson et al., "Making Bitcoin legal", 2018). Unlike proportional taint,
this keeps traced coins in contiguous ranges that are never diluted.

Outputs get numeric IDs, and everything else is a table of *ranges*: the satoshi from `start` to
`stop` of output `source` are in output `target`, offset by `shift`, after `hops` transactions. A
range's `fate` is null while it is still being traced, and then becomes one of:

- `unspent`: it remains in `target`.
- `fee`: it was paid as a fee by the transaction that created `target`.
- `unknown`: its position in the transaction that spent `target` cannot be determined. An earlier
  input or the output it references is missing, or the transaction's outputs are missing or have an
  index gap.

The ledger is the union of the stored outputs and inputs and those of the parsed blocks, including
stale forks; stored rows take precedence. If several inputs spend the same output, the one with the
lowest txid, then input index, receives the coins. The others still count at full value towards the
offsets in their own transactions.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from ledgerloom.functions.binary import with_hex_text
from ledgerloom.functions.ids import dashed_id
from ledgerloom.operators.enrich import with_address
from ledgerloom.operators.flatten import output_rows, spend_rows, transaction_rows
from ledgerloom.operators.intervals import Slots
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.stored_graph import (
    OUTPOINT,
    OUTPUT_KEY,
    TXID,
    as_outpoint,
    as_output_key,
    with_compact_keys,
)
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.watchlist import read_watchlist_addresses
from ledgerloom.storage.workspace import materialize, write_snapshot

# Broadcast up to this many active ranges (about 60 bytes each) to avoid shuffling the transfers.
MAX_BROADCAST_RANGES = 1_000_000

# Doubling the stride costs about one step per `_MOVES_PER_STEP` transfers, up to a fixed cap.
_MOVES_PER_STEP = 300_000
_MAX_STEPS_PER_STRIDE = 48

_INPUT_KEY = ["txid", "input_index"]


def trace_coins_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the satoshi of each output to a watched address by final destination and `fate`.

    `place` is the output for `unspent` satoshi, and otherwise the transaction they entered. Each
    `origin` is traced independently, even through other origins, and its rows sum to its value.
    """
    is_unspent = col("fate") == "unspent"
    destination = dashed_id("txid", when(is_unspent, col("output_index"))).alias(
        "place"
    )
    origin = dashed_id("source_txid", "source_index").alias("origin")
    grouped = coin_trails(spark, data_dir).groupBy(origin, destination, "fate")
    return grouped.agg(F.sum("satoshi").alias("satoshi"))


def coin_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous satoshi ranges that `trace_coins_in_order` sums, with hop counts.

    `source_position` is a range's offset in its origin, and `position` is its final offset in an
    unspent output or in the fee of `txid`. If its `fate` is unknown, only the transaction is given.
    """
    outputs, inputs = _load_outputs_and_inputs(spark, data_dir)
    watched = materialize(
        skew_join(outputs, read_watchlist_addresses(spark, data_dir), "address", "semi")
    )
    ranges = follow(
        _outputs_to_ranges(watched), build_single_hop_transfers(outputs, inputs)
    )

    sources = watched.selectExpr(
        "id as source", "address", "txid as source_txid", "output_index as source_index"
    )
    targets = outputs.selectExpr("id as target", *OUTPUT_KEY, "taker")
    enriched = skew_join(skew_join(ranges, sources, "source"), targets, "target")
    enriched = enriched.withColumn(
        "txid", expr("if(fate = 'unknown', taker.txid, txid)")
    )
    return with_hex_text(enriched, "source_txid", "txid").selectExpr(
        "address as watched_address",
        "source_txid",
        "int(source_index) as source_index",
        "start as source_position",
        "stop - start as satoshi",
        "fate",
        "txid",
        "if(fate = 'unspent', int(output_index), null) as output_index",
        "if(fate = 'unknown', null, start + shift) as position",
        "hops",
    )


def build_single_hop_transfers(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Build ranges that map all satoshi of each spent output through its spending transaction."""
    prevouts = as_outpoint(outputs).select(*OUTPOINT, "id", "satoshi", "taker")
    inputs = running_totals(
        skew_join(inputs, prevouts, OUTPOINT, "left")
        .withColumn("wins", struct(*_INPUT_KEY) == col("taker"))
        .drop("taker", *OUTPOINT),
        TXID,
        ["input_index"],
        ends=expr("coalesce(satoshi, 0)"),
        n_known=expr("int(satoshi is not null)"),
    )
    output_totals = outputs.groupBy("txid").agg(
        expr("if(max(output_index) = count(*) - 1, sum(satoshi), null) as dealt"),
        F.min("id").alias("first"),
    )
    inputs = materialize(
        skew_join(inputs.where("wins and satoshi > 0"), output_totals, "txid", "left")
        .withColumn(
            "is_placed", expr("n_known = input_index + 1 and dealt is not null")
        )
        .select("txid", "id", "satoshi", "ends", "dealt", "first", "is_placed")
    )
    resolved = inputs.where("is_placed")
    unresolved = inputs.where("not is_placed")

    intervals = outputs.selectExpr(
        *OUTPUT_KEY, "id as target", "satoshi as size", "fate"
    )
    intervals = running_totals(intervals, TXID, ["output_index"], slot_ends=col("size"))
    bounds = "slot_ends - size as slot_low", "slot_ends as slot_high"
    intervals = Slots(
        materialize(intervals.where("size > 0").selectExpr("*", *bounds)), "txid"
    )
    overlaps = intervals.overlapping(
        resolved.selectExpr("*", "ends - satoshi as low", "ends as high")
    )
    fees = resolved.selectExpr(
        "*", "first as target", "ends - dealt as size", "ends as slot_ends"
    )
    return (
        _intersect_ranges(overlaps)
        .union(_intersect_ranges(fees.withColumn("fate", lit("fee"))))
        .union(_outputs_to_ranges(unresolved.withColumn("fate", lit("unknown"))))
    )


def follow(ranges: DataFrame, transfers: DataFrame) -> DataFrame:
    """Apply `transfers` to `ranges` until every range has a non-null `fate`.

    Whenever the steps taken have cost about as much as composing the transfers with themselves, the
    transfers are composed to double their stride (pointer jumping). The number of steps is
    therefore logarithmic in the length of the longest path.
    """
    stride = _Stride(transfers)
    completed, steps = [], 0
    while True:
        snapshot = write_snapshot(ranges, n_moving="count_if(fate is null)")
        completed.append(snapshot.rows.where("fate is not null"))
        active_ranges = snapshot.rows.where("fate is null")
        n_active = snapshot.metrics["n_moving"]
        if not n_active:
            stride.discard()
            return reduce(DataFrame.union, completed)
        if len(completed) > _MAX_STEPS_PER_STRIDE:
            completed = [materialize(reduce(DataFrame.union, completed))]

        doubling_cost = min(stride.n_moves // _MOVES_PER_STEP, _MAX_STEPS_PER_STRIDE)
        if steps > doubling_cost:
            stride, steps = stride.doubled(active_ranges), 0
        ranges = stride.advance(active_ranges, are_few=n_active <= MAX_BROADCAST_RANGES)
        steps += 1


class _Stride:
    """A materialized transfer table. The transfers from each output cover it without overlap."""

    def __init__(self, transfers: DataFrame):
        snapshot = write_snapshot(transfers, n_moves="count(*)")
        self.moves = snapshot.rows
        self.n_moves = snapshot.metrics["n_moves"]
        self.discard = snapshot.discard
        transfer_cols = "move_shift", "move_target", "move_hops", "move_fate"
        self._slots = Slots(
            self.moves.toDF("place", "slot_low", "slot_high", *transfer_cols), "place"
        )

    def advance(self, active_ranges: DataFrame, are_few: bool = False) -> DataFrame:
        """Split each range at its current output's transfer boundaries and apply the transfers."""
        bounds = "start + shift as low", "stop + shift as high"
        ranges = active_ranges.selectExpr("*", "target as place", *bounds)
        return self._slots.overlapping(ranges, are_few).selectExpr(
            "source",
            "greatest(low, slot_low) - shift as start",
            "least(high, slot_high) - shift as stop",
            "shift + move_shift as shift",
            "move_target as target",
            "hops + move_hops as hops",
            "move_fate as fate",
        )

    def doubled(self, active_ranges: DataFrame) -> "_Stride":
        """Replace this table with one of twice the stride, pruned to outputs still reachable."""
        pending = self.moves.where("fate is null").union(active_ranges)
        reachable = pending.selectExpr("target as source").distinct()
        reachable_transfers = skew_join(self.moves, reachable, "source", "semi")
        extended = self.advance(reachable_transfers.where("fate is null"))
        doubled_stride = _Stride(
            reachable_transfers.where("fate is not null").union(extended)
        )
        self.discard()
        return doubled_stride


def _load_outputs_and_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load deduplicated outputs and inputs; each output gets an ID and spending input (`taker`)."""
    transactions = transaction_rows(read_table(spark, data_dir, "parsed_blocks"))

    def merge_with_stored(
        table: str, decoded: DataFrame, key_cols: list[str], value_cols: list[str]
    ) -> DataFrame:
        stored = read_table(spark, data_dir, table).selectExpr(
            "false as is_new", *key_cols, *value_cols
        )
        combined = with_compact_keys(
            stored.union(decoded.selectExpr("true", *key_cols, *value_cols))
        )
        deduplicated = combined.groupBy(*key_cols).agg(
            F.min(struct("is_new", *value_cols)).alias("chosen")
        )
        return deduplicated.select(*key_cols, "chosen.*").drop("is_new")

    inputs = materialize(
        merge_with_stored(
            "graph_inputs", spend_rows(transactions), _INPUT_KEY, OUTPOINT
        )
    )
    spending_inputs = inputs.groupBy(*OUTPOINT).agg(
        F.min(struct(*_INPUT_KEY)).alias("taker")
    )
    decoded = with_address(output_rows(transactions))
    outputs = (
        merge_with_stored("graph_txouts", decoded, OUTPUT_KEY, ["satoshi", "address"])
        .join(as_output_key(spending_inputs), OUTPUT_KEY, "left")
        .withColumn("fate", expr("if(taker is null, 'unspent', null)"))
        .withColumn("id", monotonically_increasing_id())
    )
    return materialize(outputs), inputs


def _outputs_to_ranges(outputs: DataFrame) -> DataFrame:
    return outputs.where("satoshi > 0").selectExpr(
        "id as source",
        "0L as start",
        "satoshi as stop",
        "0L as shift",
        "id as target",
        "0L as hops",
        "fate",
    )


def _intersect_ranges(pairs: DataFrame) -> DataFrame:
    """Return non-empty intersections of input and target intervals, given their end offsets."""
    input_start = "(ends - satoshi)"
    target_start = "(slot_ends - size)"
    ranges = pairs.selectExpr(
        "id as source",
        f"greatest({input_start}, {target_start}) - {input_start} as start",
        f"least(ends, slot_ends) - {input_start} as stop",
        f"{input_start} - {target_start} as shift",
        "target",
        "1L as hops",
        "fate",
    )
    return ranges.where("start < stop")
