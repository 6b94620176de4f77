"""Properties of a decoded transaction, computed from its input and output arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    exists,
    get,
    lit,
    regexp_extract,
    size,
    timestamp_seconds,
    try_add,
    try_to_timestamp,
    unix_seconds,
    when,
)

from ledgerloom.functions.times import format_month_first

# Protocol constants: the null outpoint of a coinbase input, the sequence number that disables the
# lock time, and the threshold at which a lock time is a Unix timestamp rather than a block height.
ZERO_HASH = "0" * 64
COINBASE_INDEX = 4294967295
FINAL_SEQUENCE = 4294967295
LOCK_TIME_THRESHOLD = 500_000_000


def is_coinbase(inputs: Column) -> Column:
    """Return whether there is exactly one input and it references the null outpoint."""
    first_input = get(inputs, 0)
    has_null_outpoint = (first_input["prev_txid"] == ZERO_HASH) & (
        first_input["prev_index"] == COINBASE_INDEX
    )
    return (size(inputs) == 1) & has_null_outpoint


def has_witness(inputs: Column) -> Column:
    """Return whether any witness stack contains an item, even an empty one."""
    return exists(inputs["witness"], lambda stack: size(stack) > 0)


def total_out(outputs: Column) -> Column:
    """Sum the output values, returning null rather than failing if corrupt amounts overflow."""
    return aggregate(
        outputs["satoshi"], lit(0).cast("bigint"), lambda acc, x: try_add(acc, x)
    )


def is_time_locked(lock_time: Column, inputs: Column) -> Column:
    """Return whether the lock time is set and any input has a non-final sequence number."""
    return (lock_time != 0) & exists(
        inputs["sequence_no"], lambda seq: seq != FINAL_SEQUENCE
    )


def lock_time_text(lock_time: Column) -> Column:
    """Format a lock time, e.g. `Height : 780000` or `Date : 07/31/2023 18:05:09 +00:00`."""
    height_text = concat(lit("Height : "), lock_time.cast("string"))
    date_text = concat(lit("Date : "), format_month_first(timestamp_seconds(lock_time)))
    return when(lock_time < LOCK_TIME_THRESHOLD, height_text).otherwise(date_text)


def parse_lock_time(text: Column) -> Column:
    """Parse the output of `lock_time_text`, returning null for any other text."""
    height = regexp_extract(text, r"^Height : (\d+)$", 1).try_cast("bigint")
    timestamp = try_to_timestamp(text, lit("'Date : 'MM/dd/yyyy HH:mm:ss XXX"))
    return coalesce(height, unix_seconds(timestamp))
