"""Compact per-block filters for finding blocks that may pay an address without scanning them.

A filter is the sorted set of 32-bit fingerprints of a block's addresses, similar to BIP 158. There
are no false negatives. For a block with n addresses, the false positive rate is n / 2^32: about
1 in 400,000 even for a block that pays 10,000 addresses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, size, sort_array

from ledgerloom.operators.enrich import with_address
from ledgerloom.operators.flatten import output_rows, transaction_rows
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.tables import read_table, write_table
from ledgerloom.sources.watchlist import read_watchlist_addresses
from ledgerloom.storage.workspace import new_folder

FINGERPRINT_BYTES = 4


def block_filters(blocks: DataFrame) -> DataFrame:
    """Return `block_hash, fingerprints` per distinct decoded block, even if it pays no address.

    Each collected set is far smaller than its block's input row, regardless of duplicate blocks.
    """
    outputs = with_address(output_rows(transaction_rows(blocks))).where(
        "script_type != 'other'"
    )
    fingerprints = outputs.select("block_hash", F.hash("address").alias("fingerprint"))
    return (
        fingerprints.unionByName(blocks.select("block_hash"), allowMissingColumns=True)
        .groupBy("block_hash")
        .agg(sort_array(collect_set("fingerprint")).alias("fingerprints"))
    )


def probe_filters(filters: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return `block_hash, address, filter_bytes` for possible matches of the distinct `addresses`.

    All filters use the same hash function, so probing is a single equi-join whose cost is not
    multiplied by the number of addresses.
    """
    entries = filters.select(
        "block_hash",
        (size("fingerprints").cast("bigint") * FINGERPRINT_BYTES).alias("filter_bytes"),
        explode("fingerprints").alias("fingerprint"),
    )
    probes = addresses.select("address", F.hash("address").alias("fingerprint"))
    return skew_join(entries, probes, "fingerprint").select(
        "block_hash", "address", "filter_bytes"
    )


def block_address_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a filter for every decoded block, then probe the filters for watchlist addresses."""
    filters = block_filters(read_table(spark, data_dir, "parsed_blocks"))
    stored_filters = write_table(filters, new_folder(spark, "filters"), "block_filters")
    return probe_filters(stored_filters, read_watchlist_addresses(spark, data_dir))
