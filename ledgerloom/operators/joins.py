"""Joins that stay balanced when the join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ledgerloom.operators import skew
from ledgerloom.storage.workspace import Snapshot, write_snapshot

# Broadcast thresholds for row count and raw data size, about 100 MB in memory at most.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 48 * 2**20


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both sides were shuffled for the join itself and
    nothing downstream relies on that partitioning. A side that was just aggregated by the key, as
    lookup tables usually are, prevents the split. Adding a hash of the key to the join columns
    forces dedicated shuffles and provides a numeric sort key. AQE still broadcasts a side that
    turns out to be small at runtime.
    """
    keys = [on] if isinstance(on, str) else on
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"Join column {key} must have the same type on both sides.")
    key_hash = xxhash64(*keys)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a narrow lookup table that is often, but not always, small.

    AQE detects that a side is small only after it has started shuffling the other. Materializing
    and measuring `lookup` first avoids shuffling `df` whenever `lookup` can be broadcast.
    """
    return snapshot_lookup_join(df, sized_snapshot(lookup), on, how)


def sized_snapshot(df: DataFrame, **metrics: str) -> Snapshot:
    """Write a snapshot with row count (`n_rows`) and data size (`n_bytes`) metrics."""
    return write_snapshot(
        df, n_rows="count(*)", n_bytes=f"sum({_row_bytes(df)})", **metrics
    )


def snapshot_lookup_join(
    df: DataFrame, lookup: Snapshot, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, for a `sized_snapshot`. Fixed-width schemas only need `n_rows`."""
    n_rows = lookup.metrics["n_rows"]
    row_size = _row_bytes(lookup.rows)
    n_bytes = (
        n_rows * row_size
        if isinstance(row_size, int)
        else lookup.metrics["n_bytes"] or 0
    )
    if n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup.rows), on, how)
    return skew_join(df, lookup.rows, on, how)


def tiled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to spread hot keys across tasks.

    AQE only sees a join's input size, not its output row count. The rows of each hot key are
    therefore split into salt buckets (bands) on each side, and each pair of buckets (a tile) is
    joined independently. Every match is produced exactly once.

    Both sides are read twice, first to count them, so they should be materialized.
    """
    tagged_keys = left.selectExpr(*keys, "1 as on_left").union(
        right.selectExpr(*keys, "0")
    )
    band_counts = tagged_keys.groupBy(*keys).agg(
        expr(f"ceil(sum(on_left) / {skew.ROWS_PER_TILE_SIDE}) as _left_bands"),
        expr(f"ceil(sum(1 - on_left) / {skew.ROWS_PER_TILE_SIDE}) as _right_bands"),
    )
    hot_keys = write_snapshot(
        band_counts.where("_left_bands * _right_bands > 1"), n_keys="count(*)"
    )
    if not hot_keys.metrics["n_keys"]:
        return left.join(right, keys)

    salted_keys = [*keys, "_left_band", "_right_band"]
    # An explicit partition count stops AQE from coalescing tiles because their input is small.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), expr(f"coalesce(_{side}_bands, 1)"))
        other_salt = expr(f"explode(sequence(0, coalesce(_{other_side}_bands, 1) - 1))")
        salted = skew_join(df, hot_keys.rows, keys, "left").select(
            *df.columns,
            salt.alias(f"_{side}_band"),
            other_salt.alias(f"_{other_side}_band"),
        )
        return salted.repartition(n_partitions, *salted_keys)

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), salted_keys
    )
    return joined.drop("_left_band", "_right_band")


def _row_bytes(df: DataFrame) -> int | str:
    """Estimate bytes per row: an int for fixed-width schemas, otherwise a SQL expression."""
    variable_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    variable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, variable_types)
    ]
    lengths = "".join(
        f" + coalesce(octet_length(string(`{name}`)), 0)" for name in variable_cols
    )
    return f"{8 * len(df.columns)}L{lengths}" if variable_cols else 8 * len(df.columns)
