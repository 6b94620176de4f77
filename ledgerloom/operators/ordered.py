"""Running totals, ranks and row numbers over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from ledgerloom.operators import skew
from ledgerloom.operators.joins import skew_join
from ledgerloom.storage.workspace import materialize, write_snapshot

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame, keys: list[str], order: Order, **amounts: Column
) -> DataFrame:
    """Add a per-group cumulative sum of each amount, up to and including the current row.

    An amount of 1 produces row numbers. The grouping `keys` may be empty and their values must be
    non-null. `order` must uniquely order the rows within each group.

    A window sorts a whole group in one task, so it is only used for groups measured to be small.
    Hot groups are range-partitioned instead.
    """
    snapshot = write_snapshot(df, n_rows="count(*)")
    return running_totals_with_row_count(
        snapshot.rows, snapshot.metrics["n_rows"], keys, order, **amounts
    )


def running_totals_with_row_count(
    df: DataFrame, n_rows: int, keys: list[str], order: Order, /, **amounts: Column
) -> DataFrame:
    """Like `running_totals`, for a materialized table with a known row count."""
    if n_rows <= skew.HOT_ROWS:
        return _running_totals_by_window(df, keys, order, amounts)
    if not keys:
        return _running_totals_by_range(df, keys, order, amounts)

    key_counts = skew.estimate_key_counts(df, keys)
    hot_keys = write_snapshot(
        key_counts.where(col("n_rows") > skew.HOT_ROWS), n_groups="count(*)"
    )
    if not hot_keys.metrics["n_groups"]:
        return _running_totals_by_window(df, keys, order, amounts)
    regular_df, skewed_df = (
        skew_join(df, hot_keys.rows, keys, how).select(df.columns)
        for how in ("anti", "semi")
    )
    return _running_totals_by_window(regular_df, keys, order, amounts).union(
        _running_totals_by_range(skewed_df, keys, order, amounts)
    )


def _running_totals_by_window(
    df: DataFrame, keys: list[str], order: Order, amounts: dict[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )


def _running_totals_by_range(
    df: DataFrame, keys: list[str], order: Order, amounts: dict[str, Column]
) -> DataFrame:
    """Compute running totals per range partition, offset by the totals of earlier partitions."""
    repartitioned = df.repartitionByRange(*keys, *order)
    sliced = materialize(repartitioned.withColumn("_slice", spark_partition_id()))
    slice_keys = ["_slice", *keys]

    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {
        f"_carried_{name}": F.sum(name).over(preceding_window) for name in amounts
    }
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(offset_cols)
        .select(*slice_keys, *offset_cols)
        .dropna(how="all", subset=list(offset_cols))
    )

    # Only a partition's first group can start earlier, so at most one row each is broadcast.
    joined = _running_totals_by_window(sliced, slice_keys, order, amounts).join(
        broadcast(offsets), slice_keys, "left"
    )
    total_exprs = (
        f"{name} + coalesce(_carried_{name}, 0) as {name}" for name in amounts
    )
    return joined.select(*df.columns, *map(expr, total_exprs))
