"""Range join that matches ranges to overlapping slots without a full cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from ledgerloom.operators.joins import snapshot_lookup_join, sized_snapshot, skew_join
from ledgerloom.operators.ordered import running_totals
from ledgerloom.storage.workspace import materialize

# For keys with at most this many slots, an equi-join and filter is cheaper than sorting.
FEW_SLOTS = 256


class Slots:
    """A scratch table of `key, slot_low, slot_high`. Each key's slots are disjoint and non-empty.

    All intervals are half-open: `[low, high)`.
    """

    def __init__(self, df: DataFrame, key: str):
        self._rows, self._key = df, key
        hot_keys = df.groupBy(key).count().where(col("count") > FEW_SLOTS)
        self._crowded = sized_snapshot(hot_keys.select(key))

    def overlapping(self, ranges: DataFrame, are_few: bool = False) -> DataFrame:
        """Join a scratch table with `key, low, high` to the slots that each range overlaps.

        The cost scales with the input and output sizes. Set `are_few` only if `ranges` is small
        enough to broadcast.
        """
        probes = broadcast(ranges) if are_few else ranges
        slots = self._rows
        sweep_pairs = None
        if self._crowded.metrics["n_rows"]:
            slots = snapshot_lookup_join(slots, self._crowded, self._key, "anti")
            hot_ranges = snapshot_lookup_join(ranges, self._crowded, self._key, "semi")
            sweep_pairs = None if hot_ranges.isEmpty() else self._swept(hot_ranges)
        key_pairs = probes.join(slots, self._key)
        candidates = (
            key_pairs if sweep_pairs is None else key_pairs.unionByName(sweep_pairs)
        )
        return candidates.where("low < slot_high and high > slot_low")

    def _swept(self, ranges: DataFrame) -> DataFrame:
        """Map range endpoints to slot indexes with a sweep line, then join on the slot index."""
        key = self._key
        slots = snapshot_lookup_join(self._rows, self._crowded, key, "semi")
        endpoints = ranges.selectExpr(key, "stack(2, low, high - 1)", "0").distinct()
        events = slots.selectExpr(key, "slot_low as at", "1 as opens").union(endpoints)
        events = running_totals(events, [key], ["at", desc("opens")], slot=col("opens"))
        events = materialize(events)

        def with_index(
            df: DataFrame, position: str, is_start: int, name: str
        ) -> DataFrame:
            indexes = events.where(col("opens") == is_start).selectExpr(
                key, "at", f"slot as {name}"
            )
            return skew_join(
                df.withColumn("at", expr(position)), indexes, [key, "at"]
            ).drop("at")

        spans = with_index(
            with_index(ranges, "low", 0, "_first"), "high - 1", 0, "_last"
        )
        exploded = spans.select(
            *ranges.columns, expr("explode(sequence(_first, _last)) as _slot")
        )
        slots = with_index(slots, "slot_low", 1, "_slot")
        return skew_join(exploded, slots, [key, "_slot"]).drop("_slot")
