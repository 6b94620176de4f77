"""A Parquet table updated through numbered, idempotent batch writes.

Each batch writes only its changes to a dedicated folder, so a retry overwrites any output of the
failed attempt. Readers see only completed batches and merge them by key. To limit the folder count,
every 32 folders are compacted into one, every 32 of those again, and so on. A row is thus rewritten
a logarithmic number of times. Batch 0, which may be a full initial load, is never rewritten.

This module never deletes folders. `superseded` lists those that a retention policy may expire.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from ledgerloom.operators.joins import snapshot_lookup_join, sized_snapshot
from ledgerloom.storage import folders

# Merges rows tagged with `batch_id` into the table's contents, preserving the columns. Pre-merging
# consecutive batches must not change the result, so tombstone rows must be retained.
MergeFn = Callable[[DataFrame], DataFrame]

# Maximum number of lookup keys pushed down to the Parquet reader for page skipping.
MAX_PUSHDOWN_KEYS = 256

_LEVELS = 4


def append_only(rows: DataFrame) -> DataFrame:
    """Keep every row of every batch."""
    return rows


def upsert_by(*keys: str) -> MergeFn:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in rows.columns if name not in keys))
        latest_df = rows.groupBy(*keys).agg(
            max_by(value_struct, "batch_id").alias("latest")
        )
        return latest_df.select(*keys, "latest.*")

    return merge


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table at `path`, with columns defined by the DDL string `schema`.

    Batch IDs are consecutive, starting at 0 or 1. Files are sorted by the `sorted_by` column to
    speed up lookups. Setting `folders_per_merge` to 1 disables compaction.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFn = append_only
    sorted_by: str | None = None
    folders_per_merge: int = 32

    def write(self, batch_id: int, changes: DataFrame) -> None:
        """Write a batch's changes, overwriting any previous attempt at the same batch."""
        self._store(
            changes.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id, 1
        )
        span = next(span for span in self._spans() if batch_id % span == 0)
        if batch_id and span > 1:
            start_id = batch_id + 1 - span
            prior_paths, _ = self._cover(start_id, before=batch_id)
            self._store(
                self.merge(self._scan(*prior_paths, self._folder(batch_id, 1))),
                start_id,
                span,
            )

    def write_merged(self, batch_id: int, changes: DataFrame) -> None:
        """Like `write`, but first merge the changes, which may contain duplicate keys."""
        self.write(batch_id, self.merge(changes.withColumn("batch_id", lit(batch_id))))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table's current rows, or its rows prior to batch `before`."""
        return self._merged(self._scan(*self._cover(0, before)[0]))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but merge only rows matching `keys`, whose columns are the join keys.

        Small key sets are pushed down to skip Parquet pages. Larger ones require a full table
        scan, with a shuffle only when there are too many keys to broadcast.
        """
        key_snapshot = sized_snapshot(keys.distinct())
        history_df = self._scan(*self._cover(0, before)[0])
        if (
            self.sorted_by in keys.columns
            and key_snapshot.metrics["n_rows"] <= MAX_PUSHDOWN_KEYS
        ):
            values = (
                key_snapshot.rows.select(self.sorted_by)
                .toArrow()[0]
                .unique()
                .to_pylist()
            )
            history_df = history_df.where(_equals_any(col(self.sorted_by), values))
        matched_df = snapshot_lookup_join(
            history_df, key_snapshot, keys.columns, "semi"
        ).select(history_df.columns)
        return self._merged(matched_df)

    def matching(self, keys: DataFrame, *value_cols: str) -> DataFrame:
        """Like `lookup`, but scan only the key and value columns and trigger no upfront job."""
        history_df = self._scan(*self._cover(0, None)[0]).select(
            *keys.columns, *value_cols, "batch_id"
        )
        return self._merged(history_df.join(keys, keys.columns, "semi"))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by one completed batch, including `batch_id`."""
        return self._scan(self._folder(batch_id, 1))

    def next_batch_id(self) -> int:
        """Return the ID following the last completed batch."""
        return self._cover(0, before=None)[1]

    def superseded(self) -> list[str]:
        """List the folders no longer needed by new readers or by a retry of the latest batch."""
        current_paths, next_id = self._cover(0, before=None)
        required_paths = {*current_paths, *self._cover(0, before=next_id - 1)[0]}
        names = folders.list_completed_subfolders(self.spark, self.path)
        return [
            folder
            for name in names
            if (folder := f"{self.path}/{name}") not in required_paths
        ]

    def _cover(self, start_id: int, before: int | None) -> tuple[list[str], int]:
        """Return the fewest completed folders covering batches from `start_id`, and the next ID.

        Folder names are derived from batch IDs, which avoids a directory listing.
        """
        paths, next_id = [], start_id
        while before is None or start_id < before:
            spans = (s for s in self._spans() if (start_id - 1) % s == 0)
            spans = (s for s in spans if before is None or start_id + s <= before)
            completed_spans = (
                s
                for s in spans
                if folders.is_complete(self.spark, self._folder(start_id, s))
            )
            if span := next(completed_spans, None):
                paths.append(self._folder(start_id, span))
                start_id = next_id = start_id + span
            elif start_id == 0:
                start_id = 1
            else:
                break
        return paths, next_id

    def _spans(self) -> list[int]:
        return sorted(
            {self.folders_per_merge**level for level in range(_LEVELS + 1)},
            reverse=True,
        )

    def _folder(self, start_id: int, span: int) -> str:
        name = (
            f"changes-{start_id:08d}"
            if span == 1
            else f"merged-{start_id:08d}-{start_id + span - 1:08d}"
        )
        return f"{self.path}/{name}"

    def _store(self, rows: DataFrame, start_id: int, span: int) -> None:
        sorted_df = (
            rows.sortWithinPartitions(self.sorted_by) if self.sorted_by else rows
        )
        sorted_df.write.mode("overwrite").parquet(self._folder(start_id, span))

    def _merged(self, history_df: DataFrame) -> DataFrame:
        return self.merge(history_df).select(history_df.columns).drop("batch_id")

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(*paths)


def _equals_any(column: Column, values: Sequence) -> Column:
    """Build a balanced OR tree of equalities, as a long `IN` list only prunes pages by range."""
    if len(values) <= 4:
        return reduce(
            operator.or_, (column == lit(value) for value in values), lit(False)
        )
    return _equals_any(column, values[::2]) | _equals_any(column, values[1::2])
