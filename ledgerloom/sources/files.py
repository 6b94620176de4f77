"""Read folders of binary files as tables such as `block_files` and `shard_objects`.

Spark's built-in listing skips empty files and names such as `_x`, `.x` or `x._COPYING_`. To include
every file, executors list the folder through Arrow, one level at a time, and tasks read the bytes
directly. `file_path` is relative to the folder. Only the staging folders of in-progress or aborted
writes are excluded.

If Arrow cannot open the folder, or `spark.ledgerloom.directReads` is `false`, the fallback is to
list with Hadoop and read with Spark. Files that Spark skips are then reported as unreadable.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import ceil
from typing import ClassVar

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    substr,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import running_totals_with_row_count
from ledgerloom.session import changed_settings
from ledgerloom.sources.batches import build_bounded_batches
from ledgerloom.sources.contents import to_arrow_uri, executors_can_open
from ledgerloom.storage import folders
from ledgerloom.storage.staging import STAGING_PATH_PATTERN
from ledgerloom.storage.workspace import materialize, write_snapshot

DIRECT_READS_KEY = "spark.ledgerloom.directReads"
LISTING_SCHEMA = "file_path string, modified_at timestamp, file_size bigint"

_BYTES_PER_TASK = 128 * 2**20
_FILE_OPEN_COST_BYTES = 256 * 2**10
_LISTING_BATCH_SIZE = 100_000
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "file_size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Volume:
    """File count and size statistics for a listing. Unknown sizes count as 0."""

    n_files: int
    n_bytes: int
    largest: int = 0

    METRICS: ClassVar[dict[str, str]] = {
        "n_files": "count(*)",
        "n_bytes": "coalesce(sum(file_size), 0)",
        "largest": "coalesce(max(file_size), 0)",
    }

    @classmethod
    def of(cls, listing: DataFrame) -> "Volume":
        return cls(*listing.selectExpr(*cls.METRICS.values()).first())

    @classmethod
    def of_metrics(cls, metrics: Mapping[str, int]) -> "Volume":
        """Build from the `METRICS` collected while writing a listing, avoiding an extra job."""
        return cls(*(metrics[name] for name in cls.METRICS))

    @property
    def cost(self) -> int:
        """The estimated cost of opening and reading all files, in bytes."""
        return self.n_bytes + self.n_files * _FILE_OPEN_COST_BYTES

    def n_tasks(self, spark: SparkSession) -> int:
        """Return a task count that keeps tasks short and all cores busy, capped at `n_files`."""
        target = max(
            ceil(self.cost / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
        )
        return min(target, self.n_files or 1)


def assign_files_to_tasks(
    listing: DataFrame, volume: Volume, n_tasks: int
) -> DataFrame:
    """Add a `task` column such that no task exceeds an even share of the cost by a whole file.

    Files are sorted by descending size so that the largest start first. The cumulative cost is
    split into equal ranges, and each file is assigned to the range containing its midpoint.
    """
    cost = coalesce("file_size", lit(0)) + _FILE_OPEN_COST_BYTES
    cumulative = running_totals_with_row_count(
        listing, volume.n_files, [], [-cost, *listing.columns], task=cost
    )
    task = (col("task") - cost / 2) / max(volume.cost, 1) * n_tasks
    return cumulative.withColumn("task", task.cast("int"))


def repartition_by_size(listing: DataFrame, volume: Volume) -> DataFrame:
    """Repartition a materialized listing to balance the read cost across partitions."""
    n_tasks = volume.n_tasks(listing.sparkSession)
    return (
        assign_files_to_tasks(listing, volume, n_tasks)
        .repartitionById(n_tasks, "task")
        .drop("task")
    )


class Folder:
    """A source folder, read directly through Arrow if possible and through Spark otherwise.

    Set `is_direct` to skip the check when tasks are known to have access through Arrow.
    """

    def __init__(self, spark: SparkSession, path: str, is_direct: bool = False):
        self.spark = spark
        self.root = folders.qualify_path(spark, path)
        direct_reads_enabled = spark.conf.get(DIRECT_READS_KEY, "true") == "true"
        self.is_direct = (
            is_direct or direct_reads_enabled and executors_can_open(spark, self.root)
        )

    def listing(self, suffix: str = "") -> DataFrame:
        """Recursively list the files whose names end with `suffix`, as `LISTING_SCHEMA` rows."""
        parts = (
            self._listed_by_executors() if self.is_direct else self._listed_by_hadoop()
        )
        files = reduce(DataFrame.union, parts).where("not is_folder").drop("is_folder")
        path = col("file_path")
        return files.where(path.endswith(suffix) & ~path.rlike(STAGING_PATH_PATTERN))

    def open(self, listing: DataFrame, volume: Volume | None = None) -> DataFrame:
        """Add file bytes or locations (see `contents`) to a materialized listing and partition it."""
        if not self.is_direct:
            return self._read_by_spark(listing)
        location = array(lit(to_arrow_uri(self.root)), "file_path")
        return repartition_by_size(listing, volume or Volume.of(listing)).withColumn(
            "location", location
        )

    def _listed_by_executors(self) -> Iterator[DataFrame]:
        uri = to_arrow_uri(self.root)

        def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            file_system, root = FileSystem.from_uri(uri)
            for prefix in (
                prefix for batch in batches for prefix in batch[0].to_pylist()
            ):
                for entry in file_system.get_file_info(
                    FileSelector(f"{root}/{prefix}")
                ):
                    is_folder = entry.type == FileType.Directory
                    mtime_micros = (entry.mtime_ns or 0) // 1000
                    if not (
                        is_folder
                        and re.match(STAGING_PATH_PATTERN, f"{entry.base_name}/")
                    ):
                        yield prefix + entry.base_name, mtime_micros, entry.size or 0, is_folder

        prefixes = self.spark.range(1, numPartitions=1).selectExpr("'' as prefix")
        while True:
            entries = prefixes.mapInArrow(
                lambda batches: build_bounded_batches(
                    iter_entries(batches), _ENTRY_SCHEMA, "file_path"
                ),
                from_arrow_schema(_ENTRY_SCHEMA),
            )
            level = write_snapshot(entries, n_folders="count_if(is_folder)")
            yield level.rows
            if not level.metrics["n_folders"]:
                return
            n_tasks = min(
                level.metrics["n_folders"], self.spark.sparkContext.defaultParallelism
            )
            subfolders = level.rows.where("is_folder").selectExpr(
                "file_path || '/' as prefix"
            )
            prefixes = subfolders.repartition(n_tasks)

    def _listed_by_hadoop(self) -> Iterator[DataFrame]:
        file_system, root = folders.get_fs_and_path(self.spark, self.root)

        def iter_entries() -> Iterator[tuple]:
            statuses = file_system.listFiles(root, True)
            while statuses.hasNext():
                status = statuses.next()
                path = status.getPath().toString()[len(self.root) + 1 :]
                yield path, 1000 * status.getModificationTime(), status.getLen(), False

        remaining = iter_entries()
        while True:
            batch = pa.array(
                list(islice(remaining, _LISTING_BATCH_SIZE)), pa.struct(_ENTRY_SCHEMA)
            )
            yield materialize(
                self.spark.createDataFrame(pa.Table.from_struct_array(batch))
            )
            if len(batch) < _LISTING_BATCH_SIZE:
                return

    def _read_by_spark(self, files: DataFrame) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        visible = reader.load(self.root).select(
            substr("path", lit(len(self.root) + 2)).alias("file_path"),
            col("length").alias("file_size"),
            col("content").alias("file_bytes"),
            "modificationTime",
        )
        matched = lookup_join(visible, files.select("file_path"), "file_path", "semi")
        # Unlike a join, a modification time filter is pushed down before file contents are read.
        mtime = unix_micros("modificationTime")
        mtime_range = (
            timestamp_micros(lit(n))
            for n in matched.agg(F.min(mtime), F.max(mtime)).head()
        )
        loaded = matched.where(col("modificationTime").between(*mtime_range))
        files = files.select("file_path", "file_size")
        skipped = files.join(visible.select("file_path"), "file_path", "anti")
        empty_or_null = expr("if(file_size = 0, x'', null)")
        return loaded.drop("modificationTime").union(
            skipped.withColumn("file_bytes", empty_or_null)
        )


def scan_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Recursively scan files whose names end with `suffix`, one row per file with its content."""
    source = Folder(spark, folder)
    return source.open(source.listing(suffix))


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a file stream reader that, unlike Spark's default, does not skip files by age."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def coalesce_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to pack small files into fewer tasks.

    By default, Spark uses one task per file to list a batch and reads at most 32 files per task.
    """
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    return changed_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
            "spark.sql.files.openCostInBytes": str(_FILE_OPEN_COST_BYTES),
        },
    )
