"""Restore a folder from an archive table so that folder-based jobs can run on it.

Unlike file system paths, object names can have any length and can be prefixes of one another.
Files are therefore restored under a hash of their name, and `named` maps them back.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, sha2

from ledgerloom.operators.joins import snapshot_lookup_join, sized_snapshot
from ledgerloom.sources.batches import limit_arrow_batch_size
from ledgerloom.storage.staging import FileSink, publishing
from ledgerloom.storage.workspace import Snapshot, new_folder


@dataclass(frozen=True)
class RestoredFolder:
    """A restored folder's path and, in `names`, its `file_path` to `archived_path` mapping."""

    path: str
    names: Snapshot

    @property
    def n_files(self) -> int:
        return self.names.metrics["n_rows"]

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the restored names in `file_path` with the original archived paths."""
        joined = snapshot_lookup_join(df, self.names, "file_path")
        return joined.withColumn("file_path", col("archived_path")).select(df.columns)


def restore_folder(archive: DataFrame, suffix: str = "") -> RestoredFolder:
    """Write each row's `file_bytes` to a file named `<digest><suffix>` from the executors.

    Files are written to the shared folder, which must be accessible through Arrow. An object whose
    download failed is written as a truncated gzip header, so it remains an unrecoverable shard.
    """

    def write_files(
        batches: Iterator[pa.RecordBatch], sink: FileSink
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                with sink.create(name) as file:
                    file.write(content.as_buffer())
            yield batch.drop_columns("content")

    files = archive.select(
        concat(sha2("file_path", 256), lit(suffix)).alias("file_path"),
        col("file_path").alias("archived_path"),
        expr("coalesce(file_bytes, x'1f8b') as content"),
    )
    return _restored(files, write_files)


def restore_json_lines(archive: DataFrame) -> RestoredFolder:
    """Write `file_path, line_no, line_text` rows back to text files from the executors.

    A file too large for one task is restored in several parts. Embedded line feeds are replaced
    with carriage returns, which are valid in exactly the same positions in JSON.
    """

    def write_files(
        batches: Iterator[pa.RecordBatch], sink: FileSink
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_index, (path, lines) in enumerate(
            groupby(rows, key=lambda row: row[0])
        ):
            name = f"{TaskContext.get().partitionId()}-{file_index}.txt"
            with sink.create(name) as file:
                file.writelines(line.replace(b"\n", b"\r") + b"\n" for _, line in lines)
            yield pa.record_batch({"file_path": [name], "archived_path": [path]})

    ordered = archive.hint("rebalance", "file_path").sortWithinPartitions(
        "file_path", "line_no"
    )
    return _restored(
        ordered.selectExpr("file_path", "binary(line_text) as line"), write_files
    )


def _restored(df: DataFrame, write_files: Callable) -> RestoredFolder:
    folder = new_folder(df.sparkSession, "restored")
    with publishing(df.sparkSession, folder) as sink, limit_arrow_batch_size(
        df.sparkSession
    ):
        write = partial(write_files, sink=sink)
        path_mapping = df.mapInArrow(write, "file_path string, archived_path string")
        return RestoredFolder(folder, sized_snapshot(path_mapping))
