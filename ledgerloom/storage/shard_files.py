"""Per-shard output files, and the executor-side code that writes and truncates them.

A shard `output/a.gz` produces nine files, `<label>/output/a.gz.txt`, even if some are empty. A very
large shard is written in parts by several tasks, with part 1 at `<label>.1/output/a.gz.txt`.
Invalid lines use the same layout in a separate folder, under the label `rejected`.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.labels import LABELS
from ledgerloom.storage.staging import FileSink, publishing

REJECTED = "rejected"
FILE_SUFFIX = ".txt"

FILE_STATS_FIELDS = {"n_lines": pa.int64(), "n_bytes": pa.int64(), "crc32": pa.int64()}
_FILE_STRUCT = pa.struct(
    {"label": pa.string(), "name": pa.string(), **FILE_STATS_FIELDS}
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "fault": pa.string(), "files": pa.list_(_FILE_STRUCT)}
)

# Matches path segments that are empty, `.` or `..` (path traversal), are too long once the suffix
# is added, or could collide with another shard's output file.
_INVALID_SEGMENT_PATTERN = re.compile(rb"\.{0,2}|.{252,}|.*\.gz\.txt", re.DOTALL)


def shard_file_name(folder: str, shard: str) -> str:
    """Return a shard's file name in a label folder, replacing an invalid path with its SHA-256."""
    if any(map(_INVALID_SEGMENT_PATTERN.fullmatch, shard.encode().split(b"/"))):
        shard = hashlib.sha256(shard.encode()).hexdigest()
    return f"{folder}/{shard}{FILE_SUFFIX}"


def parse_folder_label(folder: str) -> str:
    return folder.partition(".")[0]


@dataclass
class FileStats:
    """Running line count, byte count and CRC-32 of a file (see `FILE_STATS_FIELDS`)."""

    n_lines: int = 0
    n_bytes: int = 0
    crc32: int = 0

    def add(self, data: bytes | pa.Buffer) -> None:
        self.n_lines += int(
            np.count_nonzero(np.frombuffer(data, np.uint8) == ord("\n"))
        )
        self.n_bytes += len(data)
        self.crc32 = zlib.crc32(data, self.crc32)


@dataclass(frozen=True)
class ShardFiles:
    """Output sinks for graph documents and rejected lines."""

    graph: FileSink
    rejects: FileSink

    def write(self, lines: DataFrame) -> DataFrame:
        """Write `file_path, part, label, document, fault` rows to shard files.

        Returns one `file_path, fault, files` row per part. A part's rows must be contiguous and end
        with a null-label sentinel row. Its files are only published once the sentinel is read, so
        a truncated part publishes nothing.
        """
        line_col = concat("document", lit("\n")).alias("line")
        rows = lines.select("file_path", "part", "label", line_col, "fault")
        return rows.mapInArrow(
            self._write_parts, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )

    def empty(self, shards: DataFrame, label_folders: list[str]) -> None:
        """Truncate the existing files for each `file_path` in `label_folders` to zero bytes."""

        def truncate_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for folder in label_folders:
                    sink = self._sink(parse_folder_label(folder))
                    file_names = [
                        shard_file_name(folder, shard) for shard in batch[0].to_pylist()
                    ]
                    for name, size in zip(file_names, sink.sizes(file_names)):
                        if size:
                            sink.create_empty(name)
                yield batch

        n_partitions = shards.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = shards.select("file_path").repartition(n_partitions)
        repartitioned_df.mapInArrow(truncate_files, "file_path string").count()

    def _sink(self, label: str) -> FileSink:
        return self.rejects if label == REJECTED else self.graph

    def _write_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = _split_at_part_boundaries(batches)
        for first_chunk in chunks:
            yield pa.RecordBatch.from_pylist(
                [self._write_part(first_chunk, chunks)], _WRITE_RESULT_SCHEMA
            )

    def _write_part(
        self, chunk: pa.RecordBatch, remaining_chunks: Iterator[pa.RecordBatch]
    ) -> dict:
        shard = chunk["file_path"][0].as_py()
        part = chunk["part"][0].as_py()
        file_names = {
            label: shard_file_name(f"{label}.{part}" if part else label, shard)
            for label in (*LABELS, REJECTED)
        }
        files, file_stats = {}, {}
        with ExitStack() as stack:
            while True:
                for label, data in _bytes_by_label(chunk):
                    if label not in files:
                        files[label] = stack.enter_context(
                            self._sink(label).create(file_names[label])
                        )
                    files[label].write(data)
                    file_stats.setdefault(label, FileStats()).add(data)
                if not chunk["label"][-1].is_valid:
                    break
                if (chunk := next(remaining_chunks, None)) is None:
                    raise EOFError(f"The documents of {shard} broke off.")

        for label in LABELS if part == 0 else ():
            if label not in files:
                self.graph.create_empty(file_names[label])
        written_files = [
            (label, file_names[label], *astuple(stats))
            for label, stats in file_stats.items()
        ]
        return {
            "file_path": shard,
            "fault": chunk["fault"][-1].as_py(),
            "files": written_files,
        }


@contextmanager
def shard_files(
    spark: SparkSession, graph_dir: str, rejects_dir: str
) -> Iterator[ShardFiles]:
    """Yield sinks that Spark tasks can use to write to the graph and rejects folders."""
    with publishing(spark, graph_dir) as graph_sink, publishing(
        spark, rejects_dir
    ) as rejects_sink:
        yield ShardFiles(graph_sink, rejects_sink)


def _split_at_part_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part_ends = (
            np.flatnonzero(batch["label"].is_null().to_numpy(zero_copy_only=False)) + 1
        )
        bounds = np.unique([0, *part_ends, batch.num_rows])
        yield from map(batch.slice, bounds, np.diff(bounds))


def _bytes_by_label(chunk: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    for label in chunk["label"].drop_null().unique():
        lines = chunk["line"].filter(pc.equal(chunk["label"], label))
        list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
        yield label.as_py(), pc.binary_join(list_array, pa.scalar("", lines.type))[
            0
        ].as_buffer()
