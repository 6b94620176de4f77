"""Read file contents from storage in the Python tasks that process them.

A file table either holds the contents inline in `file_bytes` or references them by `location`: a
folder URI and a relative path. The latter uses far less memory for large files, since a 128 MB
value is copied so often in the JVM that it takes over 1 GB of heap.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.sources.batches import build_bounded_batches

# Error code for a file that is missing or lacks read permission.
UNREADABLE = "unreadable"


def to_arrow_uri(folder: str) -> str:
    """Convert a fully qualified Hadoop path to an Arrow file system URI."""
    return quote(folder.replace("s3a://", "s3://", 1), safe="/:@")


def executors_can_open(spark: SparkSession, folder: str) -> bool:
    """Check on an executor that Arrow supports the folder's file system and has read access."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_system, path = FileSystem.from_uri(to_arrow_uri(folder))
            is_accessible = file_system.get_file_info(path).type == FileType.Directory
        except (OSError, pa.ArrowException):
            is_accessible = False
        return (pa.record_batch({"is_there": [is_accessible]}) for _ in batches)

    return (
        spark.range(1, numPartitions=1).mapInArrow(probe, "is_there boolean").first()[0]
    )


def map_file_contents(
    files: DataFrame,
    parse_file: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
    bulky: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Map each path and open file to rows of `schema`, whose largest column is named by `bulky`.

    `parse_file` also receives the file's `extra_columns` values. An unreadable file is passed as
    `None`. Any other storage error fails the task so that Spark retries it.
    """
    is_inline = "file_bytes" in files.columns

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            handles = (
                _open_inline_files(batch) if is_inline else _open_storage_files(batch)
            )
            paths, *extra_values = (
                batch[name].to_pylist() for name in ("file_path", *extra_columns)
            )
            for args in zip(paths, handles, *extra_values):
                yield from parse_file(*args)

    return files.select(
        "file_path", "file_bytes" if is_inline else "location", *extra_columns
    ).mapInArrow(
        lambda batches: build_bounded_batches(iter_rows(batches), schema, bulky),
        from_arrow_schema(schema),
    )


def _open_inline_files(files: pa.RecordBatch) -> Iterator[pa.NativeFile | None]:
    for content in files["file_bytes"]:
        yield pa.BufferReader(content.as_buffer()) if content.is_valid else None


def _open_storage_files(files: pa.RecordBatch) -> Iterator[pa.NativeFile | None]:
    locations = files["location"].to_pylist()
    file_systems = {
        uri: FileSystem.from_uri(uri) for uri in {uri for uri, _ in locations}
    }
    for uri, relative_path in locations:
        file_system, root = file_systems[uri]
        try:
            file = file_system.open_input_file(f"{root}/{relative_path}")
        except OSError as error:
            is_denied = isinstance(error, PermissionError)
            if (
                not is_denied
                and file_system.get_file_info(f"{root}/{relative_path}").is_file
            ):
                raise
            yield None
        else:
            with file:
                yield file
