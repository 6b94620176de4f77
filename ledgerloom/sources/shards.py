"""Read hex shards: gzipped text files with one block per line.

Spark's text source is unsuitable: it also splits lines on CR, provides no line numbers, and either
fails on a truncated archive or returns partial results, whereas a corrupt shard must yield no lines.
"""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.sources.contents import UNREADABLE, map_file_contents

# Object key prefix and suffix of the shards in a bucket.
SHARD_PREFIX = "output/"
SHARD_SUFFIX = ".gz"

NO_CONTENT_ERROR = "the object has no content"
GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

# Maximum text to buffer until the checksum at the end of a shard has been verified. Larger shards
# are read a second time instead, so that task memory does not grow with shard size.
HELD_BYTES = 2 * 2**20

_BUFFER_BYTES = 2**20
_LINE_OVERHEAD_BYTES = 128
_LINE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "fault": pa.string(),
    }
)


def filter_shards(objects: DataFrame, prefix: str = SHARD_PREFIX) -> DataFrame:
    """Filter a bucket listing to shards, based only on `file_path`."""
    path = col("file_path")
    return objects.where(path.startswith(prefix) & path.endswith(SHARD_SUFFIX))


def decompress_shards(shards: DataFrame) -> DataFrame:
    """Return one row per non-empty line: `file_path, line_no, line_text` and a null `fault`.

    A shard without such lines yields a single row with a null `line_no`, so that every shard
    appears in the result. If the shard is corrupt or unreadable, that row's `fault` holds the error.
    """
    return map_file_contents(shards, _decompress_shard, _LINE_SCHEMA, bulky="line_text")


def decompress_shards_in_parts(shards: DataFrame, part_bytes: int) -> DataFrame:
    """Like `decompress_shards`, with a `part` index that increments about every `part_bytes`.

    Each part ends with a marker row that has a null `line_no` and the `fault`, if any.
    """

    def split_into_parts(path: str, file: pa.NativeFile | None) -> Iterator[tuple]:
        part = current_bytes = 0
        for _, line_no, line, error in _decompress_shard(path, file):
            if current_bytes >= part_bytes:
                yield path, None, None, None, part
                part, current_bytes = part + 1, 0
            if line_no:
                yield path, line_no, line, None, part
                current_bytes += len(line)
        yield path, None, None, error, part

    schema = _LINE_SCHEMA.append(pa.field("part", pa.int32()))
    return map_file_contents(shards, split_into_parts, schema, bulky="line_text")


def _decompress_shard(path: str, file: pa.NativeFile | None) -> Iterator[tuple]:
    if file is None or not file.size():
        yield path, None, None, NO_CONTENT_ERROR if file else UNREADABLE
        return
    reader = io.BufferedReader(file, min(file.size(), _BUFFER_BYTES))
    buffered_lines = []
    size = 0
    try:
        for line_no, line in _iter_non_empty_lines(reader):
            size += len(line) + _LINE_OVERHEAD_BYTES
            buffered_lines.append((line_no, line))
            if size > HELD_BYTES:
                buffered_lines.clear()
    except GZIP_ERRORS as error:
        yield path, None, None, str(error)
        return
    if not size:
        yield path, None, None, None
    for line_no, line in (
        buffered_lines if size <= HELD_BYTES else _iter_non_empty_lines(reader)
    ):
        yield path, line_no, line.removesuffix(b"\n").decode(errors="replace"), None


def _iter_non_empty_lines(reader: io.BufferedReader) -> Iterator[tuple[int, bytes]]:
    reader.seek(0)
    numbered_lines = enumerate(gzip.open(reader), start=1)
    return ((line_no, line) for line_no, line in numbered_lines if line != b"\n")
