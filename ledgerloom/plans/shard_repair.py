"""Repair shards that are uncompressed or whose lines have leading or trailing whitespace."""

import gzip
import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.contents import map_file_contents
from ledgerloom.sources.files import Folder
from ledgerloom.sources.shards import GZIP_ERRORS, SHARD_SUFFIX
from ledgerloom.storage.staging import FileSink, publishing
from ledgerloom.storage.workspace import materialize

_GZIP_MAGIC = b"\x1f\x8b"
_OUTCOME_SCHEMA = pa.schema({"file_path": pa.string(), "outcome": pa.string()})


def run_shard_repair(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Trim and recompress in place each shard that is plain text or has spaces or CRs around a line.

    Returns `file_path, outcome`: `redone`, `kept`, or `broken` if the shard is unreadable. Run on a
    copy of the bucket if the original bytes must be preserved. Shards are classified first and
    then each is replaced atomically, so task retries change neither the files nor the report.
    """
    bucket = Folder(spark, shard_dir)
    listing = bucket.listing(SHARD_SUFFIX)
    outcomes = materialize(
        map_file_contents(
            bucket.open(listing), _classify_shard, _OUTCOME_SCHEMA, "file_path"
        )
    )
    to_repair = materialize(
        listing.join(outcomes.where("outcome = 'redone'"), "file_path", "semi")
    )
    with publishing(spark, shard_dir) as sink:
        recompress = partial(_recompress_shard, sink=sink)
        materialize(
            map_file_contents(
                bucket.open(to_repair), recompress, _OUTCOME_SCHEMA, "file_path"
            )
        )
    return outcomes


def _classify_shard(path: str, file: pa.NativeFile | None) -> list[tuple]:
    if file is None:
        return [(path, "broken")]
    content = file.read()
    try:
        n_padded = sum(
            _strip_line(line) != line.removesuffix(b"\n")
            for line in _read_lines(content)
        )
    except GZIP_ERRORS:
        return [(path, "broken")]
    return [
        (path, "kept" if content.startswith(_GZIP_MAGIC) and not n_padded else "redone")
    ]


def _recompress_shard(path: str, file: pa.NativeFile, sink: FileSink) -> list[tuple]:
    with sink.create(path) as target, gzip.GzipFile(
        "", "wb", 1, target, 0
    ) as gzip_file:
        gzip_file.writelines(
            _strip_line(line) + b"\n" for line in _read_lines(file.read())
        )
    return [(path, "redone")]


def _read_lines(content: bytes) -> Iterator[bytes]:
    buffer = io.BytesIO(content)
    return gzip.open(buffer) if content.startswith(_GZIP_MAGIC) else buffer


def _strip_line(line: bytes) -> bytes:
    return line.strip(b" \r\n")
