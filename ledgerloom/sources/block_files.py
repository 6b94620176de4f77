"""Split a node's block files into records.

A record consists of the network magic bytes, a little-endian length and a payload of that length.
Parsing stops without error at the first bytes that do not match the magic, because nodes zero-pad
their files. A file truncated mid-record cannot be trusted and is rejected entirely.
"""

import io
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.sources.contents import UNREADABLE, map_file_contents

# The mainnet magic bytes, and the combined size of the magic and length fields.
MAGIC = bytes.fromhex("f9beb4d9")
PREFIX_BYTES = 8

_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "byte_offset": pa.int64(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "n_records": pa.int64(),
        "bounds": pa.list_(pa.int64()),
        "reason": pa.string(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "status": pa.string(),
        "blocks": pa.int64(),
        "payload_bytes": pa.int64(),
        "ignored_bytes": pa.int64(),
        "hidden_data": pa.bool_(),
    }
)


class _Framing(NamedTuple):
    """A file's record start offsets followed by the last record's end offset, or its error."""

    bounds: list[int]
    fault: str | None = None


def read_block_records(files: DataFrame) -> DataFrame:
    """Return `file_path, byte_offset, payload` per record, or one `fault` row per failed file."""
    return map_file_contents(files, _read_file_records, _RECORD_SCHEMA, bulky="payload")


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status (`ok` or an error) and its payload and ignored byte counts."""
    return map_file_contents(files, _audit_file, _AUDIT_SCHEMA, bulky="file_path")


def index_records(files: DataFrame) -> DataFrame:
    """Return `file_path, n_records` per file, with a `reason` on failure. Payloads are not read.

    `bounds` holds each record's start offset, followed by the last record's end offset.
    """
    return map_file_contents(files, _index_file, _INDEX_SCHEMA, bulky="bounds")


def extract_payloads(records: bytes, expected_size: int, path: str) -> Iterator[bytes]:
    """Extract payloads from a range indexed as `expected_size` bytes of complete records."""
    bounds, error = _parse_framing(io.BytesIO(records), len(records))
    if error or bounds[-1] != expected_size:
        raise OSError(f"{path} has changed since it was indexed.")
    return (records[start + PREFIX_BYTES : end] for start, end in pairwise(bounds))


def _read_file_records(path: str, file: pa.NativeFile | None) -> Iterator[tuple]:
    content, (bounds, error) = _read_with_framing(file)
    if error:
        yield path, None, None, error
    for start, end in pairwise(bounds):
        yield path, start, content[start + PREFIX_BYTES : end], None


def _audit_file(path: str, file: pa.NativeFile | None) -> Iterator[tuple]:
    content, (bounds, error) = _read_with_framing(file)
    if error:
        yield path, error, 0, 0, None, None
    else:
        n_blocks, end = len(bounds) - 1, bounds[-1]
        trailing = np.frombuffer(content, np.uint8)[end:]
        yield path, "ok", n_blocks, end - PREFIX_BYTES * n_blocks, len(trailing), bool(
            trailing.any()
        )


def _index_file(path: str, file: pa.NativeFile | None) -> Iterator[tuple]:
    bounds, error = (
        _parse_framing(io.BufferedReader(file), file.size())
        if file
        else ([], UNREADABLE)
    )
    yield path, 0 if error else len(bounds) - 1, bounds, error


def _read_with_framing(file: pa.NativeFile | None) -> tuple[bytes, _Framing]:
    if file is None:
        return b"", _Framing([], UNREADABLE)
    content = file.read()
    return content, _parse_framing(io.BytesIO(content), len(content))


def _parse_framing(file: BinaryIO, size: int) -> _Framing:
    bounds = [0]
    while bounds[-1] < size:
        file.seek(bounds[-1])
        prefix = file.read(PREFIX_BYTES)
        if not MAGIC.startswith(prefix[: len(MAGIC)]):
            break
        if len(prefix) < PREFIX_BYTES:
            return _Framing(
                [], "cut_magic" if len(prefix) < len(MAGIC) else "cut_length"
            )
        length = int.from_bytes(prefix[len(MAGIC) :], "little", signed=True)
        if length < 0:
            return _Framing([], "bad_length")
        bounds.append(bounds[-1] + PREFIX_BYTES + length)
    return _Framing(bounds) if bounds[-1] <= size else _Framing([], "cut_payload")
