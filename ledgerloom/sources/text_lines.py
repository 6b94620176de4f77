"""Read lines from text files, including files that Spark's text source skips by name.

LF is the only line delimiter. Large files are read in splits, and a line belongs to the split in
which it starts.
"""

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, replace, substr, url_decode

from ledgerloom.sources.contents import map_file_contents
from ledgerloom.sources.files import Folder
from ledgerloom.storage.text_files import read_lines

RANGE_BYTES = 32 * 2**20

_BUFFER_BYTES = 2**20

# Success markers and checksum files that Hadoop writes alongside output files.
_SIDECAR_FILE_PATTERN = r"(^|/)(_SUCCESS|\.[^/]*\.crc)\z"


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder as `file_path, line_text` rows, decompressing `.gz` files."""
    source = Folder(spark, folder)
    if source.is_direct:
        return read_listed_lines(
            source,
            source.listing().where(~col("file_path").rlike(_SIDECAR_FILE_PATTERN)),
        )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(path, lit(len(source.root) + 2))
    return read_lines(spark, folder).select(
        relative_path.alias("file_path"), "line_text"
    )


def read_listed_lines(
    source: Folder, listing: DataFrame, name_column: str = "file_path"
) -> DataFrame:
    """Read the files in a `file_path, file_size` listing as rows of `name_column` and `line_text`.

    Tasks must be able to open the folder. The job fails if a listed file no longer exists.
    """
    split_size = f"if(endswith(file_path, '.gz'), file_size, {RANGE_BYTES})"
    splits = (
        listing.where("file_size > 0")
        .withColumn(
            "start", expr(f"explode(sequence(0L, file_size - 1, {split_size}))")
        )
        .withColumn("file_size", expr(f"least({split_size}, file_size - start)"))
        .selectExpr(
            "file_path",
            "file_size",
            "start",
            "file_size as span",
            f"{name_column} as name",
        )
    )
    schema = pa.schema({name_column: pa.string(), "line_text": pa.string()})
    return map_file_contents(
        source.open(splits), _read_split, schema, "line_text", ["start", "span", "name"]
    )


def _read_split(
    path: str, file: pa.NativeFile | None, start: int, span: int, name: str
) -> Iterator[tuple]:
    if file is None:
        raise FileNotFoundError(f"{path} is listed, but cannot be read.")
    lines = (
        gzip.open(file)
        if path.endswith(".gz")
        else _iter_lines_in_range(file, start, start + span)
    )
    return ((name, line.removesuffix(b"\n").decode(errors="replace")) for line in lines)


def _iter_lines_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    reader = io.BufferedReader(file, _BUFFER_BYTES)
    offset = 0
    if start:
        offset = reader.seek(start - 1) + len(reader.readline())
    while offset < end and (line := reader.readline()):
        offset += len(line)
        yield line
