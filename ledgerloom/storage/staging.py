"""Task-side file commits that avoid renaming output files on the driver.

A task writes a temporary file to a staging folder next to the output and moves it into place once
it is complete. Output names are derived from the data, so a retried task overwrites its own files.
Each run has its own staging folder and deletes it on exit, including files left by failed tasks.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from ledgerloom.storage import folders
from ledgerloom.storage.text_files import write_lines

_STAGING_PREFIX = ".ledgerloom-staging-"
_BUFFER_BYTES = 2**16

# Matches paths inside a ledgerloom, Hadoop or Spark staging folder.
STAGING_PATH_PATTERN = r"(^|/)(_temporary|\.(ledgerloom|spark)-staging-[^/]*)/"


@dataclass(frozen=True)
class FileSink:
    """A task-side writer for an output folder, which must be accessible through Arrow."""

    folder_uri: str
    staging_uri: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a staged file for writing and publish it only if the block exits without error."""
        file_system, folder, staging_dir = self._opened
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
            yield file
        file_system.create_dir(posixpath.dirname(f"{folder}/{name}"))
        file_system.move(temp_path, f"{folder}/{name}")

    def create_empty(self, name: str) -> None:
        with self.create(name):
            pass

    def sizes(self, names: list[str]) -> list[int]:
        """Return the size of each published file, or 0 if it does not exist."""
        file_system, folder, _ = self._opened
        file_infos = file_system.get_file_info([f"{folder}/{name}" for name in names])
        return [info.size or 0 for info in file_infos]

    @cached_property
    def _opened(self) -> tuple[FileSystem, str, str]:
        return (
            *FileSystem.from_uri(self.folder_uri),
            FileSystem.from_uri(self.staging_uri)[1],
        )


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[FileSink]:
    """Yield a sink that Spark tasks can use to add or overwrite files in a folder."""
    folders.make_folder(spark, folder)
    staging_dir = (
        f"{_get_staging_parent(spark, folder)}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    )
    file_system, staging_path = folders.get_fs_and_path(
        spark, folders.make_folder(spark, staging_dir)
    )
    try:
        yield FileSink(
            folders.to_uri(spark, folder), folders.to_uri(spark, staging_dir)
        )
    finally:
        file_system.delete(staging_path, True)


@contextmanager
def publishing_anew(spark: SparkSession, folder: str) -> Iterator[FileSink]:
    """Like `publishing`, but overwrite previous output and publish `_SUCCESS` only on completion.

    Raises if the folder is neither empty nor the complete or partial output of a previous run.
    """
    write_lines(spark.range(0).selectExpr("id", "'' as line"), folder, "id")
    file_system, success_marker = folders.get_fs_and_path(spark, f"{folder}/_SUCCESS")
    _, temp_dir = folders.get_fs_and_path(
        spark, folders.make_folder(spark, f"{folder}/_temporary")
    )
    _, staged_marker = folders.get_fs_and_path(spark, f"{folder}/_temporary/_SUCCESS")
    file_system.rename(success_marker, staged_marker)
    with publishing(spark, folder) as sink:
        yield sink
    file_system.rename(staged_marker, success_marker)
    file_system.delete(temp_dir, False)


def _get_staging_parent(spark: SparkSession, folder: str) -> str:
    """Return the folder's parent, or the folder itself if files cannot be moved in from there."""
    _, path = folders.get_fs_and_path(spark, folders.qualify_path(spark, folder) + "/")
    local_path = path.toUri().getPath() if path.toUri().getScheme() == "file" else None
    is_parent_unusable = local_path and (
        os.path.ismount(local_path)
        or os.path.islink(local_path)
        or not os.access(os.path.dirname(local_path), os.W_OK)
    )
    return (
        folder if path.isRoot() or is_parent_unusable else path.getParent().toString()
    )
