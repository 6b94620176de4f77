"""Folder operations that use the session's Hadoop file systems to support any URI scheme."""

from itertools import permutations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write options that disable the hidden checksum files Hadoop creates on local or mounted disks.
# These sidecar files double the cost of small files and become stale when another tool replaces a
# shard. Other storage backends are not affected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to the absolute, percent-encoded URI that Arrow's file systems expect."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if they are missing, and return its path."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether a path is missing or is an empty folder."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return not file_system.exists(hadoop_path) or not file_system.listStatus(
        hadoop_path
    )


def is_empty_or_output(spark: SparkSession, path: str) -> bool:
    """Return whether a path is empty or contains a completed or interrupted Spark write."""
    file_system, _ = get_fs_and_path(spark, path)
    markers = (
        get_fs_and_path(spark, f"{path}/{name}")[1]
        for name in ("_SUCCESS", "_temporary")
    )
    return is_empty(spark, path) or any(map(file_system.exists, markers))


def check_no_overlap(spark: SparkSession, *paths: str) -> None:
    """Raise if any path equals or contains another, since a write could then destroy input."""
    for parent, child in permutations([qualify_path(spark, path) for path in paths], 2):
        if f"{child}/".startswith(f"{parent}/"):
            raise ValueError(f"{child} must not be, or lie in, {parent}.")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    file_system, marker = get_fs_and_path(spark, f"{path}/_SUCCESS")
    return file_system.exists(marker)


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of a folder's direct children. Intended for small folders only."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def list_completed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """List the names of the subfolders that have a `_SUCCESS` marker."""
    file_system, pattern = get_fs_and_path(spark, f"{path}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under a path."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()
