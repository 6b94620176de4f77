"""Scratch tables in the cluster's shared folder.

Jobs truncate their lineage and share results between consumers by writing Parquet under
`spark.checkpoint.dir`. These tables survive executor loss, support column pruning, and give the
optimizer accurate sizes for join planning. Each application creates its own subfolder, which is
deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.storage import folders

# Parquet pages have built-in checksums, but readers do not verify them by default.
_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

_scoped_cleanups: ContextVar[list[Callable[[], object]]] = ContextVar("scoped_discards")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(_delete_on_exit(spark, tempfile.mkdtemp(prefix="ledgerloom-")))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{_get_application_folder(spark, shared_folder(spark))}/{purpose}-{uuid.uuid4().hex}"


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    app_dir = folders.make_folder(spark, f"{shared}/ledgerloom-{uuid.uuid4().hex}")
    return _delete_on_exit(spark, folders.qualify_path(spark, app_dir))


def _delete_on_exit(spark: SparkSession, own_folder: str) -> str:
    file_system, path = folders.get_fs_and_path(spark, own_folder)
    file_system.deleteOnExit(path)
    return own_folder


@dataclass(frozen=True)
class Snapshot:
    """A materialized scratch table and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    discard: Callable[[], object]


def write_snapshot(
    df: DataFrame, replacing: Snapshot | None = None, **metrics: str
) -> Snapshot:
    """Write `df` as a scratch table and evaluate the SQL aggregates `metrics` in the same pass.

    Iterative jobs use the metrics to decide when to stop, and pass the previous snapshot as
    `replacing` to delete it once the new one has been written.
    """
    spark = df.sparkSession
    table_dir = new_folder(spark, "table")
    observation = Observation()
    if metrics:
        metric_exprs = (expr(sql).alias(name) for name, sql in metrics.items())
        df = df.observe(observation, *metric_exprs)
    df.write.options(**folders.NO_CHECKSUM_OPTIONS).parquet(table_dir)
    if replacing:
        replacing.discard()

    def delete_table() -> None:
        file_system, path = folders.get_fs_and_path(spark, table_dir)
        file_system.delete(path, True)

    _scoped_cleanups.get([]).append(delete_table)
    snapshot_df = (
        spark.read.schema(df.schema)
        .options(**_PAGE_CHECKSUM_OPTIONS)
        .parquet(table_dir)
    )
    return Snapshot(snapshot_df, observation.get if metrics else {}, delete_table)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a scratch table and return a DataFrame that reads it back."""
    return write_snapshot(df).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's or function's scratch tables on exit. They must not be read afterwards."""
    cleanups: list[Callable[[], object]] = []
    token = _scoped_cleanups.set(cleanups)
    try:
        yield
    finally:
        _scoped_cleanups.reset(token)
        for cleanup in cleanups:
            cleanup()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that stragglers do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
