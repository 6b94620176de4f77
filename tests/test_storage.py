"""Tests for scratch tables, text output and batch-updated tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgerloom.storage import workspace
from ledgerloom.storage.batch_table import BatchTable, upsert_by
from ledgerloom.storage.text_files import read_lines, write_lines
from tests.support.tables import assert_same_rows

SCHEMA = "key string, value int"


def local_path(uri):
    return Path(urlparse(uri).path).resolve()


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        snapshot = workspace.write_snapshot(spark.range(5), total="sum(id)")
        file = local_path(snapshot.rows.inputFiles()[0])
        assert snapshot.metrics == {"total": 10}
        assert file.exists() and file.is_relative_to(
            local_path(workspace.shared_folder(spark))
        )
    assert not file.exists()
    assert outer_scope_df.count() == 3


def test_corrupt_scratch_table_fails_checksum_verification(spark):
    values_df = spark.range(1000, numPartitions=1).selectExpr("xxhash64(id) as value")
    table = workspace.materialize(values_df)
    file = local_path(table.inputFiles()[0])
    assert not list(file.parent.glob(".*.crc"))
    # Simulate corruption by flipping one bit in the column data.
    content = bytearray(file.read_bytes())
    content[4000] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        table.selectExpr("bit_xor(value)").first()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared"}, sparkContext=context
    )
    assert workspace.shared_folder(session) == "hdfs:/shared"


def test_write_lines_overwrites_only_previous_output(spark, tmp_path):
    for count in (3, 1):
        write_lines(spark.range(count).selectExpr("string(id)"), f"{tmp_path}/out")
    assert_same_rows(read_lines(spark, f"{tmp_path}/out"), [("0",)])
    with pytest.raises(FileExistsError):
        write_lines(spark.range(1).selectExpr("string(id)"), str(tmp_path))
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_batch_table_upserts_across_compactions_and_retries(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), SCHEMA, upsert_by("key"), "key", folders_per_merge=2
    )
    assert table.read().isEmpty()
    attempts = [
        (0, {"a": 1, "b": 1}),
        (1, {"b": 2, "c": 2}),
        (2, {"x": 9}),
        (2, {"a": 3}),
    ]
    for batch_id, values in [*attempts, (3, {"c": 4}), (4, {"d": 5}), (5, {"d": 6})]:
        table.write(batch_id, spark.createDataFrame(values.items(), SCHEMA))

    assert_same_rows(table.read(), {"a": 3, "b": 2, "c": 4, "d": 6}.items())
    assert_same_rows(table.read(before=1), {"a": 1, "b": 1}.items())
    keys_df = spark.createDataFrame([("a",), ("z",)], "key string")
    assert_same_rows(table.lookup(keys_df, before=2), [("a", 1)])

    active_folders = {
        local_path(file).parent.name for file in table.read().inputFiles()
    }
    assert active_folders == {
        "changes-00000000",
        "merged-00000001-00000004",
        "changes-00000005",
    }
    superseded = {Path(folder).name for folder in table.superseded()}
    assert superseded == {folder.name for folder in tmp_path.iterdir()} - active_folders
    compacted_df = spark.read.parquet(f"{tmp_path}/merged-00000001-00000004")
    assert compacted_df.where("batch_id = 0").isEmpty()


def test_batch_table_ignores_uncommitted_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1):
        table.write(batch_id, spark.createDataFrame([("a", batch_id)], SCHEMA))
    (tmp_path / "changes-00000001" / "_SUCCESS").unlink()
    assert table.next_batch_id() == 1
    assert_same_rows(table.read(), [("a", 0)])
