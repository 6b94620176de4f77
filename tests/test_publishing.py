"""Tests for publishing task output, excluding staged files from scans, and balancing partitions."""

import gzip
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from ledgerloom.operators import skew
from ledgerloom.plans.extraction import run_extraction
from ledgerloom.session import changed_settings
from ledgerloom.sources import text_lines
from ledgerloom.sources.block_files import extract_payloads
from ledgerloom.sources.files import (
    DIRECT_READS_KEY,
    Folder,
    Volume,
    repartition_by_size,
)
from ledgerloom.sources.text_lines import scan_lines
from ledgerloom.storage.staging import publishing, publishing_anew
from tests.support import wire
from tests.support.tables import assert_same_rows, collect


def list_file_paths(spark, directory):
    return sorted(
        row["file_path"] for row in collect(Folder(spark, str(directory)).listing())
    )


@pytest.mark.parametrize("direct_reads", ["true", "false"])
def test_failed_write_is_not_visible_to_scans(spark, tmp_path, direct_reads):
    with publishing(spark, f"{tmp_path}/out") as sink:
        with pytest.raises(OSError), sink.create("blk0.dat") as file:
            file.write(b"the first attempt")
            raise OSError("made-up crash")
        assert not list((tmp_path / "out").iterdir())
        with sink.create("blk0.dat") as file:
            file.write(b"the retry")

        assert len([file for file in tmp_path.rglob("*") if file.is_file()]) == 2
        with changed_settings(spark, {DIRECT_READS_KEY: direct_reads}):
            assert list_file_paths(spark, tmp_path) == ["out/blk0.dat"]
    assert [file.name for file in tmp_path.rglob("*")] == ["out", "blk0.dat"]
    assert (tmp_path / "out/blk0.dat").read_bytes() == b"the retry"


def test_task_cannot_publish_after_run_ends(spark, tmp_path):
    with publishing(spark, f"{tmp_path}/out") as sink:
        sink.create_empty("a")
    with pytest.raises(OSError), sink.create("a") as file:
        file.write(b"too late")
    assert sink.sizes(["a", "never written"]) == [0, 0]


def test_scan_skips_spark_staging_directories(spark, tmp_path):
    for name in (
        "_temporary/0/part-0.gz",
        "a/.spark-staging-1/part-0.gz",
        "a/_temporary",
        "_b/c",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    assert list_file_paths(spark, tmp_path) == ["_b/c", "a/_temporary"]


def test_success_marker_requires_completion_and_rerun_overwrites_output(
    spark, tmp_path
):
    def write(name, fails):
        def write_partition(batches):
            sink.create_empty(name)
            assert not fails, "made-up crash"
            return batches

        with publishing_anew(spark, f"{tmp_path}/out") as sink:
            spark.range(1, numPartitions=1).mapInArrow(
                write_partition, "id long"
            ).toArrow()

    write("first", fails=False)
    with pytest.raises(PythonException, match="made-up crash"):
        write("second", fails=True)
    assert list_file_paths(spark, tmp_path) == ["out/second"]
    write("third", fails=False)
    assert sorted(file.name for file in tmp_path.rglob("*")) == [
        "_SUCCESS",
        "out",
        "third",
    ]


@pytest.mark.parametrize("hot_rows", [skew.HOT_ROWS, 100])
def test_repartition_by_size_balances_skewed_file_sizes(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    rng, megabyte = random.Random(2), 2**20
    sizes = [
        min(int(rng.paretovariate(0.8) * megabyte), 30 * megabyte) for _ in range(600)
    ]
    names = [f"blk{n}.dat" for n in range(len(sizes) + 1)]
    files = spark.createDataFrame(
        pa.table({"file_path": names, "file_size": [*sizes, None]})
    )
    repartitioned = repartition_by_size(files, Volume.of(files)).withColumn(
        "task", spark_partition_id()
    )
    rows = repartitioned.toArrow()
    task_bytes = (
        rows.group_by("task")
        .aggregate([("file_size", "sum")])["file_size_sum"]
        .to_numpy()
    )
    assert sorted(rows["file_path"].to_pylist()) == sorted(names)
    assert (
        len(task_bytes) > 20
        and abs(task_bytes - task_bytes.mean()).max() < 30 * megabyte
    )


@pytest.mark.parametrize("n_shards", [1, 3, 7, 64, 499, 500, 1800])
def test_shards_are_balanced_by_line_count_and_size(spark, tmp_path, n_shards):
    # Synthetic payloads grow along the chain like real blocks and are split unevenly across files.
    payloads = [random.Random(n).randbytes(4 + n) for n in range(500)]
    (tmp_path / "node").mkdir()
    for file_index, (start, end) in enumerate(
        [(0, 330), (330, 330), (330, 331), (331, 500)]
    ):
        content = b"".join(map(wire.record, payloads[start:end])) + bytes(file_index)
        (tmp_path / "node" / f"blk{file_index}.dat").write_bytes(content)
    run_extraction(
        spark, *(f"{tmp_path}/{name}" for name in ("node", "out", "errors")), n_shards
    )

    shards = [
        gzip.decompress(file.read_bytes()).decode()
        for file in tmp_path.glob("out/*.gz")
    ]
    assert sorted("".join(shards).split()) == sorted(
        payload.hex() for payload in payloads
    )
    line_counts = [shard.count("\n") for shard in shards]
    assert (
        len(shards) == min(n_shards, 500) and max(line_counts) - min(line_counts) <= 1
    )
    assert n_shards > 7 or max(map(len, shards)) < 1.2 * min(map(len, shards))


@pytest.mark.parametrize("found", [b"", wire.record(b"ab")[:-1], bytes(10)])
def test_extract_payloads_raises_if_file_changed_after_indexing(found):
    with pytest.raises(OSError, match="has changed"):
        extract_payloads(found, len(wire.record(b"ab")), "blk0.dat")


@pytest.mark.parametrize("range_bytes", [1, 4, 5, 2**20])
def test_each_line_is_read_once_across_byte_range_boundaries(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(text_lines, "RANGE_BYTES", range_bytes)
    lines = ["abc", "", "", "é漢\r", "x" * 23, "last"]
    text = "\n".join(lines).encode()
    contents = {"a.txt": text, "_b.txt": text + b"\n", "c.txt.gz": gzip.compress(text)}
    for name, content in {**contents, "empty": b"", ".a.txt.crc": b"junk"}.items():
        (tmp_path / name).write_bytes(content)
    expected = [(name, line) for name in contents for line in lines]
    assert_same_rows(scan_lines(spark, str(tmp_path)), expected)


def test_scan_lines_preserves_relative_paths_with_spark_reader(spark, tmp_path):
    (tmp_path / "graph é" / "tx").mkdir(parents=True)
    (tmp_path / "graph é" / "tx" / "a+b %20.txt").write_text("one\n")
    with changed_settings(spark, {DIRECT_READS_KEY: "false"}):
        assert_same_rows(
            scan_lines(spark, f"{tmp_path}/graph é"), [("tx/a+b %20.txt", "one")]
        )
