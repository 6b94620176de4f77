"""Tests for ShardGraph: task output files, ledger commits and repair of corrupted shards."""

import json
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from ledgerloom.cli import main
from ledgerloom.labels import LABELS
from ledgerloom.operators.documents import (
    GraphFormat,
    explode_block_documents,
    build_graph_documents,
)
from ledgerloom.operators.flatten import transaction_rows
from ledgerloom.plans import decoded
from ledgerloom.plans.shard_graph import ShardGraph
from ledgerloom.sources import shards as shard_source
from ledgerloom.sources.files import Folder
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.shard_files import shard_file_name, shard_files
from tests.support import model, wire
from tests.support.crashes import crash_before_commit
from tests.support.tables import assert_same_rows, collect, rows_of


@pytest.fixture
def lines(awkward_dir):
    return [
        wire.block_bytes(block).hex()
        for block in rows_of(awkward_dir, "parsed_blocks")[:12]
    ]


@pytest.fixture
def new_graph(spark, tmp_path):
    return lambda **kwargs: ShardGraph(
        spark, f"{tmp_path}/graph", f"{tmp_path}/records", **kwargs
    )


@pytest.fixture
def build(spark, tmp_path):
    """Return a function that writes the given shards to the bucket and builds only those."""
    (tmp_path / "bucket").mkdir()

    def write_and_build(graph, **shards):
        for name, content in shards.items():
            (tmp_path / "bucket" / f"{name}.gz").write_bytes(wire.shard(*content))
        bucket = Folder(spark, f"{tmp_path}/bucket")
        files_df = bucket.listing().where(
            col("file_path").isin([f"{name}.gz" for name in shards])
        )
        graph.build(bucket, files_df.withColumn("version", lit("any")))

    return write_and_build


def count_documents_on_disk(folder):
    """Count documents by shard and label. Every line must be a valid JSON document."""
    documents = (
        (f.stem, json.loads(line)) for f in folder.rglob("*.txt") for line in f.open()
    )
    return Counter((shard, document["Meta"]["Label"]) for shard, document in documents)


def expected_counts(**shards):
    blocks = (
        (n, model.decode(model.decode_hex_line(line)))
        for n in shards
        for line in shards[n]
    )
    documents = (
        (n, doc) for n, block in blocks if block for doc in model.documents(block)
    )
    return Counter(
        (f"{name}.gz", document["Meta"]["Label"]) for name, document in documents
    )


def committed(graph):
    return Counter(
        (row["file_path"], row["label"]) for row in collect(graph.elements())
    )


def test_single_pass_documents_match_multi_pass_documents(spark, data_dir):
    blocks = read_table(spark, data_dir, "parsed_blocks").withColumn(
        "file_path", lit("a.gz")
    )
    style = GraphFormat("test", previous_edges=True, origin=True)
    expected = build_graph_documents(blocks, transaction_rows(blocks), style).select(
        "label", "document"
    )
    assert_same_rows(explode_block_documents(blocks, [], style), collect(expected))


def test_rebuild_leaves_one_file_per_label_and_no_blank_lines(
    new_graph, build, lines, tmp_path
):
    build(new_graph(style=GraphFormat(previous_edges=True)), a=[*lines, "junk"], b=[])
    assert count_documents_on_disk(tmp_path / "graph")["a.gz", "PREVIOUS"] == len(lines)
    empty_block_lines = [wire.block_bytes(wire.block([])).hex()]
    build(new_graph(), a=empty_block_lines)

    files = {str(file.relative_to(tmp_path)) for file in tmp_path.glob("graph/*/*")}
    assert files == {
        f"graph/{label}/{name}.gz.txt" for label in LABELS for name in "ab"
    }
    assert (
        count_documents_on_disk(tmp_path)
        == committed(new_graph())
        == expected_counts(a=empty_block_lines)
    )
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "bucket",
        "graph",
        "records",
    ]


@pytest.mark.parametrize("is_shuffled", [False, True])
def test_large_shard_is_split_and_smaller_rebuild_clears_stale_parts(
    new_graph, build, lines, tmp_path, monkeypatch, is_shuffled
):
    monkeypatch.setattr(decoded, "_holds_up", lambda *_: is_shuffled)
    graph = new_graph(part_bytes=2000)
    large_shard = [*lines, "junk", *lines]
    build(graph, a=large_shard, b=lines[:1])
    assert len(list(tmp_path.glob("graph/block.*/a.gz.txt"))) > 3
    assert (
        count_documents_on_disk(tmp_path / "graph")
        == committed(graph)
        == expected_counts(a=large_shard, b=lines[:1])
    )
    assert_same_rows(
        graph.bad_lines().drop("message"), [("a.gz", 13, "junk", "not_hex")]
    )

    build(graph, a=lines[:1])
    assert (
        count_documents_on_disk(tmp_path)
        == committed(graph)
        == expected_counts(a=lines[:1], b=lines[:1])
    )


def test_interrupted_build_hides_uncommitted_shards(new_graph, build, lines, tmp_path):
    build(new_graph(), a=lines[:2], b=lines[2:4])
    failing_graph = new_graph(part_bytes=2000)
    crash_before_commit(failing_graph)
    with pytest.raises(OSError, match="made-up crash"):
        build(failing_graph, b=lines, c=[*lines, "junk"])
    assert committed(new_graph()) == expected_counts(a=lines[:2])
    assert new_graph().bad_lines().isEmpty()

    build(new_graph(), b=lines, c=lines[:1])
    expected = expected_counts(a=lines[:2], b=lines, c=lines[:1])
    assert count_documents_on_disk(tmp_path) == committed(new_graph()) == expected


def test_shard_with_truncated_output_is_not_published(spark, tmp_path):
    query = "values ('a.gz', 0, 'tx', '{}'), ('a.gz', 0, null, null), ('b.gz', 0, 'tx', '{}')"
    truncated_df = (
        spark.sql(query).toDF("file_path", "part", "label", "document").coalesce(1)
    )
    with shard_files(spark, f"{tmp_path}/graph", f"{tmp_path}/rejects") as writer:
        with pytest.raises(PythonException, match="b.gz broke off"):
            writer.write(
                truncated_df.selectExpr("*", "string(null) as fault")
            ).toArrow()
    assert {file.name for file in tmp_path.rglob("*.txt")} == {"a.gz.txt"}


@pytest.mark.parametrize(
    "shard", ["../a.gz", "/a.gz", "a.gz.txt/b.gz", "é" * 125 + ".gz"]
)
def test_unsafe_shard_path_uses_digest_as_file_name(shard):
    assert len(shard_file_name("tx", shard)) == len("tx/.txt") + 64


def test_cli_detects_repairs_and_retires_corrupt_shards(
    spark, new_graph, build, tmp_path, capsys
):
    def run_cli(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)

    def read_manifest(name):
        return sorted(row["file_path"] for row in rows_of(tmp_path / name, "manifest"))

    shards = dict.fromkeys(
        ["_a", "b", "c", "d"], [wire.block_bytes(wire.genesis()).hex()]
    )
    build(new_graph(), **shards)
    # Simulate corruption: delete one file and change a digit in another.
    (tmp_path / "graph/PRODUCED/_a.gz.txt").unlink()
    modified_file = tmp_path / "graph/txout/b.gz.txt"
    modified_file.write_text(
        modified_file.read_text().replace("5000000000", "6000000000")
    )

    run_cli("audit @graph @report @incomplete")
    run_cli("verify @graph @records @damaged")
    assert read_manifest("incomplete") == ["_a.gz"] and read_manifest("damaged") == [
        "_a.gz",
        "b.gz",
    ]
    run_cli("build @bucket @graph @records --manifest @damaged")
    run_cli("verify @graph @records @still_damaged")
    assert "0 shards damaged" in capsys.readouterr().out

    run_cli("retire @graph @records @damaged --label address --label LOCKED_AT")
    run_cli("retire @graph @records @incomplete")
    remaining_counts = expected_counts(**shards | {"_a": []})
    del remaining_counts["b.gz", "address"], remaining_counts["b.gz", "LOCKED_AT"]
    assert (
        count_documents_on_disk(tmp_path) == committed(new_graph()) == remaining_counts
    )

    (tmp_path / "graph/block/stray.gz.txt").write_bytes(modified_file.read_bytes())
    run_cli("load-graph @graph @labels --records @records")
    loaded_paths = sorted(
        row["file_path"] for row in rows_of(tmp_path / "labels", "txout")
    )
    assert loaded_paths == ["b.gz", "c.gz", "d.gz"]


def test_large_shard_decompresses_in_bounded_memory(tmp_path):
    # Use random hex to simulate 24 MB of block data.
    line = random.Random(0).randbytes(50_000).hex()
    path = tmp_path / "large.gz"
    path.write_bytes(wire.shard(line) * 240)
    n_lines = 0
    arrow_peak = 0
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        with pa.OSFile(str(path)) as file:
            for n_lines, row in enumerate(
                shard_source._decompress_shard("large.gz", file), start=1
            ):
                assert row == ("large.gz", n_lines, line, None)
                arrow_peak = max(
                    arrow_peak, pa.total_allocated_bytes() - arrow_baseline
                )
        python_peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_lines == 240
    assert python_peak + arrow_peak < 8 * 2**20
