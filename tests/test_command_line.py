"""End-to-end CLI tests that run command sequences against real directories."""

import gzip
import json
from collections import Counter
from pathlib import Path

import pytest

from ledgerloom.catalog import discover_queries
from ledgerloom.cli import main
from ledgerloom.graph.wallets import WalletTable
from ledgerloom.plans.address_book import AddressBook
from ledgerloom.plans.shard_graph import ShardGraph
from ledgerloom.session import changed_settings
from ledgerloom.sources.files import DIRECT_READS_KEY
from ledgerloom.streaming.address_watch import WatchlistAlerts
from ledgerloom.streaming.block_store import BlockStore
from tests.support import model, wire
from tests.support.tables import COLUMNS, assert_same_rows, rows_of


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@name` to a path under `tmp_path`."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


@pytest.fixture
def blocks(tmp_path, awkward_dir):
    """Write twelve blocks to two files in `node`, add a truncated file, and return the blocks."""
    sample_blocks = rows_of(awkward_dir, "parsed_blocks")[:12]
    records = [wire.record(wire.block_bytes(block)) for block in sample_blocks]
    (tmp_path / "node").mkdir()
    for name, content in {
        "a": records[:9],
        "b": records[9:],
        "cut": [records[0][:-1]],
    }.items():
        (tmp_path / "node" / f"{name}.dat").write_bytes(b"".join(content))
    return sample_blocks


def read_output_lines(folder):
    return sorted(
        line
        for file in folder.rglob("part-*")
        for line in file.read_text().splitlines()
    )


def read_output_documents(folder):
    return sorted(
        json.dumps(json.loads(line) | {"Origin": None})
        for line in read_output_lines(folder)
    )


def label_counts(blocks):
    return Counter(
        doc["Meta"]["Label"] for block in blocks for doc in model.documents(block)
    )


def test_build_direct_build_and_ingest_produce_same_graph(
    spark, run, blocks, tmp_path, capsys
):
    run("extract @node @bucket/output @errors --shards 3")
    shards = [
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("bucket/output/*.gz")
    ]
    assert len(shards) == 3 and all(3 <= shard.count(b"\n") <= 5 for shard in shards)
    assert read_output_lines(tmp_path / "errors") == ["(cut.dat,Failure(cut_payload))"]

    (tmp_path / "bucket/output/broken.gz").write_bytes(b"not gzip")
    (tmp_path / "bucket/output/no bytes.gz").touch()
    (tmp_path / "bucket/output/bad.gz").write_bytes(wire.shard("junk"))
    run("dispatch @bucket @manifest")
    assert "6 shards sent" in capsys.readouterr().out

    run("build @bucket/output @graph @rejects --previous-edges --graph-name test")
    assert len(read_output_lines(tmp_path / "graph/label=PREVIOUS")) == len(blocks)
    run("build @bucket/output @graph @rejects")
    partitions = {
        f.name.removeprefix("label="): f for f in tmp_path.glob("graph/label=*")
    }
    assert {
        label: len(read_output_lines(f)) for label, f in partitions.items()
    } == label_counts(blocks)
    expected_rejects = {
        "broken_shards": ["broken.gz", "no bytes.gz"],
        "bad_lines": ["bad.gz"],
    }
    for table, paths in expected_rejects.items():
        assert (
            sorted(row["file_path"] for row in rows_of(tmp_path / "rejects", table))
            == paths
        )

    with changed_settings(spark, {DIRECT_READS_KEY: "false"}):
        run("build-direct @node @direct @direct_errors")
    run("ingest @bucket/output @ingested @progress --files-per-batch 3")
    for output_dir in ("direct", "ingested"):
        assert read_output_documents(tmp_path / output_dir) == read_output_documents(
            tmp_path / "graph"
        )


def test_files_with_hidden_or_glob_names_are_not_silently_skipped(spark, run, tmp_path):
    record = wire.record(wire.block_bytes(wire.genesis()))
    hidden = ["_b.dat", ".c.dat", "d.dat._COPYING_", "_deep/.er/e.dat"]
    for name in ["a [1]*.dat", *hidden]:
        (tmp_path / "node" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "node" / name).write_bytes(record)
    (tmp_path / "node" / "_empty").touch()

    def count_blocks():
        return sum(
            gzip.decompress(f.read_bytes()).count(b"\n")
            for f in tmp_path.glob("out/*.gz")
        )

    run("extract @node @out @errors --shards 2")
    assert count_blocks() == 5 and read_output_lines(tmp_path / "errors") == []
    with changed_settings(spark, {DIRECT_READS_KEY: "false"}):
        run("extract @node @out @errors --shards 2")
    assert count_blocks() == 1
    assert read_output_lines(tmp_path / "errors") == sorted(
        f"({n},Failure(unreadable))" for n in hidden
    )


def test_repair_shards_and_build_from_manifest(spark, run, tmp_path):
    block_hex = wire.block_bytes(wire.genesis()).hex()
    shard_dir = tmp_path / "bucket" / "output"
    shard_dir.mkdir(parents=True)
    (shard_dir / "plain.gz").write_text(f" {block_hex}\r\n")
    (shard_dir / "gone.gz").write_bytes(wire.shard(block_hex))
    (shard_dir / "cut.gz").write_bytes(wire.shard(block_hex)[:-1])
    run("dispatch @bucket @manifest")
    (shard_dir / "gone.gz").rename(shard_dir / "unlisted.gz")
    run("repair @bucket/output")
    for _ in range(2):
        run("build @bucket @graph @rejects --manifest @manifest")

    counts = ShardGraph(spark, f"{tmp_path}/graph", f"{tmp_path}/rejects").counts()
    expected = [("plain", "block", 1), ("gone", "broken", 0), ("cut", "broken", 0)]
    expected = [(f"output/{name}.gz", *rest) for name, *rest in expected]
    assert_same_rows(counts.where("label in ('block', 'broken')"), expected)

    run("load-chain @bucket/output @chain")
    rejects = [
        (row["file_path"], row["reason"])
        for row in rows_of(tmp_path / "chain", "rejects")
    ]
    assert rejects == [("cut.gz", "broken_shard")]


def test_linearize_overwrites_previous_output_and_is_idempotent(run, blocks, tmp_path):
    (tmp_path / "node" / "_first").write_bytes(
        wire.record(wire.block_bytes(wire.genesis())) * 2
    )
    run("linearize @node @once @rejects --file-bytes 1")
    assert len(list(tmp_path.glob("once/*.dat"))) > 1
    run("linearize @node @once @rejects")
    run("linearize @once @twice @more_rejects")
    once, twice = (
        [f.read_bytes() for f in tmp_path.glob(f"{n}/*.dat")] for n in ("once", "twice")
    )
    assert len(once) == 1 and once == twice
    duplicate_row = dict(file_path="_first", byte_offset=293, reason="repeated")
    assert duplicate_row in rows_of(tmp_path / "rejects", "left_out")
    assert_same_rows(
        rows_of(tmp_path / "rejects", "failed_files"), [("cut.dat", "cut_payload")]
    )


@pytest.mark.parametrize(
    "line",
    [
        "build @in @in @errors",
        "extract @in/x @in @errors",
        "ingest @in @out @in/progress",
    ],
)
def test_rejects_overlapping_input_and_output_paths(run, line):
    with pytest.raises(ValueError, match="must not be, or lie in"):
        run(line)


@pytest.mark.usefixtures("many_tasks")
def test_written_files_load_back_into_tables(run, blocks, tmp_path):
    run("build-direct @node @graph @problems")
    run("compact @graph @compact")
    run("load-graph @compact @labels")
    addresses = {output["address"] for output in model.flatten_outputs(blocks)} - {None}
    assert sorted(
        row["id"] for row in rows_of(tmp_path / "labels", "address")
    ) == sorted(addresses)

    run("extract @node @shards @errors --shards 2")
    run("load-chain @shards @chain")
    run("load-chain @shards @chain")
    assert len(rows_of(tmp_path / "chain", "outputs")) == label_counts(blocks)["txout"]

    run("summarise @node @nodes @errors --max-files 2")
    assert len(list(tmp_path.glob("nodes/part-*"))) == 2
    assert (
        len(read_output_lines(tmp_path / "nodes"))
        == len(blocks) + label_counts(blocks)["tx"]
    )


def test_builds_reports_and_live_views_from_block_files(spark, run, blocks, tmp_path):
    run("parse @node @data")
    run("merge @data/parsed_blocks.parquet @data")
    run("report @data address_balances --save @balances.parquet")
    run("upsert-addresses @data/parsed_blocks.parquet @book")
    expected = [
        (row["address"], row["n_outputs"]) for row in rows_of(tmp_path, "balances")
    ]
    address_book = AddressBook(spark, f"{tmp_path}/book").read()
    assert_same_rows(address_book.select("address", "n_outputs"), expected)

    run("index-inputs @data/parsed_blocks.parquet @data")
    inputs = {
        tuple(map(spend.get, COLUMNS["graph_inputs"]))
        for spend in model.flatten_spends(blocks)
    }
    assert_same_rows(rows_of(tmp_path / "data", "graph_inputs"), inputs)

    run("update-wallets @data/parsed_blocks.parquet @wallets")
    wallets = model.wallets(model.flatten_spends(blocks))
    assert_same_rows(WalletTable(spark, f"{tmp_path}/wallets").read(), wallets.items())

    run("follow chain-tips @data/graph_blocks.parquet @tips")
    tips = {b["block_hash"] for b in blocks} - {b["prev_block_hash"] for b in blocks}
    run("view chain-tips @tips --save @found.parquet")
    assert {
        r["block_hash"] for r in rows_of(tmp_path, "found") if r["status"] == "tip"
    } == tips


def test_seed_follow_store_blocks_and_alert_commands(
    spark, run, blocks, awkward_dir, tmp_path
):
    run("parse @node @new")
    run(f"seed unspent-outputs {awkward_dir} @unspent")
    run("view unspent-outputs @unspent --save @before.parquet")
    run("follow unspent-outputs @new/parsed_blocks.parquet @unspent")
    run("view unspent-outputs @unspent --save @after.parquet")
    before, after = (
        {(row["txid"], row["output_index"]) for row in rows_of(tmp_path, name)}
        for name in ("before", "after")
    )
    spent = {
        (spend["prev_txid"], spend["prev_index"])
        for spend in model.flatten_spends(blocks)
    }
    assert before - after == before & spent != set()

    run("store-blocks @node @store")
    assert BlockStore(
        spark, f"{tmp_path}/node", f"{tmp_path}/store"
    ).read().count() == len(blocks)
    run(f"alert @new/parsed_blocks.parquet {awkward_dir}/watchlist.parquet @alerts")
    assert (
        not WatchlistAlerts(spark, f"{tmp_path}/alerts", watchlist=None)
        .read()
        .isEmpty()
    )

    with pytest.raises(SystemExit, match="one feed each"):
        run("follow address-balances @new/parsed_blocks.parquet @balances")


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert "address_pagerank            Rank every address" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in discover_queries() if f"`{name}`" not in query_docs] == []
