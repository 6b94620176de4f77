"""Tests that streaming results are unaffected by arrival order and crash recovery."""

import json
import os
import random
import time
from collections import defaultdict
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.definitions import load_sql_definitions
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import (
    address_watch,
    block_store,
    chain_monitor,
    coins,
    shard_ingest,
)
from ledgerloom.streaming.feeds import read_table_stream
from ledgerloom.streaming.job import StreamConfig
from tests.support import model, wire
from tests.support.crashes import crash_before_commit
from tests.support.tables import (
    assert_same_rows,
    collect,
    rows_of,
    run_sql,
    write_rows,
    write_tables,
)


@dataclass
class CrashAfter:
    """Wrapper that calls a method, then raises before Spark can commit the micro-batch."""

    work: object

    def __call__(self, *args):
        self.work(*args)
        raise OSError("made-up crash")


def run_interrupted(spark, job_factory, data_dir, tables, folder):
    """Feed randomly ordered rows in three parts, each to a new job instance; crash the second."""
    for part in range(3):
        for name in tables:
            rows = rows_of(data_dir, name)
            (folder / name).mkdir(exist_ok=True)
            shuffled = random.Random(3).sample(rows, len(rows))
            write_rows(folder / name / f"{part}.parquet", name, shuffled[part::3])
        streams = [
            read_table_stream(spark, str(folder / name), name, 1) for name in tables
        ]
        job = job_factory(spark, str(folder / "job"))
        if part == 1:
            job.apply = CrashAfter(job.apply)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job.catch_up(*streams)
        else:
            result = job.catch_up(*streams, state_partitions=2)
    return result


@pytest.mark.parametrize(
    ("job", "name", "tables"),
    [
        (chain_monitor.HourlyVolume, "stream_hourly_volume", ["parsed_blocks"]),
        (chain_monitor.ChainTips, "stream_chain_tips", ["graph_blocks"]),
        (
            coins.AddressBalances,
            "stream_address_balances",
            ["graph_txouts", "graph_spends"],
        ),
        (coins.QuickRespends, "stream_quick_respends", ["parsed_blocks"]),
    ],
)
def test_interrupted_stream_matches_sql_definition(
    spark, awkward_dir, tmp_path, job, name, tables
):
    result = run_interrupted(spark, job, awkward_dir, tables, tmp_path)
    assert_same_rows(
        result, run_sql(awkward_dir, load_sql_definitions()[name]).to_pylist()
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def expected_unspent(data_dir):
    blocks = rows_of(data_dir, "parsed_blocks")
    outputs = model.flatten_outputs(blocks) + rows_of(data_dir, "graph_txouts")
    unspent = {
        (o["txid"], o["output_index"]): (o["satoshi"], o["address"]) for o in outputs
    }
    for spend in model.flatten_spends(blocks) + rows_of(data_dir, "graph_spends"):
        unspent.pop((spend["prev_txid"], spend["prev_index"]), None)
    return [key + value for key, value in unspent.items()]


def test_respends_match_within_plus_or_minus_one_day_across_window_boundaries(
    spark, tmp_path
):
    day, blocks = 86_400, []
    for satoshi, offset in enumerate([-1, 0, day - 1, day]):
        created_at = 19_600 * day + offset
        coinbase_tx = wire.transaction([wire.tx_input()], [(satoshi, b"")])
        blocks.append(wire.block([coinbase_tx], time=created_at))
        for delay in (-day - 1, -day, day, day + 1):
            spending_tx = wire.transaction(
                [wire.tx_input(coinbase_tx["txid"], 0)], [(0, b"")]
            )
            blocks.append(wire.block([spending_tx], time=created_at + delay))
    respends_df = coins.stream_quick_respends(
        spark, write_tables(tmp_path, parsed_blocks=blocks)
    )
    expected = [(satoshi, delay) for satoshi in range(4) for delay in (-day, day)]
    assert_same_rows(respends_df.select("satoshi", "delay_seconds"), expected)


def test_update_unspent_outputs(spark, data_dir):
    assert_same_rows(
        coins.update_unspent_outputs(spark, data_dir), expected_unspent(data_dir)
    )


def test_interrupted_unspent_outputs(spark, awkward_dir, tmp_path):
    coins.UnspentOutputs(spark, str(tmp_path / "job")).seed(
        StoredGraph(spark, awkward_dir)
    )
    result = run_interrupted(
        spark, coins.UnspentOutputs, awkward_dir, ["parsed_blocks"], tmp_path
    )
    assert_same_rows(result, expected_unspent(awkward_dir))


def expected_alerts(data_dir):
    blocks = rows_of(data_dir, "parsed_blocks")
    entries = rows_of(data_dir, "watchlist")
    events = [
        (o, "in", o["address"], o["output_index"])
        for o in model.flatten_outputs(blocks)
    ]
    events += [
        (s, "out", s["signer_address"], s["input_index"])
        for s in model.flatten_spends(blocks)
    ]
    matches = defaultdict(dict)
    for row, direction, address, position in events:
        for entry in entries:
            is_active = (
                entry["added_at"] is None or entry["added_at"] <= row["block_time"]
            )
            if address and address == entry["address"] and is_active:
                alert_key = (
                    entry["case_name"],
                    address,
                    row["block_hash"],
                    row["txid"],
                    direction,
                )
                matches[alert_key][position] = row.get("satoshi")
    return [
        (
            *alert_key,
            len(amounts),
            sum(amounts.values()) if alert_key[-1] == "in" else None,
        )
        for alert_key, amounts in matches.items()
    ]


def test_stream_watchlist_alerts(spark, data_dir):
    alerts = address_watch.stream_watchlist_alerts(spark, data_dir)
    assert_same_rows(alerts, expected_alerts(data_dir))


def test_interrupted_watchlist_alerts(spark, awkward_dir, tmp_path):
    def create_job(session, folder):
        watchlist = read_table(session, awkward_dir, "watchlist")
        return address_watch.WatchlistAlerts(session, folder, watchlist)

    result = run_interrupted(
        spark, create_job, awkward_dir, ["parsed_blocks"], tmp_path
    )
    assert_same_rows(result, expected_alerts(awkward_dir))


def expected_sessions(data_dir):
    outputs = model.flatten_outputs(
        model.distinct_blocks(rows_of(data_dir, "parsed_blocks"))
    )
    sessions = []
    for address, block_time, satoshi in sorted(
        (o["address"], o["block_time"], o["satoshi"]) for o in outputs if o["address"]
    ):
        last_session = sessions[-1] if sessions and sessions[-1][0] == address else None
        if last_session and (block_time - last_session[2]).total_seconds() <= 21_600:
            last_session[2:] = (
                block_time,
                last_session[3] + 1,
                last_session[4] + satoshi,
            )
        else:
            sessions.append([address, block_time, block_time, 1, satoshi])
    return sessions


def test_stream_address_sessions(spark, data_dir):
    sessions = address_watch.stream_address_sessions(spark, data_dir)
    assert_same_rows(sessions, expected_sessions(data_dir))


def test_interrupted_address_sessions(spark, awkward_dir, tmp_path):
    job = address_watch.AddressSessions
    result = run_interrupted(spark, job, awkward_dir, ["parsed_blocks"], tmp_path)
    assert_same_rows(result, expected_sessions(awkward_dir))


def test_block_store_prefers_min_path_even_for_late_file_with_old_mtime(
    spark, tmp_path
):
    genesis = wire.genesis()
    raw = wire.block_bytes(genesis)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def catch_up(crash=False):
        store = block_store.BlockStore(spark, str(inbox), str(tmp_path / "store"))
        store.apply = CrashAfter(store.apply) if crash else store.apply
        store.catch_up(store.poll())
        return store

    (inbox / "b.dat").write_bytes(wire.record(raw + b"surplus") + wire.record(raw[:50]))
    (inbox / "c.dat").write_bytes(wire.record(raw)[:-1])
    with pytest.raises(StreamingQueryException):
        catch_up(crash=True)
    (inbox / "a.dat").write_bytes(wire.record(b"") + wire.record(raw))
    os.utime(inbox / "a.dat", (0, 0))
    store = catch_up()

    expected_row = genesis["block_hash"], "a.dat", 8, genesis["block_time"], 1, 2, raw
    assert_same_rows(store.with_payloads(store.read()), [expected_row])
    errors_df = store.problems.read().select("file_path", "payload")
    assert_same_rows(errors_df, [("b.dat", raw[:50]), ("c.dat", None)])


@pytest.fixture
def new_ingest(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    paths = [f"{tmp_path}/{name}" for name in ("inbox", "graph", "progress")]
    return lambda: shard_ingest.ShardIngest(spark, *paths)


def ingested(job):
    return collect(job.catch_up(job.poll()).where("elements > 0 or label = 'broken'"))


def block_origins(graph_dir):
    files = (graph_dir / "block").iterdir()
    return sorted(
        file.stem for file in files for line in file.open() if json.loads(line)
    )


def test_each_shard_is_ingested_exactly_once(new_ingest, tmp_path):
    line = wire.block_bytes(wire.genesis()).hex()
    inbox = tmp_path / "inbox"
    (inbox / "one.gz").write_bytes(wire.shard(line, "junk", line))
    failing_job = new_ingest()
    crash_before_commit(failing_job.graph)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingested(failing_job)
    assert block_origins(tmp_path / "graph") and new_ingest().read().isEmpty()

    (inbox / "two.gz").write_bytes(wire.shard(line))
    counts = ingested(new_ingest())
    job_without_checkpoint = new_ingest()
    job_without_checkpoint.folder = f"{tmp_path}/elsewhere"
    assert_same_rows(ingested(job_without_checkpoint), counts)

    assert block_origins(tmp_path / "graph") == ["one.gz", "one.gz", "two.gz"]
    bad_lines = new_ingest().graph.bad_lines().drop("message")
    assert_same_rows(bad_lines, [("one.gz", 2, "junk", "not_hex")])


def test_replaced_shard_overwrites_only_its_own_output(new_ingest, tmp_path):
    line = wire.block_bytes(wire.genesis()).hex()
    inbox = tmp_path / "inbox"
    initial_shards = {
        "a.gz": b"",
        "_b.gz": wire.shard(line, "junk"),
        ".c.gz": wire.shard(line),
    }
    updated_shards = {"a.gz": wire.shard(line, line), "_b.gz": b"spoilt"}
    mtimes = []
    for shards in (initial_shards, updated_shards):
        for name, content in shards.items():
            (inbox / name).write_bytes(content)
        counts = ingested(new_ingest())
        mtimes.append(
            {(f, f.stat().st_mtime_ns) for f in tmp_path.glob("graph/*/.c.gz.txt")}
        )

    assert mtimes[0] == mtimes[1] != set()
    assert block_origins(tmp_path / "graph") == [".c.gz", "a.gz", "a.gz"]
    assert [row["label"] for row in counts if row["file_path"] == "_b.gz"] == ["broken"]
    assert new_ingest().graph.bad_lines().isEmpty()


def test_running_ingest_reports_zero_byte_shard(new_ingest, tmp_path):
    job = new_ingest()
    query = job.follow(pace=StreamConfig("1 second"))
    (tmp_path / "inbox" / "late.gz").touch()
    deadline = time.monotonic() + 120
    while (
        query.isActive
        and job.graph.committed().isEmpty()
        and time.monotonic() < deadline
    ):
        time.sleep(0.5)
    for stream in job.spark.streams.active:
        stream.stop()
    assert_same_rows(job.read(), [("late.gz", "broken", 0)])
