"""Tests for the correctness and idempotency of table maintenance jobs."""

from collections import Counter, defaultdict

import pytest

from ledgerloom.analytics import extracts
from ledgerloom.graph import wallets
from ledgerloom.operators import joins
from ledgerloom.plans import address_book, bulk_export, graph_upkeep
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.sources.tables import GRAPH_KEYS, read_table
from tests.support import model
from tests.support.tables import (
    COLUMNS,
    assert_same_rows,
    collect,
    rows_of,
    write_tables,
)


def row_key(table, row):
    return "-".join(str(row[column]) for column in GRAPH_KEYS[table])


def new_rows(data_dir):
    blocks = rows_of(data_dir, "parsed_blocks")
    txs = [
        block | tx | {"tx_index": index, "total_out": model.tx_data(tx)["TotalOut"]}
        for block in blocks
        for index, tx in enumerate(block["txs"])
    ]
    return dict(
        zip(
            GRAPH_KEYS,
            (blocks, txs, model.flatten_outputs(blocks), model.flatten_spends(blocks)),
        )
    )


def test_merge_graph_increment(spark, data_dir):
    expected = []
    for table, incoming in new_rows(data_dir).items():
        new = {row_key(table, row): row for row in incoming}
        stored = {row_key(table, row): row for row in rows_of(data_dir, table)}
        for key, row in (new | stored).items():
            origin = "new" if key not in stored else "both" if key in new else "stored"
            satoshi = row.get("total_out", row.get("satoshi"))
            address = row.get("address", row.get("signer_address"))
            expected.append((table, key, origin, satoshi, address))
    assert_same_rows(graph_upkeep.merge_graph_increment(spark, data_dir), expected)


def test_graph_merge_is_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    blocks = read_table(spark, awkward_dir, "parsed_blocks")
    first_run = graph_upkeep.write_merged_graph(blocks, awkward_dir, f"{tmp_path}/once")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    second_run = graph_upkeep.write_merged_graph(
        blocks, f"{tmp_path}/once", f"{tmp_path}/twice"
    )
    for table in GRAPH_KEYS:
        assert first_run[table].columns == [*COLUMNS[table], "origin"]
        assert_same_rows(
            second_run[table].drop("origin"), collect(first_run[table].drop("origin"))
        )


def test_graph_merge_rejects_writing_to_source_path(spark, awkward_dir):
    blocks = read_table(spark, awkward_dir, "parsed_blocks")
    with pytest.raises(ValueError, match="must not be"):
        graph_upkeep.write_merged_graph(blocks, awkward_dir, f"file://{awkward_dir}/")


def test_rollback_stale_blocks(spark, data_dir, tmp_path):
    stale = {
        row[0]
        for row in model.best_chains(rows_of(data_dir, "graph_blocks"))
        if not row[3]
    }
    txs = rows_of(data_dir, "graph_txs")
    orphans = {t["txid"] for t in txs} - {
        t["txid"] for t in txs if t["block_hash"] not in stale
    }

    report = graph_upkeep.write_without_forks(spark, data_dir, str(tmp_path))
    deleted_counts = Counter()
    for table in GRAPH_KEYS:
        retained_rows = []
        for row in rows_of(data_dir, table):
            if row.get("block_hash") in stale or row.get("txid") in orphans:
                deleted_counts[table, row_key(table, row)] += 1
            else:
                retained_rows.append(row)
        assert_same_rows(rows_of(tmp_path, table), retained_rows)
    assert_same_rows(report, [(*key, count) for key, count in deleted_counts.items()])
    assert graph_upkeep.rollback_stale_blocks(spark, str(tmp_path)).isEmpty()


def expected_addresses(data_dir):
    stored = defaultdict(set)
    incoming = defaultdict(set)
    public_keys = defaultdict(set)
    for row in rows_of(data_dir, "graph_txouts"):
        stored[row["address"]].add(row_key("graph_txouts", row))
        if row["script_length"] in (35, 67):
            public_keys[row["address"]].add(row["script_text"].split(" ")[0])
    for row in new_rows(data_dir)["graph_txouts"]:
        incoming[row["address"]].add(row_key("graph_txouts", row))
        public_keys[row["address"]].add(model.parse_locking_script(row["script"])[2])
    for address in {*stored, *incoming} - {None}:
        old, new = stored[address], incoming[address]
        outcome = "inserted" if not old else "updated" if new - old else "kept"
        yield address, max(public_keys[address] - {None}, default=None), len(
            old | new
        ), outcome


def test_upsert_addresses(spark, data_dir):
    assert_same_rows(
        address_book.upsert_addresses(spark, data_dir), expected_addresses(data_dir)
    )


def test_address_upsert_is_idempotent_across_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    book = address_book.AddressBook(spark, str(tmp_path))
    book.seed(StoredGraph(spark, awkward_dir))
    blocks = read_table(spark, awkward_dir, "parsed_blocks")
    for batch in (blocks.where("nonce > 70"), blocks, blocks):
        book.upsert(batch)
    assert_same_rows(book.read(), expected_addresses(awkward_dir))
    with pytest.raises(ValueError, match="Only an empty"):
        book.seed(StoredGraph(spark, awkward_dir))


def test_wallet_clusters(spark, data_dir):
    wallet_ids = model.wallets(rows_of(data_dir, "graph_spends"))
    sizes = Counter(wallet_ids.values())
    expected = [
        (address, wallet, sizes[wallet]) for address, wallet in wallet_ids.items()
    ]
    assert_same_rows(wallets.wallet_clusters(spark, data_dir), expected)


def test_merge_wallet_clusters(spark, data_dir):
    stored = rows_of(data_dir, "graph_spends")
    old = model.wallets(stored)
    new = model.wallets(stored + new_rows(data_dir)["graph_spends"])
    merge_counts = Counter(new[wallet] for wallet in set(old.values()))
    expected = [
        (addr, old.get(addr), wallet, merge_counts[wallet])
        for addr, wallet in new.items()
    ]
    assert_same_rows(wallets.merge_wallet_clusters(spark, data_dir), expected)


def test_wallet_table_clusters_cosigners_across_batches(spark, tmp_path):
    table = wallets.WalletTable(spark, str(tmp_path))
    first_batch = [(b"1", "d"), (b"1", "e"), (b"2", "b"), (b"3", "z")]
    second_batch = [(b"1", "c"), (b"4", "c"), (b"4", "b"), (b"5", "y")]
    for batch in (first_batch, second_batch, second_batch):
        table.update(spark.createDataFrame(batch, "txid binary, address string"))
    assert_same_rows(table.read(), zip("bcdeyz", "bbbbyz"))


def test_wallet_flows(spark, data_dir):
    spends = rows_of(data_dir, "graph_spends")
    wallet_ids = model.wallets(spends)
    senders = {
        s["txid"]: wallet_ids[s["signer_address"]]
        for s in spends
        if s["signer_address"]
    }
    flows = defaultdict(set)
    for o in rows_of(data_dir, "graph_txouts"):
        if o["txid"] in senders and o["address"] is not None:
            pair = senders[o["txid"]], wallet_ids.get(o["address"], o["address"])
            flows[pair].add((o["txid"], o["output_index"], o["satoshi"]))
    expected = [
        (
            *pair,
            len({p[0] for p in payments}),
            len(payments),
            sum(p[2] for p in payments),
        )
        for pair, payments in flows.items()
    ]
    assert_same_rows(wallets.wallet_flows(spark, data_dir), expected)


def test_bulk_export_preserves_properties_and_detects_dangling_edges(
    spark, awkward_dir, tmp_path
):
    bulk_export.run_bulk_export(spark, awkward_dir, str(tmp_path))
    outputs = spark.read.csv(f"{tmp_path}/vertices/txout", header=True).where(
        "stub = 'false'"
    )
    expected = {
        (
            row_key("graph_txouts", o),
            str(o["satoshi"]),
            str(o["script_length"]),
            o["script_text"],
        )
        for o in rows_of(awkward_dir, "graph_txouts")
    }
    assert_same_rows(outputs.drop("stub").fillna(""), expected)

    (tmp_path / "edges" / "LOCKED_AT" / "stray.csv").write_text(
        "src,dst\nnowhere,nobody\n"
    )
    with pytest.raises(ValueError, match="'missing': 2"):
        bulk_export.check_export(spark, str(tmp_path))


def test_export_preserves_special_characters_in_addresses(spark, tmp_path):
    addresses = [
        "1abc\n",
        "a\r\nb",
        "\r",
        'say "hi", ok',
        " padded ",
        "",
        "#x",
        "back\\",
    ]
    outputs = [
        dict(txid="aa" * 32, output_index=n, address=a) for n, a in enumerate(addresses)
    ]
    exported = bulk_export.export_closed_graph(
        spark, write_tables(tmp_path, graph_txouts=outputs)
    )
    expected = [("address", address, False, 1, 0) for address in addresses]
    assert_same_rows(exported.where("label = 'address'"), expected)


def test_selects_best_tip_when_chain_work_exceeds_34_digits(spark, tmp_path):
    root = "01" * 32
    low_work_tip = "02" * 32
    high_work_tip = "03" * 32
    children = [(low_work_tip, root, 0x207FFFFF), (high_work_tip, root, 0x203FFFFF)]
    headers = [(root, "00" * 32, 0x12000700), *children]
    blocks = [
        dict(zip(("block_hash", "prev_block_hash", "bits"), header))
        for header in headers
    ]
    removed = graph_upkeep.rollback_stale_blocks(
        spark, write_tables(tmp_path, graph_blocks=blocks)
    )
    assert_same_rows(removed, [("graph_blocks", low_work_tip, 1)])


def test_sample_writes_graph_tables_with_complete_transactions(
    spark, awkward_dir, tmp_path
):
    sample = extracts.write_sample(spark, awkward_dir, str(tmp_path), one_in=4)
    txids = {row["txid"] for row in collect(sample)}
    blocks = {
        t["block_hash"] for t in rows_of(awkward_dir, "graph_txs") if t["txid"] in txids
    }
    for table in GRAPH_KEYS:
        expected = {
            tuple(row.values())
            for row in rows_of(awkward_dir, table)
            if (row["txid"] in txids if "txid" in row else row["block_hash"] in blocks)
        }
        assert_same_rows(rows_of(tmp_path, table), expected)
