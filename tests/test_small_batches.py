"""Tests that applying a small batch does not shuffle or rewrite a large stored table."""

import pytest

from ledgerloom.graph.wallets import (
    WalletTable,
    extract_block_signers,
    get_stored_signers,
)
from ledgerloom.plans.address_book import AddressBook
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.batch_table import BatchTable, upsert_by
from ledgerloom.storage.workspace import materialize
from ledgerloom.streaming.address_watch import AddressSessions
from ledgerloom.streaming.coins import AddressBalances, UnspentOutputs
from tests.support.tables import assert_same_rows


def address_book(spark, folder, graph, blocks):
    book = AddressBook(spark, folder)
    book.seed(graph)
    return book.upsert


def wallet_table(spark, folder, graph, blocks):
    table = WalletTable(spark, folder)
    table.update(get_stored_signers(graph))
    return lambda block: table.update(extract_block_signers(block))


def unspent_outputs(spark, folder, graph, blocks):
    job = UnspentOutputs(spark, folder)
    job.seed(graph)
    return lambda block: job.apply(block, 0)


def address_sessions(spark, folder, graph, blocks):
    job = AddressSessions(spark, folder)
    job.apply(job.changes(blocks), 0)
    return lambda block: job.apply(job.changes(block), 1)


def address_balances(spark, folder, graph, blocks):
    job = AddressBalances(spark, folder)
    outputs_df = graph.output_rows.dropna().selectExpr(
        "address", "satoshi", "0L as made_in"
    )
    job.apply(outputs_df.selectExpr("*", "bigint(null) as spent_in"), 0)
    return lambda _: job.apply(
        outputs_df.limit(20).selectExpr("*", "1L as spent_in"), 1
    )


@pytest.mark.parametrize(
    "start",
    [address_book, wallet_table, unspent_outputs, address_sessions, address_balances],
)
def test_single_block_update_touches_few_rows(
    spark, large_dir, tmp_path, monkeypatch, start
):
    blocks = read_table(spark, large_dir, "parsed_blocks")
    update = start(spark, str(tmp_path), StoredGraph(spark, large_dir), blocks)
    sizes_before = {file: file.stat().st_size for file in tmp_path.rglob("part-*")}

    original_merge, rows_read = BatchTable._merged, []

    def count_and_merge(table, history):
        rows_read.append(history.count())
        return original_merge(table, history)

    monkeypatch.setattr(BatchTable, "_merged", count_and_merge)
    update(materialize(blocks.where("size(txs) = 5").orderBy("block_hash").limit(1)))
    sizes_after = {file: file.stat().st_size for file in tmp_path.rglob("part-*")}
    assert sizes_before.items() < sizes_after.items() and sum(rows_read) < 200
    assert sum(sizes_after.values()) < 1.05 * sum(sizes_before.values())


def test_lookup_filters_table_before_shuffle(spark, tmp_path, capsys):
    table = BatchTable(
        spark, str(tmp_path), "key bigint, value bigint", upsert_by("key"), "key"
    )
    table.write(0, spark.range(1_000_000).selectExpr("id as key", "-id as value"))
    matched_df = table.lookup(spark.range(5, 500_000, 2500).toDF("key"))
    matched_df.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert "PushedFilters: [Or(" in plan
    assert_same_rows(matched_df, [(key, -key) for key in range(5, 500_000, 2500)])
