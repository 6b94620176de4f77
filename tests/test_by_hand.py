"""Test reports on synthetic chains: small hand-computed cases and high fan-out stress cases."""

from collections import defaultdict
from datetime import date

import pytest

from ledgerloom.catalog import discover_queries
from tests.support import wire
from tests.support.tables import assert_same_rows, collect, write_tables

NEW_YEAR, DAY = 1_672_531_200, 86_400


class Chain:
    """Builder for stored graph tables with one block per transaction."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.tables = defaultdict(list)

    def tx(self, inputs, *outputs, second=None):
        """Add a transaction spending `inputs` to `(address, satoshi)` pairs; return its outpoints."""
        tx_number = len(self.tables["graph_txs"]) + 1
        txid = f"{tx_number:064x}"
        block_time = wire.utc(NEW_YEAR + (second or tx_number))
        self.tables["graph_blocks"].append(dict(block_hash=txid, block_time=block_time))
        tx_row = dict(txid=txid, block_hash=txid, tx_index=0, is_coinbase=not inputs)
        self.tables["graph_txs"].append(tx_row)
        for input_index, (prev_txid, index) in enumerate(inputs):
            spend = dict(
                txid=txid,
                input_index=input_index,
                prev_txid=prev_txid,
                prev_index=index,
            )
            self.tables["graph_spends"].append(spend)
            self.tables["graph_inputs"].append(spend)
        for index, (address, satoshi) in enumerate(outputs):
            output = dict(
                txid=txid, output_index=index, address=address, satoshi=satoshi
            )
            self.tables["graph_txouts"].append(output)
        return [(txid, index) for index in range(len(outputs))]

    def report(self, name, watched_address=None):
        watchlist = [dict(watch_id=1, address=watched_address, case_name="case")]
        data_dir = write_tables(self.folder, **self.tables, watchlist=watchlist)
        return discover_queries()[name](self.spark, data_dir)


@pytest.fixture
def chain(spark, tmp_path):
    return Chain(spark, tmp_path)


def test_round_trip_window_is_one_week_inclusive(chain):
    a1, a2, b1, b2 = chain.tx([], ("a", 5), ("a", 5), ("b", 5), ("b", 5))
    chain.tx([a1], ("b", 5), second=DAY)
    chain.tx([b1], ("a", 5), second=8 * DAY)
    chain.tx([a2], ("b", 5), second=9 * DAY)
    chain.tx([b2], ("a", 5), second=16 * DAY + 1)
    expected = [("a", "b", 2, 1, 7 * DAY, 7 * DAY), ("b", "a", 2, 1, DAY, DAY)]
    assert_same_rows(chain.report("round_trips"), expected)


def test_taint_is_diluted_by_value(chain):
    stolen, clean_a, clean_b = chain.tx([], ("thief", 10), ("a", 30), ("b", 20))
    unspent, spent = chain.tx([stolen, clean_a], ("c", 20), (None, 20))
    (final,) = chain.tx([spent, clean_b], ("d", 40))
    expected = [
        (*stolen, 1.0, 10.0, False),
        (*unspent, 0.25, 5.0, True),
        (*spent, 0.25, 5.0, False),
    ]
    assert_same_rows(
        chain.report("taint_shares", "thief"), [*expected, (*final, 0.125, 5.0, True)]
    )


def test_change_is_the_only_output_to_a_new_address(chain):
    utxos = chain.tx([], ("a", 9), ("a", 9), ("a", 9), ("shop", 1))
    _, change = chain.tx(utxos[:1], ("shop", 2), ("fresh", 7))
    chain.tx(utxos[1:2], ("new", 2), ("newer", 7))
    chain.tx(utxos[2:3], ("a", 2), ("newest", 6), ("fresh", 1))
    assert_same_rows(chain.report("change_outputs"), [(*change, "fresh", 7, True)])


def test_peel_chain_ends_when_output_ratio_drops_to_nine(chain):
    remainders = chain.tx([], ("a", 1000))
    for peeled, remaining in [
        (10, 990),
        (20, 970),
        (70, 900),
        (90, 810),
        (10, 800),
        (10, 790),
    ]:
        remainders.append(chain.tx(remainders[-1:], ("b", peeled), ("a", remaining))[1])
    assert_same_rows(
        chain.report("peel_chains"), [(remainders[1][0], remainders[3][0], 3, 100, 900)]
    )


def test_wealth_concentration_by_month(chain):
    *_, richest_holder_utxo = chain.tx([], ("a", 1), ("b", 1), (None, 50), ("c", 4))
    chain.tx([richest_holder_utxo], ("a", 2), ("b", 2), second=31 * DAY)
    expected = [
        (date(2023, 1, 1), 3, 6, 1 / 3, 2 / 3),
        (date(2023, 2, 1), 2, 6, 0.0, 0.5),
    ]
    assert_same_rows(chain.report("wealth_concentration"), expected)


def add_wide_transaction(chain, width):
    """Fund `width` payers and add one transaction from them to `width` separate payees."""
    utxos = chain.tx([], *((f"payer{n}", 10) for n in range(width)))
    chain.tx(utxos, ("payee0", 5), *((f"payee{n}", 10) for n in range(1, width)))


def test_similar_addresses_compares_each_payer_pair_once(chain):
    add_wide_transaction(chain, 800)
    pair_counts = (
        chain.report("similar_addresses").groupBy("shared", "similarity").count()
    )
    assert_same_rows(pair_counts, [(800, 1.0, 800 * 799 // 2)])


def test_similar_addresses_avoids_payer_payee_cross_product(chain):
    utxos = chain.tx([], *((f"payer{n}", 100) for n in range(1000)))
    chain.tx(utxos, ("payer0", 1), *((f"payee{n}", 1) for n in range(60_000)))
    pair_counts = (
        chain.report("similar_addresses").groupBy("shared", "similarity").count()
    )
    # The payer that receives change is a payee of all the other payers, but not of itself.
    assert_same_rows(
        pair_counts, [(60_001, 1.0, 999 * 998 // 2), (60_000, 60_000 / 60_001, 999)]
    )
