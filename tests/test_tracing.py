"""Tests for best chains, coin tracing and mix linking against brute force and synthetic cases."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.analytics.balancing import (
    ParticipantAssumptions,
    count_subsets_in_range,
)
from ledgerloom.analytics.mixes import equal_output_mixes, link_mix_participants
from ledgerloom.graph.chains import best_chain
from ledgerloom.graph.coin_order import coin_trails, trace_coins_in_order
from ledgerloom.graph.tracing import find_shortest_paths
from ledgerloom.storage import workspace
from tests.support import model
from tests.support.tables import (
    COLUMNS,
    assert_same_rows,
    collect,
    rows_of,
    write_tables,
)


def test_best_chain(spark, data_dir):
    expected = model.best_chains(rows_of(data_dir, "graph_blocks"))
    assert_same_rows(best_chain(spark, data_dir), expected)


def expected_trails(data_dir):
    """Trace each watchlisted output in FIFO order, one transaction at a time."""
    blocks = rows_of(data_dir, "parsed_blocks")
    values = defaultdict(dict)
    owners = {}
    inputs = {}
    spenders = defaultdict(set)
    for o in model.flatten_outputs(blocks) + rows_of(data_dir, "graph_txouts"):
        values[o["txid"]][o["output_index"]] = o["satoshi"]
        owners[o["txid"], o["output_index"]] = o["address"]
    for s in model.flatten_spends(blocks) + rows_of(data_dir, "graph_inputs"):
        inputs[s["txid"], s["input_index"]] = s["prev_txid"], s["prev_index"]
    for spender, outpoint in inputs.items():
        spenders[outpoint].add(spender)

    def trace(outpoint, offset, size, source_offset, hops):
        if outpoint not in spenders:
            yield source_offset, size, "unspent", *outpoint, offset, hops
            return
        txid, input_index = min(spenders[outpoint])
        prior_outpoints = (
            inputs.get((txid, n), (None, None)) for n in range(input_index)
        )
        prior_values = [values[prev].get(index) for prev, index in prior_outpoints]
        if None in prior_values or sorted(values[txid]) != list(
            range(len(values[txid]) or 1)
        ):
            yield source_offset, size, "unknown", txid, None, None, hops
            return
        offset = offset + sum(prior_values)
        output_start = 0
        for index, value in [*sorted(values[txid].items()), (None, 2**70)]:
            start = max(offset, output_start)
            stop = min(offset + size, output_start + value)
            segment = start - output_start, stop - start, source_offset + start - offset
            if start < stop and index is None:
                yield segment[2], segment[1], "fee", txid, None, segment[0], hops + 1
            elif start < stop:
                yield from trace((txid, index), *segment, hops + 1)
            output_start += value

    watchlist = {entry["address"] for entry in rows_of(data_dir, "watchlist")} - {None}
    return [
        (address, txid, index, *trail)
        for (txid, index), address in owners.items()
        if address in watchlist and values[txid][index]
        for trail in trace((txid, index), 0, values[txid][index], 0, 0)
    ]


def test_trace_coins_in_order(spark, data_dir):
    totals = Counter()
    for _, source, index, _, satoshi, outcome, txid, position, *_ in expected_trails(
        data_dir
    ):
        destination = f"{txid}-{position}" if outcome == "unspent" else txid
        totals[f"{source}-{index}", destination, outcome] += satoshi
    assert_same_rows(
        trace_coins_in_order(spark, data_dir), [(*key, n) for key, n in totals.items()]
    )


@pytest.mark.usefixtures("hot_keys")
def test_coin_trails_with_skewed_outputs(spark, awkward_dir):
    assert_same_rows(coin_trails(spark, awkward_dir), expected_trails(awkward_dir))


def test_edge_case_data_covers_all_trail_outcomes(awkward_dir):
    assert {row[5] for row in expected_trails(awkward_dir)} == {
        "unspent",
        "fee",
        "unknown",
    }


def test_double_spends_count_toward_offsets_and_index_gaps_end_trails(spark, tmp_path):
    # Synthetic txids: a creates four watchlisted outputs, which b through e spend.
    a, b, c, d, e = (letter * 64 for letter in "abcde")
    outputs = [(a, n, 10, "watched") for n in range(4)]
    outputs += [
        (b, 0, 4, None),
        (c, 0, 13, "watched"),
        (d, 0, 10, None),
        (e, 1, 10, None),
    ]
    inputs = [
        (b, 0, a, 0),
        (b, 1, a, 0),
        (c, 0, a, 0),
        (c, 1, a, 1),
        (d, 1, a, 2),
        (e, 0, a, 3),
    ]
    data_dir = write_tables(
        tmp_path,
        graph_txouts=[dict(zip(COLUMNS["graph_txouts"], row)) for row in outputs],
        graph_inputs=[dict(zip(COLUMNS["graph_inputs"], row)) for row in inputs * 2],
        watchlist=[dict(watch_id=1, address="watched", case_name="case")],
    )
    expected = [
        (f"{a}-0", f"{b}-0", "unspent", 4),
        (f"{a}-0", b, "fee", 6),
        (f"{a}-1", f"{c}-0", "unspent", 3),
        (f"{a}-1", c, "fee", 7),
        (f"{a}-2", d, "unknown", 10),
        (f"{a}-3", e, "unknown", 10),
        (f"{c}-0", f"{c}-0", "unspent", 13),
    ]
    assert_same_rows(trace_coins_in_order(spark, data_dir), expected)


def test_mix_probabilities_sum_to_one_for_every_output(spark, data_dir):
    totals = Counter()
    for row in collect(link_mix_participants(spark, data_dir)):
        assert 0 < row["probability"] <= 1
        totals[row["txid"], row["output_satoshi"]] += row["probability"]
    assert list(totals.values()) == pytest.approx([1] * len(totals)) != []

    mixes = {row["txid"] for row in collect(equal_output_mixes(spark, data_dir))}
    outputs = (
        o
        for o in rows_of(data_dir, "graph_txouts")
        if o["txid"] in mixes and o["satoshi"]
    )
    assert set(totals) == {(o["txid"], o["satoshi"]) for o in outputs}


def test_high_probability_funders_pay_equal_fees_in_sample_mixes(spark, sample_dir):
    links = link_mix_participants(spark, sample_dir).where(
        "kind = 'change' and probability > 0.9"
    )
    costs = defaultdict(set)
    for row in collect(links):
        costs[row["txid"]].add(row["input_satoshi"] - row["output_satoshi"])
    assert len(costs) >= 20 and all(len(amounts) == 1 for amounts in costs.values())


def write_synthetic_mix(folder, input_values, output_values, n_unknown=0):
    funding_txid, mix_txid = "aa" * 32, "bb" * 32
    outputs = [
        dict(txid=txid, output_index=index, satoshi=satoshi)
        for txid, values in ((funding_txid, input_values), (mix_txid, output_values))
        for index, satoshi in enumerate(values)
    ]
    indices = range(len(input_values) + n_unknown)
    spends = [
        dict(txid=mix_txid, prev_txid=funding_txid, prev_index=index)
        for index in indices
    ]
    return write_tables(folder, graph_txouts=outputs * 2, graph_spends=spends * 2)


def test_change_is_linked_to_pooled_inputs(spark, tmp_path):
    # Three synthetic participants contribute one, two and three inputs. Each pays a fee of 10.
    input_values = [1_510, 600, 700, 350, 370, 400]
    output_values = [500, 290, 110] + [1_000] * 3
    links = link_mix_participants(
        spark, write_synthetic_mix(tmp_path, input_values, output_values)
    )
    expected = [
        ("change", 0, 500, 1.0),
        ("change", 1, 290, 6 / 13),
        ("change", 2, 290, 7 / 13),
    ]
    expected += [
        ("pooled", index, 110, input_values[index] / 1_120) for index in (3, 4, 5)
    ]
    links = links.select("kind", "prev_index", "output_satoshi", "probability")
    assert_same_rows(links.where("kind != 'mixed'"), expected)


def test_change_stays_unexplained_if_an_input_is_unknown(spark, tmp_path):
    data_dir = write_synthetic_mix(
        tmp_path, [1_510, 1_010], [500] + [1_000] * 3, n_unknown=1
    )
    links = link_mix_participants(spark, data_dir).select(
        "kind", "prev_index", "output_satoshi"
    )
    assert_same_rows(links.where("kind != 'mixed'"), [("unexplained", None, 500)])


def test_mix_change_is_linked_to_input_with_matching_amount(spark, tmp_path):
    # Six synthetic participants each pay a fee of 10. The second funds two equal outputs, the third
    # receives change larger than the denomination, the next two contribute the same amount, and
    # the last pools two small inputs.
    input_values = [1_500, 2_710, 9_005, 1_310, 1_310, 600, 410]
    data_dir = write_synthetic_mix(
        tmp_path, input_values, [490, 700, 7_995, 300, 300] + [1_000] * 7
    )

    certain_links = [(0, 490, 1, 1.0), (1, 700, 1, 1.0), (2, 7_995, 1, 1.0)]
    ambiguous_links = [(3, 300, 2, 0.5), (4, 300, 2, 0.5)]
    weights = [1, 2, 1, 1, 1, 0.6, 0.41]
    mixed_links = [
        (index, 1_000, 7, n / sum(weights)) for index, n in enumerate(weights)
    ]
    links = link_mix_participants(spark, data_dir, ParticipantAssumptions(max_inputs=1))
    links = links.select("prev_index", "output_satoshi", "n_alike", "probability")
    assert_same_rows(links, certain_links + ambiguous_links + mixed_links)


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_subset_counts_match_brute_force(size):
    values = np.array([1, 2, 2, 2, 5, 7, 11, 11])
    lows = np.arange(-2, 30)
    for index, excluded in enumerate(values):
        sums = list(map(sum, combinations(np.delete(values, index), size)))
        expected = [sum(low <= total <= low + 2 for total in sums) for low in lows]
        assert (
            count_subsets_in_range(values, excluded, lows, lows + 2, size).tolist()
            == expected
        )


@pytest.mark.parametrize(
    "n_people, sizes, fees, least_share",
    [
        (400, [2], [1000], 0.95),
        (30, [1, 2, 3], [1000], 0.95),
        (30, [1, 2], range(800, 1200), 0.9),
    ],
)
def test_change_is_linked_to_known_funders(
    spark, tmp_path, n_people, sizes, fees, least_share
):
    rng = random.Random(7)
    denomination = 10**7
    input_values = []
    inputs_by_change = {}
    for _ in range(n_people):
        size = rng.choice(sizes)
        amounts = [
            rng.randrange(denomination // size + 2000, 3 * denomination)
            for _ in range(size)
        ]
        change = sum(amounts) - denomination - rng.choice(fees)
        inputs_by_change[change] = range(len(input_values), len(input_values) + size)
        input_values += amounts
    data_dir = write_synthetic_mix(
        tmp_path, input_values, [*inputs_by_change, *[denomination] * n_people]
    )
    links = link_mix_participants(spark, data_dir, ParticipantAssumptions(max(sizes)))
    links = collect(links.where("kind != 'mixed'"))
    correct = (
        row
        for row in links
        if row["prev_index"] in inputs_by_change[row["output_satoshi"]]
    )
    assert sum(row["probability"] for row in correct) / n_people > least_share


def test_shortest_paths_store_each_address_once_across_cases(
    spark, tmp_path, monkeypatch
):
    # Use very long synthetic addresses so that their copies dominate the stored size.
    rng = random.Random(0)
    start, *addresses = (rng.randbytes(2000).hex() for _ in range(401))
    hop1 = addresses[:200]
    hop2 = addresses[200:]
    cases = [f"case{n}" for n in range(20)]
    payers = [(b"1", start), *((b"2", addr) for addr in hop1)]
    payees = [
        *((b"1", addr) for addr in hop1),
        *((b"2", addr) for addr in [start, *hop2]),
    ]
    watchlist = [(case, addr) for case in cases for addr in (start, "unseen")]
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    hops = find_shortest_paths(
        spark.createDataFrame(payers, "txid binary, src string"),
        spark.createDataFrame(payees, "txid binary, dst string"),
        spark.createDataFrame(watchlist, "case_name string, address string"),
        max_hops=6,
    )
    expected_paths = [
        (start, 0, None),
        ("unseen", 0, None),
        *((addr, 1, start) for addr in hop1),
    ]
    expected_paths += [(addr, 2, min(hop1)) for addr in hop2]
    assert_same_rows(hops, [(case, *path) for case in cases for path in expected_paths])
    stored_bytes = sum(
        pq.read_table(file).nbytes for file in tmp_path.rglob("*.parquet")
    )
    assert 0 < stored_bytes < 2 * sum(map(len, addresses))
