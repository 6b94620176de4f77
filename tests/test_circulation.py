"""Test strongly connected components against a breadth-first search from every node."""

import random
from collections import defaultdict
from itertools import count

from ledgerloom.graph.circulation import address_strong_components
from ledgerloom.operators.reachability import find_min_reachable_nodes
from ledgerloom.operators.strong_components import strong_components
from ledgerloom.storage import workspace
from tests.support.tables import assert_same_rows, collect, terms


def reachability_and_sccs(edges):
    successors = defaultdict(set)
    for a, b in edges:
        successors[a].add(b)
        successors[b].add(b)
    reachable = {}
    for start in successors:
        reachable[start], frontier = {start}, {start}
        while (
            frontier := set().union(*map(successors.get, frontier)) - reachable[start]
        ):
            reachable[start] |= frontier
    return reachable, {
        a: frozenset(b for b in reachable[a] if a in reachable[b]) for a in reachable
    }


def test_address_strong_components(spark, data_dir):
    reachable, sccs = reachability_and_sccs(terms(data_dir, "FROM links"))
    core = min(sccs, key=lambda address: (-len(sccs[address]), address))
    regions = {(1, 1): "core", (1, 0): "in", (0, 1): "out", (0, 0): "other"}
    expected = [
        (
            address,
            min(scc),
            len(scc),
            regions[core in reachable[address], address in reachable[core]],
        )
        for address, scc in sccs.items()
    ]
    assert_same_rows(address_strong_components(spark, data_dir), expected)


def test_strong_components_separates_long_cycle_and_chained_short_cycles(spark):
    rng = random.Random(0)
    cycle_edges = [(n, (n + 1) % 60) for n in range(60)]
    path_edges = [(n, n + 1) for n in range(59, 100)]
    back_edges = [(n, n - rng.randint(1, 4)) for n in range(65, 100, 5)]
    edges = cycle_edges + path_edges + back_edges
    actual = defaultdict(set)
    for row in collect(
        strong_components(spark.createDataFrame(edges, "a long, b long"), 14)
    ):
        actual[row["component"]].add(row["node"])
    expected = {scc for scc in reachability_and_sccs(edges)[1].values() if len(scc) > 1}
    assert {frozenset(scc) for scc in actual.values() if len(scc) > 1} == expected


def test_relabeling_a_long_path_converges_in_few_iterations(spark, monkeypatch):
    # Label 1 reaches the path first. Node 0 is more hops upstream and cannot reach node 1.
    path = range(100, 400)
    edges = [(0, 502), (502, 501), (501, 500), (500, 100), *zip(path, path[1:])]
    edges += [(1, node) for node in path]
    table_counter = count()
    original_new_folder = workspace.new_folder

    def new_folder_with_limit(*args):
        assert next(table_counter) < 30, "The path is walked edge by edge."
        return original_new_folder(*args)

    monkeypatch.setattr(workspace, "new_folder", new_folder_with_limit)
    expected = [(0, 0, 0), (1, 1, 1), (502, 0, 100), (501, 0, 100), (500, 0, 100)]
    labels = find_min_reachable_nodes(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(labels, expected + [(node, 0, node) for node in path])


def test_labels_propagate_across_high_degree_nodes_and_split_subgraphs(spark, hot_keys):
    rng = random.Random(0)
    edges = [(rng.randint(1, 120), rng.randint(1, 120)) for _ in range(130)]
    edges += [(0, 200), (7, 7), *edges[:5], *((60, n) for n in range(100, 112))]
    reachable, _ = reachability_and_sccs(edges)
    expected = [
        (n, min(m for m in reachable if n in reachable[m]), min(reachable[n]))
        for n in reachable
    ]
    assert_same_rows(
        find_min_reachable_nodes(spark.createDataFrame(edges, "a long, b long"), 8),
        expected,
    )
