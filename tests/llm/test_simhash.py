"""Test SimHash, vantage-point trees and clustering against brute force. All texts are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from ledgerloom.llm import vantage_points
from ledgerloom.llm.queries import simhash_duplicates
from ledgerloom.llm.simhash import fingerprint_documents, simhash_classes
from ledgerloom.llm.vantage_points import (
    HammingSearch,
    VantageTree,
    find_close_pairs,
    build_overlapping_shards,
    find_spanning_links,
)
from tests.llm.support import documents, replace_words, edge_case_rows, prose
from tests.support.tables import assert_same_rows

SMALL_SHARD_SEARCH = HammingSearch(shard_size=64, sample_size=256)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = "".join(f"{value:064b}" for value in hashes)
    return int(
        "".join("01"[2 * bits[n::64].count("1") > len(hashes)] for n in range(64)), 2
    )


def reference_clusters(rows):
    """Return the expected `(doc_id, fingerprint, component_id, kept)` rows, with unsigned fingerprints."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = []
    neighbours = {
        a: {b for b in fingerprints if (a ^ b).bit_count() <= 3} for a in fingerprints
    }
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        component = {fingerprint}
        while (expanded := set().union(*map(neighbours.get, component))) != component:
            component = expanded
        ids = [
            n
            for (n, _), other in zip(rows, fingerprints)
            if other in component and n is not None
        ]
        component_id = min(ids, default=None)
        expected.append((doc_id, fingerprint, component_id, doc_id == component_id))
    return expected


def make_fingerprints(n_seeds):
    """Generate random fingerprints with neighbours at Hamming distances 1 to 5.

    Also includes a dense cluster and many values that share their upper 32 bits.
    """
    rng, fingerprints = random.Random(n_seeds), set()
    for _ in range(n_seeds):
        seed = rng.getrandbits(64)
        fingerprints |= {
            seed ^ sum(1 << bit for bit in rng.sample(range(64), n)) for n in range(6)
        }
    fingerprints |= {n << 28 for n in range(256)} | {
        rng.getrandbits(32) for _ in range(400)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def brute_force_pairs(fingerprints, radius):
    distance = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    a, b = np.nonzero((distance <= radius) & (fingerprints[:, None] < fingerprints))
    return list(
        zip(fingerprints[a].tolist(), fingerprints[b].tolist(), distance[a, b].tolist())
    )


@pytest.mark.parametrize("size", [1, 2, 32, 33, 65, 1000, None])
@pytest.mark.parametrize("radius", [0, 3, 6])
def test_tree_finds_each_close_pair_once(size, radius):
    fingerprints = make_fingerprints(400)[:size]
    tree = VantageTree(fingerprints.view(np.uint64))
    pairs = np.hstack(
        [tree.members.view(np.int64)[np.array(pair)] for pair in tree.pairs(radius)]
    )
    expected = sorted([a, b] for a, b, _ in brute_force_pairs(fingerprints, radius))
    assert sorted(np.sort(pairs, axis=0).T.tolist()) == expected


def test_triangle_inequality_prunes_most_leaves():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 2**15, dtype=np.uint64)
    n_visits = sum(len(query) for query, _ in VantageTree(fingerprints).visits(3))
    n_unpruned_visits = len(fingerprints) * (len(fingerprints) / 32) / 2
    assert n_visits < n_unpruned_visits / 8


@pytest.mark.parametrize("radius", [3, 4])
def test_finds_pairs_across_shard_boundaries(spark, monkeypatch, radius):
    monkeypatch.setattr(vantage_points, "_SLICE_SIZE", 500)
    fingerprints = make_fingerprints(400)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    actual = find_close_pairs(
        fingerprints_df, HammingSearch(radius, shard_size=128, sample_size=128)
    )
    assert_same_rows(actual, brute_force_pairs(fingerprints, radius))


def test_shard_size_and_overlap_are_bounded(spark):
    fingerprints_df = spark.range(50_000).selectExpr("xxhash64(id) as fingerprint")
    shards = build_overlapping_shards(fingerprints_df, HammingSearch(shard_size=1000))
    sizes = shards.groupBy("shard").count().toArrow()["count"].to_numpy()
    assert sizes.max() <= 2000 and sizes.sum() < 6 * 50_000


def test_link_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = spark.range(2**13).selectExpr("shiftleft(id, 26) as fingerprint")
    assert find_spanning_links(cluster_df).distinct().count() == 2**13 - 1


def test_fingerprints_use_spark_xxhash64_and_clear_tied_bits(spark):
    docs = documents(spark, [(1, "One\ttwo  THREE"), (2, "one two three four")])
    a, b = spark.sql(
        "select xxhash64('one two three'), xxhash64('two three four')"
    ).first()
    assert_same_rows(fingerprint_documents(docs), [(1, a), (2, a & b)])


@pytest.mark.usefixtures("many_tasks")
def test_clustering_handles_edge_cases_duplicates_and_edit_chains(spark):
    base = prose("base", 900)
    chain = [
        (500 - n, replace_words(base, [0]) + f" {prose('tail', 3 * n)}")
        for n in range(120)
    ]
    near_duplicates = [
        (1000 + n, replace_words(prose("near", 300), [n])) for n in range(150)
    ]
    duplicates = [(2000 + n, prose("hot", 20)) for n in range(200)]
    rows = [
        *edge_case_rows(),
        *chain,
        *near_duplicates,
        *duplicates,
        (None, prose("hot", 20)),
    ]
    expected = reference_clusters(rows)
    expected_by_id = {row[0]: row for row in expected}
    assert any(
        (fingerprint ^ expected_by_id[min_id][1]).bit_count() > 3
        for _, fingerprint, min_id, _ in expected
        if min_id
    )

    actual = (
        simhash_classes(documents(spark, rows), search=SMALL_SHARD_SEARCH)
        .toArrow()
        .to_pylist()
    )
    assert_same_rows(
        [row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual], expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert simhash_classes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = reference_clusters([(row["doc_id"], row["text"]) for row in rows])
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in expected
    ]
    assert_same_rows(simhash_duplicates(spark, sample_dir), expected)
