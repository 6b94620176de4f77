"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from ledgerloom.llm import near_duplicates as operator
from ledgerloom.llm.chosen_paths import PathSearchConfig
from ledgerloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from ledgerloom.llm.queries import near_duplicates
from ledgerloom.operators import joins
from tests.llm.support import documents, replace_words, edge_case_rows, prose
from tests.support.tables import assert_same_rows, rows_of


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def brute_force_clusters(rows):
    shingle_sets = [
        (doc_id, {hash(shingle) for shingle in shingles(text)}) for doc_id, text in rows
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, first), (b, second) in combinations(shingle_sets, 2):
        sizes = len(first), len(second)
        if None not in (a, b) and 4 * min(sizes) >= 3 * max(sizes) > 0:
            if clusters[a] is not clusters[b] and 7 * len(first & second) >= 3 * sum(
                sizes
            ):
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(hashes), min(clusters[n]), min(clusters[n]) == n)
        for n, hashes in shingle_sets
    ]


def make_variants(first_id, count, n_words, max_edits):
    rng = random.Random(first_id)
    original = prose(first_id, n_words)
    edits = (
        rng.sample(range(n_words), rng.randint(0, max_edits)) for _ in range(count)
    )
    return [
        (first_id + n, replace_words(original, positions))
        for n, positions in enumerate(edits)
    ]


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in rows_of(sample_dir, "documents")]
    assert_same_rows(near_duplicates(spark, sample_dir), brute_force_clusters(rows))


def test_clustering_handles_edge_cases_chains_and_threshold_boundary(spark):
    words = prose("chain", 1000).split()
    chain = [(100 - n, " ".join(words[10 * n : 10 * n + 100])) for n in range(40)]
    at_threshold = [(200, " ".join(words[600:704])), (201, " ".join(words[600:679]))]
    below_threshold = [(300, " ".join(words[800:904])), (301, " ".join(words[800:878]))]
    long_duplicate = [
        (400, replace_words(prose("long", 200_000), range(0, 200_000, 40)))
    ]
    rows = chain + at_threshold + below_threshold + long_duplicate + edge_case_rows()
    expected = brute_force_clusters(rows)
    assert {(100, 61), (201, 200), (301, 301), (9008, 400)} <= {
        (r[0], r[2]) for r in expected
    }
    assert_same_rows(near_duplicate_classes(documents(spark, rows)), expected)


@pytest.mark.usefixtures("many_tasks")
def test_clusters_much_larger_than_leaf_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    duplicates = [(5000 + n, prose("copied", 50)) for n in range(300)]
    templated = [
        (6000 + n, f"{prose('footer', 60)} {prose(n, n % 50)}") for n in range(200)
    ]
    rows = (
        make_variants(0, 300, 150, 7)
        + make_variants(1000, 200, 600, 2)
        + duplicates
        + templated
    )
    actual = near_duplicate_classes(
        documents(spark, rows), PathSearchConfig(leaf_size=16, tile_side=16)
    )
    assert_same_rows(actual, brute_force_clusters(rows))


def test_long_templated_pages_avoid_all_pairs_verification(spark, monkeypatch):
    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    original_verify = operator._measured
    pair_counts = []
    monkeypatch.setattr(operator, "_measured", verify_spy)
    monkeypatch.setattr(operator, "_CELL_SHINGLES", 2**15)
    suffix_lengths = {7: 100, 50: 1000, 51: 1000}
    pages = [
        (n, f"{prose('all', 4000)} {prose(n, suffix_lengths.get(n, 1300))}")
        for n in range(100)
    ]
    pages += [(100 + n, replace_words(pages[n][1], [n])) for n in range(20)]
    expected = brute_force_clusters(pages)
    assert {(50, 7), (51, 7), (52, 52), (119, 19)} <= {
        (row[0], row[2]) for row in expected
    }
    assert_same_rows(near_duplicate_classes(documents(spark, pages)), expected)
    assert sum(pair_counts) < 3 * len(pages)


def test_higher_recall_requires_more_trees():
    default = PathSearchConfig()
    high_recall = PathSearchConfig(recall=0.9999)
    assert default.n_trees() < high_recall.n_trees()
    assert default.miss_chance(default.n_trees(), depth=3) < 1e-6


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 30)
    rows = [
        (2, text),
        (1, text),
        (1, text),
        (3, None),
        (4, ""),
        (None, text),
        (None, "other"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
