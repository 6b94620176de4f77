"""Evaluate models on held-out data against simple baselines."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ledgerloom.graph.address_graph import AddressGraph
from ledgerloom.learning import embeddings, owners, transactions
from tests.support.tables import (
    COLUMNS,
    assert_same_rows,
    collect,
    rows_of,
    terms,
    write_tables,
)

LATEST_BLOCK_TIME_SQL = "(SELECT max(block_time) FROM blocks)"


def reference_auc(positives, negatives):
    """Return the ROC AUC: how often a positive outscores a negative, counting ties as half."""
    negatives = np.sort(negatives)
    rank_sums = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return rank_sums.mean() / 2 / len(negatives)


def is_held_out(address):
    return sha256(address.encode()).hexdigest()[0] in "0123"


def test_classified_addresses_include_most_frequent_tag(spark, awkward_dir):
    votes = defaultdict(list)
    for tag in rows_of(awkward_dir, "address_tags"):
        if category := (tag["category"] or "").strip(" ").lower():
            votes[tag["address"]].append(category)
    addresses = {row["address"] for row in rows_of(awkward_dir, "graph_txouts")} - {
        None
    }
    expected = [
        (a, max(sorted(votes[a]), key=votes[a].count, default=None), is_held_out(a))
        for a in addresses
    ]
    result = owners.classify_addresses(spark, awkward_dir).where(
        "predicted in ('miner', 'mixer')"
    )
    assert_same_rows(result.drop("predicted"), expected)


def test_classifier_beats_majority_class_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = collect(owners.classify_addresses(spark, sample_dir))
    labeled_rows = [row for row in rows if row["tagged"]]
    ((majority_class, _),) = Counter(
        r["tagged"] for r in labeled_rows if not r["held_out"]
    ).most_common(1)
    holdout_rows = [row for row in labeled_rows if row["held_out"]]
    gains = [
        (r["predicted"] == r["tagged"]) - (r["tagged"] == majority_class)
        for r in holdout_rows
    ]
    assert len(gains) >= 40 and np.mean(gains) >= 0.2

    tables = {name: rows_of(sample_dir, name) for name in COLUMNS}
    tables["address_tags"] = [
        tag | {"category": "decoy"} if is_held_out(tag["address"] or "") else tag
        for tag in tables["address_tags"]
    ]
    relabeled_df = owners.classify_addresses(spark, write_tables(tmp_path, **tables))
    original_predictions = [(row["address"], row["predicted"]) for row in rows]
    assert_same_rows(relabeled_df.select("address", "predicted"), original_predictions)


def test_segments_are_compact_and_match_nearest_centroid(spark, data_dir):
    result = owners.segment_addresses(spark, data_dir)
    totals_sql = """
        SELECT address, count(*), count(*) FILTER (NOT unspent), sum(satoshi),
            coalesce(sum(satoshi) FILTER (unspent), 0)
        FROM coins WHERE address IS NOT NULL GROUP BY address"""
    assert_same_rows(result.drop("segment"), terms(data_dir, totals_sql))

    table = np.array([list(row.values())[1:] for row in collect(result)], float)
    segment_ids, assignments = np.unique(table[:, 4], return_inverse=True)
    features = np.log1p(table[:, :4])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[assignments == n].mean(axis=0) for n in range(len(segment_ids))]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(8))
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.9
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_transaction_anomalies(spark, data_dir):
    features_sql = (
        "SELECT txid, n_inputs, n_outputs, total_out, fee FROM fees WHERE fee >= 0"
    )
    rows = terms(data_dir, features_sql)
    features = np.log1p([row[1:] for row in rows])
    features -= features.mean(axis=0)
    scores = (
        (features @ np.linalg.pinv(np.cov(features.T, bias=True)) * features)
        .sum(axis=1)
        .tolist()
    )
    expected = [(row[0], score, score > 18.47) for row, score in zip(rows, scores)]
    assert_same_rows(transactions.transaction_anomalies(spark, data_dir), expected)


def test_mean_anomaly_score_equals_rank_of_singular_covariance(
    spark, sample_dir, tmp_path
):
    tables = {name: rows_of(sample_dir, name) for name in COLUMNS}
    tables["graph_txs"] = [
        tx for tx in tables["graph_txs"] if tx["n_inputs"] == tx["n_outputs"]
    ]
    scored = collect(
        transactions.transaction_anomalies(spark, write_tables(tmp_path, **tables))
    )
    assert np.mean([row["score"] for row in scored]) == pytest.approx(3)


def fees_around_cutoff(data_dir, operator):
    condition = (
        f"fee >= 0 AND block_time {operator} {LATEST_BLOCK_TIME_SQL} - INTERVAL 30 DAY"
    )
    return terms(data_dir, f"SELECT txid, fee FROM fees WHERE {condition}")


def test_fees_are_predicted_for_the_last_thirty_days(spark, data_dir):
    predictions_df = transactions.predict_fees(spark, data_dir).where(
        "predicted_fee between 0 and 1e16"
    )
    assert_same_rows(
        predictions_df.drop("predicted_fee"), fees_around_cutoff(data_dir, ">")
    )


def test_fee_model_beats_median_baseline(spark, large_dir):
    result = transactions.predict_fees(spark, large_dir).toPandas()
    median = np.median([fee for _, fee in fees_around_cutoff(large_dir, "<=")])
    model_error, baseline_error = (
        np.abs(np.log1p(prediction) - np.log1p(result.fee)).mean()
        for prediction in (result.predicted_fee, median)
    )
    assert len(result) >= 1000 and model_error <= 0.95 * baseline_error


def test_quick_spends_are_predicted_for_latest_fully_labeled_window(spark, data_dir):
    labels_sql = f"""
        SELECT txid, output_index, coalesce(spent <= made + INTERVAL 7 DAY, false) FROM lifetimes
        WHERE made > {LATEST_BLOCK_TIME_SQL} - INTERVAL 37 DAY AND made <= {LATEST_BLOCK_TIME_SQL} - INTERVAL 7 DAY"""
    predictions_df = transactions.predict_quick_spends(spark, data_dir)
    valid_df = predictions_df.where("probability between 0 and 1")
    assert_same_rows(valid_df.drop("probability"), terms(data_dir, labels_sql))


def test_quickly_spent_outputs_get_higher_probabilities(spark, large_dir):
    result = transactions.predict_quick_spends(spark, large_dir).toPandas()
    positives = result.probability[result.quick]
    negatives = result.probability[~result.quick]
    assert len(result) >= 2000 and reference_auc(positives, negatives) >= 0.58


def test_neighbours_have_similar_embeddings(spark, data_dir):
    edges = terms(data_dir, "FROM neighbours")
    rows = collect(embeddings.address_embeddings(spark, data_dir))
    assert {row["address"]: row["neighbours"] for row in rows} == Counter(
        a for a, _ in edges
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert vectors.shape[1] == 16 and np.allclose(np.linalg.norm(vectors, axis=1), 1)

    address_index = {row["address"]: n for n, row in enumerate(rows)}
    adjacent = np.zeros((len(rows), len(rows)), bool)
    adjacent[
        [address_index[a] for a, _ in edges], [address_index[b] for _, b in edges]
    ] = True
    similarity = vectors @ vectors.T
    non_adjacent = ~adjacent & ~np.eye(len(rows), dtype=bool)
    assert reference_auc(similarity[adjacent], similarity[non_adjacent]) >= 0.75


def test_embeddings_predict_edges_in_hub_dominated_graph(spark):
    edges_df = spark.range(3000).selectExpr(
        "'leaf' || id as src", "'hub' || (id % 6) as dst"
    )
    rows = collect(embeddings.compute_embeddings(AddressGraph.of(edges_df)))
    vectors = {row["address"]: np.array(row["embedding"]) for row in rows}
    edge_scores = [vectors[f"leaf{n}"] @ vectors[f"hub{n % 6}"] for n in range(3000)]
    non_edge_scores = [
        vectors[f"leaf{n}"] @ vectors[f"leaf{n // 7}"] for n in range(1, 3000)
    ]
    assert reference_auc(edge_scores, non_edge_scores) >= 0.75
