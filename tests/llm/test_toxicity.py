"""Test the index against brute-force search, and scores against a reference and held-out labels."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.block_max import BlockMaxIndex
from ledgerloom.llm.queries import toxicity_scores
from ledgerloom.llm.sparse import Calibration, SparseRows, sigmoid
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    VOCABULARY,
    collect_by_id,
    documents,
    replace_words,
    edge_case_rows,
    prose,
    table,
)
from tests.support.tables import collect, rows_of

# Made-up insults.
INSULTS = ["snarg", "blorp", "grunk"]


def make_toxic_text(seed, n_words):
    return f"{prose(seed, n_words)} {prose(seed, n_words // 30 + 2, INSULTS)}"


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_index_returns_exact_top_k_by_inner_product():
    rng = np.random.default_rng(0)
    dense = (
        rng.integers(1, 9, (900, 30))
        / 8
        * (rng.random((900, 30)) < np.linspace(0, 0.2, 30))
    )
    rows, columns = np.nonzero(dense)
    vectors = SparseRows(
        np.searchsorted(rows, np.arange(901)), columns, dense[rows, columns]
    )
    index = BlockMaxIndex(vectors, 30, block_size=8)
    for query, (neighbours, scores) in zip(
        dense, index.nearest(vectors, 7), strict=True
    ):
        exact_scores = dense @ query
        top_k = [
            n
            for n in np.argsort(-exact_scores, kind="stable")[:7]
            if exact_scores[n] > 0
        ]
        assert (
            neighbours.tolist() == top_k
            and scores.tolist() == exact_scores[top_k].tolist()
        )


def test_index_prunes_blocks_that_cannot_reach_top_k():
    weights = np.linspace(0.001, 1, 800)
    index = BlockMaxIndex(
        SparseRows(np.arange(801), np.zeros(800, int), weights), 1, block_size=64
    )
    query = SparseRows(np.arange(2), np.zeros(1, int), np.ones(1))
    assert index.scores(query, 7)[1].sum() == 1
    assert next(index.nearest(query, 7))[0].tolist() == list(range(799, 792, -1))


def test_calibration_recovers_a_known_curve():
    rng = np.random.default_rng(0)
    scores = rng.random(50_000)
    fitted = Calibration.fit(scores, rng.random(50_000) < sigmoid(6 * scores - 4))
    assert (fitted.slope, fitted.intercept) == pytest.approx((6, -4), abs=0.15)


@pytest.mark.parametrize("stress", [0, 10])
def test_neighbours_similarities_and_votes_match_reference(spark, stress):
    vocabulary = [
        word
        for n, word in enumerate(VOCABULARY[::5])
        for _ in range(1 + 300 // (n + 1))
    ]
    texts = [
        prose(n, 20 + n % 90, vocabulary) + " snarg blorp" * (n % 4 == 0)
        for n in range(400)
    ]
    label_by_id = {n: int(n % 4 == 0) for n in range(300)}
    term_counts = [
        Counter(text.split() + [word[:5] + "*" for word in text.split()])
        for text in texts
    ]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    clean_freqs, toxic_freqs = (
        Counter(t for n in label_by_id for t in term_counts[n] if label_by_id[n] == y)
        for y in (0, 1)
    )
    training_terms = clean_freqs + toxic_freqs
    base_rate = (toxic_freqs.total() + 1) / (
        toxic_freqs.total() + clean_freqs.total() + 2
    )
    toxic_term_rate = 400 * base_rate / (400 * base_rate + 1 - base_rate)

    def term_weight(term, count):
        odds = (
            0.003
            * (toxic_term_rate / base_rate) ** toxic_freqs[term]
            * ((1 - toxic_term_rate) / (1 - base_rate)) ** clean_freqs[term]
        )
        boost = stress * odds / (1 + odds)
        doc_freq = doc_freqs[term] if term in training_terms else 1
        factor = boost * (odds > 1) if term.endswith("*") else 1 + boost
        return math.sqrt(count) * math.log(401 / doc_freq) * factor

    all_terms = sorted(doc_freqs)
    vectors = np.array(
        [
            [term_weight(t, counts[t]) if t in counts else 0 for t in all_terms]
            for counts in term_counts
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(docs, labels(spark, label_by_id.items()), k=9, stress=stress)
    for doc_id, row in collect_by_id(score_toxicity(docs, model)).items():
        cosines = vectors[:300] @ vectors[doc_id]
        top_k = np.argsort(-cosines)[:9]
        assert [neighbour["doc_id"] for neighbour in row["neighbours"]] == top_k[
            :3
        ].tolist()
        assert [
            neighbour["similarity"] for neighbour in row["neighbours"]
        ] == pytest.approx(cosines[top_k[:3]])
        vote = np.average(
            top_k % 4 == 0, weights=cosines[top_k] / (1.02 - cosines[top_k])
        )
        assert row["vote"] == pytest.approx(vote, abs=1e-5)


def test_shared_footer_does_not_affect_example_weights_or_predictions(spark):
    def make_page(n):
        return (
            n,
            f"{make_toxic_text(n, 40) if n % 4 == 0 else prose(n, 40)} {prose('footer', 150)}",
        )

    docs = documents(spark, map(make_page, range(800)))
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(600)])
    )
    assert model.say.tolist() == [1] * 600
    actual = collect_by_id(score_toxicity(docs.where("doc_id >= 600"), model))
    assert {n for n, row in actual.items() if row["predicted"]} == set(
        range(600, 800, 4)
    )


def test_held_out_documents_are_scored_accurately_without_leakage(spark, large_dir):
    scores = collect_by_id(toxicity_scores(spark, large_dir))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5)
        assert not any(
            scores[neighbour["doc_id"]]["held_out"] for neighbour in row["neighbours"]
        )
    held_out = [
        row for row in rows_of(large_dir, "labels") if scores[row["doc_id"]]["held_out"]
    ]
    y_true = np.array([label["toxic"] == 1 for label in held_out])
    y_prob = np.array([scores[label["doc_id"]]["score"] for label in held_out])
    assert (y_prob[y_true] >= 0.5).mean() >= 0.9 and y_true[
        y_prob >= 0.5
    ].mean() >= 0.97
    assert ((y_prob - y_true) ** 2).mean() < 0.015


def test_scores_depend_only_on_full_text(spark):
    training = [
        (n, make_toxic_text(n, 60) if n % 4 == 0 else prose(n, 60)) for n in range(200)
    ]
    labels_df = labels(
        spark, [(n, int(n % 4 == 0)) for n in range(200)] + [(9000, None), (None, 1)]
    )
    model = fit_toxicity(documents(spark, training + edge_case_rows()), labels_df)

    toxic_text = make_toxic_text("rude", 90)
    toxic_rows = [
        (1, toxic_text),
        (1, toxic_text),
        (None, toxic_text.upper()),
        (2, make_toxic_text("long", 150_000)),
    ]
    toxic_scores = collect(score_toxicity(documents(spark, toxic_rows), model))
    assert [row["predicted"] for row in toxic_scores] == [1] * 4
    assert len({row["score"] for row in toxic_scores if row["doc_id"] != 2}) == 1
    assert all(
        row["terms"] and row["neighbours"][0]["doc_id"] % 4 == 0 for row in toxic_scores
    )

    clean_scores = collect(score_toxicity(documents(spark, edge_case_rows()), model))
    assert len(clean_scores) == len(edge_case_rows()) and all(
        0 < row["score"] < 0.1 for row in clean_scores
    )


def test_toxic_near_duplicates_do_not_bias_neutral_terms(spark):
    training = [
        (n, make_toxic_text(n, 60) if n % 4 == 0 else prose(n, 60)) for n in range(200)
    ]
    training += [
        (1000 + 4 * n, replace_words(make_toxic_text("copied", 300), [n]))
        for n in range(100)
    ]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n, _ in training])
    models = [
        fit_toxicity(documents(spark, training[:n]), labels_df) for n in (201, 300)
    ]
    assert len(models[1].say) == 300 and models[1].say.sum() == pytest.approx(201)
    original = pa.array([make_toxic_text("copied", 300)])
    baseline_terms, terms_with_duplicates = (
        model.score(original)["terms"][0].as_py() for model in models
    )
    assert set(terms_with_duplicates) == set(baseline_terms) >= set(INSULTS)


def test_unseen_inflections_of_an_insult_match_by_stem(spark):
    def make_inflected_text(seed):
        return " ".join(
            [prose(seed, 60), *(f"grüñk{seed}x{form}" for form in range(3))]
        )

    training = [
        (n, make_inflected_text(n) if n % 8 == 0 else prose(n, 60)) for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 8 == 0)) for n in range(200)])
    model = fit_toxicity(documents(spark, training), labels_df)
    held_out = [
        (1, make_inflected_text("new")),
        (2, f"{prose('mild', 60)} grüñ grüñe grunk"),
    ]
    actual = collect_by_id(score_toxicity(documents(spark, held_out), model))
    assert (actual[1]["predicted"], actual[1]["terms"][0]) == (1, "grüñk*")
    assert actual[2]["predicted"] == 0


def test_examples_without_words_yield_empty_vocabulary_and_threshold_is_inclusive(
    spark,
):
    docs = documents(spark, [(1, None), (2, "?!")])
    model = fit_toxicity(docs, labels(spark, [(1, 0), (2, 1)]))
    assert len(model.space.hashes) == 0
    at_threshold = replace(model, calibration=lambda votes: votes + 0.5).score(
        pa.array(["a"])
    )
    assert (at_threshold["score"].tolist(), at_threshold["predicted"].tolist()) == (
        [0.5],
        [1],
    )


def test_max_postings_limits_example_count_without_truncation(spark):
    docs = documents(spark, [(n, prose(n, 500)) for n in range(100)])
    model = fit_toxicity(
        docs, labels(spark, [(n, n % 2) for n in range(100)]), max_postings=20_000
    )
    assert 10 < len(model.doc_ids) < 40
    (neighbours,) = model.score(pa.array([prose(int(model.doc_ids[0]), 500)]))[
        "neighbours"
    ]
    assert neighbours[0][:2] == (model.doc_ids[0], pytest.approx(1))


def test_handles_degenerate_training_data_and_empty_input(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    empty_df = documents(spark, [])
    for examples, label_rows in [(empty_df, []), (docs, [(1, 0), (2, 0)])]:
        model = fit_toxicity(examples, labels(spark, label_rows))
        assert [row["predicted"] for row in collect(score_toxicity(docs, model))] == [
            0,
            0,
        ]
    assert score_toxicity(empty_df, model).count() == 0
