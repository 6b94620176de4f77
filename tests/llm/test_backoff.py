"""Tests for Stupid Backoff scoring against an in-memory reference model."""

import math
import re
from collections import Counter

import pytest

from ledgerloom.llm.backoff import (
    count_ngrams,
    score_leave_one_out,
    score_documents,
    with_ngram,
)
from tests.llm.support import (
    VOCABULARY,
    collect_by_id,
    documents,
    edge_case_rows,
    prose,
)
from tests.support.tables import assert_same_rows

ROWS = [(n, prose(n, 5 * n, VOCABULARY[:25])) for n in range(60)] + edge_case_rows()


def tokenize(text):
    lowered = "".join(char.lower()[0] for char in text or "")
    return tuple(re.findall("[漢字]|[0-9a-z\xc0-\u03ff]+", lowered))


def ngrams(words, order):
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(order, end) + 1)
    )


def reference_score(words, get_count, order):
    log10_score, n_unknown, n_backed_off = 0.0, 0, 0
    for end in range(1, len(words) + 1):
        ngram = full_ngram = words[max(0, end - order) : end]
        while ngram and not get_count(ngram):
            ngram = ngram[1:]
        frequency = (
            get_count(ngram) / get_count(ngram[:-1])
            if ngram
            else 1 / max(get_count(()), 1)
        )
        log10_score += math.log10(frequency * 0.4 ** (len(full_ngram) - len(ngram)))
        n_unknown = n_unknown + (not ngram)
        n_backed_off = n_backed_off + (ngram != full_ngram)
    return (
        len(words),
        n_unknown,
        n_backed_off,
        log10_score,
        10 ** (-log10_score / len(words)) if words else None,
    )


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 2**22), (4, 100_000)])
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    doc_counts = [ngrams(tokenize(text), order) for _, text in ROWS]
    corpus_counts = Counter()
    for counts in doc_counts:
        corpus_counts.update(counts)
    expected = [
        (
            doc_id,
            *reference_score(
                tokenize(text),
                lambda ngram: corpus_counts[ngram] - counts[ngram],
                order,
            ),
        )
        for (doc_id, text), counts in zip(ROWS, doc_counts)
    ]
    scores = score_leave_one_out(documents(spark, ROWS), order, block_bytes=block_bytes)
    assert_same_rows(scores, expected)


def test_unseen_ngrams_back_off_to_lower_orders(spark):
    model = count_ngrams(
        documents(spark, [(1, "a b c a b d"), (2, "C, d!")]), block_bytes=100
    )
    scores = collect_by_id(score_documents(documents(spark, [(7, "a b c d z")]), model))
    expected_score = (2 / 8) * (2 / 2) * (1 / 2) * (0.4 * 1 / 2) * (0.4**3 / 8)
    assert scores[7]["log10_score"] == pytest.approx(math.log10(expected_score))
    assert (scores[7]["n_unknown"], scores[7]["n_backed_off"]) == (1, 2)


def test_ngram_counts_can_be_saved_and_queried(spark, tmp_path):
    count_ngrams(documents(spark, ROWS), block_bytes=500_000).write.parquet(
        f"{tmp_path}/counts"
    )
    corpus_counts = sum((ngrams(tokenize(text), 3) for _, text in ROWS), Counter())
    stored_counts = spark.read.parquet(f"{tmp_path}/counts")
    histogram = Counter((len(ngram), count) for ngram, count in corpus_counts.items())
    actual = stored_counts.groupBy("order", "n").count()
    assert_same_rows(actual, [(*key, n_ngrams) for key, n_ngrams in histogram.items()])

    query_ngrams = [tokenize(ROWS[9][1])[:size] for size in (1, 2, 3)]
    phrases = with_ngram(
        documents(spark, [(len(ngram), " ".join(ngram)) for ngram in query_ngrams])
    )
    actual = phrases.join(stored_counts, ["order", "ngram"]).select("doc_id", "n")
    assert_same_rows(
        actual, [(len(ngram), corpus_counts[ngram]) for ngram in query_ngrams]
    )


def test_handles_empty_input_and_single_document(spark):
    empty_docs = documents(spark, [])
    single_text_docs = documents(spark, [(1, "a a a"), (2, None)])
    assert score_leave_one_out(empty_docs).count() == 0
    for scores in (
        score_leave_one_out(single_text_docs),
        score_documents(single_text_docs, count_ngrams(empty_docs)),
    ):
        assert_same_rows(scores.select("doc_id", "n_unknown"), [(1, 3), (2, 0)])
    empty_text_scores = score_leave_one_out(documents(spark, [(1, "")]))
    assert_same_rows(empty_text_scores, [(1, 0, 0, 0, 0.0, None)])
