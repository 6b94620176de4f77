"""Test text statistics against a pure-Python reference, and learned rules on held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerloom.llm.decision_list import Condition, Rule, first_match, learn_rules
from ledgerloom.llm.quality import fit_quality_rules, apply_quality_rules
from ledgerloom.llm.queries import quality_verdicts
from tests.llm.support import collect_by_id, documents, edge_case_rows, prose, table
from tests.support.tables import assert_same_rows, collect, rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    exactly_30_percent = f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}"
    texts = [
        "a\n\na\n \n \na\r\nA\na",
        "a " * 8,
        "a " * 9,
        "<#*$%&|>!",
        exactly_30_percent,
    ]
    texts += [prose(n, 10 * n, ["a", "b\n", "é"]) for n in range(30)]
    rows = [*enumerate(texts), *edge_case_rows()]
    counts = [(doc_id, *base_counts(text)) for doc_id, text in rows]
    expected = [(*row, not row[-1], None) for row in counts]
    assert_same_rows(apply_quality_rules(documents(spark, rows), rules=[]), expected)


def test_value_equal_to_threshold_does_not_exceed_it(spark):
    docs = documents(spark, [(n, prose(n, n)) for n in (30, 31, 40, 41)])
    rules = [
        Rule((Condition("n_words", False, 30.0),)),
        Rule((Condition("n_words", True, 40.0),)),
    ]
    assert_same_rows(
        apply_quality_rules(docs, rules).where("kept").select("doc_id"), [(31,), (40,)]
    )


def test_rules_recover_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    training, held_out = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def true_labels(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.3) | (features["c"] > 0.9)

    rules = learn_rules(training, true_labels(training) != (rng.random(4000) < 0.03))
    assert 2 <= len(rules) <= 5
    actual = collect(
        spark.createDataFrame(pa.table(held_out)).select(first_match(rules).alias("r"))
    )
    expected = np.select(
        [rule.covers(held_out) for rule in rules], list(map(str, rules)), ""
    )
    assert [row["r"] or "" for row in actual] == expected.tolist()
    assert ((expected != "") == true_labels(held_out)).mean() > 0.98


def test_handles_degenerate_training_data_and_empty_input(spark):
    docs = documents(spark, [(n, prose(n, 30)) for n in range(9)])
    empty_df = documents(spark, [])
    for examples, quality in [(empty_df, 0), (docs, None), (docs, 0), (docs, 1)]:
        labels = table(
            spark, [*enumerate([quality] * 9)], doc_id=pa.int64(), quality=pa.int32()
        )
        assert fit_quality_rules(examples, labels) == []
    assert apply_quality_rules(empty_df, []).count() == 0


def test_query_matches_reference_counts_and_held_out_labels(spark, sample_dir):
    actual = collect_by_id(quality_verdicts(spark, sample_dir))
    for doc in rows_of(sample_dir, "documents"):
        assert tuple(actual[doc["doc_id"]].values())[1:7] == base_counts(doc["text"])
    is_correct = [
        actual[label["doc_id"]]["kept"] == label["quality"]
        for label in rows_of(sample_dir, "labels")
        if zlib.crc32(b"%d" % label["doc_id"]) % 5 == 0
        and not actual[label["doc_id"]]["base_failed"]
    ]
    assert np.mean(is_correct) >= 0.97
