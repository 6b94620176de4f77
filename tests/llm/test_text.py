"""Test the vectorized helpers shared by all operators against pure-Python references."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import text
from ledgerloom.llm.corpus import assign_blocks, sample_labelled_documents
from tests.llm.support import documents, prose, table
from tests.support.tables import assert_same_rows, collect

TEXTS = st.lists(st.text("ab \n\t\x00é漢", max_size=40), max_size=5)


@settings(deadline=None)
@given(TEXTS)
def test_word_and_ngram_hashes_match_iff_values_are_equal(texts):
    words = text.words(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", doc_text) for doc_text in texts]
    assert words.strings().to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    for n in (1, 3):
        ngrams = [
            tuple(tokens[: end + 1][-n:])
            for tokens in expected
            for end in range(len(tokens))
        ]
        hashes = words.ngrams(n).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_prefix_length_is_measured_in_code_points(texts, n):
    words = text.words(pa.array(texts, pa.string()))
    prefixes, word_indices = words.beginnings(n)
    indexed_words = enumerate(words.strings().to_pylist())
    expected = [(index, word[:n]) for index, word in indexed_words if len(word) >= n]
    assert list(zip(word_indices.tolist(), prefixes.strings().to_pylist())) == expected


def test_terms_ignore_case_and_punctuation_and_preserve_offsets():
    original = "“İÉté”—it's 4.0, ok"
    words = text.terms(pa.array(["first", original]))
    assert words.strings().to_pylist() == ["first", "iété", "it", "s", "4", "0", "ok"]
    assert words.characters_before(words.starts, words.rows)[-1] == original.index("ok")


def test_scripts_without_spaces_are_tokenized_by_character():
    words = text.terms(pa.array(["abc漢字é，かな𠀀2 한국어 ไทย", "字"]))
    assert (
        words.strings().to_pylist() == "abc 漢 字 é か な 𠀀 2 한국어 ไ ท ย 字".split()
    )


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    rows = [(1, prose(1, 100))] * 600 + [(n, prose(n, 100)) for n in range(2, 600)]
    blocks = assign_blocks(documents(spark, rows), block_bytes=100_000)
    sizes = [row["count"] for row in collect(blocks.rows.groupBy("block").count())]
    assert len(sizes) == blocks.count and sum(sizes) == len(rows) and max(sizes) < 150
    reordered = assign_blocks(documents(spark, rows[::-1]), block_bytes=100_000)
    assert_same_rows(reordered.rows, collect(blocks.rows))


def test_labelled_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None), (None, "d")]
    )
    rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 0),
        (6, 1),
        (None, 1),
    ]
    labels = table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())
    assert_same_rows(
        sample_labelled_documents(docs, labels, "toxic", 10), [(1, "a", 1), (5, "", 0)]
    )
    assert sample_labelled_documents(docs, labels, "toxic", 1).count() <= 1
