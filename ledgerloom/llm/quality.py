"""Quality filtering with two fixed base rules and interpretable rules learned from labelled data.

Text statistics are computed in one pass and evaluated by a single CASE expression, with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.llm import arrays, text
from ledgerloom.llm.corpus import Columns, annotate, sample_labelled_documents
from ledgerloom.llm.decision_list import Rule, first_match, learn_rules

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BASE_RULES = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA_COUNTS = (
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_stops",
    "n_echoes",
)

# Rule features, as (numerator, denominator) counts. The ratios are independent of text length, so
# rules learned on short examples generalise to long documents.
STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "echoed_word_share": ("n_echoes", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "full_stops_per_word": ("n_stops", "n_words"),
}


def compute_text_statistics(
    docs: DataFrame, passthrough_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_columns`, the raw counts, `STATISTICS` and `base_failed` for every row.

    Words are split on ASCII whitespace, and `word_chars` counts their code points.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by 8-grams that occur more than once in the text, including the first occurrence.
    `n_echoes` counts words identical to the preceding word.
    """
    schema = ", ".join(f"{name} long" for name in (*BASE_COUNTS, *_EXTRA_COUNTS))
    ratios = {
        name: expr(f"{a} / greatest({b}, 1)") for name, (a, b) in STATISTICS.items()
    }
    counts = annotate(docs, _compute_text_counts, schema, passthrough_columns)
    return counts.withColumns({**ratios, "base_failed": expr(BASE_RULES)})


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from at most `max_examples` rows of `labels` (`doc_id, quality`).

    Ignores null or conflicting labels and documents that fail the base rules.
    Returns no rules unless both classes have examples.
    """
    sample = compute_text_statistics(
        sample_labelled_documents(docs, labels, "quality", max_examples), ["label"]
    )
    table = sample.where("not base_failed").select("label", *STATISTICS).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = {name: table[name].to_numpy() for name in STATISTICS}
    return learn_rules(features, table["label"].to_numpy() == 0)


def apply_quality_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return `doc_id`, `BASE_COUNTS`, `base_failed`, `kept` and the first matching rejection `rule`.

    Null or empty texts have zero counts and fail the base rules. A value equal to a threshold does
    not exceed it. Rows are evaluated by text alone, even with null or duplicate ids; no other column
    is read. Texts are never truncated, and empty input returns no rows.
    """
    evaluated = compute_text_statistics(docs).withColumn("rule", first_match(rules))
    is_kept = expr("not base_failed and rule is null as kept")
    return evaluated.select("doc_id", *BASE_COUNTS, "base_failed", is_kept, "rule")


def _compute_text_counts(texts: pa.Array) -> Columns:
    words = text.words(texts)
    lines = text.lines(words)
    has_word = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0) > 0
    line_rows = lines.rows[has_word]
    _, distinct_lines = np.unique(
        _salt_hashes_by_row(lines.hashes[has_word], line_rows), return_index=True
    )
    n_lines = np.bincount(line_rows, minlength=len(texts))

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    data = words.data
    word_bytes = arrays.run_sums(words.ends - words.starts, words.offsets)
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        words.positions > 0
    )
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(text.is_continuation_byte(data)),
        "n_symbols": sum(count_bytes(data == symbol) for symbol in SYMBOLS),
        "n_dup_lines": n_lines
        - np.bincount(line_rows[distinct_lines], minlength=len(texts)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": count_bytes(text.in_range(data, "A", "Z")),
        "n_digits": count_bytes(text.in_range(data, "0", "9")),
        "n_exclamations": count_bytes(data == ord("!")),
        "n_stops": count_bytes(data == ord(".")),
        "n_echoes": arrays.run_sums(repeats_previous, words.offsets),
    }


def _salt_hashes_by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so they only match within the same document."""
    return hashes + rows.view(np.uint64)


def _count_repeated_words(words: text.Spans) -> np.ndarray:
    ngram_ends = np.flatnonzero(words.positions >= REPEAT_WINDOW - 1)
    ngram_hashes = _salt_hashes_by_row(words.ngrams(REPEAT_WINDOW), words.rows)[
        ngram_ends
    ]
    unique_hashes, counts = arrays.count_values(ngram_hashes)
    repeated_ends = ngram_ends[
        arrays.lookup_hashes(ngram_hashes, unique_hashes[counts > 1])[0]
    ]
    newly_covered = np.minimum(np.diff(repeated_ends, prepend=-1), REPEAT_WINDOW)
    return arrays.run_sums(newly_covered, np.searchsorted(repeated_ends, words.offsets))
