"""Credential detection and redaction.

Broad regexes find candidates, and a random forest filters out false positives. Its features are a
candidate's length, character classes and the transitions between them, dictionary word coverage,
file path and neighbouring words. Candidates are found and scored in a single pass, so no text is
shuffled and no secret is written to a scratch table.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, substring, when, xxhash64

from ledgerloom.llm.corpus import Columns, SharedBroadcast, annotate, clean_text
from ledgerloom.llm.random_forest import RandomForest
from ledgerloom.llm.secret_examples import Finding, dictionary_words
from ledgerloom.llm.secret_patterns import PREFILTER_PATTERN, find_candidates

FINDINGS_SCHEMA = (
    "n_candidates long, n_secrets long, "
    "secrets array<struct<start: long, end: long, kind: string, probability: double>>"
)

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*(?![a-z])")
_EXPRESSION_PATTERN = re.compile(
    r"[$*&(\[{<]*[A-Za-z_][\w.]*(?:[(\[][\w.,:()\[\]+*=-]*|[)\]}>,:]*)"
)
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)
_CONTEXT_CHARS = 48
_MAX_WORD_LENGTH = 14
_MIN_OCCURRENCES = 8


@dataclass(frozen=True)
class Describer:
    """Extracts a numeric feature vector from a candidate.

    `odds` maps each context feature to the log odds of a secret. `usualness` maps each character
    bigram to its log count in the dictionary.
    """

    dictionary: frozenset[str]
    usualness: dict[str, float]
    odds: dict[tuple[str, str], float]

    @classmethod
    def fit(cls, findings: Sequence[Finding], words: Sequence[str]) -> "Describer":
        """Fit the extractor, dropping rare context features so no single secret is memorized."""
        counts = {True: Counter(), False: Counter()}
        for text, start, end, path, is_secret in findings:
            context = _extract_context_features(text, start, end, path)
            counts[is_secret].update(
                {(field, token) for field in context for token in context[field]}
            )
        positive_rate = sum(finding.is_secret for finding in findings) / len(findings)
        log_odds = {
            feature: math.log(
                (counts[True][feature] * (1 - positive_rate) + 3)
                / (counts[False][feature] * positive_rate + 3)
            )
            for feature, count in (counts[True] + counts[False]).items()
            if count >= _MIN_OCCURRENCES
        }
        bigram_counts = Counter(
            word[i : i + 2] for word in words for i in range(len(word) - 1)
        )
        return cls(
            frozenset(words),
            {bigram: math.log1p(n) for bigram, n in bigram_counts.items()},
            log_odds,
        )

    def describe(self, text: str, start: int, end: int, path: str) -> list[float]:
        value = text[start:end]
        left_context = _get_left_context(text, start)
        features = []
        for field, tokens in _extract_context_features(text, start, end, path).items():
            log_odds = [self.odds.get((field, token), 0.0) for token in tokens] or [0.0]
            features += (
                [log_odds[-1], min(log_odds), max(log_odds)]
                if field == "before"
                else [sum(log_odds)]
            )
        is_quoted = left_context.endswith(tuple("\"'`>"))
        is_assigned = left_context.rstrip(" \"'`").endswith(tuple(":=>"))
        is_code = not is_quoted and bool(_EXPRESSION_PATTERN.fullmatch(value))
        return [
            *features,
            is_quoted,
            is_assigned,
            is_code,
            *self._wording(value),
            *_extract_value_features(value),
        ]

    def _wording(self, value: str) -> list[float]:
        """Return lexical features: dictionary coverage, mean word length and bigram scores."""
        words = [word.rstrip(string.digits) for word in _words(value)]
        bigrams = [word[i : i + 2] for word in words for i in range(len(word) - 1)]
        bigram_score = sum(self.usualness.get(bigram, 0) for bigram in bigrams)
        return [
            sum(map(self._covered, words)) / len(value),
            sum(map(len, words)) / max(len(words), 1),
            bigram_score / max(len(bigrams), 1),
            bigram_score / len(value),
        ]

    def _covered(self, letters: str) -> int:
        """Count the letters covered by dictionary words, using greedy longest match."""
        pos = n_covered = 0
        while pos < len(letters) - 2:
            ends = range(min(pos + _MAX_WORD_LENGTH, len(letters)), pos + 2, -1)
            length = next(
                (end - pos for end in ends if letters[pos:end] in self.dictionary), 0
            )
            pos, n_covered = pos + max(length, 1), n_covered + length
        return n_covered


@dataclass(frozen=True)
class SecretModel:
    """Classifies a candidate as a secret if its predicted probability is at least `threshold`."""

    describer: Describer
    forest: RandomForest
    threshold: float

    def scan(self, texts: pa.Array, paths: pa.Array) -> Columns:
        """Scan a batch of texts and return the `FINDINGS_SCHEMA` columns."""
        row_indices, spans, features = [], [], []
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            path = paths[row].as_py()
            for start, end, kind in find_candidates(text):
                row_indices.append(row)
                spans.append((start, end, kind))
                features.append(self.describer.describe(text, start, end, path))

        secrets = [[] for _ in range(len(texts))]
        for row, span, probability in zip(
            row_indices, spans, self.forest.probabilities(np.array(features))
        ):
            if probability >= self.threshold:
                _append_or_merge_secret(secrets[row], *span, probability)
        return {
            "n_candidates": np.bincount(
                np.array(row_indices, np.int64), minlength=len(texts)
            ),
            "n_secrets": [len(row_secrets) for row_secrets in secrets],
            "secrets": secrets,
        }

    def redact(self, texts: pa.Array, paths: pa.Array, mask: str) -> Columns:
        secrets = self.scan(texts, paths)["secrets"]
        has_secret = np.array([bool(row_secrets) for row_secrets in secrets])
        masked = [
            _mask_secrets(texts[i].as_py(), secrets[i], mask)
            for i in np.flatnonzero(has_secret)
        ]
        return {
            "text": pc.replace_with_mask(
                texts, has_secret, pa.array(masked, texts.type)
            )
        }


def sample_findings(reviewed: DataFrame, max_rows: int = 20_000) -> list[Finding]:
    """Sample up to `max_rows` distinct rows from a DataFrame with the columns of `Finding`.

    Each text is trimmed to the context window around its candidate. Rows without a label or a valid
    span are dropped, and a null path is treated as empty.
    """
    context_start = greatest(col("start") - _CONTEXT_CHARS, lit(0))
    valid = reviewed.where("0 <= start and start < end and end <= length(text)")
    trimmed = valid.dropna(subset=["is_secret"]).select(
        substring(
            "text", context_start + 1, col("end") - context_start + _CONTEXT_CHARS
        ),
        col("start") - context_start,
        col("end") - context_start,
        clean_text("path"),
        col("is_secret").cast("boolean"),
    )
    hash_ordered = (
        trimmed.toDF(*Finding._fields).distinct().orderBy(xxhash64(*Finding._fields))
    )
    return [Finding(*row) for row in hash_ordered.take(max_rows)]


def fit_secret_model(
    findings: Sequence[Finding], threshold: float = 0.5, words: Sequence[str] = ()
) -> SecretModel:
    """Train a secret classifier on labelled findings.

    Accepts any mix of findings from `generate_synthetic_findings`, `collect_false_positives` and
    `sample_findings`. The dictionary is `words`, defaulting to `dictionary_words()`.
    """
    if not findings:
        raise ValueError("At least one labelled finding is needed.")
    extractor = Describer.fit(findings, words or dictionary_words())
    features = np.array(
        [extractor.describe(f.text, f.start, f.end, f.path) for f in findings]
    )
    labels = np.array([finding.is_secret for finding in findings])
    return SecretModel(
        extractor, RandomForest.fit(features.round(6), labels), threshold
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path_column: str | None = None
) -> DataFrame:
    """Scan each row for secrets and return `doc_id` with the `FINDINGS_SCHEMA` columns.

    Findings contain code point offsets, never the secret values. Texts are not truncated. A null or
    empty text has no findings, and a null path is treated as empty. Rows are scanned independently,
    even if their id is null or duplicated, and the probability threshold is inclusive. Empty input
    returns no rows, and no other columns are read.
    """
    broadcast_model = SharedBroadcast(docs.sparkSession, model)
    path = _path_or_empty(path_column)
    return annotate(
        docs,
        lambda *inputs: broadcast_model.value.scan(*inputs),
        FINDINGS_SCHEMA,
        more_inputs=[path],
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in `docs` with `mask`, preserving null texts and all other data."""
    broadcast_model = SharedBroadcast(docs.sparkSession, model)
    passthrough = struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text"), lit(0)
    )
    wrapped = docs.select(
        passthrough.alias("others"),
        col("text").isNotNull().alias("has_text"),
        "text",
        _path_or_empty(path_column).alias("path"),
    )
    redacted = annotate(
        wrapped,
        lambda *inputs: broadcast_model.value.redact(*inputs, mask),
        "text string",
        keep=["others", "has_text"],
        more_inputs=[col("path")],
    )
    text = when(col("has_text"), col("text"))
    return redacted.select(
        *(
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def _path_or_empty(column: str | None) -> Column:
    return clean_text(column) if column else lit("")


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _get_left_context(text: str, start: int) -> str:
    """Return the context before `start`, with each run of whitespace collapsed to one space."""
    lookback = _CONTEXT_CHARS
    while (
        len(context := re.sub(r"\s+", " ", text[max(0, start - lookback) : start]))
        < _CONTEXT_CHARS
    ):
        if lookback >= start:
            break
        lookback *= 2
    return context[-_CONTEXT_CHARS:]


def _extract_context_features(
    text: str, start: int, end: int, path: str
) -> dict[str, list[str]]:
    return {
        "before": _words(_get_left_context(text, start))[-3:],
        "after": _words(text[end : end + _CONTEXT_CHARS])[:2],
        "path": _words(path),
        "prefix": [text[start : min(start + 3, end)]],
        "whole": [text[start:end]],
    }


def _extract_value_features(value: str) -> list[float]:
    """Return the value's length, entropy, character class ratios and transition rates."""
    length = len(value)
    char_classes = value.translate(_CHAR_CLASS_TABLE)
    class_ratios = [char_classes.count(char_class) / length for char_class in "aA0"]
    return [
        length,
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        *class_ratios,
        1 - sum(class_ratios),
        sum(character in string.hexdigits for character in value) / length,
        sum(a != b for a, b in zip(char_classes, char_classes[1:])) / length,
        sum(ord(b) - ord(a) in (0, 1) for a, b in zip(value, value[1:])) / length,
    ]


def _append_or_merge_secret(
    secrets: list[tuple], start: int, end: int, kind: str, probability: float
) -> None:
    """Append a secret, or merge it into the previous one if their spans overlap."""
    if secrets and start < secrets[-1][1]:
        secrets[-1] = (secrets[-1][0], max(secrets[-1][1], end), *secrets[-1][2:])
    else:
        secrets.append((start, end, kind, probability))


def _mask_secrets(text: str, secrets: Iterable[tuple], mask: str) -> str:
    bounds = [
        0,
        *(offset for start, end, *_ in secrets for offset in (start, end)),
        len(text),
    ]
    return mask.join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
