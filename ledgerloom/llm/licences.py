"""Licence detection using a paragraph classifier followed by template matching.

The classifier is a multinomial logistic regression on binary unigram and bigram features. Its
unknown class covers ordinary prose, passing mentions, negations, and unrecognised licences. A
document's licence families are ranked by total template coverage. The model is small enough to
broadcast, so scanning requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm import arrays, text
from ledgerloom.llm.corpus import Columns, SharedBroadcast, annotate
from ledgerloom.llm.licence_templates import (
    PROPRIETARY_FAMILY,
    UNKNOWN_FAMILY,
    generate_training_examples,
    build_standard_templates,
)
from ledgerloom.llm.sparse import Calibration, SparseRows

_FINDINGS_SCHEMA = (
    "family string, families array<string>, n_paragraphs long, unknown_probability double, "
    "findings array<struct<start: long, end: long, family: string, probability: double, "
    "template_share: double, confirmed: boolean>>"
)

# Minimum number of bigrams to count as a full licence text rather than a short notice.
_FULL_TEXT_PAIRS = 20

# Open licences often include an "all rights reserved" copyright line. Ignore such a line within
# this many code points of an open notice, or anywhere in a document with a full open licence text.
_MAX_HEADER_DISTANCE = 300

_MIN_EXAMPLES_PER_FEATURE = 3


@dataclass(frozen=True)
class Templates:
    """Normalised bigram weights for each licence template.

    Bigrams used by more families weigh less, so a licence's name outweighs "licensed under".
    Short templates require a full match; otherwise any mention of the licence would be confirmed.
    """

    pairs: np.ndarray
    shares: np.ndarray
    families: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(
        cls, notices: Mapping[str, Sequence[str]], min_coverage: float
    ) -> "Templates":
        families = np.array(
            [family for family, texts in notices.items() for _ in texts]
        )
        words = text.terms(
            pa.array([notice for texts in notices.values() for notice in texts])
        )
        rows, hashes = _hash_bigrams(words, words.rows)
        bigrams, bigram_indices = np.unique(hashes, return_inverse=True)
        weights = np.zeros((len(bigrams), len(families)), np.float32)
        weights[bigram_indices, rows] = 1
        weights /= sum(
            weights[:, families == family].any(axis=1) for family in notices
        )[:, None]
        thresholds = np.where(
            np.count_nonzero(weights, axis=0) < _FULL_TEXT_PAIRS, 1, min_coverage
        )
        return cls(
            bigrams,
            weights / np.maximum(weights.sum(axis=0), 1e-9),
            families,
            thresholds,
        )

    def compare(
        self, bigrams: np.ndarray, family: str
    ) -> tuple[float, bool, np.ndarray]:
        """Return template coverage, whether it meets the threshold, and matching bigram indices.

        Uses the family's confirmed template with the most matches, or else its closest template.
        """
        input_indices, vocab_indices = arrays.lookup_hashes(bigrams, self.pairs)
        weights = self.shares[np.unique(vocab_indices)] * (self.families == family)
        coverage = weights.sum(axis=0, dtype=np.float64).round(4)
        is_confirmed = coverage >= self.needed
        best = (coverage + is_confirmed * np.count_nonzero(weights, axis=0)).argmax()
        return (
            float(coverage[best]),
            bool(is_confirmed[best]),
            input_indices[self.shares[vocab_indices, best] > 0],
        )


class Notice(NamedTuple):
    """A paragraph classified as a likely licence notice, spanning the words matching its template."""

    start: int
    end: int
    family: str
    probability: float
    template_share: float
    confirmed: bool


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier. `weights` has one row per class (unknown first) and a final bias column."""

    families: list[str]
    features: np.ndarray
    weights: np.ndarray
    calibration: Calibration
    templates: Templates

    def probabilities(self, feature_matrix: SparseRows) -> np.ndarray:
        """Return class-by-paragraph probabilities. Known families sum to 1 - P(unknown)."""
        log_odds, family_probs = _compute_known_log_odds(
            _compute_logits(feature_matrix, self.weights)
        )
        known_probs = self.calibration(log_odds)
        return np.vstack([1 - known_probs, known_probs * family_probs])

    def scan(self, texts: pa.Array) -> Columns:
        words = text.terms(texts)
        offsets = paragraph_offsets(words)
        word_paragraphs = arrays.lengths_to_run_ids(np.diff(offsets))
        rows = words.rows[offsets[:-1]]
        bigram_paragraphs, bigrams = _hash_bigrams(words, word_paragraphs)
        ngram_paragraphs = np.append(word_paragraphs, bigram_paragraphs)
        ngrams = np.append(words.hashes, bigrams)
        probs = self.probabilities(
            _build_feature_matrix(ngram_paragraphs, ngrams, self.features, len(rows))
        )

        candidates = np.flatnonzero(probs[0] < 0.5)
        predictions = []
        spans = []
        covered = [defaultdict(set) for _ in range(len(texts))]
        for i in candidates:
            best = 1 + probs[1:, i].argmax()
            family = self.families[best]
            bigram_slice = slice(*np.searchsorted(bigram_paragraphs, [i, i + 1]))
            coverage, is_confirmed, matches = self.templates.compare(
                bigrams[bigram_slice], family
            )
            bounds = (
                (matches[0], matches[-1] + 1)
                if coverage
                else (0, offsets[i + 1] - offsets[i] - 1)
            )
            spans.append(
                (
                    words.starts[offsets[i] + bounds[0]],
                    words.ends[offsets[i] + bounds[1]],
                )
            )
            predictions.append((family, probs[best, i], coverage, is_confirmed))
            if is_confirmed:
                covered[rows[i]][family].update(bigrams[bigram_slice][matches].tolist())

        spans = words.characters_before(
            np.array(spans, int).reshape(-1, 2).T, rows[candidates]
        )
        findings = [[] for _ in range(len(texts))]
        for row, span, prediction in zip(
            rows[candidates], spans.T.tolist(), predictions
        ):
            findings[row].append(Notice(*span, *prediction))
        ranked = list(map(_rank_families, covered, findings))
        unknown_probs = np.ones(len(texts))
        np.minimum.at(unknown_probs, rows, probs[0])
        return {
            "family": [
                families[0] if families else UNKNOWN_FAMILY for families in ranked
            ],
            "families": list(map(sorted, ranked)),
            "n_paragraphs": np.bincount(rows, minlength=len(texts)),
            "unknown_probability": unknown_probs,
            "findings": findings,
        }


def fit_licence_model(
    examples: Sequence[tuple[str, str]] | None = None,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_template_share: float = 0.6,
    max_features: int = 2**14,
) -> LicenceModel:
    """Train on `(paragraph, family)` examples, generated from the standard notices by default.

    Holds out 20% of the examples to calibrate the unknown class.
    """
    paragraphs, label_names = zip(*(examples or generate_training_examples()))
    families = [UNKNOWN_FAMILY, *sorted(set(label_names) - {UNKNOWN_FAMILY})]
    labels = np.array([families.index(name) for name in label_names])
    words = text.terms(pa.array(paragraphs))
    bigram_rows, bigrams = _hash_bigrams(words, words.rows)
    ngram_rows = np.append(words.rows, bigram_rows)
    ngrams = np.append(words.hashes, bigrams)

    unique_ngrams, counts = arrays.count_values(ngrams)
    top_indices = np.argsort(-counts, kind="stable")[:max_features]
    features = np.sort(
        unique_ngrams[top_indices[counts[top_indices] >= _MIN_EXAMPLES_PER_FEATURE]]
    )
    feature_matrix = _build_feature_matrix(ngram_rows, ngrams, features, len(labels))

    shuffled = np.random.default_rng(0).permutation(len(labels))
    holdout_rows, train_rows = np.split(shuffled, [len(labels) // 5])
    weights = _fit_weights(
        feature_matrix.take(train_rows),
        labels[train_rows],
        len(families),
        len(features),
    )
    log_odds, _ = _compute_known_log_odds(
        _compute_logits(feature_matrix.take(holdout_rows), weights)
    )
    calibration = Calibration.fit(log_odds, labels[holdout_rows] > 0)
    template_index = Templates.of(
        templates or build_standard_templates(), min_template_share
    )
    return LicenceModel(families, features, weights, calibration, template_index)


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return `doc_id, family, families, n_paragraphs, unknown_probability, findings` per row.

    `findings` lists the paragraphs classified as likely notices, with offsets in code points.
    `families` lists the template-confirmed families. `family` is the one with the most matching
    bigrams in the untruncated text (ties broken by name), or "unknown". Null or empty texts have no
    paragraphs and are unknown. Rows are classified by text alone, even with null or duplicate ids;
    no other column is read. Empty input returns no rows.
    """
    broadcast_model = SharedBroadcast(docs.sparkSession, model)
    return annotate(
        docs, lambda texts: broadcast_model.value.scan(texts), _FINDINGS_SCHEMA
    )


def paragraph_offsets(words: text.Spans) -> np.ndarray:
    """Return the word offset of each non-empty paragraph, followed by the total word count.

    Splits at lines without words and, to match legal clauses, at sentence ends, except for the `v.`
    before a version number. Single line breaks are ignored, so line wrapping has no effect.
    """
    data = words.data
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    terminators = terminators[np.isin(data[terminators + 1], list(b" \t\r\n\"')"))]
    is_version = (data[terminators - 1] == ord("v")) & ~text.in_range(
        data[terminators - 2], "a", "z"
    )
    sentence_offsets = np.searchsorted(words.starts, terminators[~is_version])
    line_offsets = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    blank_line_offsets = line_offsets[1:][np.diff(line_offsets) == 0]
    return arrays.count_values(
        np.concatenate([words.offsets, sentence_offsets, blank_line_offsets])
    )[0]


def _rank_families(covered: Mapping[str, set], notices: Sequence[Notice]) -> list[str]:
    """Rank a document's confirmed families by descending number of matched bigrams."""
    families = sorted(covered, key=lambda family: (-len(covered[family]), family))
    if PROPRIETARY_FAMILY in covered and len(covered) > 1:
        confirmed = [notice for notice in notices if notice.confirmed]
        proprietary_starts = np.array(
            [n.start for n in confirmed if n.family == PROPRIETARY_FAMILY]
        )
        open_bounds = np.ravel(
            [n[:2] for n in confirmed if n.family != PROPRIETARY_FAMILY]
        )
        nearby = np.searchsorted(
            open_bounds,
            [
                proprietary_starts - _MAX_HEADER_DISTANCE,
                proprietary_starts + _MAX_HEADER_DISTANCE,
            ],
        )
        open_families = [family for family in families if family != PROPRIETARY_FAMILY]
        if (nearby[0] < nearby[1]).all() or len(
            covered[open_families[0]]
        ) >= _FULL_TEXT_PAIRS:
            return open_families
    return families


def _hash_bigrams(
    words: text.Spans, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id and hash of each bigram that does not cross a group boundary."""
    end_indices = 1 + np.flatnonzero(group_ids[1:] == group_ids[:-1])
    return group_ids[end_indices], words.ngrams(2)[end_indices]


def _build_feature_matrix(
    rows: np.ndarray, ngrams: np.ndarray, features: np.ndarray, n_rows: int
) -> SparseRows:
    matches, columns = arrays.lookup_hashes(ngrams, features)
    return SparseRows.of_counts(rows[matches], columns, n_rows)


def _compute_logits(matrix: SparseRows, weights: np.ndarray) -> np.ndarray:
    rows = matrix.rows()
    return np.array(
        [np.bincount(rows, w[matrix.columns], len(matrix)) + w[-1] for w in weights]
    )


def _compute_known_log_odds(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds of known versus unknown, and the softmax over the known families."""
    max_logit = logits[1:].max(axis=0)
    exp_logits = np.exp(logits[1:] - max_logit)
    total = exp_logits.sum(axis=0)
    return max_logit + np.log(total) - logits[0], exp_logits / total


def _fit_weights(
    feature_matrix: SparseRows, labels: np.ndarray, n_classes: int, n_features: int
) -> np.ndarray:
    """Minimise cross-entropy with weak L2 regularisation using mini-batch AdaGrad."""
    weights = np.zeros((n_classes, n_features + 1))
    squared_gradient_sum = np.full_like(weights, 1e-4)
    batches = np.array_split(np.arange(len(labels)), len(labels) // 256 + 1)
    for batch, targets in 12 * [
        (feature_matrix.take(rows), labels[rows]) for rows in batches
    ]:
        logits = _compute_logits(batch, weights)
        errors = np.exp(logits - np.logaddexp.reduce(logits))
        errors[targets, np.arange(len(batch))] -= 1
        sums = [
            np.bincount(batch.columns, row, n_features)
            for row in errors[:, batch.rows()]
        ]
        gradient = (
            np.column_stack([sums, errors.sum(axis=1)]) / len(batch) + 1e-5 * weights
        )
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    return weights
