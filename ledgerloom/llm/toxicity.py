"""Toxicity scoring by k-nearest labelled neighbours, using exact TF-IDF cosine similarity.

A bounded sample of examples is indexed once and broadcast to the executors, so scoring needs no
shuffle. Every word has its own dimension and inverse document frequency; see `tfidf`.

Abuse is often just a few words in a long text, so cosine similarity alone matches topic rather than
tone. Each term is therefore boosted by its posterior probability of being a toxicity marker.
Setting `stress=0` disables boosting and gives standard TF-IDF vectors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgerloom.llm import arrays
from ledgerloom.llm.block_max import BlockMaxIndex
from ledgerloom.llm.corpus import (
    Columns,
    SharedBroadcast,
    annotate,
    sample_labelled_documents,
)
from ledgerloom.llm.sparse import Calibration, SparseRows, sigmoid
from ledgerloom.llm.tfidf import (
    TermCounts,
    TermSpace,
    fit_term_space,
    compute_near_duplicate_weights,
)
from ledgerloom.storage.workspace import scratch_scope, write_snapshot

SCORE_SCHEMA = (
    "score double, predicted int, vote double, terms array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, toxic: int>>"
)

N_SHOWN_NEIGHBOURS = 3

# Examples at least this similar are near-duplicates and share the weight of a single example.
NEAR_DUPLICATE_COSINE = 0.8

# Added to every distance so that an exact match gets a large but finite weight.
MIN_DISTANCE = 0.02

# Priors for toxicity markers: their share of all terms, and the factor by which a marker raises
# the odds that its text is toxic.
_MARKER_SHARE = 0.003
_MARKER_ODDS = 400

_ROWS_PER_BATCH = 1024
_N_FOLDS = 5
_TARGET_CALIBRATION_VOTES = 1800

# Fallback calibration for when there are too few examples, or only one class.
_MAJORITY_VOTE_CALIBRATION = Calibration(slope=8.0, intercept=-4.0)


@dataclass(frozen=True)
class Examples:
    """Term counts of labelled texts. `say` is the sample weight: 1, split among near-duplicates."""

    doc_ids: np.ndarray
    labels: np.ndarray
    say: np.ndarray
    counts: SparseRows

    def take(self, rows: np.ndarray) -> "Examples":
        metadata = self.doc_ids[rows], self.labels[rows], self.say[rows]
        return Examples(*metadata, self.counts.take(rows))


@dataclass(frozen=True)
class ToxicityModel:
    """A nearest-neighbour index with each example's id, label and sample weight (`say`)."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    say: np.ndarray
    k: int
    calibration: Calibration = _MAJORITY_VOTE_CALIBRATION

    def score(self, texts: pa.Array) -> Columns:
        """Compute the `SCORE_SCHEMA` columns for each text."""
        terms = TermCounts(texts)
        columns = self.space.columns(terms.hashes)[terms.counts.columns]
        votes, neighbours = self.consult(replace(terms.counts, columns=columns))
        scores = self.calibration(votes)
        markers = terms.counts.where(
            self.space.stress[columns] > 1 + self.space.stress.max() / 2
        )
        marker_terms = pa.array(terms.spelled(markers.columns), pa.string())
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "vote": votes,
            "terms": pa.ListArray.from_arrays(markers.offsets, marker_terms),
            "neighbours": neighbours,
        }

    def consult(self, counts: SparseRows) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's vote, weighted by similarity / distance, and its top neighbours."""
        votes, neighbours = [], []
        for top_k, cosines in self.index.nearest(self.space.vectors(counts), self.k):
            weights = self.say[top_k] * cosines / (1 - cosines + MIN_DISTANCE)
            votes.append(
                weights @ self.labels[top_k] / weights.sum() if len(top_k) else 0.0
            )
            fields = self.doc_ids[top_k], np.minimum(cosines, 1), self.labels[top_k]
            neighbours.append(
                list(zip(*(field[:N_SHOWN_NEIGHBOURS].tolist() for field in fields)))
            )
        return np.array(votes).round(9), neighbours


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 160,
    stress: float = 10,
    max_examples: int = 20_000,
    max_postings: int = 5_000_000,
) -> ToxicityModel:
    """Fit a model on the full text of a sample of the documents in `labels` (`doc_id, toxic`).

    The sample has at most `max_examples` rows, and is downsampled further if it exceeds roughly
    `max_postings` document-term pairs. Document frequencies are computed over all of `docs`.
    Null and conflicting labels are ignored. If there are no examples, as with empty input, every
    text gets the same low score.
    """
    hashes, examples = _collect_examples(
        sample_labelled_documents(docs, labels, "toxic", max_examples), max_postings
    )
    model = build_calibrated_model(examples, fit_term_space(docs, hashes), k, stress)
    del examples
    arrays.release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` and `SCORE_SCHEMA` columns; `terms` and `neighbours` explain each score.

    A score depends only on the full, untruncated text, so null ids and duplicate rows need no
    special handling. A null text, or one that shares no word with any example, gets no neighbours
    and the lowest score. Similarity ties are broken by index order, and a score of exactly 0.5
    counts as toxic. Output columns overwrite `keep` columns of the same name, and empty input
    produces no rows.
    """
    broadcast_model = SharedBroadcast(docs.sparkSession, model)
    return annotate(
        docs, lambda texts: broadcast_model.value.score(texts), SCORE_SCHEMA, keep
    )


def build_calibrated_model(
    examples: Examples, base_space: TermSpace, k: int, stress: float
) -> ToxicityModel:
    """Index the examples and calibrate scores on folds held out from both boosting and indexing."""
    weights = compute_near_duplicate_weights(
        base_space.vectors(examples.counts), NEAR_DUPLICATE_COSINE
    )
    examples = replace(examples, say=weights)
    votes = np.empty(0)
    labels = np.empty(0, np.int32)
    folds = np.arange(len(weights)) % max(
        _N_FOLDS, len(weights) // _TARGET_CALIBRATION_VOTES - 1
    )
    for fold in np.unique(folds):
        if np.count_nonzero(folds < fold) < _TARGET_CALIBRATION_VOTES:
            held_out = examples.take(np.flatnonzero((folds == fold) & (weights == 1)))
            fold_model = _build_indexed_model(
                replace(examples, say=weights * (folds != fold)), base_space, k, stress
            )
            votes = np.append(votes, fold_model.consult(held_out.counts)[0])
            labels = np.append(labels, held_out.labels)
            del fold_model
    fitted = (
        Calibration.fit(votes, labels)
        if 0 < labels.sum() < len(labels)
        else _MAJORITY_VOTE_CALIBRATION
    )
    calibration = fitted if fitted.slope > 0 else _MAJORITY_VOTE_CALIBRATION
    return replace(
        _build_indexed_model(examples, base_space, k, stress), calibration=calibration
    )


def estimate_marker_probabilities(examples: Examples, n_terms: int) -> np.ndarray:
    """Estimate the probability that each term marks toxicity rather than co-occurring by chance."""
    counts = examples.counts
    toxic_counts = counts.column_sums(examples.say * examples.labels, n_terms)
    clean_counts = counts.column_sums(examples.say * (1 - examples.labels), n_terms)
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    log_normaliser = (toxic_counts + clean_counts) * np.log1p(
        base_rate * (_MARKER_ODDS - 1)
    )
    return sigmoid(
        toxic_counts * np.log(_MARKER_ODDS) - log_normaliser + np.log(_MARKER_SHARE)
    )


def _build_indexed_model(
    examples: Examples, base_space: TermSpace, k: int, stress: float
) -> ToxicityModel:
    """Index the examples with non-zero weight. Only stems that are likely markers are included."""
    marker_probs = estimate_marker_probabilities(examples, len(base_space.stress))
    boosts = stress * marker_probs * ((base_space.stress > 0) | (marker_probs > 0.5))
    space = replace(base_space, stress=base_space.stress + boosts.astype(np.float32))
    vectors = SparseRows.stacked(
        space.vectors(chunk.where(examples.say[start_row + chunk.rows()] > 0))
        for start_row, chunk in examples.counts.portions()
    )
    index = BlockMaxIndex(vectors, len(space.hashes))
    return ToxicityModel(
        space, index, examples.doc_ids, examples.labels, examples.say, k
    )


def count_terms(texts: pa.Array) -> Columns:
    """Count the terms in each text. The most frequent term serves as a proxy for its language."""
    terms = TermCounts(texts)
    hashes = terms.hashes.view(np.int64)
    counts = terms.counts
    offsets = terms.counts.offsets
    return {
        "commonest": [
            hashes[cols[tf == tf.max()]].min() if len(tf) else 0 for cols, tf in counts
        ],
        "n_terms": np.diff(offsets),
        "hashes": arrays.to_binary(hashes[counts.columns], offsets),
        "counts": arrays.to_binary(counts.values.astype("<u4"), offsets),
    }


def _collect_examples(
    sample_df: DataFrame, max_postings: int
) -> tuple[np.ndarray, Examples]:
    schema = "commonest long, n_terms long, hashes binary, counts binary"
    counts = annotate(sample_df, count_terms, schema, keep=["doc_id", "label"])
    counts = write_snapshot(counts, n_postings="greatest(sum(n_terms), 1)")
    bucket = pmod(
        xxhash64("doc_id", lit("postings")), lit(counts.metrics["n_postings"])
    )
    # This sort order clusters similar examples into the same index block.
    sorted_df = counts.rows.where(bucket < max_postings).orderBy(
        "commonest", "n_terms", "doc_id"
    )
    return build_examples(
        sorted_df.select("doc_id", "label", "hashes", "counts").toLocalIterator()
    )


def build_examples(row_iter: Iterator[Row]) -> tuple[np.ndarray, Examples]:
    """Return the distinct term hashes and the examples, compacting streamed rows batch by batch."""
    id_label_pairs, chunks = [], []
    while (rows := list(islice(row_iter, _ROWS_PER_BATCH))) or not chunks:
        hashes = np.frombuffer(b"".join(row.hashes for row in rows), "<u8")
        counts = np.frombuffer(b"".join(row.counts for row in rows), "<u4")
        offsets = arrays.lengths_to_offsets(
            [len(row.hashes) // hashes.itemsize for row in rows]
        )
        distinct, columns = np.unique(hashes, return_inverse=True)
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        chunks.append((distinct, SparseRows(offsets, columns.astype(np.int32), counts)))
        id_label_pairs += [(row.doc_id, row.label) for row in rows]

    hashes, _ = arrays.count_values(np.hstack([distinct for distinct, _ in chunks]))
    counts = SparseRows.stacked(
        replace(
            chunk,
            columns=np.searchsorted(hashes, distinct).astype(np.int32)[chunk.columns],
        )
        for distinct, chunk in chunks
    )
    doc_ids, labels = np.array(id_label_pairs, np.int64).reshape(-1, 2).T
    return hashes, Examples(doc_ids, labels, np.ones(len(id_label_pairs)), counts)
