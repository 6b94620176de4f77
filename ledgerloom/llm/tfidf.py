"""TF-IDF vectors of full texts, with one dimension per word.

A word that occurs `n` times has weight `sqrt(n) * ln((1 + documents) / document frequency)`, and
each vector is L2-normalised over all words in its text. Labels can be used to boost some words and
to add *stems* (word prefixes), so that a few examples generalise to all forms of a word without
language-specific rules (McNamee, Nicholas and Mayfield, 2009).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays, text
from ledgerloom.llm.corpus import (
    BATCH_BYTES,
    SharedBroadcast,
    split_batches,
    select_clean_text,
)
from ledgerloom.llm.sparse import SparseRows

# Stems are displayed with a trailing marker, e.g. `idiot*`.
STEM_LETTERS = 5
STEM_MARK = "*"


class TermCounts:
    """Word and stem frequencies per text. Stem hashes are odd and word hashes are even."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = text.terms(texts)
        self._stems, stemmed_indices = words.beginnings(STEM_LETTERS)
        hashes = np.append(
            words.hashes & ~np.uint64(1), self._stems.hashes | np.uint64(1)
        )
        encoded = pa.array(hashes).dictionary_encode()
        self.hashes = encoded.dictionary.to_numpy()
        self._codes = encoded.indices.to_numpy()
        rows = np.append(words.rows, words.rows[stemmed_indices])
        self.counts = SparseRows.of_counts(rows, self._codes, len(texts))

    def spelled(self, columns: np.ndarray) -> list[str]:
        """Return the term strings for the given columns of `counts`."""
        span_indices = np.empty(len(self.hashes), np.int64)
        span_indices[self._codes] = np.arange(len(self._codes))
        return [self._spelled_at(index) for index in span_indices[columns].tolist()]

    def _spelled_at(self, index: int) -> str:
        is_stem = index >= len(self._words)
        spans, i = (
            (self._stems, index - len(self._words)) if is_stem else (self._words, index)
        )
        return (
            spans.data[spans.starts[i] : spans.ends[i]].tobytes().decode()
            + STEM_MARK * is_stem
        )


@dataclass(frozen=True)
class TermSpace:
    """A vocabulary of ascending term hashes, each with an `idf` and a boost factor (`stress`).

    Both arrays end with two out-of-vocabulary entries, for words and then stems. An unknown word
    matches nothing, but contributes to the vector's norm as if its document frequency were 1.
    """

    hashes: np.ndarray
    idf: np.ndarray
    stress: np.ndarray

    @classmethod
    def plain(
        cls, hashes: np.ndarray, doc_freqs: np.ndarray, n_documents: int
    ) -> "TermSpace":
        """Build an unboosted term space: every word has a factor of 1 and stems are disabled."""
        idf = np.log((1 + n_documents) / np.maximum(np.append(doc_freqs, [1, 1]), 1))
        is_word = np.append(hashes & 1 == 0, [True, False])
        return cls(hashes, idf.astype(np.float32), is_word.astype(np.float32))

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        columns = len(self.hashes) + (hashes & 1).astype(np.int32)
        found, vocab_indices = arrays.lookup_hashes(hashes, self.hashes)
        columns[found] = vocab_indices
        return columns

    def vectors(self, counts: SparseRows) -> SparseRows:
        """Convert counts indexed by `columns` to unit vectors, then drop unknown terms."""
        return SparseRows.stacked(self._normed(chunk) for _, chunk in counts.portions())

    def _normed(self, counts: SparseRows) -> SparseRows:
        weights = self.idf[counts.columns] * self.stress[counts.columns]
        weights *= np.sqrt(counts.values, dtype=np.float32)
        weighted = replace(counts, values=weights).where(weights > 0)
        norms = np.sqrt(weighted.sums(np.square(weighted.values))).astype(np.float32)
        weighted.values[:] /= norms.repeat(np.diff(weighted.offsets))
        return weighted.where(weighted.columns < len(self.hashes))


def fit_term_space(docs: DataFrame, hashes: np.ndarray) -> TermSpace:
    """Fit an unboosted term space for `hashes`, using document frequencies over all of `docs`."""
    broadcast_vocab = SharedBroadcast(docs.sparkSession, hashes)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for batch in split_batches(batches, BATCH_BYTES):
            terms = TermCounts(batch["text"])
            found, indices = arrays.lookup_hashes(terms.hashes, broadcast_vocab.value)
            doc_freqs[indices] += np.bincount(terms.counts.columns)[found]
            doc_freqs[-1] += batch.num_rows
        indices = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"place": indices, "n": doc_freqs[indices]})

    counts_df = (
        select_clean_text(docs)
        .select("text")
        .mapInArrow(count_doc_freqs, "place long, n long")
    )
    totals = counts_df.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(len(hashes) + 1, np.int64)
    doc_freqs[totals["place"].to_numpy()] = totals["n"].to_numpy()
    return TermSpace.plain(hashes, doc_freqs[:-1], doc_freqs[-1])


def compute_near_duplicate_weights(
    vectors: SparseRows, min_cosine: float, n_trials: int = 6
) -> np.ndarray:
    """Weight each unit vector by the inverse size of its near-duplicate cluster.

    Each trial buckets vectors by two terms chosen by weighted sampling. Candidates in the same
    bucket are merged only if their exact cosine similarity is at least `min_cosine`.
    """
    cluster_ids = np.arange(len(vectors))
    non_empty = np.flatnonzero(np.diff(vectors.offsets))
    rng = np.random.default_rng(0)
    n_terms = vectors.columns.max(initial=0) + 1

    def sample_terms() -> np.ndarray:
        keys = rng.standard_exponential(n_terms, np.float32)
        return np.hstack(
            [_sample_weighted_terms(chunk, keys) for _, chunk in vectors.portions()]
        )

    for _ in range(n_trials):
        signatures = sample_terms().astype(np.int64) * n_terms + sample_terms()
        _, first, bucket = np.unique(signatures, return_index=True, return_inverse=True)
        is_candidate = cluster_ids[non_empty] != cluster_ids[non_empty[first[bucket]]]
        a, b = non_empty[is_candidate], non_empty[first[bucket]][is_candidate]
        is_duplicate = np.array(
            [vectors.dot(*pair) >= min_cosine for pair in zip(a, b)], bool
        )
        cluster_ids = arrays.union_sets(cluster_ids, a[is_duplicate], b[is_duplicate])
    return 1 / np.bincount(cluster_ids)[cluster_ids]


def _sample_weighted_terms(vectors: SparseRows, keys: np.ndarray) -> np.ndarray:
    """Return the term minimising random key / squared weight for each non-empty vector."""
    sizes = np.diff(vectors.offsets)
    scores = keys[vectors.columns] / np.square(vectors.values)
    starts = vectors.offsets[:-1][sizes > 0]
    argmins = np.flatnonzero(
        scores == np.minimum.reduceat(scores, starts).repeat(sizes[sizes > 0])
    )
    return vectors.columns[argmins[np.searchsorted(argmins, starts)]]
