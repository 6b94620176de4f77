"""Stupid-backoff language-model scores (Brants et al., 2007), computed with joins and aggregations.

1. Documents are exploded into n-grams, keyed by 64-bit hashes, and pre-aggregated per block of
   documents. This limits skew: even the most frequent n-gram has just one row per block.
2. These rows are aggregated into a count table that is hash-partitioned into shards.
3. The exploded n-grams are joined to that table.
4. The counts are shuffled back to their block, where each word backs off to its longest known
   n-gram.
5. Word scores are summed per document.

A block's n-grams are shuffled to their shard as arrays, at half the size of rows, and exploded
there. Orders are joined sequentially, so only one order's shuffle is on disk at a time.
The number of blocks and shards scales with the corpus, and nothing is broadcast.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, posexplode_outer, when

from ledgerloom.llm import arrays, text
from ledgerloom.llm.corpus import (
    Blocks,
    Columns,
    annotate,
    assign_blocks,
    map_batches,
    make_table_builder,
)
from ledgerloom.session import changed_settings
from ledgerloom.storage.workspace import materialize

BLOCK_BYTES = 4 * 2**20

# Up to this many shards, each is block-sized and uses an in-memory hash join. Beyond that, shards
# grow in size instead, so a block's packed arrays do not get too short, and use a sort-merge join.
_SMALL_SHARDS = 2**15

# Number of leading hash bits that determine the shard.
_SHARD_BITS = 24

# Hash of the empty n-gram, whose count is the total word count.
_EMPTY_NGRAM_HASH = 0

# Let a join on shard and hash reuse a shuffle by shard, and delete the shuffle files right after.
_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_PACKED_NGRAMS_SCHEMA = (
    "shard int, block int, first_slot int, ngrams array<long>, counts array<int>"
)
_MATCHES_SCHEMA = "block long, steps array<int>, totals array<long>"
_WORD_SCORES_SCHEMA = "doc_id long, row long, log10_score double, is_unknown boolean, has_backed_off boolean"


def count_ngrams(
    docs: DataFrame, order: int = 3, min_count: int = 1, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build the count table `order, ngram, n` for all n-grams of up to `order` words.

    Texts are tokenized with `text.terms`. The order-0 row holds the total word count. Use
    `with_ngram` to compute the lookup key of a phrase.
    """
    blocks = assign_blocks(docs, block_bytes)
    tables = []
    for size in range(1, order + 1):
        counts = _aggregate_counts(_explode_ngrams(blocks, size)).where(
            col("n") >= min_count
        )
        n_words = when(col("ngram") == _EMPTY_NGRAM_HASH, 0).otherwise(size)
        tables.append(counts.select(n_words.alias("order"), "ngram", "n"))
    return reduce(DataFrame.union, tables)


def with_ngram(phrases: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the `keep` columns plus each `text`'s count-table join keys, `order` and `ngram`."""

    def compute_keys(texts: pa.Array) -> Columns:
        words = text.terms(texts)
        hashes = np.full(len(texts), _EMPTY_NGRAM_HASH, np.uint64)
        for size in np.unique(words.counts[words.counts > 0]):
            rows = np.flatnonzero(words.counts == size)
            hashes[rows] = words.ngrams(size)[words.offsets[rows + 1] - 1]
        return {"order": words.counts, "ngram": hashes.view(np.int64)}

    return annotate(phrases, compute_keys, "order int, ngram long", keep)


def score_documents(
    docs: DataFrame,
    counts: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document against an n-gram count table.

    Returns `doc_id, n_words, n_unknown, n_backed_off, log10_score, perplexity`.

    A word's score is the relative frequency of the longest known n-gram that ends with it, times
    `penalty` for each longer one that is unknown. An unknown word gets a count of 1 and one more
    penalty. Texts are never truncated. A null text, or one without words, gets a score of 0 and a
    null perplexity. Rows with a null or duplicate `doc_id` are scored independently, empty input
    returns no rows, and only `doc_id` and `text` are read from `docs`.
    """
    blocks = assign_blocks(docs, block_bytes)

    def join_counts(ngrams: DataFrame, size: int) -> DataFrame:
        return ngrams.join(
            counts.where(col("order").isin(size, size * (size > 1))), "ngram"
        )

    return _score_blocks(blocks, join_counts, order, penalty, leave_out=False)


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row like `score_documents`, using the n-gram counts of all other rows.

    A document's own n-grams are subtracted from the counts so they do not inflate its score. Each
    block recomputes its local counts, so only n-grams shared with other blocks are shuffled back.
    """
    blocks = assign_blocks(docs, block_bytes)

    def join_counts(ngrams: DataFrame, _: int) -> DataFrame:
        counts = _aggregate_counts(ngrams).where("n_blocks > 1")
        join_strategy = "shuffle_hash" if blocks.count <= _SMALL_SHARDS else "merge"
        return ngrams.join(counts.hint(join_strategy), ["shard", "ngram"]).where(
            "n > in_block"
        )

    return _score_blocks(blocks, join_counts, order, penalty, leave_out=True)


def _explode_ngrams(blocks: Blocks, size: int) -> DataFrame:
    """Return `shard, ngram, block, slot, in_block` for each distinct n-gram in each block.

    `slot` is the zero-based index into the block's sorted hashes; the empty n-gram has slot -1.
    """
    n_partitions = int(
        blocks.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = min(blocks.count, max(_SMALL_SHARDS, n_partitions))
    build_table = make_table_builder(_PACKED_NGRAMS_SCHEMA)

    def pack_ngrams(block: pa.Table) -> pa.Table:
        words = text.terms(block["text"])
        hashes, counts = arrays.count_values(
            words.ngrams(size)[words.positions >= size - 1]
        )
        if size == 1:
            hashes = np.insert(hashes, 0, _EMPTY_NGRAM_HASH)
            counts = np.insert(counts, 0, len(words))
        shards = (hashes >> 64 - _SHARD_BITS) * n_shards >> _SHARD_BITS
        offsets = arrays.run_offsets(shards)
        columns = {
            "shard": shards[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "first_slot": offsets[:-1] - (size == 1),
            "ngrams": pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
        return build_table(columns)

    packed = blocks.rows.groupBy("block").applyInArrow(
        pack_ngrams, _PACKED_NGRAMS_SCHEMA
    )
    exploded = packed.repartition(n_shards, "shard").select(
        "*", posexplode_outer("ngrams")
    )
    return exploded.selectExpr(
        "shard",
        "col as ngram",
        "block",
        "first_slot + pos as slot",
        "counts[pos] as in_block",
    )


def _aggregate_counts(ngrams: DataFrame) -> DataFrame:
    """Sum the per-block counts of each n-gram.

    The aggregation references every column so that it can share a shuffle with `ngrams` itself.
    """
    aggregates = F.sum("in_block").alias("n"), expr("count(block, slot) as n_blocks")
    return ngrams.groupBy("shard", "ngram").agg(*aggregates)


def _pack_matches(batch: pa.RecordBatch) -> Columns:
    """Pack consecutive matches from the same block into arrays, delta-encoding the slots."""
    offsets = arrays.run_offsets(batch["block"].to_numpy())
    slots = batch["slot"].to_numpy()
    deltas = np.diff(slots, prepend=np.int32(0))
    deltas[offsets[:-1]] = slots[offsets[:-1]]
    return {
        "block": batch["block"].take(offsets[:-1]),
        "steps": pa.ListArray.from_arrays(offsets, deltas),
        "totals": pa.ListArray.from_arrays(offsets, batch["n"]),
    }


def _unpack_matches(packed: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the slots and total counts of the matched n-grams of the given size."""
    matches = packed.filter(pc.equal(packed["size"], size))
    deltas = matches["steps"].combine_chunks()
    totals = pc.list_flatten(matches["totals"]).to_numpy()
    prefix_sums = arrays.lengths_to_offsets(deltas.flatten().to_numpy())
    offsets = deltas.offsets.to_numpy()
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        totals,
    )


def _score_blocks(
    blocks: Blocks,
    join_counts: Callable[[DataFrame, int], DataFrame],
    order: int,
    penalty: float,
    leave_out: bool,
) -> DataFrame:
    build_table = make_table_builder(_WORD_SCORES_SCHEMA)
    matches = []
    with changed_settings(blocks.rows.sparkSession, _JOIN_SETTINGS):
        for size in range(1, order + 1):
            joined = join_counts(_explode_ngrams(blocks, size), size).select(
                "block", "slot", "n"
            )
            packed = materialize(
                map_batches(joined, _pack_matches, _MATCHES_SCHEMA, BLOCK_BYTES)
            )
            matches.append(packed.withColumn("size", lit(size)))

    def score_words(block: pa.Table, packed: pa.Table) -> pa.Table:
        words = text.terms(block["text"])
        unpacked = {size: _unpack_matches(packed, size) for size in range(1, order + 1)}
        counts = [
            _count_at_each_word(words, size, *unpacked[size], leave_out)
            for size in unpacked
        ]
        slots, totals = unpacked[1]
        n_words = (
            totals[slots < 0].max(initial=leave_out * len(words))
            - leave_out * words.counts
        )
        scores = _compute_backoff_scores(words, counts, np.maximum(n_words, 1), penalty)

        def build_score_table(rows: np.ndarray, values: Columns) -> pa.Table:
            row_ids = (block["block"][0].as_py() << 32) + rows
            return build_table(
                {"doc_id": block["doc_id"].take(rows), "row": row_ids, **values}
            )

        empty_rows = np.flatnonzero(words.counts == 0)
        unscored = build_score_table(
            empty_rows, dict.fromkeys(scores, pa.nulls(len(empty_rows)))
        )
        return pa.concat_tables([build_score_table(words.rows, scores), unscored])

    cogrouped = blocks.rows.groupBy("block").cogroup(
        reduce(DataFrame.union, matches).groupBy("block")
    )
    by_document = cogrouped.applyInArrow(score_words, _WORD_SCORES_SCHEMA).groupBy(
        "doc_id", "row"
    )
    doc_scores = by_document.agg(
        F.count("log10_score").alias("n_words"),
        count_if("is_unknown").alias("n_unknown"),
        count_if("has_backed_off").alias("n_backed_off"),
        expr("coalesce(sum(log10_score), 0) as log10_score"),
    )
    perplexity = expr("pow(10, try_divide(-log10_score, n_words))")
    return doc_scores.withColumn("perplexity", perplexity).drop("row")


def _count_at_each_word(
    words: text.Spans, size: int, slots: np.ndarray, totals: np.ndarray, leave_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, given the `totals` of matched slots."""
    word_indices = np.flatnonzero(words.positions >= size - 1)
    hashes = words.ngrams(size)[word_indices]
    sort_order = np.argsort(hashes)
    block_counts = np.diff(arrays.run_offsets(hashes[sort_order]))
    word_indices = word_indices[sort_order]
    word_slots = arrays.lengths_to_run_ids(block_counts)
    slot_counts = block_counts * leave_out
    slot_counts[slots[slots >= 0]] = totals[slots >= 0]
    ngram_counts = slot_counts[word_slots]
    if leave_out:
        word_indices = np.sort(word_slots << 32 | word_indices) & 0xFFFFFFFF
        in_doc_counts = np.diff(
            arrays.run_offsets(word_slots, words.rows[word_indices])
        )
        ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.zeros(len(words), np.int64)
    counts[word_indices] = ngram_counts
    return counts


def _compute_backoff_scores(
    words: text.Spans,
    counts: list[np.ndarray],
    n_corpus_words: np.ndarray,
    penalty: float,
) -> dict[str, np.ndarray]:
    max_order = np.minimum(words.positions + 1, len(counts))
    matched_order = (counts[0] > 0).astype(np.int64)
    frequency = np.maximum(counts[0], 1) / n_corpus_words[words.rows]
    for n in range(2, len(counts) + 1):
        known_indices = np.flatnonzero((counts[n - 1] > 0) & (matched_order == n - 1))
        count = counts[n - 1][known_indices]
        frequency[known_indices] = count / np.maximum(
            counts[n - 2][known_indices - 1], count
        )
        matched_order[known_indices] = n
    return {
        "log10_score": np.log10(frequency)
        + (max_order - matched_order) * math.log10(penalty),
        "is_unknown": matched_order == 0,
        "has_backed_off": matched_order < max_order,
    }
