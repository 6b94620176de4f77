"""Detect benchmark contamination in training data using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of a word window with some positions masked out, so it tolerates substitutions at
those positions. Benchmark seeds are joined to document seeds, each candidate window is verified
word by word, and verified windows are merged into overlaps.

Only candidates are shuffled: a size-capped Bloom filter discards nearly all other seeds map-side.
A benchmark that saturates the filter increases shuffle volume but causes no false negatives.

Benchmark items often share an instruction, and documents may too, but no step builds their cross
product. Identical windows are grouped on both sides, with a count. A hot seed (one shared by many
distinct windows) is replaced by more selective seeds, each with a single representative window.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    getbit,
    lag,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm import arrays, text
from ledgerloom.llm.corpus import (
    Columns,
    SharedBroadcast,
    clean_text,
    map_batches,
    row_key,
    select_clean_text,
)
from ledgerloom.operators.joins import snapshot_lookup_join, lookup_join, skew_join
from ledgerloom.storage.workspace import Snapshot, materialize, write_snapshot

MAX_FILTER_WORDS = 2**22

_KEPT_CLASSES = 3

# Each seed sets five bits in one 64-bit Bloom filter word. These shifts extract the bit indices.
_BLOOM_FILTER_SHIFTS = (34, 40, 46, 52, 58)

# A seed shared by more distinct windows than this is treated as a hot key.
WINDOWS_PER_SEED = 8

_BENCHMARK_WINDOWS_SCHEMA = "item_id long, item_position long, item_length long, words array<long>, seeds array<long>"
_CANDIDATE_WINDOWS_SCHEMA = (
    "doc_id long, row_key long, position long, start long, end long, words array<long>, "
    "seeds array<long>"
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seeds that match `window` words of an item with up to `max_substitutions` replaced.

    An item shorter than the window must match in full, with proportionally fewer substitutions. An
    item with fewer than `short_words` words is considered *short* and must match exactly.
    """

    window: int = 13
    max_substitutions: int = 2
    short_words: int = 8

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions allowed in a window of this width."""
        is_short = width < min(self.short_words, self.window)
        return 0 if is_short else self.max_substitutions * width // self.window

    def masks(self, width: int) -> list[np.ndarray]:
        """Return masks of hashed positions; at least one avoids any allowed substitution set."""
        n_classes = self._n_classes(width)
        classes = np.arange(width) % n_classes
        return [
            np.isin(classes, kept)
            for kept in combinations(range(n_classes), _KEPT_CLASSES)
        ]

    def hashes(self, words: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield one array per mask with the seed of every sliding window over the word hashes."""
        n_classes = self._n_classes(width)
        n_windows = max(0, len(words) - width + 1)
        class_sums = np.zeros((n_classes, n_windows), np.uint64)
        for position, multiplier in enumerate(
            arrays.generate_odd_multipliers(width, seed=width)
        ):
            class_sums[position % n_classes] += (
                words[position : position + n_windows] * multiplier
            )
        for first, second, third in combinations(class_sums, _KEPT_CLASSES):
            yield first + second + third

    def _n_classes(self, width: int) -> int:
        """Return how many round-robin position classes guarantee three without substitutions."""
        return self.allowed(width) + _KEPT_CLASSES


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find document spans matching benchmark items (`item_id, text`), ignoring case and punctuation.

    Returns `doc_id, row_key, item_id, start, end, n_words, n_substitutions, item_share, is_short`
    and `n_items`. `start` and `end` are code point offsets in the document. Text shared by several
    items is attributed to the lowest `item_id`, and `n_items` is a lower bound on their count.

    Texts are never truncated. Null or empty texts and empty tables produce no overlaps. Both inputs
    are deduplicated, null ids are preserved, and no other columns are read.
    """
    candidates, verified = _match_windows(docs, benchmark, seeds)
    overlaps = _merged(
        skew_join(candidates.drop("words", "seeds").distinct(), verified, "content")
    )
    is_short = col("item_length") < seeds.short_words
    return overlaps.withColumn("is_short", is_short).drop("item_length")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id, contaminated, n_items` and the best `find_overlaps` match for every row.

    The best overlap covers the largest share of an item, preferring items that are not short. Ties
    are broken by lowest `item_id`, then earliest offset. The overlap columns are null for rows with
    no match. When items share text, `n_items` is a lower bound.
    """
    overlap_columns = [
        "item_id",
        "start",
        "end",
        "n_words",
        "n_substitutions",
        "item_share",
    ]
    sort_key = struct("is_short", -col("item_share"), *overlap_columns)
    best_overlaps = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("row_key", "item_id")
        .agg(F.min(sort_key).alias("best"), F.max("n_items").alias("n_alike"))
        .groupBy("row_key")
        .agg(
            expr("greatest(count(*), max(n_alike)) as n_items"),
            F.min("best").alias("best"),
        )
    )
    doc_keys = select_clean_text(docs).select("doc_id", row_key().alias("row_key"))
    return skew_join(doc_keys, best_overlaps, "row_key", "left").selectExpr(
        "doc_id",
        "n_items is not null as contaminated",
        "coalesce(n_items, 0) as n_items",
        *(f"best.{name}" for name in (*overlap_columns, "is_short")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of `docs` with no `find_overlaps` match, preserving all columns.

    Any item can match, so first remove common-word items such as "true" from the benchmark.
    """
    candidates, verified = _match_windows(docs, benchmark, seeds)
    matched = skew_join(
        candidates, verified.select("content"), "content", "semi"
    ).select("row_key")
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    return lookup_join(keyed_docs, matched.distinct(), "row_key", "anti").select(
        "row.*"
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate document windows and the verified item matches per `content` hash."""
    seed_index = write_snapshot(
        _build_benchmark_seeds(benchmark, seeds),
        n_seeds="count(*)",
        widths="collect_set(size(words))",
    )
    candidates = materialize(
        _find_candidate_windows(docs, seed_index, seeds).withColumn(
            "content", xxhash64("words")
        )
    )
    probes = candidates.select("content", "words", "seeds").distinct()
    probes = probes.select("content", "words", explode("seeds").alias("seed"))
    item_seeds = seed_index.rows

    hot_seeds = (
        item_seeds.groupBy("seed").count().where(col("count") > WINDOWS_PER_SEED)
    )
    hot_seeds = write_snapshot(hot_seeds.select("seed"), n_rows="count(*)")
    if hot_seeds.metrics["n_rows"]:
        refined_seed = explode(_narrow_seeds(seeds, seed_index.metrics["widths"]))

        def refine_hot_seeds(df: DataFrame) -> DataFrame:
            hot_windows = (
                snapshot_lookup_join(df, hot_seeds, "seed", "semi")
                .drop("seed")
                .distinct()
            )
            return hot_windows.withColumn("seed", refined_seed)

        representatives = (
            refine_hot_seeds(item_seeds)
            .groupBy("seed")
            .agg(expr("min(struct(item, words)) as one"))
        )
        probes = snapshot_lookup_join(probes, hot_seeds, "seed", "anti").unionByName(
            refine_hot_seeds(probes)
        )
        item_seeds = snapshot_lookup_join(item_seeds, hot_seeds, "seed", "anti")
        item_seeds = item_seeds.unionByName(representatives.select("seed", "one.*"))

    mismatches = "transform(wanted, (word, i) -> if(word = get(words, i), null, item_position + i))"
    max_substitutions = lit(
        [seeds.allowed(width) for width in range(seeds.window + 1)]
    )[col("width")]
    verified = (
        skew_join(
            probes, item_seeds.selectExpr("seed", "words as wanted", "item.*"), "seed"
        )
        .where("size(words) = size(wanted)")
        .withColumns(
            {"width": size("words"), "replaced": expr(f"array_compact({mismatches})")}
        )
        .where(size("replaced") <= max_substitutions)
    )
    return candidates, verified.drop("seed", "words", "wanted").distinct()


def _narrow_seeds(seeds: SpacedSeeds, widths: Iterable[int]) -> Column:
    """Hash `words` unmasked and under every mask that skips exactly the allowed number of words.

    Two windows match if and only if they share one of these hashes, so keeping one window per hash
    misses no documents.
    """

    def build_skip_masks(width: int) -> list[int]:
        position_sets = combinations(range(width), seeds.allowed(width))
        return sorted(
            {0, *(sum(1 << i for i in positions) for positions in position_sets)}
        )

    def hash_with_mask(mask: Column) -> Column:
        return xxhash64(mask, F.filter("words", lambda _, i: getbit(mask, i) == 0))

    masks = (
        when(size("words") == width, lit(build_skip_masks(width))) for width in widths
    )
    return transform(coalesce(*masks), hash_with_mask)


def _extract_seeded_windows(
    words: text.Spans,
    seeds: SpacedSeeds,
    widths: Iterable[int],
    select_starts: Callable[[np.ndarray, int], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Return the start index, width, `words` and `seeds` of windows chosen by `select_starts`."""
    chunks = []
    for width in widths:
        for hashes in seeds.hashes(words.hashes, width):
            starts = select_starts(hashes, width)
            starts = starts[words.rows[starts] == words.rows[starts + width - 1]]
            chunks.append(
                [starts, np.full_like(starts, width), hashes[starts].view(np.int64)]
            )
    columns = np.hstack(chunks)
    starts, sizes, hashes = columns[:, np.lexsort(columns[::-1])]
    run_offsets = arrays.run_offsets(starts, sizes)
    starts = starts[run_offsets[:-1]]
    sizes = sizes[run_offsets[:-1]]
    word_hashes = words.hashes.view(np.int64)[arrays.concat_ranges(starts, sizes)]
    list_columns = {
        "words": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(sizes), word_hashes
        ),
        "seeds": pa.ListArray.from_arrays(run_offsets, hashes),
    }
    return starts, sizes, list_columns


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return `seed, words, item` for every seed of each distinct benchmark window.

    `item` holds the lowest id of the items containing the window, the window's position in that
    item, that item's length, and the number of items containing the window.
    """

    def extract_item_windows(batch: pa.RecordBatch) -> Columns:
        words = text.terms(batch["text"])
        item_lengths = words.counts[words.rows]

        def select_by_width(hashes: np.ndarray, width: int) -> np.ndarray:
            return np.flatnonzero(
                np.minimum(item_lengths[: len(hashes)], seeds.window) == width
            )

        starts, _, list_columns = _extract_seeded_windows(
            words, seeds, range(1, seeds.window + 1), select_by_width
        )
        return {
            "item_id": batch["item_id"].take(words.rows[starts]),
            "item_position": words.positions[starts],
            "item_length": item_lengths[starts],
            **list_columns,
        }

    items = benchmark.select(
        col("item_id").cast("long"), clean_text().alias("text")
    ).distinct()
    windows = map_batches(
        items, extract_item_windows, _BENCHMARK_WINDOWS_SCHEMA, max_bytes=2**16
    )
    first_occurrence = F.min(struct("item_id", "item_position", "item_length")).alias(
        "first"
    )
    distinct_windows = (
        windows.groupBy("words", "seeds", "item_id")
        .agg(first_occurrence)
        .groupBy("words", "seeds")
        .agg(F.min("first").withField("n_items", count("*")).alias("item"))
    )
    return distinct_windows.select(explode("seeds").alias("seed"), "words", "item")


def _build_bloom_filter(seed_index: Snapshot) -> np.ndarray:
    n_words = min(MAX_FILTER_WORDS, 2 << seed_index.metrics["n_seeds"].bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _BLOOM_FILTER_SHIFTS
    )
    nonzero_words = (
        seed_index.rows.groupBy(expr(f"seed & {n_words - 1} as place"))
        .agg(expr(f"bit_or({bitmask_sql}) as bits"))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    blocks = bloom[hashes.view(np.int64) & len(bloom) - 1]
    indices = np.flatnonzero(blocks >> (hashes >> _BLOOM_FILTER_SHIFTS[-1]) & 1 != 0)
    for shift in _BLOOM_FILTER_SHIFTS[:-1]:
        indices = indices[blocks[indices] >> (hashes[indices] >> shift & 63) & 1 != 0]
    return indices


def _find_candidate_windows(
    docs: DataFrame, seed_index: Snapshot, seeds: SpacedSeeds
) -> DataFrame:
    """Return the document windows with at least one seed that passes the Bloom filter."""
    bloom = SharedBroadcast(docs.sparkSession, _build_bloom_filter(seed_index))
    benchmark_widths = seed_index.metrics["widths"] or [seeds.window]

    def extract_doc_windows(batch: pa.RecordBatch) -> Columns:
        words = text.terms(batch["text"])
        window_starts, widths, list_columns = _extract_seeded_windows(
            words,
            seeds,
            benchmark_widths,
            lambda hashes, _: _probe_bloom_filter(hashes, bloom.value),
        )
        rows = words.rows[window_starts]
        start, end = words.characters_before(
            np.array(
                [words.starts[window_starts], words.ends[window_starts + widths - 1]]
            ),
            rows,
        )
        return {
            "doc_id": batch["doc_id"].take(rows),
            "row_key": batch["row_key"].take(rows),
            "position": window_starts - words.offsets[rows],
            "start": start,
            "end": end,
            **list_columns,
        }

    return map_batches(
        select_clean_text(docs).withColumn("row_key", row_key()),
        extract_doc_windows,
        _CANDIDATE_WINDOWS_SCHEMA,
    )


def _merged(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows on the same alignment diagonal.

    Each diagonal has at most one window per item word.
    """
    diagonal_keys = ["doc_id", "row_key", "item_id", "item_length", "shift"]
    window_spec = Window.partitionBy(*diagonal_keys).orderBy("position")
    has_gap = col("position") - lag("position").over(window_spec) > col("width")
    substituted_positions = array_distinct(flatten(collect_list("replaced")))
    return (
        windows.withColumn("shift", expr("position - item_position"))
        .withColumn("is_apart", has_gap)
        .withColumn("run", count_if("is_apart").over(window_spec))
        .groupBy(*diagonal_keys, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            expr("max(position + width) - min(position) as n_words"),
            size(substituted_positions).cast("long").alias("n_substitutions"),
            F.min("n_items").alias("n_items"),
        )
        .withColumn("item_share", expr("(n_words - n_substitutions) / item_length"))
        .drop("shift", "run")
    )
