"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Documents are hash-partitioned into blocks of a few megabytes, which mixes sources and spreads out
duplicates. This is the only shuffle. Each block is then tokenised and packed independently, at a
cost of about half a sequence of padding per block.
"""

import heapq
import math
from bisect import insort
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm import arrays
from ledgerloom.llm.corpus import Columns, assign_blocks, make_table_builder
from ledgerloom.llm.tokens import ID_TYPE, broadcast_encoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
SEQUENCE_SCHEMA = "sequence_id long, n_tokens long, doc_ids array<long>, offsets array<long>, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. `vocabulary` is the path to a `tokenizers` file on the driver.

    Documents are split every `capacity` tokens. Shorter documents are split only if a block's
    padding ratio would otherwise exceed `max_padding`, with an allowance of one sequence.
    """

    vocabulary: str
    capacity: int = 4096
    end_id: int = 2
    pad_id: int = 0
    max_padding: float = 0.02
    block_bytes: int = 4 * 2**20


def pack_pieces(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Return one row per document piece, with its token ids and sequence position (`PIECE_SCHEMA`).

    Every token belongs to exactly one piece, and the pieces of a sequence are contiguous.
    Null or empty texts yield only the end token. Rows with a null or duplicate `doc_id` are packed
    normally. Length ties are broken by id and text, so the result is independent of input order.
    No other column is read, and empty input returns no rows.
    """
    return _pack_blocks(docs, config, lambda pieces: pieces, PIECE_SCHEMA)


def pack_sequences(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Like `pack_pieces`, but return one row per sequence, padded to capacity (`SEQUENCE_SCHEMA`)."""
    return _pack_blocks(
        docs, config, lambda pieces: _build_sequences(pieces, config), SEQUENCE_SCHEMA
    )


def _pack_blocks(
    docs: DataFrame,
    config: PackingConfig,
    postprocess: Callable[[Columns], Columns],
    schema: str,
) -> DataFrame:
    blocks = assign_blocks(docs, config.block_bytes)
    encoder = broadcast_encoder(docs.sparkSession, config.vocabulary, config.end_id)
    n_blocks = blocks.count
    build_table = make_table_builder(schema)

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = encoder.value.encode(block["text"])
        piece_offsets, bins = split_and_pack(
            doc_offsets, config.capacity, config.max_padding
        )

        order = np.concatenate(bins)
        piece_counts = np.array([len(items) for items in bins])
        starts = piece_offsets[order]
        lengths = np.diff(piece_offsets)[order]
        bin_ids = arrays.lengths_to_run_ids(piece_counts)
        doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
        packed_offsets = arrays.lengths_to_offsets(lengths)
        pieces = {
            "doc_id": block["doc_id"].combine_chunks().take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": bin_ids * n_blocks + block["block"][0].as_py(),
            "offset": packed_offsets[:-1]
            - packed_offsets[arrays.lengths_to_offsets(piece_counts)[bin_ids]],
            "ids": arrays.to_binary(token_ids, piece_offsets).take(order),
        }
        return build_table(postprocess(pieces))

    return blocks.rows.groupBy("block").applyInArrow(pack_block, schema)


def _build_sequences(pieces: Columns, config: PackingConfig) -> Columns:
    sequence_offsets = arrays.run_offsets(pieces["sequence_id"])
    n_tokens = arrays.run_sums(pieces["length"], sequence_offsets)
    padded = np.full((len(n_tokens), config.capacity), config.pad_id, ID_TYPE)
    token_mask = np.arange(config.capacity) < n_tokens[:, None]
    padded[token_mask] = arrays.from_binary(pieces["ids"], ID_TYPE)[0]
    return {
        "sequence_id": pieces["sequence_id"][sequence_offsets[:-1]],
        "n_tokens": n_tokens,
        "doc_ids": pa.ListArray.from_arrays(sequence_offsets, pieces["doc_id"]),
        "offsets": pa.ListArray.from_arrays(sequence_offsets, pieces["offset"]),
        "ids": arrays.to_binary(
            padded, np.arange(len(sequence_offsets)) * config.capacity
        ),
    }


def split_and_pack(
    doc_offsets: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, list[list[int]]]:
    """Split and bin-pack documents, returning the piece offsets and each bin's piece indices."""
    n_pieces = -(-np.diff(doc_offsets) // capacity)
    starts = np.repeat(doc_offsets[:-1], n_pieces) + capacity * arrays.concat_ranges(
        0, n_pieces
    )
    offsets = np.append(starts, doc_offsets[-1])
    max_bins = math.ceil(doc_offsets[-1] / (1 - max_padding) / capacity)
    while len(bins := pack_windows(np.diff(offsets).tolist(), capacity)) > max_bins:
        # Differencing balances bins best with short pieces of varied sizes, so vary the split points.
        lengths = np.diff(offsets)
        longest = np.argsort(-lengths, kind="stable")[: len(bins) // 4 + 1]
        hashes = arrays.splitmix64(offsets[longest + 1].view(np.uint64)).view(np.int64)
        offsets = np.union1d(
            offsets, offsets[longest] + 1 + hashes % np.maximum(lengths[longest] - 1, 1)
        )
    return offsets, bins


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Balance items across the minimum number of bins, adding bins until none exceeds capacity."""
    full_bins = [[item] for item, length in enumerate(lengths) if length == capacity]
    remaining = {
        item: length for item, length in enumerate(lengths) if length < capacity
    }
    if not remaining:
        return full_bins
    n_bins = math.ceil(sum(remaining.values()) / capacity)
    while (bins := partition_by_differencing(remaining, n_bins))[-1][0] > capacity:
        n_bins += max(1, n_bins * (bins[-1][0] - capacity) // (4 * capacity))
    return full_bins + [items for _, items in bins]


def partition_by_differencing(
    lengths: dict[int, int], n_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition items into balanced bins, returned as `(load, items)` in ascending load order.

    Each item starts in its own partition. The two partitions with the largest load range are merged,
    pairing the heaviest bin of one with the lightest of the other, until one partition remains.
    Empty bins are implicit: the other partition's heaviest bins carry over into them unchanged.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in lengths.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, merged), (_, _, other) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(merged) < len(other):
            merged, other = other, merged
        n_overlap = max(0, len(merged) + len(other) - n_bins)
        bin_pairs = zip(merged[:n_overlap], reversed(other[:n_overlap]))
        combined_bins = [(a[0] + b[0], a[1] + b[1]) for a, b in bin_pairs]
        del merged[:n_overlap]
        for entry in combined_bins + other[n_overlap:]:
            insort(merged, entry)
        min_load = merged[0][0] if len(merged) == n_bins else 0
        heapq.heappush(heap, (min_load - merged[-1][0], tiebreaker, merged))
    return heap[0][2]
