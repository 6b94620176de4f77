"""Find 64-bit fingerprint pairs within a Hamming radius using vantage-point trees (Yianilos, 1993).

Each node partitions its members into inner and outer branches by their distance to one member, the
vantage point. By the triangle inequality, that distance differs by at most `radius` for any two
fingerprints within `radius` of each other.

Spark builds the upper levels of the tree. Branches overlap by that margin, so every close pair
shares at least one branch, and the leaves are *shards* of bounded size. Each shard is then searched
with a local tree, which uses the same bound to prune branches that cannot contain a match.

Distances between fingerprints concentrate around 32, so a margin of three would replicate 29% of
the members at every level. However, a pair within three bits differs by at most one bit in either
its upper or lower half. Building a separate upper tree on each half therefore cuts replication to
14% per level. Replication then grows with the fourth root of the corpus size instead of faster than
its square root.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr

from ledgerloom.llm import arrays
from ledgerloom.operators.joins import snapshot_lookup_join
from ledgerloom.storage.workspace import write_snapshot

_ALL_BITS = np.uint64(2**64 - 1)

# The lowest bit of a shard id selects the mask its tree uses to compute distances.
_HALF_MASKS = (np.uint64(2**32 - 1), ~np.uint64(2**32 - 1))

_LEAF_SIZE = 32
_LEAVES_PER_BATCH = 2**15
_VANTAGE_TRIALS = 8

# Approximate number of rows per task when splitting an oversized shard.
_SLICE_SIZE = 2**18

# Skip a split if the sample is too small or its larger branch would retain at least this fraction.
_MIN_SAMPLE_SIZE = 32
_MAX_BRANCH_FRACTION = 0.8


@dataclass(frozen=True)
class HammingSearch:
    """Settings for finding pairs that differ in at most `radius` bits.

    Shards are split until they hold about `shard_size` fingerprints. Vantage points and medians are
    chosen from about `sample_size` members per shard. Both sizes affect performance, not results.
    """

    radius: int = 3
    shard_size: int = 65_536
    sample_size: int = 4096

    def __post_init__(self) -> None:
        if (
            self.radius < 0
            or min(self.shard_size, self.sample_size) < 2 * _MIN_SAMPLE_SIZE
        ):
            raise ValueError(
                f"Needed: radius >= 0, and sizes of {2 * _MIN_SAMPLE_SIZE} or more."
            )


def find_close_pairs(
    fingerprints: DataFrame, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Return `a, b, distance`, with `a < b`, for each pair within the search radius.

    The input must be a materialized table of distinct `fingerprint` values.
    """

    def find_shard_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(_fingerprints_to_numpy(pa.Table.from_batches(batches)))
        for left_idx, right_idx in tree.pairs(search.radius):
            a, b = np.sort(tree.members.view(np.int64)[[left_idx, right_idx]], axis=0)
            yield pa.record_batch({"a": a, "b": b})

    shards = build_overlapping_shards(fingerprints, search).groupBy("shard")
    pairs = shards.applyInArrow(find_shard_pairs, "a long, b long").distinct()
    return pairs.withColumn("distance", expr("bit_count(a ^ b)"))


def find_spanning_links(
    fingerprints: DataFrame, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Return edges `a, b` with the same connected components as `find_close_pairs`.

    At most one edge is emitted per shard member.
    """

    def link_to_roots(shard: pa.Table) -> pa.Table:
        tree = VantageTree(_fingerprints_to_numpy(shard))
        roots = np.arange(len(tree.members))
        for left_idx, right_idx in tree.pairs(search.radius):
            roots = arrays.union_sets(roots, left_idx, right_idx)
        members = tree.members.view(np.int64)
        is_child = roots != np.arange(len(roots))
        return pa.table({"a": members[roots[is_child]], "b": members[is_child]})

    shards = build_overlapping_shards(fingerprints, search).groupBy("shard")
    return shards.applyInArrow(link_to_roots, "a long, b long")


def build_overlapping_shards(
    fingerprints: DataFrame, search: HammingSearch
) -> DataFrame:
    """Return `shard, fingerprint` rows such that every close pair shares at least one shard.

    Each pass computes shard sizes and splits oversized shards to about 1% of their size. A shard
    that no split can shrink is left as is: it lies in a small Hamming ball with few fingerprints.
    """
    members = fingerprints.selectExpr(
        "explode(array(0L, 1L)) as shard", "fingerprint", "true as is_new"
    )
    final_shards = []
    while True:
        sizes = members.where("is_new").groupBy("shard").agg(count("*").alias("size"))
        oversized = write_snapshot(
            sizes.where(col("size") > 2 * search.shard_size), n_rows="count(*)"
        )
        if not oversized.metrics["n_rows"]:
            return reduce(DataFrame.unionByName, final_shards, members).drop("is_new")
        final_shards.append(snapshot_lookup_join(members, oversized, "shard", "anti"))
        members = write_snapshot(
            _split_shards(snapshot_lookup_join(members, oversized, "shard"), search)
        ).rows


class VantageTree:
    """A balanced tree over distinct fingerprints. Each node is a range of the sorted `members`."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.members = fingerprints[np.argsort(arrays.splitmix64(fingerprints))]
        self._levels = []
        self._bounds = np.array([0, len(fingerprints)])
        while (sizes := np.diff(self._bounds)).max() > _LEAF_SIZE:
            vantage = self.members[self._bounds[1:] - 1]
            node = arrays.lengths_to_run_ids(sizes)
            distance = np.bitwise_count(self.members ^ vantage[node])
            order = np.argsort(node << 8 | distance, kind="stable")
            self.members = self.members[order]
            distance = distance[order].astype(np.int16)
            self._bounds = (
                np.arange(2 * len(sizes) + 1) * len(order) // (2 * len(sizes))
            )
            first_idx = self._bounds[:-1]
            last_idx = self._bounds[1:] - 1
            self._levels.append(
                (vantage, distance[first_idx], distance[last_idx], last_idx)
            )

    def pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `members` indices of each close pair once, in batches of bounded size."""
        member_idx = self._bounds[:-1, None] + np.arange(_LEAF_SIZE)
        leaves = self.members.take(member_idx, mode="clip")
        for query, leaf in self.visits(radius):
            is_close = (
                np.bitwise_count(leaves[leaf] ^ self.members[query, None]) <= radius
            )
            visit_idx, leaf_offset = np.divmod(np.flatnonzero(is_close), _LEAF_SIZE)
            left_idx = query[visit_idx]
            right_idx = member_idx[leaf[visit_idx], leaf_offset]
            is_valid = (left_idx < right_idx) & (
                right_idx < self._bounds[leaf[visit_idx] + 1]
            )
            yield left_idx[is_valid], right_idx[is_valid]

    def visits(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices and candidate leaves, using every member as a query.

        Leaves are pruned if they have no member after the query or fail the triangle inequality bound.
        """
        all_queries = np.arange(len(self.members))
        stack = [(0, all_queries, np.zeros_like(all_queries))]
        while stack:
            depth, query, node = stack.pop()
            if len(query) > _LEAVES_PER_BATCH:
                stack += zip(
                    [depth] * 2, np.array_split(query, 2), np.array_split(node, 2)
                )
            elif depth == len(self._levels):
                yield query, node
            else:
                vantage, min_dist, max_dist, last_idx = self._levels[depth]
                distance = np.bitwise_count(self.members[query] ^ vantage[node]).repeat(
                    2
                )
                query = query.repeat(2)
                child = (2 * node[:, None] + [0, 1]).ravel()
                lower_bound = np.maximum(
                    min_dist[child] - distance, distance - max_dist[child]
                )
                is_candidate = (lower_bound <= radius) & (last_idx[child] > query)
                stack.append((depth + 1, query[is_candidate], child[is_candidate]))


@dataclass(frozen=True)
class _Split:
    """A vantage point and its inner and outer distance thresholds, measured on the `bits` mask."""

    vantage: np.uint64
    bits: np.uint64
    inner_last: int
    outer_first: int

    def branches(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count((members ^ self.vantage) & self.bits)
        return (
            members[distance <= self.inner_last],
            members[distance >= self.outer_first],
        )


def _split_shards(members: DataFrame, search: HammingSearch) -> DataFrame:
    """Split each shard in parallel slices, which share a sample and so build the same subtree."""
    sliced = members.withColumn("n_slices", ceil(col("size") / _SLICE_SIZE))
    slice_expr = "pmod(xxhash64(fingerprint), n_slices)"
    all_slices_expr = "sequence(0L, n_slices - 1)"
    slice_members = sliced.selectExpr("shard", f"{slice_expr} as slice", "fingerprint")
    samples = sliced.where(
        f"pmod(xxhash64(shard, fingerprint), size) < {search.sample_size}"
    )
    samples = samples.selectExpr(
        "shard", f"explode({all_slices_expr})", "fingerprint", "size"
    )
    samples = samples.toDF("shard", "slice", "fingerprint", "size")

    def assign_shards(slice_table: pa.Table, sample: pa.Table) -> pa.Table:
        root = sample["shard"][0].as_py()
        size = sample["size"][0].as_py()
        split_threshold = max(len(sample) * search.shard_size / size, _MIN_SAMPLE_SIZE)
        stack, shards, fingerprints = (
            [
                (
                    root,
                    _fingerprints_to_numpy(sample),
                    _fingerprints_to_numpy(slice_table),
                )
            ],
            [],
            [],
        )
        while stack:
            shard, node_sample, values = stack.pop()
            split = (
                _find_best_split(node_sample, shard, search.radius)
                if len(node_sample) > split_threshold
                else None
            )
            if split:
                stack += zip(
                    _child_shard_ids(shard),
                    split.branches(node_sample),
                    split.branches(values),
                )
            else:
                shards.append(shard)
                fingerprints.append(values.view(np.int64))
        shards, fingerprints = np.repeat(
            shards, [len(values) for values in fingerprints]
        ), np.concatenate(fingerprints)
        return pa.table(
            {"shard": shards, "fingerprint": fingerprints, "is_new": shards != root}
        )

    cogrouped = slice_members.groupBy("shard", "slice").cogroup(
        samples.groupBy("shard", "slice")
    )
    return cogrouped.applyInArrow(
        assign_shards, "shard long, fingerprint long, is_new boolean"
    )


def _find_best_split(sample: np.ndarray, shard: int, radius: int) -> _Split | None:
    """Try several vantage points and return the split that minimizes the larger branch.

    Return None if no split shrinks the sample enough. Members that are identical on this tree's
    half of the bits can still be split on all bits, with a wider margin.
    """
    random_keys = arrays.splitmix64(sample ^ np.int64(shard).view(np.uint64))
    best_split = None
    best_size = _MAX_BRANCH_FRACTION * len(sample)
    for vantage in sample[np.argsort(random_keys)[:_VANTAGE_TRIALS]]:
        for mask, margin in (
            (_HALF_MASKS[shard & 1], radius // 2),
            (_ALL_BITS, radius),
        ):
            distance = np.bitwise_count((sample ^ vantage) & mask)
            cum_counts = np.cumsum(np.bincount(distance, minlength=65 + margin))
            max_branch_sizes = np.maximum(
                cum_counts[margin:], len(sample) - cum_counts[:65]
            )
            if max_branch_sizes.min() < best_size:
                threshold = int(max_branch_sizes.argmin())
                best_size = max_branch_sizes.min()
                best_split = _Split(
                    vantage,
                    mask,
                    inner_last=threshold + margin,
                    outer_first=threshold + 1,
                )
    return best_split


def _child_shard_ids(shard: int) -> list[int]:
    """Derive ids for both child shards. Shards whose ids collide are searched as one."""
    hashes = arrays.splitmix64(
        arrays.generate_odd_multipliers(2) + np.int64(shard).view(np.uint64)
    ).view(np.int64)
    return (hashes & ~1 | shard & 1).tolist()


def _fingerprints_to_numpy(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
