"""Chosen-path trees (Christiani, Pagh and Sivertsen, 2018), built a few levels per shuffle.

The root of a tree holds all sets. Each node selects minwise positions by a hash of its own path,
1 / threshold of them on average, and assigns every set to the child keyed by its token at each
position. Two sets at the similarity threshold thus share one child on average, while less similar
sets are quickly separated.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from ledgerloom.llm import arrays, shingles
from ledgerloom.llm.corpus import Columns, map_batches
from ledgerloom.operators.joins import snapshot_lookup_join, lookup_join
from ledgerloom.storage.workspace import materialize, write_snapshot

LEVELS_PER_SHUFFLE = 3

# Branching cannot separate sets whose mean similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.9


@dataclass(frozen=True)
class PathSearchConfig:
    """Similarity threshold, recall target and tree limits for a chosen-path search.

    `recall` is the minimum probability that a pair exactly at the threshold shares a leaf, assuming
    the trees reach `max_depth`. Nearly all pairs share a leaf at depth 3, where the defaults miss
    fewer than one in a million. A leaf that remains larger than `leaf_size` is compared in tiles of
    about `tile_side` by `tile_side` members.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 256
    tile_side: int = 512
    max_depth: int = 9
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size > 1):
            raise ValueError(
                "Needed: 0 < threshold <= 1, 0 < recall < 1 and leaf_size > 1."
            )

    def miss_chance(self, n_trees: int, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no node at `depth` in any tree."""
        n, similarity = shingles.N_MINWISE, self.threshold
        n_matches = np.arange(n + 1)
        binomial_coeffs = np.array([float(math.comb(n, k)) for k in n_matches])
        likelihood = (
            binomial_coeffs
            * similarity**n_matches
            * (1 - similarity) ** (n - n_matches)
        )
        min_branches, extra_branch_prob = divmod(1 / similarity, 1)
        miss_prob = np.zeros(n + 1)
        for _ in range(depth):
            branch_miss_prob = 1 - n_matches / n * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return float(likelihood @ miss_prob**n_trees)

    def n_trees(self) -> int:
        """Return the minimum number of independent trees needed to reach the target recall."""
        depth = LEVELS_PER_SHUFFLE * math.ceil(self.max_depth / LEVELS_PER_SHUFFLE)
        return next(
            n for n in count(1) if self.miss_chance(n, depth) <= 1 - self.recall
        )


@dataclass(frozen=True)
class Leaves:
    """Leaf `members` (`leaf, size, doc_id`) and the `sketches` of sets in non-singleton nodes.

    A leaf exceeds the leaf size only if it is dense or at the maximum depth.
    """

    members: DataFrame
    sketches: DataFrame


def build_trees(sketches: DataFrame, config: PathSearchConfig) -> Leaves:
    """Build trees from materialized sketches of distinct sets and return non-singleton leaves."""
    roots = (
        arrays.generate_odd_multipliers(config.n_trees(), config.seed + 1)
        .view(np.int64)
        .tolist()
    )
    frontier = sketches.select("doc_id", "minwise", "signs", lit(roots).alias("nodes"))
    is_large = f"size > {config.leaf_size}"
    leaves = []

    for depth in count(LEVELS_PER_SHUFFLE, LEVELS_PER_SHUFFLE):
        expand = partial(_expand_nodes, threshold=config.threshold)
        members = write_snapshot(
            map_batches(frontier, expand, "node long, doc_id long, signs long")
        )
        non_singletons = write_snapshot(
            _drop_singleton_nodes(members.rows),
            members,
            n_large=f"count_if({is_large})",
        )
        if depth == LEVELS_PER_SHUFFLE:
            candidate_ids = non_singletons.rows.select("doc_id").distinct()
            sketches = materialize(
                lookup_join(sketches, candidate_ids, "doc_id", "semi")
            )
        if depth >= config.max_depth or not non_singletons.metrics["n_large"]:
            leaves.append(non_singletons.rows)
            break

        large_node_members = non_singletons.rows.where(is_large)
        is_sparse = col("similarity") < _DENSITY_THRESHOLD * config.threshold
        sparse_nodes = (
            _estimate_mean_similarities(large_node_members)
            .where(is_sparse)
            .select("node")
        )
        sparse_nodes = write_snapshot(sparse_nodes, n_rows="count(*)")
        leaves.append(
            snapshot_lookup_join(non_singletons.rows, sparse_nodes, "node", "anti")
        )
        if not sparse_nodes.metrics["n_rows"]:
            break
        active_by_doc = snapshot_lookup_join(
            large_node_members, sparse_nodes, "node", "semi"
        ).groupBy("doc_id")
        frontier = active_by_doc.agg(collect_set("node").alias("nodes")).join(
            sketches.select("doc_id", "minwise", "signs"), "doc_id"
        )

    members = (
        reduce(DataFrame.unionByName, leaves)
        .select("leaf", "size", "doc_id")
        .distinct()
    )
    return Leaves(materialize(members), sketches)


def _expand_nodes(batch: pa.RecordBatch, threshold: float) -> Columns:
    tokens = shingles.sketches_to_matrix(batch["minwise"], "<u2")
    rows = arrays.lengths_to_run_ids(batch["nodes"].value_lengths().to_numpy())
    nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
    for _ in range(LEVELS_PER_SHUFFLE):
        n_branches = (1 / threshold + (nodes >> 11) / 2**53).astype(np.int64)
        rows = np.repeat(rows, n_branches)
        branch_ids = arrays.concat_ranges(1, n_branches).view(np.uint64)
        branch_hashes = arrays.splitmix64(np.repeat(nodes, n_branches) + branch_ids)
        nodes = arrays.splitmix64(
            branch_hashes ^ tokens[rows, branch_hashes % shingles.N_MINWISE]
        )
    passthrough = {name: batch[name].take(rows) for name in ("doc_id", "signs")}
    return {"node": nodes.view(np.int64), **passthrough}


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes. `leaf` hashes a node's members, so duplicates are compared once."""
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"),
        expr("xxhash64(bit_xor(xxhash64(doc_id)), min(doc_id), count(*)) as leaf"),
    )
    return lookup_join(members, nodes.where("size > 1"), "node")


def _estimate_mean_similarities(members: DataFrame) -> DataFrame:
    """Estimate the mean similarity within each node from sums, without pairwise comparisons.

    Two sets match on a sign bit with probability (1 + similarity) / 2, so the squared mean of a
    sign encoded as -1 or 1 estimates the mean pairwise similarity.
    """
    sum_of_squares = " + ".join(
        f"pow(2 * sum(getbit(signs, {n})) / count(*) - 1, 2)" for n in range(64)
    )
    return members.groupBy("node").agg(expr(f"({sum_of_squares}) / 64 as similarity"))
