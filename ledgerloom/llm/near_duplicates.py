"""Near-duplicate document clustering using a chosen-path similarity join.

Sketches are compared pairwise within each leaf, and every edge is verified on the full shingle
sets. Components only need enough edges to be connected, so verification runs in two passes. The
first verifies a spanning forest of the candidate pairs, keeping the edge count linear in the number
of near-duplicates. The second verifies all candidate pairs that are still in different components.

Pages generated from one template have similar sketches without being near-duplicates. In leaves
with many such texts, each text's exclusive shingles are counted first. Like a prefix filter (Xiao
et al., 2008), this prunes most of their pairs without false negatives, before generating them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    expr,
    lit,
    xxhash64,
)

from ledgerloom.llm import arrays, shingles
from ledgerloom.llm.chosen_paths import Leaves, PathSearchConfig, build_trees
from ledgerloom.llm.corpus import (
    BATCH_BYTES,
    Columns,
    annotate,
    split_batches,
    map_batches,
    select_clean_text,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import snapshot_lookup_join, lookup_join, skew_join
from ledgerloom.storage.workspace import Snapshot, materialize, write_snapshot

# Prune pairs whose MinHash estimate is more than this many standard deviations below the threshold.
_NUM_STD_DEVIATIONS = 4.5

# A leaf is flagged `is_crowded` once this many of its components had a false-positive candidate.
_LARGE_GROUP_THRESHOLD = 24

# Pairs are verified in grid cells. This is the approximate shingle limit for each side of a cell.
_CELL_SHINGLES = 2**21

_SHINGLE_SCHEMA = "doc_id long, component_id long, version long, shingle long"
_LINK_RESULT_TYPE = pa.struct({"a": pa.int64(), "b": pa.int64(), "is_link": pa.bool_()})


def near_duplicate_classes(
    docs: DataFrame, search: PathSearchConfig = PathSearchConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, n_shingles, component_id, kept` for every row.

    Documents are linked if the Jaccard similarity of their shingle sets is greater than or equal to
    the threshold. `component_id` is the minimum id in the connected component, and that document is
    kept. Texts without words are never linked. Rows with a null id are also never linked; they are
    kept with a null component. Rows with the same id share a component and can be linked through
    any of their texts. Texts are never truncated, empty input returns no rows, and no other column
    is read.
    """
    texts = select_clean_text(docs)
    compute_sketch = partial(
        shingles.sketch, n_words=search.shingle_words, seed=search.seed
    )
    sketches = materialize(annotate(texts, compute_sketch, shingles.SKETCH_SCHEMA))
    valid_sketches = sketches.where("n_shingles > 0 and doc_id is not null")
    unique_sketches = materialize(_deduplicate_sketches(valid_sketches))
    leaves = build_trees(unique_sketches, search)
    candidate_texts = lookup_join(
        texts, leaves.sketches.select("doc_id"), "doc_id", "semi"
    )
    texts = materialize(candidate_texts.distinct())

    forest = _prune_forest_edges(
        _find_candidate_pairs(
            _split_leaves_into_tiles(leaves, search), leaves, search, spanning=True
        )
    )
    checked_pairs = materialize(_measured(forest, texts, search))
    components = _assign_components(
        _link_exact_duplicates(valid_sketches, unique_sketches).union(
            checked_pairs.where("is_link").select("a", "b")
        )
    )

    tiles = _build_cross_component_tiles(
        leaves, components, checked_pairs, texts, search
    )
    remaining_pairs = _find_candidate_pairs(tiles, leaves, search, spanning=False)
    remaining_pairs = remaining_pairs.groupBy("a", "b").agg(F.min("cell").alias("cell"))
    edges = _measured(remaining_pairs, texts, search).where("is_link").select("a", "b")
    new_edges = write_snapshot(edges, n_links="count(*)")
    if new_edges.metrics["n_links"]:
        components = _assign_components(new_edges.rows.union(components.rows))

    component_id = coalesce("component_id", "doc_id")
    return snapshot_lookup_join(
        sketches.select("doc_id", "n_shingles"), components, "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: PathSearchConfig = PathSearchConfig()
) -> DataFrame:
    """Remove near-duplicate documents and exact duplicate rows, preserving all columns."""
    grouped = near_duplicate_classes(docs, search).groupBy("doc_id")
    id_stats = grouped.agg(every("kept").alias("kept"), count("*").alias("n_rows"))
    # Most ids are kept and unique, so their rows can skip the deduplication shuffle.
    duplicate_ids = write_snapshot(
        id_stats.where("not kept or n_rows > 1").selectExpr(
            "struct(doc_id) as id", "kept"
        ),
        n_repeated="count_if(kept)",
    )
    keyed_docs = docs.selectExpr(
        "struct(*) as row", "struct(bigint(doc_id) as doc_id) as id"
    )
    deduplicated = lookup_join(
        keyed_docs, duplicate_ids.rows.select("id"), "id", "anti"
    )
    if duplicate_ids.metrics["n_repeated"]:
        repeated_ids = duplicate_ids.rows.where("kept").select("id")
        deduplicated = deduplicated.unionByName(
            lookup_join(keyed_docs, repeated_ids, "id", "semi").distinct()
        )
    return deduplicated.select("row.*")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per digest, with its minimum `doc_id` and row count."""
    value_aggs = (
        F.first(name).alias(name) for name in sketches.drop("digest", "doc_id").columns
    )
    min_id = F.min("doc_id").alias("doc_id")
    n_rows = count("*").alias("n_rows")
    return sketches.groupBy("digest").agg(min_id, n_rows, *value_aggs)


def _link_exact_duplicates(
    sketches: DataFrame, unique_sketches: DataFrame
) -> DataFrame:
    """Link each document to the lowest-id document with the same shingle set."""
    canonical_ids = unique_sketches.where("n_rows > 1").selectExpr(
        "digest", "doc_id as a"
    )
    edges = lookup_join(
        sketches.selectExpr("digest", "doc_id as b"), canonical_ids, "digest"
    )
    return edges.where("a != b").select("a", "b")


def _assign_components(edges: DataFrame) -> Snapshot:
    """Return `doc_id, component_id` for each linked document."""
    components = materialize(connected_components(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled = lookup_join(components, min_ids, "component")
    return write_snapshot(
        labelled.selectExpr("node as doc_id", "component_id"), n_rows="count(*)"
    )


def _split_leaves_into_tiles(leaves: Leaves, search: PathSearchConfig) -> DataFrame:
    """Assign one tile per leaf, hash-partitioning oversized leaves differently in each tree."""
    bucket = f"pmod(xxhash64(leaf, doc_id), ceil(size / {search.leaf_size}))"
    tile = f"xxhash64(leaf, {bucket}) as tile"
    return leaves.members.selectExpr(
        tile, "doc_id", "doc_id as component_id", "-1L as n_private"
    )


def _build_cross_component_tiles(
    leaves: Leaves,
    components: Snapshot,
    checked_pairs: DataFrame,
    texts: DataFrame,
    search: PathSearchConfig,
) -> DataFrame:
    """Build size-bounded tiles covering every pair in a leaf that could link two components.

    Such a pair has a member outside the leaf's largest component, and a member flagged `is_open`:
    it has few enough exclusive shingles to match another document with as many. Each leaf's grid
    hashes the smaller of those two groups into rows and all members into columns. A grid with no
    rows produces no tiles.
    """
    false_positives = checked_pairs.where("not is_link").selectExpr(
        "stack(2, a, b) as doc_id", "1 as doubt"
    )
    doc_status = components.rows.unionByName(
        false_positives, allowMissingColumns=True
    ).groupBy("doc_id")
    doc_status = doc_status.agg(
        *(F.max(name).alias(name) for name in ("component_id", "doubt"))
    )
    members = materialize(
        lookup_join(leaves.members, doc_status, "doc_id", "left")
    ).withColumns(
        {"component_id": coalesce("component_id", "doc_id"), "is_open": lit(True)}
    )
    grids = _plan_tile_grids(members, search)
    n_exclusive = lit(-1).cast("long")
    if grids.metrics["n_crowded"]:
        hot_leaf_members = snapshot_lookup_join(members, grids, "leaf").where(
            "is_crowded"
        )
        exclusive_counts = _count_exclusive_shingles(
            hot_leaf_members["doc_id", "component_id"].distinct(), texts, search
        )
        members = lookup_join(
            members.drop("is_open"), exclusive_counts, "doc_id", "left"
        )
        members = materialize(members.fillna(True))
        grids = _plan_tile_grids(members, search)
        n_exclusive = coalesce("n_private", n_exclusive)

    row, column = (f"pmod(xxhash64(doc_id), {n})" for n in ("n_bands", "n_columns"))
    column_tiles = (
        f"transform(sequence(0L, n_bands - 1), r -> xxhash64(leaf, r, {column}))"
    )
    row_tiles = f"transform(sequence(0L, n_columns - 1), c -> xxhash64(leaf, {row}, c))"
    is_row = "if(by_openness, is_open, component_id != largest)"
    tiles = expr(
        f"explode(if({is_row}, array_union({column_tiles}, {row_tiles}), {column_tiles})) as tile"
    )
    grid_members = snapshot_lookup_join(members, grids, "leaf")
    return grid_members.select(
        tiles, "doc_id", "component_id", n_exclusive.alias("n_private")
    )


def _plan_tile_grids(members: DataFrame, search: PathSearchConfig) -> Snapshot:
    component_stats = members.groupBy("leaf", "component_id").agg(
        count("*").alias("n"),
        count_if("is_open").alias("n_open"),
        F.max("doubt").alias("doubt"),
    )
    n_outside_largest = "(sum(n) - max(n))"
    grids = component_stats.groupBy("leaf").agg(
        expr("max(struct(n, component_id)).component_id as largest"),
        expr(f"sum(n_open) < {n_outside_largest} as by_openness"),
        expr(
            f"ceil(least(sum(n_open), {n_outside_largest}) / {search.tile_side}) as n_bands"
        ),
        expr(f"ceil(sum(n) / {search.tile_side}) as n_columns"),
        expr(
            f"count(doubt) >= {_LARGE_GROUP_THRESHOLD} or {n_outside_largest} > {8 * search.tile_side} as is_crowded"
        ),
    )
    return write_snapshot(
        grids.where("n_bands > 0"), n_rows="count(*)", n_crowded="count_if(is_crowded)"
    )


def _count_exclusive_shingles(
    members: DataFrame, texts: DataFrame, search: PathSearchConfig
) -> DataFrame:
    """Return `doc_id, n_private, is_open`, counting shingles exclusive to one component in `members`.

    Two documents in different components differ by at least the sum of their exclusive counts.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = shingles.compute_shingle_sets(
            batch["text"], search.shingle_words
        )
        doc_keys = batch.drop_columns("text").take(
            arrays.lengths_to_run_ids(np.diff(offsets))
        )
        return {
            **dict(zip(doc_keys.schema.names, doc_keys.columns)),
            "shingle": hashes.view(np.int64),
        }

    member_texts = lookup_join(texts, members, "doc_id").withColumn(
        "version", xxhash64("text")
    )
    doc_shingles = map_batches(member_texts, explode_shingles, _SHINGLE_SCHEMA)
    is_common = F.min("component_id") < F.max("component_id")
    shingle_flags = doc_shingles.groupBy("shingle").agg(is_common.alias("is_common"))
    counts = (
        lookup_join(doc_shingles, shingle_flags.where("is_common"), "shingle", "left")
        .groupBy("doc_id", "version")
        .agg(count("*").alias("n"), expr("count(*) - count(is_common) as n_private"))
    )
    numerator, denominator = _threshold_as_fraction(search)
    is_open = expr(
        f"some({denominator + numerator} * n_private <= {denominator - numerator} * n) as is_open"
    )
    return counts.groupBy("doc_id").agg(F.min("n_private").alias("n_private"), is_open)


def _find_candidate_pairs(
    tiles: DataFrame, leaves: Leaves, search: PathSearchConfig, spanning: bool
) -> DataFrame:
    """Find cross-component pairs `a < b` within each tile that pass the sketch filters.

    Each pair includes its estimated `distance` and the grid `cell` in which to verify it.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _align_batches_to_tiles(batches):
            ids, nodes = np.unique(members["doc_id"].to_numpy(), return_inverse=True)
            first, second, distance = _compare_sketches(members, search.threshold)
            a, b = np.sort([nodes[first], nodes[second]], axis=0)
            _, selected = np.unique(a * len(ids) + b, return_index=True)
            if spanning:
                selected = selected[np.argsort(distance[selected], kind="stable")]
                selected = selected[
                    _select_spanning_edges(a[selected], b[selected], len(ids))
                ]
            cells = _assign_grid_cells(members, first[selected], second[selected])
            columns = ids[a[selected]], ids[b[selected]], distance[selected], cells
            yield pa.record_batch(list(columns), ["a", "b", "distance", "cell"])

    sketches = leaves.sketches.select("doc_id", "n_shingles", "minwise", "parity")
    partitioned = (
        tiles.join(sketches, "doc_id").repartition("tile").sortWithinPartitions("tile")
    )
    return partitioned.mapInArrow(
        compare_tiles, "a long, b long, distance double, cell long"
    )


def _assign_grid_cells(
    members: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Partition each tile's pairs into grid cells, using a finer grid for longer texts."""
    tile = members["tile"].to_numpy()
    size = members["n_shingles"].to_numpy()
    tile_starts = np.searchsorted(tile, tile[first])
    size_exponent = np.frexp(np.maximum(size[first], size[second]))[1]
    docs_per_band = np.maximum(_CELL_SHINGLES >> size_exponent, 1)
    row = (first - tile_starts) // docs_per_band
    column = (second - tile_starts) // docs_per_band
    return tile[first] ^ (row << 32 | column << 8 | size_exponent)


def _prune_forest_edges(forests: DataFrame) -> DataFrame:
    """Keep each document's nearest lower-id and higher-id neighbours across all leaf forests."""
    endpoints = forests.selectExpr("*", "stack(2, a, 'up', b, 'down') as (end, way)")
    nearest = endpoints.groupBy("end", "way").agg(
        expr("min(struct(distance, cell, a, b)) as one")
    )
    return nearest.select("one.*").groupBy("a", "b").agg(F.min("cell").alias("cell"))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = arrays.run_offsets(batch["tile"].to_numpy())[-2]
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


def _compare_sketches(members: pa.RecordBatch, threshold: float) -> list[np.ndarray]:
    """Return row indices and estimated distances of candidate pairs, scanning one offset at a time."""
    tile, component, size = (
        members[n].to_numpy() for n in ("tile", "component_id", "n_shingles")
    )
    parity = shingles.sketches_to_matrix(members["parity"], "<u8")
    n_exclusive = members["n_private"].to_numpy()
    minhashes = shingles.sketches_to_matrix(members["minwise"], "<u2")
    std_dev = math.sqrt(threshold * (1 - threshold) / shingles.N_MINWISE)
    tile_ends = np.searchsorted(tile, tile, side="right")

    rows, candidates = np.arange(len(tile)), []
    while len(rows):
        offset = len(candidates) + 1
        rows = rows[rows + offset < tile_ends[rows]]
        a = rows[component[rows] != component[rows + offset]]
        min_diff = np.bitwise_count(parity[a] ^ parity[a + offset]).sum(
            axis=1, dtype=np.int64
        )
        min_diff = np.maximum(min_diff, abs(size[a] - size[a + offset]))
        has_counts = np.minimum(n_exclusive[a], n_exclusive[a + offset]) >= 0
        min_diff = np.maximum(
            min_diff, (n_exclusive[a] + n_exclusive[a + offset]) * has_counts
        )
        lower_bound = 2 * min_diff / (size[a] + size[a + offset] + min_diff)
        is_feasible = lower_bound <= 1 - threshold + 1e-9
        a = a[is_feasible]
        lower_bound = lower_bound[is_feasible]
        estimate = (minhashes[a] != minhashes[a + offset]).mean(axis=1)
        is_candidate = estimate <= 1 - threshold + _NUM_STD_DEVIATIONS * std_dev
        # Parity sketches are nearly exact for small sets but uninformative for large ones.
        distance = np.where(size[a] <= shingles.PARITY_BITS, lower_bound, estimate)
        candidates.append(
            (a[is_candidate], a[is_candidate] + offset, distance[is_candidate])
        )
    return [np.concatenate(column) for column in zip(*candidates)]


def _select_spanning_edges(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return a spanning forest edge mask using Boruvka's algorithm, preferring earlier edges."""
    parent = np.arange(n_nodes)
    edges = np.arange(len(a))
    is_selected = np.zeros(len(a), bool)
    while len(edges := edges[parent[a[edges]] != parent[b[edges]]]):
        min_edge = np.full(n_nodes, len(a))
        for endpoints in (a, b):
            np.minimum.at(min_edge, parent[endpoints[edges]], edges)
        roots = np.flatnonzero(min_edge < len(a))
        is_selected[min_edge[roots]] = True
        neighbours = parent[a[min_edge[roots]]] + parent[b[min_edge[roots]]] - roots
        parent[roots] = np.where(
            min_edge[neighbours] == min_edge[roots],
            np.minimum(roots, neighbours),
            neighbours,
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return is_selected


def _measured(
    pairs: DataFrame, texts: DataFrame, search: PathSearchConfig
) -> DataFrame:
    """Check each pair's exact Jaccard similarity against the threshold, returning `a, b, is_link`.

    Each text is replicated to the cells that need it and shingled once per cell, not once per pair.
    """
    numerator, denominator = _threshold_as_fraction(search)

    def meets_threshold(first: np.ndarray, second: np.ndarray) -> bool:
        merged = np.sort(np.append(first, second), kind="stable")
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return bool(
            n_shared and denominator * n_shared >= numerator * (len(merged) - n_shared)
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_cell, shingle_sets = None, {}
        for batch in split_batches(batches, BATCH_BYTES):
            hashes, offsets = shingles.compute_shingle_sets(
                batch["text"], search.shingle_words
            )
            columns = batch.select(["cell", "doc_id", "earlier"]).to_pydict().values()
            results = []
            for cell, b, candidate_ids, set_b in zip(
                *columns, np.split(hashes, offsets[1:-1])
            ):
                if cell != current_cell:
                    current_cell, shingle_sets = cell, defaultdict(list)
                results += [
                    (a, b, meets_threshold(set_a, set_b))
                    for a in candidate_ids
                    for set_a in shingle_sets[a]
                ]
                shingle_sets[b].append(set_b)
            yield pa.RecordBatch.from_struct_array(pa.array(results, _LINK_RESULT_TYPE))

    endpoints = pairs.selectExpr("cell", "stack(2, b, a, a, null) as (doc_id, partner)")
    cell_docs = endpoints.groupBy("cell", "doc_id").agg(
        collect_list("partner").alias("earlier")
    )
    partitioned = skew_join(cell_docs, texts, "doc_id").repartition("cell")
    sorted_docs = partitioned.sortWithinPartitions("cell", "doc_id")
    return sorted_docs.mapInArrow(verify_pairs, "a long, b long, is_link boolean")


def _threshold_as_fraction(search: PathSearchConfig) -> tuple[int, int]:
    """Return the Jaccard threshold as `(numerator, denominator)` for exact integer arithmetic."""
    return Fraction(search.threshold).limit_denominator(10**6).as_integer_ratio()
