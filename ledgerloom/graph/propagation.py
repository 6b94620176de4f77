"""PageRank and label propagation community detection on the address graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from ledgerloom.graph.address_graph import AddressGraph, build_adjacency_lists
from ledgerloom.operators.joins import skew_join
from ledgerloom.storage.workspace import write_snapshot

DAMPING = 0.85
PAGERANK_ITERATIONS = 20
LABEL_PROPAGATION_ITERATIONS = 5

_ALWAYS_ZERO = "int(arrived <=> -1)"


def pagerank(graph: AddressGraph, iterations: int = PAGERANK_ITERATIONS) -> DataFrame:
    """Return `address, score` after a fixed number of PageRank iterations from uniform scores.

    Each score is the sum of incoming contributions plus a uniform base score. Scores always sum to
    1, so the base is derived from the total contribution and covers both teleportation and dangling
    vertices. Only that total is collected to the driver in each iteration.
    """
    n_vertices = max(graph.n_vertices, 1)
    adjacency = build_adjacency_lists(graph.edges.select("src", "dst"))

    senders = adjacency
    score_expr = f"1D / {n_vertices}"
    snapshot = None
    for _ in range(iterations):
        contributions = senders.selectExpr(
            "explode(targets) as id", f"({score_expr}) / degree as part"
        )
        totals = contributions.groupBy("id").agg(
            expr(f"{DAMPING}D * sum(part) as arrived")
        )
        snapshot = write_snapshot(
            totals, replacing=snapshot, total="coalesce(sum(arrived), 0)"
        )
        senders = adjacency.join(snapshot.rows, "id", "left")
        # Spark inlines numeric literals in generated code, which would force recompilation and JIT
        # warm-up in every iteration. A value looked up in an array is passed in as data instead.
        base_score = (1 - snapshot.metrics["total"]) / n_vertices
        score_expr = f"coalesce(arrived, 0) + get(array({base_score}D), {_ALWAYS_ZERO})"
    return graph.named(snapshot.rows).selectExpr("address", f"{score_expr} as score")


def propagate_labels(
    graph: AddressGraph, iterations: int = LABEL_PROPAGATION_ITERATIONS
) -> DataFrame:
    """Return `id, label` after each vertex repeatedly adopts its neighbours' most frequent label.

    A vertex's own label also counts, and ties go to the smallest label. Votes are counted in a
    two-stage aggregation, so a high-degree vertex's neighbours are never collected in one place.
    """
    adjacency = build_adjacency_lists(graph.neighbours())
    # Labels are unique in the first iteration, so every count is 1 and the smallest label wins.
    min_label = expr("min(least(id, array_min(targets))) as label")
    labels = write_snapshot(adjacency.groupBy("id").agg(min_label))
    for _ in range(iterations - 1):
        votes = adjacency.join(labels.rows, "id").selectExpr(
            "explode(targets) as id", "label"
        )
        vote_counts = votes.union(labels.rows).groupBy("id", "label").count()
        new_labels = vote_counts.groupBy("id").agg(
            expr("min(struct(-count, label)).label as label")
        )
        labels = write_snapshot(new_labels, replacing=labels)
    return labels.rows


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of every address in the payment graph."""
    return pagerank(AddressGraph.load(spark, data_dir))


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of addresses that mostly pay each other, using label propagation."""
    graph = AddressGraph.load(spark, data_dir)
    labels = propagate_labels(graph)
    sizes = labels.groupBy("label").agg(count("*").alias("community_size"))
    names = graph.vertices.selectExpr("id as label", "address as community")
    return skew_join(graph.named(labels), names.join(sizes, "label"), "label").drop(
        "label"
    )
