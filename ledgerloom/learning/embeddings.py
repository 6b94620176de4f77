"""Low-dimensional address embeddings in which counterparties have similar vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from ledgerloom.graph.address_graph import AddressGraph, build_adjacency_lists
from ledgerloom.storage.workspace import write_snapshot

DIMENSIONS = 16
SMOOTHING_STEPS = 2

_DIMENSION_COLUMNS = [f"x{i}" for i in range(DIMENSIONS)]


def compute_embeddings(graph: AddressGraph, steps: int = SMOOTHING_STEPS) -> DataFrame:
    """Smooth random vectors over the graph and return `address, neighbours, embedding`.

    Each vector is initialised from a hash of its address. Every step moves it two thirds of the
    way to the mean of its neighbours, which amounts to a random projection of its neighbourhood
    (Chen et al., "Fast and accurate network embeddings via very sparse random projection", 2019).
    The vectors of a hub's neighbours cancel out, so its own stays stable and theirs approach it.
    """
    adjacency = build_adjacency_lists(graph.neighbours())
    degrees = adjacency.groupBy("id").agg(F.max("degree").alias("neighbours"))
    init_exprs = (
        f"hash(address, {i}) + 0.5D as {dim}"
        for i, dim in enumerate(_DIMENSION_COLUMNS)
    )
    vectors = write_snapshot(
        _normalise_vectors(
            graph.vertices.join(degrees, "id").selectExpr("*", *init_exprs)
        )
    )

    for _ in range(steps):
        self_vectors = vectors.rows.selectExpr(
            "id",
            "neighbours",
            *(f"{dim} * neighbours / 2 as {dim}" for dim in _DIMENSION_COLUMNS),
        )
        messages = adjacency.join(vectors.rows, "id").selectExpr(
            "explode(targets)", "0L", *_DIMENSION_COLUMNS
        )
        sums = (
            self_vectors.union(messages)
            .groupBy("id")
            .agg(
                *(
                    expr(f"sum({name}) as {name}")
                    for name in ("neighbours", *_DIMENSION_COLUMNS)
                )
            )
        )
        vectors = write_snapshot(_normalise_vectors(sums), replacing=vectors)
    return graph.named(
        vectors.rows.select(
            "id", "neighbours", array(*_DIMENSION_COLUMNS).alias("embedding")
        )
    )


def address_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 16-dimensional unit vector for each address in the payment graph."""
    return compute_embeddings(AddressGraph.load(spark, data_dir))


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    l2_norm = f"sqrt({' + '.join(f'{dim} * {dim}' for dim in _DIMENSION_COLUMNS)})"
    fallback = f"{DIMENSIONS**-0.5}D"
    scaled = (
        f"coalesce(try_divide({dim}, length), {fallback}) as {dim}"
        for dim in _DIMENSION_COLUMNS
    )
    return vectors.withColumn("length", expr(l2_norm)).selectExpr(
        "id", "neighbours", *scaled
    )
