"""The address graph with numeric vertex IDs, for iterative algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from ledgerloom.graph.payments import build_address_edges
from ledgerloom.operators import skew
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.storage.workspace import materialize, write_snapshot


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Materialize adjacency lists (`id, degree, targets`) from a two-column edge list of IDs.

    Each iteration then shuffles one row per vertex instead of one per edge. The targets of a
    high-degree vertex are split across multiple rows of bounded size.
    """
    edges = edges.toDF("id", "target")
    degrees = edges.groupBy("id").agg(count("*").alias("degree"))
    high_degree_vertices = materialize(
        degrees.where(col("degree") > skew.ROWS_PER_TILE_SIDE)
    )
    n_buckets = expr(f"coalesce(ceil(degree / {skew.ROWS_PER_TILE_SIDE}), 1)")
    return materialize(
        skew_join(edges, high_degree_vertices, "id", "left")
        .withColumn("list_no", pmod(xxhash64("target"), n_buckets))
        .repartition("id", "list_no")
        .groupBy("id", "list_no", "degree")
        .agg(collect_list("target").alias("targets"))
        .selectExpr("id", "coalesce(degree, size(targets)) as degree", "targets")
    )


@dataclass(frozen=True)
class AddressGraph:
    """Materialized `vertices` (`id, address`) and directed `edges` (`src, dst` as vertex IDs).

    IDs are unique integers that preserve address sort order at a fifth of the shuffle size.
    """

    vertices: DataFrame
    edges: DataFrame
    n_vertices: int

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "AddressGraph":
        """Build the address graph from the stored graph in `data_dir`."""
        return cls.of(build_address_edges(StoredGraph(spark, data_dir)))

    @classmethod
    def of(cls, address_edges: DataFrame) -> "AddressGraph":
        """Build an indexed graph from distinct `src, dst` address edges without self-loops."""
        edge_snapshot = write_snapshot(address_edges)
        addresses = edge_snapshot.rows.selectExpr(
            "stack(2, src, dst) as address"
        ).distinct()
        indexed = addresses.orderBy("address").withColumn(
            "id", monotonically_increasing_id()
        )
        vertices = write_snapshot(indexed, n_vertices="count(*)")

        edges = edge_snapshot.rows
        for endpoint in ("src", "dst"):
            edges = skew_join(
                edges, vertices.rows.withColumnRenamed("address", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("id", endpoint)
        edges = materialize(edges)
        edge_snapshot.discard()
        return cls(vertices.rows, edges, vertices.metrics["n_vertices"])

    def neighbours(self) -> DataFrame:
        """Return the undirected edges as `id, neighbour`, with one row per direction."""
        pairs = self.edges.selectExpr(
            "least(src, dst) as a", "greatest(src, dst) as b"
        ).distinct()
        return materialize(pairs).selectExpr("stack(2, a, b, b, a) as (id, neighbour)")

    def named(self, df: DataFrame) -> DataFrame:
        """Left join the vertices to `df` on `id`, replacing `id` with `address`."""
        return self.vertices.join(df, "id", "left").drop("id")
