"""Local structure metrics for the address graph: degrees and triangle counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
)

from ledgerloom.graph.address_graph import AddressGraph
from ledgerloom.graph.payments import build_payment_edges
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.storage.workspace import materialize


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses by degree: distinct payers (`in`), payees (`out`) and neighbours (`any`)."""
    pairs = (
        build_payment_edges(StoredGraph(spark, data_dir))
        .groupBy(least("src", "dst").alias("low"), greatest("src", "dst").alias("high"))
        .agg(expr("some(src < dst) as up"), expr("some(src > dst) as down"))
    )
    degrees = (
        pairs.selectExpr(
            "stack(2, low, down, up, high, up, down) as (address, is_paid, pays)"
        )
        .groupBy("address")
        .agg(
            count_if("is_paid").alias("in"),
            count_if("pays").alias("out"),
            count("*").alias("any"),
        )
    )
    # Window partitions stay small: E edges give fewer than 2 * sqrt(E) distinct degrees.
    degree_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return (
        degrees.unpivot([], ["in", "out", "any"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_addresses"))
        .withColumn("at_least", F.sum("n_addresses").over(degree_window))
    )


def count_triangles(neighbours: DataFrame) -> DataFrame:
    """Return the degree and triangle count of each vertex as `id, neighbours, triangles`.

    The input must contain each undirected edge in both directions as `id, neighbour`.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree of any
    vertex by sqrt(2E) and leaves hubs with almost no outgoing edges. Each triangle is found once,
    as a common out-neighbour of an edge's endpoints (Schank and Wagner, "Finding, counting and
    listing all triangles in large graphs", 2005).
    """
    degrees = materialize(neighbours.groupBy("id").agg(count("*").alias("neighbours")))
    edges = skew_join(neighbours.where("id < neighbour"), degrees, "id")
    edges = skew_join(edges, degrees.toDF("neighbour", "theirs"), "neighbour")
    edges = materialize(
        edges.selectExpr(
            "if(neighbours <= theirs, id, neighbour) as low",
            "if(neighbours <= theirs, neighbour, id) as high",
        )
    )
    adjacency = materialize(
        edges.groupBy("low").agg(collect_list("high").alias("targets"))
    )

    candidate_edges = skew_join(edges, adjacency.toDF("high", "onward"), "high")
    triangle_vertices = (
        skew_join(candidate_edges, adjacency.where("size(targets) > 1"), "low")
        .selectExpr("low", "high", "explode(array_intersect(targets, onward)) as top")
        .selectExpr("stack(3, low, high, top) as id")
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(count("*").alias("triangles"))
    return degrees.join(triangle_counts, "id", "left").fillna({"triangles": 0})


def address_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's triangle count and local clustering coefficient.

    These distinguish densely connected communities from hubs.
    """
    graph = AddressGraph.load(spark, data_dir)
    coefficient_expr = (
        "coalesce(try_divide(2 * triangles / neighbours, neighbours - 1), 0)"
    )
    counts = graph.named(count_triangles(graph.neighbours()))
    return counts.withColumn("coefficient", expr(coefficient_expr))
