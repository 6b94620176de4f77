"""Test the generic operators on skewed inputs spread across many partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from ledgerloom.operators import joins
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.forest import find_ancestors, trace_roots
from ledgerloom.operators.joins import skew_join, tiled_join
from ledgerloom.operators.ordered import running_totals
from tests.support import model
from tests.support.tables import assert_same_rows, collect

pytestmark = pytest.mark.usefixtures("many_tasks", "hot_keys")


def make_skewed_df(spark, n_rows):
    """Return a DataFrame in which about half of the rows have key 0."""
    ids_df = spark.range(0, n_rows, numPartitions=8)
    return ids_df.selectExpr("if(id % 2 = 0, 0, id % 97) as key", "id")


def largest_task_share(df):
    partition_sizes = Counter(df.select(spark_partition_id()).collect())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_match_window_functions(spark, group):
    df = make_skewed_df(spark, 3000)
    order = [desc("id")]
    window = Window.partitionBy(*group).orderBy(*order)
    expected_df = df.select("*", row_number().over(window), F.sum("id").over(window))
    totals_df = running_totals(df, group, order, number=lit(1), total=col("id"))
    assert_same_rows(totals_df, collect(expected_df))


def test_skew_join_lets_aqe_split_hot_key_when_joining_an_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    df = make_skewed_df(session, 40_000)
    joined_df = skew_join(df, df.groupBy("key").count(), "key")
    assert joined_df.count() == 40_000
    assert largest_task_share(joined_df) < 0.2


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(spark.range(3), spark.range(3).selectExpr("int(id) as id"), "id")


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left = make_skewed_df(spark, 300).toDF("key", "a")
    right = make_skewed_df(spark, 200).toDF("key", "b")
    joined_df = tiled_join(left, right, ["key"])
    assert_same_rows(joined_df, collect(left.join(right, "key")))
    assert largest_task_share(joined_df) < 0.3


def test_forest_handles_long_chain_star_and_isolated_node(spark):
    parents = (
        {n: n - 1 for n in range(300)}
        | dict.fromkeys(range(300, 500), 40)
        | {600: None}
    )
    nodes_df = spark.createDataFrame(parents.items(), "node int, parent int")
    depths = {n: n for n in range(300)} | dict.fromkeys(range(300, 500), 41)
    expected = [(n, 0, depth, 2 * depth + 2, -1) for n, depth in depths.items()]
    paths_df = trace_roots(nodes_df.withColumn("amount", lit(2)))
    assert_same_rows(paths_df, [*expected, (600, 600, 0, 2, None)])
    for leaf in (299, 450):
        ancestors_df = find_ancestors(
            nodes_df, nodes_df.where(f"node in ({leaf}, 600)")
        )
        assert_same_rows(
            ancestors_df, [(n,) for n in (*range(depths[leaf]), leaf, 600)]
        )


def test_forest_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        trace_roots(spark.range(3).selectExpr("id as node", "(id + 1) % 3 as parent"))


def test_connected_components_of_path_hub_and_random_edges_with_small_partitions(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(2000)] + [(9000, n) for n in range(3000, 4000)]
    edges += [
        (rng.randrange(5000, 7000), rng.randrange(5000, 7000)) for _ in range(1100)
    ]
    edges += [(8000, 8000), *edges[:50]]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), edges_per_piece=100
    )
    labeled_df = components_df.select(
        "node", F.min("node").over(Window.partitionBy("component"))
    )
    spends = [{"txid": edge, "signer_address": node} for edge in edges for node in edge]
    assert_same_rows(labeled_df, model.wallets(spends).items())


@pytest.mark.parametrize("value", ["repeat('x', {})", "array_repeat('x', {})"])
def test_lookup_join_broadcasts_only_within_byte_threshold(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    for length, is_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(97).selectExpr(
            "id as key", f"{value.format(length)} as value"
        )
        joined_df = joins.lookup_join(make_skewed_df(spark, 500), lookup_df, "key")
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().simpleString()
        ) == is_broadcast
        assert joined_df.count() == 500
