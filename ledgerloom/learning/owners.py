"""Infer address owner types by supervised classification or unsupervised clustering."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from ledgerloom.analytics.balances import compute_lifetime_totals
from ledgerloom.learning.features import (
    RANDOM_FOREST_PARAMS,
    SEED,
    as_vectors,
    feature_array,
)
from ledgerloom.sources.stored_graph import (
    HAS_ADDRESS,
    OUTPOINT,
    OUTPUT_KEY,
    StoredGraph,
    as_output_key,
)
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.workspace import materialize, write_snapshot

SEGMENTS = 8

# Aggregates over an address's outputs and their funding and spending transactions.
_BEHAVIOUR_FEATURES = [
    "count(*)",
    "avg(log1p(satoshi))",
    "stddev_pop(log1p(satoshi))",
    "avg(int(satoshi % 1000 = 0))",
    "avg(int(satoshi % 100000 = 0))",
    "avg(satoshi / (total_out + 1))",
    "avg(log1p(output_index))",
    "avg(int(is_coinbase))",
    "avg(log1p(n_inputs))",
    "avg(log1p(n_outputs))",
    "avg(int(spent_at is not null))",
    "avg(log1p(abs(spent_at - second)))",
    "avg(log1p(spender_inputs))",
    "avg(log1p(spender_outputs))",
]


def build_address_features(graph: StoredGraph) -> DataFrame:
    """Return `address, features` describing incoming payments, holding times and spending."""
    tx_columns = ["is_coinbase", "n_inputs", "n_outputs", "total_out"]
    transactions = materialize(
        graph.transactions(*tx_columns).selectExpr(
            "txid", "unix_seconds(block_time) as second", *tx_columns
        )
    )
    spend_stats = (
        graph.join(graph.spend_rows, transactions, "txid")
        .groupBy(*OUTPOINT)
        .agg(
            F.min("second").alias("spent_at"),
            F.max("n_inputs").alias("spender_inputs"),
            F.max("n_outputs").alias("spender_outputs"),
        )
    )
    outputs = graph.outputs("satoshi", "address", where=HAS_ADDRESS)
    outputs = outputs.join(as_output_key(spend_stats), OUTPUT_KEY, "left")
    outputs = graph.join(outputs, transactions, "txid", "left")
    return outputs.groupBy("address").agg(feature_array(_BEHAVIOUR_FEATURES))


def get_majority_tags(tags: DataFrame) -> DataFrame:
    """Return each address's most frequent category as `address, tagged`.

    Categories are trimmed and lowercased, and ties are broken alphabetically.
    """
    cleaned = tags.selectExpr("address", "lower(trim(category)) as category").where(
        "category != ''"
    )
    counts = cleaned.groupBy("address", "category").count()
    return counts.groupBy("address").agg(
        expr("min(struct(-count, category)).category as tagged")
    )


def classify_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each address's category from its behavioural features using a random forest.

    A hash-based split marks 25% of the addresses as `held_out` for measuring accuracy.
    """
    tags = get_majority_tags(read_table(spark, data_dir, "address_tags"))
    addresses = (
        build_address_features(StoredGraph(spark, data_dir))
        .join(tags, "address", "left")
        .withColumn("held_out", expr("sha2(address, 256) < '4'"))
    )
    train_label = "if(held_out, null, tagged)"
    snapshot = write_snapshot(
        addresses, least=f"min({train_label})", greatest=f"max({train_label})"
    )
    columns = ["address", "tagged", "held_out"]
    if snapshot.metrics["least"] == snapshot.metrics["greatest"]:
        only_category = lit(snapshot.metrics["least"]).cast("string")
        return snapshot.rows.select(*columns, only_category.alias("predicted"))

    features_df = as_vectors(snapshot.rows)
    train_df = features_df.where(f"{train_label} is not null")
    # "keep" adds an extra class that is never predicted. A binary random forest model retains a
    # reference to the session, so Spark 4.1 fails to serialise it for the executors.
    indexer = StringIndexer(inputCol="tagged", outputCol="label", handleInvalid="keep")
    indexer_model = indexer.fit(train_df)
    model = RandomForestClassifier(**RANDOM_FOREST_PARAMS).fit(
        indexer_model.transform(train_df)
    )
    predicted_label = get(lit(indexer_model.labels), col("prediction").cast("int"))
    return model.transform(features_df).select(
        *columns, predicted_label.alias("predicted")
    )


def segment_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into eight segments using k-means on their standardised log totals."""
    feature_columns = ["n_outputs", "n_spent", "received", "balance"]
    totals = compute_lifetime_totals(StoredGraph(spark, data_dir))
    totals = totals.withColumn("n_spent", expr("n_outputs - n_unspent"))
    totals = write_snapshot(
        totals.select("address", *feature_columns),
        n_addresses="count(*)",
        **{f"mean_{name}": f"avg(log1p({name}))" for name in feature_columns},
        **{f"spread_{name}": f"stddev_pop(log1p({name}))" for name in feature_columns},
    )
    stats = totals.metrics
    if not stats["n_addresses"]:
        return totals.rows.withColumn("segment", lit(0))

    standardised = (
        f"(log1p({name}) - {stats[f'mean_{name}']}D) / {stats[f'spread_{name}'] or 1}D"
        for name in feature_columns
    )
    features_df = as_vectors(totals.rows.select("*", feature_array(standardised)))
    model = KMeans(k=SEGMENTS, seed=SEED, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
