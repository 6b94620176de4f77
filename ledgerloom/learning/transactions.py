"""Transaction models for anomaly detection, fee prediction and spend prediction."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log1p, unix_seconds

from ledgerloom.analytics.fees import with_fees
from ledgerloom.analytics.holdings import with_first_spend
from ledgerloom.functions.binary import with_hex_text
from ledgerloom.functions.times import DAY, WEEK
from ledgerloom.learning.features import RANDOM_FOREST_PARAMS, as_vectors, feature_array
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.storage.workspace import write_snapshot

# Chi-squared critical value for 4 degrees of freedom; flags 0.1% of normally distributed points.
ANOMALY_THRESHOLD = 18.47

TEST_SECONDS = 30 * DAY

# Estimated size in bytes, transaction attributes, time of week and time of day.
_FEE_FEATURES = [
    "10 + if(has_witness, 68, 148) * bigint(n_inputs) + 34 * bigint(n_outputs)",
    "n_inputs",
    "n_outputs",
    "has_witness",
    "log1p(total_out)",
    f"pmod(unix_seconds(block_time), {WEEK})",
    f"pmod(unix_seconds(block_time), {DAY})",
]
_OUTPUT_FEATURES = [
    "log1p(satoshi)",
    "satoshi % 1000 = 0",
    "satoshi / (total_out + 1)",
    "output_index",
    "script_length",
    "is_coinbase",
    "n_inputs",
    "n_outputs",
]


def transaction_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each transaction with a known fee by its squared Mahalanobis distance from the mean."""
    features = [
        f"log1p({name})" for name in ("n_inputs", "n_outputs", "total_out", "fee")
    ]
    index_pairs = list(combinations_with_replacement(range(len(features)), 2))
    transactions = with_fees(StoredGraph(spark, data_dir), "n_outputs").where(
        "fee >= 0"
    )
    snapshot = write_snapshot(
        transactions.selectExpr(
            "txid", *(f"{expr} as x{i}" for i, expr in enumerate(features))
        ),
        **{f"mean{i}": f"coalesce(avg(x{i}), 0)" for i in range(len(features))},
        **{f"cov{i}{j}": f"coalesce(covar_pop(x{i}, x{j}), 0)" for i, j in index_pairs},
    )
    covariance = np.empty((len(features), len(features)))
    for i, j in index_pairs:
        covariance[i, j] = covariance[j, i] = snapshot.metrics[f"cov{i}{j}"]
    precision = np.linalg.pinv(covariance, rcond=1e-12, hermitian=True)

    centred = [
        f"(x{i} - {snapshot.metrics[f'mean{i}']}D)" for i in range(len(features))
    ]
    terms = (
        f"{w}D * {centred[i]} * {centred[j]}" for (i, j), w in np.ndenumerate(precision)
    )
    scored = snapshot.rows.selectExpr("txid", f"{' + '.join(terms)} as score")
    return with_hex_text(scored, "txid").withColumn("flagged", col("score") > threshold)


def predict_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fees for the last 30 days using a model trained on all earlier transactions.

    Features use only the transaction's own fields and timestamp, never its input values.
    """
    graph = StoredGraph(spark, data_dir)
    examples = with_fees(graph, "n_outputs", "has_witness").where("fee >= 0")
    examples = examples.select(
        "txid",
        "fee",
        feature_array(_FEE_FEATURES),
        log1p("fee").alias("label"),
        (
            unix_seconds("block_time")
            <= _get_latest_block_timestamp(graph) - TEST_SECONDS
        ).alias("is_training"),
    )
    predictions = with_hex_text(_fit_and_predict(examples), "txid")
    return predictions.selectExpr("txid", "fee", "expm1(prediction) as predicted_fee")


def predict_quick_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an output is spent within a week.

    The test period is the last 30 days with known outcomes. A one-week gap before it prevents
    test-period events from leaking into the training labels.
    """
    graph = StoredGraph(spark, data_dir)
    test_end = _get_latest_block_timestamp(graph) - WEEK
    test_start = test_end - TEST_SECONDS

    outputs = with_first_spend(graph, graph.outputs("satoshi", "script_length"))
    transactions = graph.transactions(
        "is_coinbase", "n_inputs", "n_outputs", "total_out"
    )
    block_ts = unix_seconds("block_time")
    is_quick_spend = coalesce(unix_seconds("spend_time") <= block_ts + WEEK, lit(False))
    is_training = block_ts <= test_start - WEEK
    examples = (
        graph.join(outputs, transactions, "txid")
        .where(is_training | block_ts.between(test_start + 1, test_end))
        .select(
            "txid",
            "output_index",
            feature_array(_OUTPUT_FEATURES),
            is_quick_spend.cast("double").alias("label"),
            is_training.alias("is_training"),
        )
    )
    return with_hex_text(_fit_and_predict(examples), "txid").selectExpr(
        "txid",
        "int(output_index) as output_index",
        "label = 1 as quick",
        "least(coalesce(prediction, 0.5), 1) as probability",
    )


def _fit_and_predict(examples: DataFrame) -> DataFrame:
    """Fit a random forest to `label` on the training rows and return the scored test rows.

    `prediction` is null if there are no training rows.
    """
    snapshot = write_snapshot(examples, n_training="count_if(is_training)")
    features_df = as_vectors(snapshot.rows)
    n_training = snapshot.metrics["n_training"]
    test_df = features_df.where("not is_training")
    if not n_training:
        return test_df.withColumn("prediction", lit(None).cast("double"))
    regressor = RandomForestRegressor(
        **RANDOM_FOREST_PARAMS, featureSubsetStrategy="0.6", minInstancesPerNode=5
    )
    return regressor.fit(features_df.where("is_training")).transform(test_df)


def _get_latest_block_timestamp(graph: StoredGraph) -> int:
    return graph.block_rows.selectExpr(
        "coalesce(unix_seconds(max(block_time)), 0)"
    ).first()[0]
