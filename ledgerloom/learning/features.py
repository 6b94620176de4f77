"""Feature helpers and hyperparameters shared by the models."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 7

# Hyperparameters for all random forests. Each tree level costs one pass over the training data.
RANDOM_FOREST_PARAMS = {"numTrees": 20, "maxDepth": 7, "seed": SEED}

# Sentinel for missing features. Valid feature values are always non-negative.
MISSING_VALUE = -1.0


def feature_array(expressions: Iterable[str]) -> Column:
    """Build a `features` array of doubles from SQL expressions, using `MISSING_VALUE` for nulls."""
    values = ", ".join(
        f"coalesce(double({expr}), {MISSING_VALUE})" for expr in expressions
    )
    return F.expr(f"array({values})").alias("features")


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert the `features` column from arrays to MLlib vectors."""
    return df.withColumn("features", array_to_vector("features"))
