"""Skew detection: find keys with too many rows for a single task.

The counts only select between two equivalent query plans, so an estimate is enough. Every row is
processed either way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

# A key with more rows than this is hot and is always split across tasks.
HOT_ROWS = 100_000

# In a many-to-many join, one task matches up to this many rows per key from each side.
ROWS_PER_TILE_SIDE = 1000

PROBED_SHARE = 0.01


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate `n_rows` per key from a sample, with minimal shuffle. Rare keys may be missing."""
    sampled = df.select(*keys).sample(PROBED_SHARE, seed=0)
    return sampled.groupBy(*keys).agg((count("*") / PROBED_SHARE).alias("n_rows"))
