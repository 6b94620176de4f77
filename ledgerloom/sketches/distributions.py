"""Approximate distributions of output values and addresses."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    desc,
    inline,
    lit,
    percentile_approx,
)

from ledgerloom.functions.times import utc_month
from ledgerloom.sources.stored_graph import TXID, StoredGraph

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 1000

# Counts are underestimated by less than 1/2500 of the total rows, so a 0.45% threshold reports
# every address with at least 0.5% of the rows and none with less than 0.45%.
NUM_COUNTERS = 2500
HEAVY_HITTER_THRESHOLD = 0.0045


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of output values, with a rank error of at most 0.1%."""
    graph = StoredGraph(spark, data_dir)
    fractions = [percent / 100 for percent in PERCENTILES]
    monthly = (
        graph.dated(graph.outputs("satoshi", by=TXID))
        .groupBy(utc_month("block_time").alias("block_month"))
        .agg(
            count("*").alias("n_outputs"),
            percentile_approx("satoshi", fractions, QUANTILE_ACCURACY).alias("values"),
        )
    )
    quantiles = inline(arrays_zip(lit(list(PERCENTILES)), "values")).alias(
        "percent", "satoshi"
    )
    return monthly.select("*", quantiles).select(
        "block_month", "percent", "n_outputs", "satoshi"
    )


def find_heavy_hitters(addresses: DataFrame) -> DataFrame:
    """Return `address, est_rows, total_rows` for the heavy hitters in the `address` column.

    Each task reduces its rows to a fixed-size Misra-Gries sketch, and only the sketches are
    shuffled (Agarwal et al., "Mergeable summaries", 2012). The error bounds hold for any row order.
    """
    non_null = addresses.select("address").where("address is not null")
    sketches = non_null.mapInArrow(_sketch_partition, "address string, n bigint")
    counts = sketches.groupBy("address").agg(F.sum("n").alias("est_rows"))

    # The total row count is stored under the null address and is the largest count. At most
    # 1 / threshold addresses can reach the threshold, so the window below has a bounded input.
    top_counts = counts.orderBy(desc("est_rows")).limit(
        int(1 / HEAVY_HITTER_THRESHOLD) + 1
    )
    return top_counts.selectExpr("*", "max(est_rows) over () as total_rows").where(
        f"address is not null and est_rows >= {HEAVY_HITTER_THRESHOLD} * total_rows"
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter addresses in the outputs table, counting duplicate rows."""
    return find_heavy_hitters(StoredGraph(spark, data_dir).output_rows)


def _sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries counters, then its row count under the null address."""
    schema = pa.schema({"address": pa.string(), "n": pa.int64()})
    counters, n_rows = schema.empty_table(), 0
    for batch in batches:
        n_rows += batch.num_rows
        incoming = pa.table(
            [batch["address"], np.ones(batch.num_rows, np.int64)], schema
        )
        grouped = pa.concat_tables([counters, incoming]).group_by(
            "address", use_threads=False
        )
        summed = grouped.aggregate([("n", "sum")])
        counts = summed["n_sum"].to_numpy()
        if len(counts) > NUM_COUNTERS:
            counts = counts - np.partition(counts, -NUM_COUNTERS - 1)[-NUM_COUNTERS - 1]
        counters = pa.table([summed["address"], counts], schema).filter(
            pc.field("n") > 0
        )
    yield from counters.to_batches()
    yield pa.record_batch([[None], [n_rows]], schema)
