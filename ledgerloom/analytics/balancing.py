"""Subset-sum counting to match CoinJoin inputs to change outputs without listing the matches.

A participant's inputs fund one or more equal-value outputs, a share of the fee, and the change.
Given one input and one change output, the remaining inputs must therefore sum to within a narrow
range. Two binary searches over the sorted subset sums count the subsets in that range.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from ledgerloom.operators.joins import skew_join

_MATCH_WEIGHTS_SCHEMA = """
    txid binary, input_satoshi bigint, output_satoshi bigint, weight double, share double,
    n_bought double"""

# Approximate limits on the (input, change) pairs and subset sums that a task processes at once.
_MAX_CELLS_PER_BATCH = 2**17
_MAX_SUMS_PER_BATCH = 2**22

# Maximum number of tiles that a CoinJoin's change outputs are hash-partitioned into. Its distinct
# input values (up to about 25,000, given the block size limit) are replicated to every tile.
_MAX_TILES = 256

# Prior probability that a participant's fee is an even share, within 25% of an even share, or any
# allowed amount.
_FEE_PROBABILITIES = np.array([0.6, 0.3, 0.1])


@dataclass(frozen=True)
class ParticipantAssumptions:
    """Per-participant limits: up to `max_inputs` inputs and `max_fee_shares` even fee shares.

    A CoinJoin with `n` inputs and `c` change outputs requires `n * c` searches, distributed across
    tasks, over `n ** (max_inputs - 1)` subset sums.
    """

    max_inputs: int = 2
    max_fee_shares: float = 3.0


def compute_subset_sum_weights(
    inputs: DataFrame, change_outputs: DataFrame, assumptions: ParticipantAssumptions
) -> DataFrame:
    """Compute the total `weight` of matching subsets for each feasible (input value, change) pair.

    `share` is the input's mean share of those subsets, and `n_bought` is its share of their
    equal-value outputs. `inputs` has `txid, input_satoshi, n_inputs`. `change_outputs` has
    `txid, output_satoshi`, the CoinJoin's `denomination, equal_outputs, fee`, and `most_bought`,
    the maximum number of equal-value outputs funded by the recipient of that change.
    """
    input_list = collect_list(struct("input_satoshi", "n_inputs")).alias("brought")
    inputs_by_tx = inputs.where("input_satoshi > 0").groupBy("txid").agg(input_list)
    change_counts = change_outputs.groupBy("txid").count()
    tile_counts = inputs_by_tx.join(change_counts, "txid").selectExpr(
        "txid",
        f"least(ceil(size(brought) * count / {_MAX_CELLS_PER_BATCH}), {_MAX_TILES}) as n_bands",
    )
    tx_columns = "txid", "denomination", "equal_outputs", "fee"
    changes_by_tile = (
        skew_join(change_outputs, tile_counts, "txid")
        .groupBy(*tx_columns, expr("pmod(xxhash64(output_satoshi), n_bands) as band"))
        .agg(collect_list(struct("output_satoshi", "most_bought")).alias("taken"))
    )
    n_partitions = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = changes_by_tile.join(inputs_by_tx, "txid").repartition(
        n_partitions, "txid", "band"
    )
    array_columns = (
        "brought.input_satoshi",
        "brought.n_inputs",
        "taken.output_satoshi",
        "taken.most_bought",
    )

    def compute_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            chunk_size = _MAX_CELLS_PER_BATCH // len(tile["input_satoshi"]) + 1
            for i in range(0, len(tile["output_satoshi"]), chunk_size):
                chunk = {
                    key: tile[key][i : i + chunk_size]
                    for key in ("output_satoshi", "most_bought")
                }
                yield _compute_weights_batch(assumptions, **tile | chunk)

    return tiles.select(*tx_columns, *array_columns).mapInArrow(
        compute_partition_weights, _MATCH_WEIGHTS_SCHEMA
    )


def count_subsets_in_range(
    values: np.ndarray,
    excluded: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    size: int,
) -> np.ndarray:
    """Count subsets of `size` values that omit the `excluded` element and sum to `[low, high]`."""
    if not size:
        return ((low <= 0) & (high >= 0)).astype(np.int64)
    n_with_excluded = count_subsets_in_range(
        values, excluded, low - excluded, high - excluded, size - 1
    )
    counts = -n_with_excluded
    subset_sums = map(sum, combinations(values.tolist(), size))
    while len(
        sums := np.sort(np.fromiter(islice(subset_sums, _MAX_SUMS_PER_BATCH), np.int64))
    ):
        counts += np.searchsorted(sums, high, side="right") - np.searchsorted(sums, low)
    return counts


def _compute_weights_batch(
    assumptions: ParticipantAssumptions,
    txid: bytes,
    denomination: int,
    equal_outputs: int,
    fee: int,
    **arrays: list[int],
) -> pa.RecordBatch:
    input_values = np.array(arrays["input_satoshi"])[:, None]
    change_values = np.array(arrays["output_satoshi"])
    all_inputs = np.repeat(input_values, arrays["n_inputs"])
    max_outputs = np.array(arrays["most_bought"])
    max_fundable = (
        np.sort(all_inputs)[-assumptions.max_inputs :].sum() - change_values.min()
    ) // denomination
    weight, share, funded_outputs = np.zeros((3, len(input_values), len(change_values)))

    for n_outputs in range(1, min(max_outputs.max(), max_fundable) + 1):
        fee_share, total_out = (
            fee / equal_outputs * n_outputs,
            change_values + n_outputs * denomination,
        )
        min_fee = np.floor(fee_share * np.array([1, 0.75, 0]))
        max_fee = np.ceil(
            np.minimum(fee_share * np.array([1, 1.25, assumptions.max_fee_shares]), fee)
        )
        max_fee = np.maximum(max_fee, min_fee)
        bounds = (
            total_out + bound.astype(np.int64)[:, None, None] - input_values
            for bound in (min_fee, max_fee)
        )
        bounds = tuple(bounds)
        density = _FEE_PROBABILITIES / (max_fee - min_fee + 1)
        for subset_size in range(min(assumptions.max_inputs, len(all_inputs))):
            likelihood = np.tensordot(
                density,
                count_subsets_in_range(all_inputs, input_values, *bounds, subset_size),
                1,
            )
            # Each additional input halves the prior and is drawn uniformly from the other inputs.
            likelihood *= (n_outputs <= max_outputs) / (
                2**subset_size * comb(len(all_inputs) - 1, subset_size)
            )
            weighted_share = (
                likelihood * input_values / (total_out + fee_share)
                if subset_size
                else likelihood
            )
            weight = weight + likelihood
            share = share + weighted_share
            funded_outputs = funded_outputs + n_outputs * weighted_share

    input_idx, change_idx = matches = np.nonzero(weight)
    return pa.record_batch(
        {
            "txid": pa.array([txid] * len(input_idx), pa.binary()),
            "input_satoshi": input_values[input_idx, 0],
            "output_satoshi": change_values[change_idx],
            "weight": weight[matches],
            "share": share[matches] / weight[matches],
            "n_bought": funded_outputs[matches] / weight[matches],
        }
    )
