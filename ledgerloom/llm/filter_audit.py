"""Count the rows that each filter removes under every possible filter order.

Documents are scanned once and counted by *mask*, a bitmask of the filters they fail. Orders are
indexed by Lehmer (lexicographic) rank, so orders with a common prefix form a contiguous interval of
ranks. Rows with a given mask are removed at step `s` by orders that start with `s - 1` passed
filters followed by a failed one. The mask's count is added to a difference array at the start of
each such interval and subtracted at its end, so a prefix sum over ranks gives every order's totals.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from ledgerloom.operators.joins import skew_join
from ledgerloom.storage.workspace import materialize

# Seven filters give 5,040 orders and under 75,000 interval endpoints, which are broadcast.
MAX_FILTERS = 7

# Flag columns produced by `flag_text_filter_failures`.
TEXT_FILTERS = ("A", "B", "C", "D", "E")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def flag_text_filter_failures(
    docs: DataFrame, partition_column: str = "lang"
) -> DataFrame:
    """Return `doc_id, part` for every row, with a failure flag for each of five common filters.

    - `A`: the text has fewer than 100 words.
    - `B`: fewer than 80% of its words are distinct (case-sensitive).
    - `C`: more than 10% of its code points are uppercase A to Z.
    - `D`: it contains any of `# $ % & * |`.
    - `E`: it duplicates (by SHA-256) a text with a lower id, regardless of partition or other flags.

    Values exactly at a threshold pass. Null texts and partition values are treated as empty strings,
    and long texts are not truncated. Rows with the same id or a null id are not duplicates of each
    other. No other columns are read.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized = docs.select(
        col("doc_id").cast("long"),
        coalesce(col(partition_column).cast("string"), lit("")).alias("part"),
        text.alias("text"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
    )
    flagged = materialize(
        tokenized.selectExpr(
            "doc_id",
            "part",
            "size(words) < 100 as A",
            "100L * size(array_distinct(words)) < 80L * size(words) as B",
            "100L * regexp_count(text, '[A-Z]') > 10L * length(text) as C",
            "text rlike '[#$%&*|]' as D",
            "unhex(sha2(text, 256)) as digest",
        )
    )
    id_ranges = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    duplicate_digests = id_ranges.where("low < high").drop("high")
    return skew_join(flagged, duplicate_digests, "digest", "left").selectExpr(
        "* except (digest, low)", "coalesce(doc_id > low, false) as E"
    )


def with_labels(df: DataFrame, labels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a flag per label column, true if any `labels` row with the same `doc_id` has a 1."""
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        *(bool_or(col(name).cast("int") == 1).alias(name) for name in columns)
    )
    return skew_join(df.drop(*columns), doc_labels, "doc_id", "left").fillna(
        False, list(columns)
    )


def audit_filter_orders(
    df: DataFrame,
    filters: Sequence[str],
    loss_conditions: Mapping[str, Column] | None = None,
    partition_column: str = "part",
    separator: str = "",
) -> DataFrame:
    """Return row counts per `part`, `filter_order` and `step`, including zero counts.

    `df` needs one flag column per filter: true means the row fails, and null counts as a pass. Each
    output row has the step's `filter` and these counts:

    - `kept`: rows remaining after the step.
    - `removed`: rows removed at this step. Each entry in `loss_conditions` adds a count of the
      removed rows that meet its condition.
    - `redundant`: rows that fail the filter but were removed at an earlier step.
    - `unique_fails`: rows that fail only this filter.
    - `shapley`: rows removed by the filter, summed over all orders. Divide by the number of orders
      to get the filter's Shapley value.

    Duplicate rows are counted individually, null is a regular partition value, and empty input
    produces no rows.
    """
    filter_names, loss_conditions = sorted(set(filters)), loss_conditions or {}
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    mask = sum(
        when(col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filter_names)
    )
    mask_counts = materialize(
        df.groupBy(col(partition_column).alias("part"), mask.alias("mask")).agg(
            count("*").alias("removed"),
            *(
                count_if(condition).alias(name)
                for name, condition in loss_conditions.items()
            ),
        )
    )
    totals = _with_running_totals(
        mask_counts, len(filter_names), ["removed", *loss_conditions]
    )

    ordered_names = transform("order", lambda bit: get(lit(filter_names), bit))
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    return totals.select(
        "part",
        array_join(ordered_names, separator).alias("filter_order"),
        "step",
        (col("n_rows") - F.sum("removed").over(step_window)).alias("kept"),
        "removed",
        (col("n_failing") - col("removed")).alias("redundant"),
        "unique_fails",
        *loss_conditions,
        F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley"),
        get(lit(filter_names), "bit").alias("filter"),
    )


def lehmer_rank(prefix: Sequence[int], n_filters: int) -> int:
    """Return the rank of the first permutation of `range(n_filters)` that starts with `prefix`."""
    return sum(
        (bit - sum(earlier_bit < bit for earlier_bit in prefix[:position]))
        * factorial(n_filters - 1 - position)
        for position, bit in enumerate(prefix)
    )


def removal_intervals(mask: int, n_filters: int) -> Iterator[tuple[int, int, int]]:
    """Yield `(step, start, end)` for each half-open rank interval that removes rows with `mask`."""
    failed = [bit for bit in range(n_filters) if mask >> bit & 1]
    passed = [bit for bit in range(n_filters) if bit not in failed]
    for step in range(1, len(passed) + 2):
        for prefix in permutations(passed, step - 1):
            for bit in failed:
                start = lehmer_rank((*prefix, bit), n_filters)
                yield step, start, start + factorial(n_filters - step)


def _build_interval_endpoints(spark: SparkSession, n_filters: int) -> DataFrame:
    """Return `mask, step, rank, sign` per interval endpoint, omitting those past the last rank."""
    endpoints = [
        (mask, step, rank, sign)
        for mask in range(1 << n_filters)
        for step, start, end in removal_intervals(mask, n_filters)
        for rank, sign in ((start, 1), (end, -1))
        if rank < factorial(n_filters)
    ]
    struct_type = pa.struct(dict.fromkeys(["mask", "step", "rank", "sign"], pa.int32()))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(endpoints, struct_type))
    )


def _decode_lehmer_rank(rank: Column, n_filters: int) -> Column:
    """Invert `lehmer_rank`: each factorial-base digit indexes into the remaining filters."""
    all_filters = sequence(lit(0), lit(n_filters - 1))
    digits = (floor(rank / factorial(n)) % (n + 1) for n in reversed(range(n_filters)))
    return aggregate(
        array(*digits).cast("array<int>"),
        array().cast("array<int>"),
        lambda acc, digit: array_append(
            acc, get(array_except(all_filters, acc), digit)
        ),
    )


def _build_audit_grid(mask_counts: DataFrame, n_filters: int) -> DataFrame:
    """Return every `part, rank, step` with its order, filter `bit` and order-independent counts."""

    def count_per_filter(condition: str) -> Column:
        sum_exprs = (
            f"sum(if({condition.format(1 << n)}, removed, 0))" for n in range(n_filters)
        )
        return array(*map(expr, sum_exprs))

    partition_totals = mask_counts.groupBy("part").agg(
        F.sum("removed").alias("n_rows"),
        count_per_filter("mask & {} > 0").alias("failing"),
        count_per_filter("mask = {}").alias("unique"),
    )
    orders = partition_totals.withColumn(
        "rank", expr(f"explode(sequence(0, {factorial(n_filters) - 1}))")
    )
    orders = orders.withColumn("order", _decode_lehmer_rank(col("rank"), n_filters))
    return orders.select("*", posexplode("order").alias("place", "bit")).selectExpr(
        "* except (place, failing, unique)",
        "place + 1 as step",
        "failing[bit] as n_failing",
        "unique[bit] as unique_fails",
    )


def _with_running_totals(
    mask_counts: DataFrame, n_filters: int, count_columns: list[str]
) -> DataFrame:
    """Return the audit grid with the prefix sums of each count column's difference array."""
    endpoints = broadcast(
        _build_interval_endpoints(mask_counts.sparkSession, n_filters)
    )
    differences = (
        mask_counts.join(endpoints, "mask")
        .groupBy(struct("part", "step", "rank").alias("cell"))
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in count_columns))
    )
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    return (
        _build_audit_grid(mask_counts, n_filters)
        .withColumn("cell", struct("part", "step", "rank"))
        .join(differences, "cell", "left")
        .fillna(0, count_columns)
        # Every window stays within one `part`, whose row count is fixed, so one shuffle suffices.
        .repartition("part")
        .withColumns({name: F.sum(name).over(rank_window) for name in count_columns})
    )
