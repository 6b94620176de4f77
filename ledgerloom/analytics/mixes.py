"""Detect equal-output CoinJoin transactions (mixes) and link their inputs to their outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from ledgerloom.analytics.balancing import (
    ParticipantAssumptions,
    compute_subset_sum_weights,
)
from ledgerloom.functions.binary import with_hex_text
from ledgerloom.operators.joins import skew_join, tiled_join
from ledgerloom.sources.stored_graph import OUTPOINT, TXID, StoredGraph
from ledgerloom.storage.workspace import materialize

MIN_EQUAL_OUTPUTS = 3

_INPUT_KEY = ["txid", "input_satoshi"]
_CHANGE_KEY = ["txid", "output_satoshi"]
_LINK_COLUMNS = ["txid", "input_satoshi", "output_satoshi", "weight"]


def find_mixes(graph: StoredGraph) -> DataFrame:
    """Return `txid, denomination, equal_outputs, n_outputs, n_spends` for every mix.

    The denomination is the most frequent positive output value, with ties going to the largest.
    A mix has at least three outputs of that value, and at least as many spends as equal outputs.
    """
    value_counts = graph.outputs("satoshi", by=TXID).groupBy("txid", "satoshi").count()
    mode_expr = "max(struct(count as equal_outputs, satoshi as denomination))"
    output_stats = value_counts.groupBy("txid").agg(
        expr(f"{mode_expr} filter (where satoshi > 0) as top"),
        F.sum("count").alias("n_outputs"),
    )
    spend_counts = (
        graph.spends(by=TXID).groupBy("txid").agg(count("*").alias("n_spends"))
    )
    return (
        output_stats.where(f"top.equal_outputs >= {MIN_EQUAL_OUTPUTS}")
        .join(spend_counts, "txid")
        .select(
            "txid", "top.denomination", "top.equal_outputs", "n_outputs", "n_spends"
        )
        .where("n_spends >= equal_outputs")
    )


def equal_output_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mix with the number of its inputs that come directly from an earlier mix."""
    graph = StoredGraph(spark, data_dir)
    mixes = materialize(find_mixes(graph))
    spends = skew_join(graph.spend_rows, mixes, "txid", "semi")
    remix_counts = (
        skew_join(spends, mixes.selectExpr("txid as prev_txid"), "prev_txid", "semi")
        .groupBy("txid")
        .agg(count_distinct(*OUTPOINT).alias("remixed_spends"))
    )
    return with_hex_text(mixes.join(remix_counts, "txid", "left").fillna(0), "txid")


def link_mix_participants(
    spark: SparkSession,
    data_dir: str,
    assumptions: ParticipantAssumptions = ParticipantAssumptions(),
) -> DataFrame:
    """Estimate which inputs of each mix funded which outputs, using subset-sum matching.

    Outputs of equal value are indistinguishable, so a row links an input to the `n_alike` outputs
    of one value, the first of which is `output_index`. `probability` is the chance that the input
    funded any one of them, and sums to 1 over the inputs.

    - `change`: a subset of up to `assumptions.max_inputs` inputs matches a change output if its sum
      minus the change equals one or more equal outputs plus a share of the fee. Smaller subsets and
      fee shares close to an even split are more likely. An input with several matches, alone or
      with others, is split between them. A subset's inputs share its output in proportion to value.
    - `pooled`: unmatched change must come from a larger subset. It is allocated to all unmatched
      inputs in proportion to value.
    - `unexplained`: one row with a null input, if there is no such subset or the fee is unknown.
    - `mixed`: every input is linked to the equal outputs, weighted by how many it may have funded.
    """
    graph = StoredGraph(spark, data_dir)
    mixes = materialize(find_mixes(graph))
    spends = skew_join(
        graph.spend_rows.select("txid", *OUTPOINT), mixes, "txid"
    ).distinct()
    inputs = graph.resolve_few(materialize(spends), "satoshi")
    inputs = materialize(inputs.withColumnRenamed("satoshi", "input_satoshi"))
    outputs = materialize(
        skew_join(graph.output_rows.where("satoshi > 0"), mixes, "txid", "semi")
        .groupBy("txid", col("satoshi").alias("output_satoshi"))
        .agg(
            F.min("output_index").cast("int").alias("output_index"),
            count_distinct("output_index").alias("n_alike"),
        )
    )

    input_values, change_values = _get_input_and_change_values(inputs, outputs)
    matches = materialize(
        compute_subset_sum_weights(input_values, change_values, assumptions)
    )
    matches = materialize(
        _normalise_weights(matches.withColumn("likelihood", col("weight")), *_INPUT_KEY)
    )
    input_weights = matches.groupBy(*_INPUT_KEY).agg(
        expr("sum(weight * n_bought) as weight")
    )
    value_links = matches.selectExpr(
        *_LINK_COLUMNS[:-1], "weight * likelihood * share as weight", "'change' kind"
    )
    unmatched_inputs = input_values.join(input_weights, _INPUT_KEY, "anti").where(
        "input_satoshi > 0"
    )
    unmatched_change = change_values.join(
        matches.select(_CHANGE_KEY).distinct(), _CHANGE_KEY, "anti"
    )
    value_links = materialize(
        value_links.union(
            _link_unmatched_inputs(materialize(unmatched_inputs), unmatched_change)
        )
    )
    change_links = tiled_join(inputs, value_links, _INPUT_KEY)
    # An unmatched input counts as one equal output, or the fraction of one that it can fund.
    clamped_value_expr = "greatest(1, least(input_satoshi, denomination))"
    mixed_links = skew_join(
        inputs, input_weights, ["txid", "input_satoshi"], "left"
    ).withColumns(
        {
            "output_satoshi": col("denomination"),
            "kind": lit("mixed"),
            "weight": expr(f"coalesce(weight, {clamped_value_expr} / denomination)"),
        }
    )
    links = _normalise_weights(
        materialize(change_links.unionByName(mixed_links)), "txid", "output_satoshi"
    )
    unexplained = outputs.join(
        links.select(_CHANGE_KEY).distinct(), _CHANGE_KEY, "anti"
    )
    links = skew_join(links, outputs, _CHANGE_KEY).unionByName(
        unexplained.selectExpr("*", "'unexplained' as kind", "1D as weight"),
        allowMissingColumns=True,
    )
    return with_hex_text(links, "txid", "prev_txid").selectExpr(
        "txid",
        *OUTPOINT,
        "input_satoshi",
        "kind",
        "output_index",
        "output_satoshi",
        "n_alike",
        "weight as probability",
    )


def _get_input_and_change_values(
    inputs: DataFrame, outputs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return distinct input values, and change values with mix parameters, if the fee is known."""
    input_totals = inputs.groupBy("txid", "denomination", "equal_outputs").agg(
        expr(
            "if(count(input_satoshi) = count(*), sum(input_satoshi), null) as total_in"
        )
    )
    output_totals = outputs.groupBy("txid").agg(
        expr("sum(output_satoshi * n_alike) as total_out"),
        F.sum("n_alike").alias("n_outputs"),
    )
    # Each change output implies one equal output for its owner, leaving `spare` ones unassigned.
    mix_params = input_totals.join(output_totals, "txid").selectExpr(
        "txid",
        "denomination",
        "equal_outputs",
        "total_in - total_out as fee",
        "greatest(2 * equal_outputs - n_outputs, 0) as spare",
    )
    mix_params = materialize(mix_params.where("fee >= 0"))
    input_values = inputs.groupBy(_INPUT_KEY).agg(count("*").alias("n_inputs"))
    # Add a zero change value so that subsets with no change output can also match.
    change_values = outputs.select(_CHANGE_KEY).union(
        mix_params.selectExpr("txid", "0L")
    )
    change_values = skew_join(change_values, mix_params, "txid").where(
        "output_satoshi != denomination"
    )
    change_values = change_values.withColumn(
        "most_bought", expr("spare + int(output_satoshi > 0)")
    )
    return materialize(
        skew_join(input_values, mix_params, "txid", "semi")
    ), materialize(change_values)


def _link_unmatched_inputs(
    unmatched_inputs: DataFrame, unmatched_change: DataFrame
) -> DataFrame:
    """Link all unmatched inputs of a mix to each unmatched change value that their sum covers."""
    pool_totals = unmatched_inputs.groupBy("txid").agg(
        expr("sum(input_satoshi * n_inputs) as pool")
    )
    covered_change = skew_join(unmatched_change, pool_totals, "txid").where(
        "output_satoshi between 1 and pool"
    )
    links = tiled_join(
        unmatched_inputs.select(_INPUT_KEY),
        materialize(covered_change.select(_CHANGE_KEY)),
        TXID,
    )
    return links.selectExpr(
        *_LINK_COLUMNS[:-1], "double(input_satoshi) as weight", "'pooled' as kind"
    )


def _normalise_weights(df: DataFrame, *group_cols: str) -> DataFrame:
    """Scale `weight` so that it sums to 1 in each group."""
    totals = df.groupBy(*group_cols).agg(F.sum("weight").alias("total_weight"))
    with_totals = skew_join(df, totals, list(group_cols))
    return with_totals.withColumn("weight", expr("weight / total_weight")).drop(
        "total_weight"
    )
