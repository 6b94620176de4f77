"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from ledgerloom.sketches import block_filters, distributions
from tests.support import model
from tests.support.tables import collect, rows_of, terms

DATED_OUTPUTS_SQL = "SELECT made::DATE, address, satoshi FROM lifetimes"


def test_approx_value_quantiles(spark, data_dir):
    values = defaultdict(list)
    for day, _, satoshi in terms(data_dir, f"{DATED_OUTPUTS_SQL} ORDER BY satoshi"):
        values[day.replace(day=1)].append(satoshi)
    rows = collect(distributions.approx_value_quantiles(spark, data_dir))
    assert len(rows) == 7 * len(values)
    for month, percent, n, satoshi in map(dict.values, rows):
        min_rank = bisect_left(values[month], satoshi) + 1
        max_rank = bisect_right(values[month], satoshi)
        assert n == len(values[month]) and min_rank <= max_rank
        assert (
            min_rank - (0.005 * n + 1)
            <= percent * n / 100
            <= max_rank + (0.005 * n + 1)
        )


def assert_heavy_hitters(result, addresses):
    counts = Counter(filter(None, addresses))
    rows = collect(result)
    total = counts.total()
    reported = {row["address"] for row in rows}
    assert {a for a in counts if counts[a] >= 0.005 * total} <= reported
    assert reported <= {a for a in counts if counts[a] >= 0.004 * total}
    for address, estimate, total_rows in map(dict.values, rows):
        assert total_rows == total and abs(estimate - counts[address]) <= 0.001 * total


def test_approx_heavy_addresses(spark, data_dir):
    addresses = [row["address"] for row in rows_of(data_dir, "graph_txouts")]
    assert_heavy_hitters(
        distributions.approx_heavy_addresses(spark, data_dir), addresses
    )


def test_finds_heavy_hitters_in_high_cardinality_input(spark):
    address_expr = """
        case when id < 1000 then 'early' when id >= 199000 then 'late'
             when id % 251 = 0 then 'light' when id % 3 = 0 then 'hub'
             else string(id) end as address"""
    df = spark.range(0, 200_000, numPartitions=2).selectExpr(address_expr)
    assert_heavy_hitters(
        distributions.find_heavy_hitters(df), [r["address"] for r in collect(df)]
    )


def test_block_address_filters(spark, data_dir):
    recipients = defaultdict(set)
    for output in model.flatten_outputs(rows_of(data_dir, "parsed_blocks")):
        recipients[output["block_hash"]] |= {output["address"]} - {None}
    watchlist = {entry["address"] for entry in rows_of(data_dir, "watchlist")}
    expected = {
        (block, address)
        for block in recipients
        for address in recipients[block] & watchlist
    }

    rows = collect(block_filters.block_address_filters(spark, data_dir))
    reported = {(row["block_hash"], row["address"]) for row in rows}
    assert expected <= reported and len(rows) == len(reported) <= len(expected) + 1
    assert all(
        row["filter_bytes"] <= 4 * len(recipients[row["block_hash"]]) for row in rows
    )
