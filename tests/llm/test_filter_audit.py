"""Tests for the filter audit against SQL and sequential filtering. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import compress, permutations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.definitions import FILTER_INTERACTIONS
from ledgerloom.llm.filter_audit import (
    audit_filter_orders,
    removal_intervals,
    flag_text_filter_failures,
)
from ledgerloom.llm.queries import filter_interactions
from tests.llm.support import VOCABULARY, documents, edge_case_rows, table
from tests.support.tables import assert_same_rows

BOUNDARY_TEXTS = [
    " ".join(VOCABULARY[:99]),
    " ".join(VOCABULARY[:100]),
    "a b c d d",
    "a b c d d d",
    "a b c d D e",
    "Aéééé\U0001f600éééé",
    "Aéééé\U0001f600ééé",
    *"#$%&*|<",
]


def with_languages(spark, rows):
    lang = expr(
        "element_at(array('en', '', null), int(pmod(coalesce(doc_id, 0), 3) + 1))"
    )
    colliding_columns = {
        name: lit("extra") for name in ("part", "mask", "words", "A", "quality")
    }
    return documents(spark, rows).withColumns({"lang": lang, **colliding_columns})


def assert_matches_reference(spark, data_dir, pattern=""):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet{pattern}").create_view(
                name
            )
        expected = connection.sql(FILTER_INTERACTIONS).to_arrow_table()
    actual = filter_interactions(spark, str(data_dir))
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected.to_pylist())
    return expected.num_rows


@pytest.mark.parametrize("n_filters", [1, 3, 5])
def test_removal_intervals_match_first_failing_step_of_each_order(n_filters):
    orders = list(permutations(range(n_filters)))
    assert not list(removal_intervals(0, n_filters))
    for mask in range(1, 1 << n_filters):
        steps = [1 + [mask >> bit & 1 for bit in order].index(1) for order in orders]
        intervals = removal_intervals(mask, n_filters)
        covered = [
            (rank, step) for step, *bounds in intervals for rank in range(*bounds)
        ]
        assert sorted(covered) == list(enumerate(steps))


def test_flags_failures_for_edge_case_and_boundary_texts(spark):
    rows = [
        *enumerate(BOUNDARY_TEXTS),
        *edge_case_rows(),
        (None, "one"),
        (9500, "one"),
        (-1, "ONE"),
    ]
    expected = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        duplicate_ids = [
            n
            for n, other_text in rows
            if (other_text or "") == text and None not in (n, doc_id)
        ]
        failures = (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            any(n < doc_id for n in duplicate_ids),
        )
        expected.append((doc_id, "" if (doc_id or 0) % 3 else "en", *failures))
    assert_same_rows(flag_text_filter_failures(with_languages(spark, rows)), expected)


def test_custom_filter_audit_matches_sequential_filtering(spark):
    rng = random.Random(5)
    filter_names = ["long", "rank", "rude", "spam"]
    rows = [
        (
            rng.choice(["web", "web", "code", None]),
            n % 3,
            *rng.choices([True, False, None], k=4),
        )
        for n in range(400)
    ]
    expected, shapley = [], Counter()
    for site in ("web", "code", None):
        site_rows = [
            (row[1], set(compress(filter_names, row[2:])))
            for row in rows
            if row[0] == site
        ]
        for order in permutations(filter_names):
            remaining = site_rows
            for step, name in enumerate(order, start=1):
                removed = [grade for grade, failed in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[1]]
                failure_sets = [failed for _, failed in site_rows if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({name}),
                )
                expected.append(
                    (site, ">".join(order), step, *counts, removed.count(2), name)
                )
                shapley[site, name] += len(removed)

    types = dict.fromkeys(filter_names, pa.bool_())
    flags = table(spark, rows, site=pa.string(), grade=pa.int32(), **types)
    actual = audit_filter_orders(
        flags, filter_names[::-1], {"best": expr("grade = 2")}, "site", ">"
    )
    assert_same_rows(
        actual, [(*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in expected]
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError):
        audit_filter_orders(spark.range(1), list("abcdefgh"))


def test_query_matches_reference_sql(spark, sample_dir):
    assert assert_matches_reference(spark, sample_dir) == 4 * 600


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("is_empty", [False, True])
def test_query_handles_edge_case_rows_and_labels(spark, tmp_path, is_empty):
    rows = [
        *enumerate(BOUNDARY_TEXTS),
        *edge_case_rows(),
        *((n, "HOT copy") for n in range(100, 400)),
    ]
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 1),
        (2, 1, None),
        (None, 1, 1),
        (9100, 1, 1),
        (77, 1, 1),
    ]
    if is_empty:
        rows = labels = []
    with_languages(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(
        spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert assert_matches_reference(spark, tmp_path, "/*.parquet") == (
        0 if is_empty else 1200
    )
