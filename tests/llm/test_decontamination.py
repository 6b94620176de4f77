"""Tests for benchmark overlap detection against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from ledgerloom.llm.queries import benchmark_overlaps
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    edge_case_rows,
    prose,
    table,
)
from tests.support.tables import assert_same_rows, collect, rows_of


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def overlaps(doc_text, item_text):
    doc_words = doc_text.split()
    item_words = item_text.split()
    width = min(13, len(item_words))
    max_substitutions = 2 * width // 13 if width >= 8 else 0
    return any(
        sum(a != b for a, b in zip(doc_words[i : i + width], item_words[j:]))
        <= max_substitutions
        for i in range(len(doc_words) - width + 1)
        for j in range(len(item_words) - width + 1)
    )


@pytest.mark.parametrize(
    "seeds", [SpacedSeeds(), SpacedSeeds(16, 3), SpacedSeeds(8, 0)]
)
def test_masks_cover_all_allowed_substitutions(seeds):
    masks = seeds.masks(seeds.window)
    for positions in combinations(range(seeds.window), seeds.max_substitutions):
        assert any(not mask[list(positions)].any() for mask in masks)


@pytest.mark.parametrize(("filter_words", "per_seed"), [(2**22, 8), (1, 8), (2**22, 0)])
def test_finds_edited_and_partial_passages_with_each_plan(
    spark, monkeypatch, filter_words, per_seed
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    monkeypatch.setattr(decontamination, "WINDOWS_PER_SEED", per_seed)
    rng, rows = random.Random(0), []
    items = [
        (n, prose(f"item{n}", size))
        for n, size in enumerate([1, 2, 7, 8, 12, 13, 20, 30])
    ]
    for doc_id in range(200):
        passage = rng.choice(items)[1].split()[rng.choice([0, 0, 5]) :]
        positions = rng.sample(range(len(passage)), rng.randint(0, len(passage) // 3))
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id % 3)} {replace_words(' '.join(passage), positions)}",
            )
        )
    expected = [(d, i) for d, text in rows for i, item in items if overlaps(text, item)]
    assert 50 < len(expected) < 150
    actual = find_overlaps(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(actual.select("doc_id", "item_id").distinct(), expected)


def test_handles_spans_ties_and_edge_case_rows(spark):
    item = prose("item", 30)
    edited_item = replace_words(item, [15]).upper().replace(" ", ",\n ")
    contaminated_rows = [
        (1, f"Été “{edited_item}” end"),
        (2, f"{prose(2, 100_000)} {item}"),
        (None, item),
    ]
    fragment_rows = [(3, " ".join(item.split()[:7])), (4, " ".join(item.split()[7:14]))]
    docs = documents(
        spark, contaminated_rows + contaminated_rows + fragment_rows + edge_case_rows()
    )
    items = benchmark(spark, [(6, item), (5, item), (5, item), (7, None), (None, "")])

    flags = flag_contaminated(docs, items)
    expected_row = (1, True, 2, 5, 5, 5 + len(edited_item), 30, 1, 29 / 30, False)
    assert_same_rows(flags.where("doc_id = 1"), [expected_row, expected_row])
    assert_same_rows(
        flags.where("contaminated").select("doc_id"), [(1,), (2,), (None,)] * 2
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"), fragment_rows + edge_case_rows()
    )


def test_matches_short_items_and_items_without_spaces(spark):
    short_item = "What is the capital of West Frobnia?"
    cjk_item = "小明有三个苹果，吃了一个。他还剩下几个苹果？"
    rows = [(1, f"Quiz: {short_item.upper()}"), (2, short_item.replace("West", "East"))]
    rows += [
        (3, f"练习题一{cjk_item}请回答"),
        (4, cjk_item.replace("三", "五")),
        (5, cjk_item[:12]),
    ]
    flags = flag_contaminated(
        documents(spark, rows), benchmark(spark, [(8, short_item), (9, cjk_item)])
    )
    actual = flags.where("contaminated").select(
        "doc_id", "item_id", "start", "end", "is_short"
    )
    assert_same_rows(
        actual, [(1, 8, 6, 41, True), (3, 9, 4, 25, False), (4, 9, 0, 21, False)]
    )


def test_shared_prefix_does_not_cause_join_explosion(spark):
    prefix = prose("lead", 30)
    items = benchmark(
        spark, [(n, f"{prefix} {prose(f'item{n}', 60)}") for n in range(400)]
    )
    rows = [(n, f"{prefix} {prose(f'doc{n}', 60)}") for n in range(400)]
    docs = documents(spark, [*rows, (400, f"{prefix} {prose('item77', 60)}")])
    assert find_overlaps(docs, items).count() < 3 * 400
    flags = collect_by_id(flag_contaminated(docs, items))
    assert (
        all(row["contaminated"] for row in flags.values())
        and flags[400]["item_id"] == 77
    )


def test_handles_empty_tables(spark):
    rows = [(1, prose(1, 20))]
    assert (
        collect(flag_contaminated(documents(spark, []), benchmark(spark, rows))) == []
    )
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1


def test_flags_contaminated_sample_documents(spark, sample_dir):
    items = [row["text"] for row in rows_of(sample_dir, "benchmark")]
    docs = rows_of(sample_dir, "documents")
    flags = collect_by_id(benchmark_overlaps(spark, sample_dir))
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {doc_id for doc_id, row in flags.items() if row["contaminated"]}
    assert (
        len(flags) == len(docs) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert all(flags[doc_id]["n_words"] >= 13 for doc_id in flagged_ids)
