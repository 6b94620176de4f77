"""End-to-end pipeline tests with an injected case per stage. The insults and key are synthetic."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerloom.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from ledgerloom.storage.workspace import materialize
from tests.llm.support import collect_by_id, replace_words, prose
from tests.support.tables import collect

TOXIC, NEAR_COPY, LEAK, SECRET, NULL, EMPTY, LONG = range(200, 207)
SECRET_TEXT = prose("secret", 40) + ' token = "{}"'


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    toxic_ids = range(0, 120, 4)
    texts = {
        n: prose(n, 80) + " snarg blorp snarg" * (n in toxic_ids) for n in range(120)
    }
    texts |= {
        TOXIC: f"blorp {prose('rude', 70)} snarg snarg",
        NEAR_COPY: replace_words(texts[1], [40]),
        LEAK: f"{prose('leak', 50)} {replace_words(prose('item', 30), [9, 18])}",
        SECRET: SECRET_TEXT.format(hashlib.sha1(b"made up").hexdigest()),
        NULL: None,
        EMPTY: "",
        LONG: prose("long", 200_000),
        None: prose("no id", 30),
    }
    rows = [*texts.items(), (2, texts[2])]
    tables = {
        "documents": {
            "doc_id": [doc_id for doc_id, _ in rows],
            "text": [text for _, text in rows],
            "lang": [None, *["en"] * (len(rows) - 1)],
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": [len(text) if text else None for _, text in rows],
            "predicted": ["extra"] * len(rows),
            "original": ["extra"] * len(rows),
        },
        "labels": {
            "doc_id": range(120),
            "toxic": [int(n in toxic_ids) for n in range(120)],
        },
        "benchmark": {"item_id": [1], "text": [prose("item", 30)]},
    }
    directory = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")
    return str(directory)


def test_each_stage_changes_only_its_target_rows(spark, corpus_dir):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    expected = collect_by_id(docs.select(*DOCUMENT_COLUMNS))
    removed_by_stage = [[*range(0, 120, 4), TOXIC], [NEAR_COPY], [LEAK], []]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs = materialize(stage(spark, docs, corpus_dir))
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in removed_ids
        }
        if name == "secrets":
            redacted = SECRET_TEXT.format("[REDACTED]")
            expected[SECRET] |= {"text": redacted, "n_chars": len(redacted)}
        assert collect_by_id(docs) == expected, name
    assert docs.count() == len(expected)

    pieces = collect(corpus_pipeline.run(spark, corpus_dir))
    token_counts = {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
    assert (
        token_counts.keys() == expected.keys()
        and token_counts[NULL] == token_counts[EMPTY] == 1
    )
    assert sum(len(piece["ids"]) for piece in pieces) == 4 * sum(token_counts.values())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus_dir, name):
    empty_df = materialize(
        read_corpus_table(spark, corpus_dir, "documents").where("false")
    )
    assert (
        collect(dict(corpus_pipeline.STAGES)[name](spark, empty_df, corpus_dir)) == []
    )


def test_empty_labels_and_benchmark_filter_no_rows(spark, corpus_dir, tmp_path):
    for name, n_rows in {"documents": None, "labels": 0, "benchmark": 0}.items():
        source_table = pq.read_table(f"{corpus_dir}/{name}.parquet")
        pq.write_table(source_table[:n_rows], tmp_path / f"{name}.parquet")
    packed_ids = {
        piece["doc_id"] for piece in collect(corpus_pipeline.run(spark, str(tmp_path)))
    }
    assert packed_ids == collect_by_id(
        read_corpus_table(spark, corpus_dir, "documents")
    ).keys() - {NEAR_COPY}
