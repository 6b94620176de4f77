"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "two  Words\n",
    "Été à İstanbul, ΟΔΥΣΣΕΥΣ 漢字 \U0001f600 é \x00 \x1c it's <|endoftext|> 12,5 . ",
    "x" * 5000,
]


def prose(seed, n_words, vocabulary=VOCABULARY):
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def replace_words(text, positions):
    """Return the text with the words at the given positions replaced by new ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{position}x{sum(positions)}"
    return " ".join(words)


def table(spark, rows, **types):
    columns = {name: [row[n] for row in rows] for n, name in enumerate(types)}
    return spark.createDataFrame(pa.table(columns, schema=pa.schema(types)))


def documents(spark, rows):
    """Build a multi-partition `doc_id, text` DataFrame with extra columns to test name collisions."""
    colliding_columns = """
        score predicted kept rule block shard start end length offset ids n_words digest row_key
        family secrets row id node path label _input_0""".split()
    docs = table(spark, list(rows), doc_id=pa.int64(), text=pa.string()).repartition(3)
    return docs.selectExpr("*", *(f"'extra' as `{name}`" for name in colliding_columns))


def edge_case_rows():
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose("long", 200_000)], start=9000))
    duplicate_row = (9100, prose("twice", 40))
    duplicate_id = 9101
    null_id = None
    duplicate_key_rows = [
        (key, prose(f"{key}{n}", 30))
        for key in (duplicate_id, null_id)
        for n in range(2)
    ]
    return [*rows, duplicate_row, duplicate_row, *duplicate_key_rows]


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
