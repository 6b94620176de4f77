"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing
`documents`, `labels` and `benchmark`. Its output is checkpointed to Parquet and read back as the
next stage's `docs`, so losing an executor only recomputes part of one stage. All stages except the
last return the `documents` schema and drop extra columns. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, xxhash64

from ledgerloom.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    read_training_labels,
)
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.packing import PackingConfig, pack_pieces
from ledgerloom.llm.queries import PACKING_VOCABULARY
from ledgerloom.llm.secret_examples import generate_synthetic_findings
from ledgerloom.llm.secret_scan import fit_secret_model, redact_secrets
from ledgerloom.llm.tokens import vocabulary_path
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from ledgerloom.storage.workspace import write_snapshot


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop rows that score 0.5 or higher.

    Only the text is scored. Null and empty texts are kept, as are all rows if no labels are usable.
    """
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = fit_toxicity(training_docs, read_training_labels(spark, sf_dir))
    scored = score_toxicity(docs, model, keep=DOCUMENT_COLUMNS)
    return scored.where("predicted = 0").select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the document with the lowest id.

    Texts with no words and rows with a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the full text and recompute `n_chars` for rows that changed.

    All rows are kept, including duplicates. Null text stays null, and a null source is treated as
    an empty path.
    """
    hashed_docs = docs.select(*DOCUMENT_COLUMNS, xxhash64("text").alias("original"))
    masked = redact_secrets(
        hashed_docs,
        fit_secret_model(generate_synthetic_findings()),
        path_column="source",
    )
    n_chars = expr("if(xxhash64(text) = original, n_chars, length(text))")
    return masked.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token ids as pieces of 4096-token sequences.

    A null text yields only the end-of-text token.
    """
    pieces = pack_pieces(docs, PackingConfig(vocabulary_path(PACKING_VOCABULARY)))
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, deleting each snapshot once the next one is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    snapshot = None
    for _, stage in STAGES:
        snapshot = write_snapshot(stage(spark, docs, sf_dir), replacing=snapshot)
        docs = snapshot.rows
    return docs
