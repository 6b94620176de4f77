"""Helpers to read corpus tables and apply vectorized functions to texts in size-bounded batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm import arrays
from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Target bytes of text per batch, chosen so that vectorized code keeps its arrays in the CPU cache.
BATCH_BYTES = 2**20

# Per-row overhead added to the text size. It bounds the number of rows in a batch or a block.
ROW_BYTES = 256

Columns = Mapping[str, Any]


class SharedBroadcast:
    """A size-bounded object that is broadcast once per executor and cached in its workers.

    Unlike a plain broadcast, it also serializes the class, so executors need no installed package.
    """

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "pickled" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def clean_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_clean_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the cleaned `text` of each row."""
    return docs.select(col("doc_id").cast("long"), clean_text().alias("text"))


def row_key() -> Column:
    """Return a hash of id and text, to distinguish rows even when ids are null or duplicated."""
    return xxhash64(col("doc_id").cast("long"), clean_text())


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose string data exceeds `max_bytes` by less than one row."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        offsets = arrays.run_offsets(
            arrays.lengths_to_offsets(row_sizes)[:-1] // max_bytes
        )
        yield from (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )


def make_table_builder(schema: str | StructType) -> Callable[[Columns], pa.Table]:
    """Return an executor-side function that builds an Arrow table with the given Spark schema."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.table(dict(columns), schema=arrow_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to size-bounded Arrow batches and return its output columns as a DataFrame."""
    build_table = make_table_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            yield from build_table(func(batch)).to_batches()

    return df.mapInArrow(process_batches, schema)


def annotate(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    more_inputs: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's `keep` columns plus the columns that `func` computes from its text.

    A computed column replaces a `keep` column of the same name. No shuffle is required.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough = [name for name in keep if name not in result_schema.names]
    inputs = {
        f"_input_{n}": column for n, column in enumerate([clean_text(), *more_inputs])
    }
    input_names = list(inputs)

    def annotate_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **{name: batch[name] for name in passthrough},
            **func(*(batch[n] for n in input_names)),
        }

    projected = docs.select(
        *passthrough, *(column.alias(name) for name, column in inputs.items())
    )
    fields = [
        *projected.schema.toNullable().fields[: len(passthrough)],
        *result_schema.fields,
    ]
    return map_batches(projected, annotate_batch, StructType(fields))


@dataclass(frozen=True)
class Blocks:
    """Rows of `doc_id, text, block`, split into blocks 0 to `count` - 1 of similar byte size."""

    rows: DataFrame
    count: int


def assign_blocks(docs: DataFrame, block_bytes: int) -> Blocks:
    """Assign rows to blocks by a hash of id and text, independent of row order and partitioning.

    If the duplicates of a single row would overflow a block, keys are salted with the copy number.
    """
    texts = select_clean_text(docs)
    row_size = octet_length("text").cast("long") + ROW_BYTES
    keyed = texts.withColumn("key", xxhash64("doc_id", "text"))
    sizes = keyed.groupBy("key").agg(
        F.sum(row_size).alias("total"), F.max(row_size).alias("once")
    )
    total_bytes, max_duplicate_bytes = sizes.agg(
        F.sum("total"), expr("max(total - once)")
    ).first()
    if (max_duplicate_bytes or 0) > block_bytes:
        indexed = keyed.withColumn("place", monotonically_increasing_id())
        numbered = running_totals(indexed, ["key"], ["place"], copy=lit(1))
        keyed = numbered.withColumn("key", xxhash64("key", "copy"))
    n_blocks = (total_bytes or 0) // block_bytes + 1
    return Blocks(
        keyed.select("doc_id", "text", pmod("key", lit(n_blocks)).alias("block")),
        n_blocks,
    )


def is_held_out(folds: int = 5) -> Column:
    """Flag rows in the holdout fold, which must not be used for training. Null ids yield false."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return fold.eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Sample `doc_id, text, label` for up to `max_rows` documents whose `labels[column]` is 0 or 1.

    Sampling uses a hash of the id. Null and conflicting labels are dropped, and texts are
    deduplicated so that a heavily duplicated document cannot dominate training.
    """
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(column).cast("int").alias("label")
    )
    mean_labels = (
        typed_labels.dropna().groupBy("doc_id").agg(avg("label").alias("label"))
    )
    sampled_labels = (
        mean_labels.where("label in (0, 1)").orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    deduped_by_text = (
        select_clean_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.round(avg("label")).cast("int").alias("label"),
        )
    )
    deduped_by_id = deduped_by_text.groupBy("doc_id").agg(
        F.min(struct("text", "label")).alias("example")
    )
    return deduped_by_id.select("doc_id", "example.*")
