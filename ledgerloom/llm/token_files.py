"""Read and write a tokenised corpus as binary shards of patched frame-of-reference blocks.

A folder holds `shards/*.pfor`, whose names sort in ascending order of `doc_id`, and a Parquet
`manifest` with one row per shard. The manifest is written last and is the source of truth for which
files belong to the corpus. The shard layout is little-endian: the `HEADER`, a `DOCUMENT_ENTRY` per
document, the block index and the blocks (see `patched_frames`). Tasks open shards through Arrow's
file systems.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from ledgerloom.llm import arrays, patched_frames
from ledgerloom.llm.corpus import split_batches, make_table_builder, select_clean_text
from ledgerloom.llm.tokens import Encoder, broadcast_encoder
from ledgerloom.operators.ordered import running_totals
from ledgerloom.storage import folders
from ledgerloom.storage.staging import publishing

MAGIC = b"PFORIDS1"

HEADER = np.dtype([("magic", "S8"), ("n_docs", "<u8"), ("n_blocks", "<u8")])

# `end` is the document's exclusive end offset within the shard, in tokens.
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<u4")])

_SHARD_SCHEMA = (
    "file string, first_doc_id long, n_docs long, n_tokens long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_ENCODE_BATCH_SIZE = 4 * 2**20


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file, used by both Spark tasks and data loaders."""

    documents: np.ndarray
    index: np.ndarray
    blocks: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> "Shard":
        """Create a zero-copy view of a file's bytes or memory map, without decoding the blocks."""
        magic, n_docs, n_blocks = np.frombuffer(content, HEADER, 1).item()
        if magic != MAGIC:
            raise ValueError("This is not a shard of token ids.")
        documents = np.frombuffer(content, DOCUMENT_ENTRY, n_docs, HEADER.itemsize)
        index_offset = HEADER.itemsize + documents.nbytes
        index = np.frombuffer(
            content, patched_frames.INDEX_ENTRY, n_blocks, index_offset
        )
        return cls(
            documents,
            index,
            np.frombuffer(content, "u1")[index_offset + index.nbytes :],
        )

    def to_bytes(self) -> bytes:
        header = np.array([(MAGIC, len(self.documents), len(self.index))], HEADER)
        return b"".join([header, self.documents, self.index, self.blocks])

    def doc_ids(self) -> pa.Array:
        return pa.array(self.documents["doc_id"].copy(), mask=~self.documents["has_id"])

    def offsets(self) -> np.ndarray:
        """Return each document's starting token offset, followed by the total token count."""
        return np.concatenate([[0], self.documents["end"]])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in the range `[start, end)`."""
        return patched_frames.decode(self.index, self.blocks, start, end)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocab_path: str,
    end_id: int = 2,
    percentile: float = 90,
    shard_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenise all texts, write the shards to a new `folder`, and return its manifest.

    A shard is closed once it reaches `shard_tokens` tokens, and documents are never split. A null
    or empty text is encoded as just `end_id`. Null `doc_id`s sort first, ties are broken by a hash
    of the text, and duplicate rows are preserved. Empty input produces no shards.
    """
    spark = docs.sparkSession
    if not folders.is_empty(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    encoder = broadcast_encoder(spark, vocab_path, end_id)
    build_table = make_table_builder(_SHARD_SCHEMA)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in enumerate(
            _encode_shards(batches, encoder.value, percentile, shard_tokens)
        ):
            file_name = f"{TaskContext.get().partitionId():07d}-{shard_id:05d}.pfor"
            with sink.create(file_name) as file:
                n_bytes = file.write(shard.to_bytes())
            manifest_row = {
                "file": [file_name],
                "first_doc_id": shard.doc_ids()[:1],
                "n_docs": [len(shard.documents)],
                "n_tokens": shard.offsets()[-1:],
                "n_bytes": [n_bytes],
            }
            yield from build_table(manifest_row).to_batches()

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_clean_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with publishing(spark, f"{folder}/shards") as sink:
        shards_df = sorted_df.mapInArrow(write_shards, _SHARD_SCHEMA)
        offsets_df = running_totals(shards_df, [], ["file"], end=col("n_tokens"))
    offsets_df.selectExpr(*shards_df.columns, "end - n_tokens as start").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, with one row per shard; `start` is the shard's global token offset."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id, start, n_tokens, ids` per document; `start` is its global token offset."""
    shards_uri = folders.to_uri(spark, f"{folder}/shards")
    build_table = make_table_builder(_DOCUMENT_SCHEMA)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = fs.FileSystem.from_uri(shards_uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                if file.size() != entry["n_bytes"]:
                    raise ValueError(
                        f"{entry['file']} is not of the size that was written."
                    )
                shard = Shard.parse(file.read())
            offsets = shard.offsets()
            documents = {
                "doc_id": shard.doc_ids(),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary(shard.ids(0, offsets[-1]), offsets),
            }
            yield from build_table(documents).to_batches()

    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards_df = (
        read_manifest(spark, folder)
        .select("file", "start", "n_bytes")
        .repartition(n_tasks)
    )
    return shards_df.mapInArrow(read_shards, _DOCUMENT_SCHEMA)


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    percentile: float,
    shard_tokens: int,
) -> Iterator[Shard]:
    batch_iter = split_batches(batches, min(_ENCODE_BATCH_SIZE, shard_tokens))
    while True:
        entries, id_chunks, n_tokens = [], [], 0
        while n_tokens < shard_tokens and (batch := next(batch_iter, None)) is not None:
            ids, offsets = encoder.encode(batch["text"])
            documents = np.empty(batch.num_rows, DOCUMENT_ENTRY)
            documents["doc_id"] = batch["doc_id"].fill_null(0)
            documents["has_id"] = batch["doc_id"].is_valid()
            documents["end"] = n_tokens + offsets[1:]
            entries.append(documents)
            id_chunks.append(ids)
            n_tokens += len(ids)
        if not id_chunks:
            return
        index, blocks = patched_frames.encode(np.concatenate(id_chunks), percentile)
        yield Shard(np.concatenate(entries), index, blocks)
