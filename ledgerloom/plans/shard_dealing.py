"""Write balanced hex shards without shuffling block data.

Records are numbered globally across files and assigned to shards round-robin. In each of a few
rounds, a shard receives a *stripe* of consecutive records, which takes one range read of a file.
Only the stripe offsets are shuffled. Line counts differ by at most one between shards, and sizes
are similar because every shard draws from the whole history of the chain.
"""

import binascii
import zlib
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, struct

from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.block_files import extract_payloads
from ledgerloom.sources.contents import to_arrow_uri
from ledgerloom.sources.files import Folder, Volume
from ledgerloom.storage.staging import publishing_anew
from ledgerloom.storage.workspace import Snapshot, materialize

# Metrics that `write_shards` requires on its index snapshot.
INDEX_METRICS = {
    "n_blocks": "coalesce(sum(n_records), 0)",
    "n_bytes": "coalesce(sum(try_element_at(bounds, -1)), 0)",
}

STRIPES_PER_SHARD = 16

# Hashes and signatures have no repeated sequences to match. Huffman-only coding halves the size
# of their hex text and is three times as fast as the fastest level with LZ77 matching.
_GZIP_OPTIONS = {
    "wbits": 16 + zlib.MAX_WBITS,
    "memLevel": 9,
    "strategy": zlib.Z_HUFFMAN_ONLY,
}


def assign_stripes_to_shards(
    index: DataFrame, n_blocks: int, n_shards: int
) -> DataFrame:
    """Map `file_path, n_records, bounds` to `shard, stripes`; a stripe is a file byte range."""
    cumulative_counts = running_totals(
        index.drop("bounds"), [], ["file_path"], ends=col("n_records")
    )
    records = index.join(
        cumulative_counts.select("file_path", "ends"), "file_path"
    ).selectExpr(
        "file_path",
        "ends - n_records as first",
        "posexplode(arrays_zip(slice(bounds, 1, n_records), slice(bounds, 2, n_records)))",
    )
    blocks_per_shard = n_blocks // n_shards
    blocks_per_stripe = max(ceil(blocks_per_shard / STRIPES_PER_SHARD), 1)
    # `held` is the record count per shard before this round. The last round assigns the remainder.
    held_sql = f"(first + pos) div {n_shards * blocks_per_stripe} * {blocks_per_stripe}"
    assignments = records.selectExpr(
        "file_path",
        "col.`0` as start",
        "col.`1` as end",
        f"if(first + pos < {blocks_per_shard * n_shards}, {held_sql}, {blocks_per_shard}) as held",
        f"greatest(least({blocks_per_stripe}, {blocks_per_shard} - held), 1) as stripe_length",
        f"(first + pos - held * {n_shards}) div stripe_length as shard",
    )
    stripes = assignments.groupBy("shard", "held", "file_path").agg(
        struct(
            "file_path", F.min("start").alias("start"), F.max("end").alias("end")
        ).alias("one")
    )
    return stripes.groupBy("shard").agg(
        array_sort(collect_list("one")).alias("stripes")
    )


def write_shards(
    source: Folder, index: Snapshot, output_dir: str, n_shards: int
) -> None:
    """Overwrite `output_dir` with `part-<n>.gz` shards, given the `index_records` of `source`."""
    spark = source.spark
    source_uri = to_arrow_uri(source.root)
    n_blocks = index.metrics["n_blocks"]
    shards = assign_stripes_to_shards(
        index.rows.where("n_records > 0"), n_blocks, n_shards
    )
    n_tasks = Volume(min(n_blocks, n_shards), index.metrics["n_bytes"]).n_tasks(spark)

    with publishing_anew(spark, output_dir) as sink:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(source_uri)
            for batch in batches:
                for shard in batch.to_pylist():
                    with sink.create(f"part-{shard['shard']:05d}.gz") as file:
                        file.writelines(
                            _compress_stripes(file_system, root, shard["stripes"])
                        )
                yield batch.select(["shard"])

        partitioned = shards.repartitionById(n_tasks, col("shard").cast("int"))
        materialize(partitioned.mapInArrow(write_partition, "shard bigint"))


def _compress_stripes(
    file_system: FileSystem, root: str, stripes: list[dict]
) -> Iterator[bytes]:
    compressor = zlib.compressobj(**_GZIP_OPTIONS)
    for path, start, end in map(dict.values, stripes):
        with file_system.open_input_file(f"{root}/{path}") as file:
            records = file.read_at(end - start, start)
        for payload in extract_payloads(records, end - start, path):
            yield compressor.compress(binascii.hexlify(payload) + b"\n")
    yield compressor.flush()
