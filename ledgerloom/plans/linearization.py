"""Rewrite a node's unordered block files as a validated archive of the best chains, by height."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_substr,
    sha2,
    struct,
    substring,
    when,
)

from ledgerloom.functions.headers import HEADER_BYTES, header_fields, meets_target
from ledgerloom.graph.chains import resolve_best_chain_from_headers
from ledgerloom.operators.decode import decode_blocks
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.ordered import running_totals
from ledgerloom.plans.decoded import rebalance_records
from ledgerloom.plans.hex_blocks import with_commitment_checks
from ledgerloom.sources.archive import RestoredFolder, restore_folder
from ledgerloom.sources.block_files import MAGIC, PREFIX_BYTES, read_block_records
from ledgerloom.sources.files import scan_files
from ledgerloom.sources.tables import read_table, write_table
from ledgerloom.storage import folders
from ledgerloom.storage.staging import FileSink, publishing_anew
from ledgerloom.storage.workspace import materialize, new_folder, scratch_scope

NODE_FILE_BYTES = 128 * 2**20

_RECORD_KEY = ["file_path", "byte_offset"]
_CHAIN_ORDER = ["root_hash", "height"]
_REJECT_REASON_SQL = """
    case when reason is not null then 'undecodable'
         when not meets_target then 'misses_target'
         when not merkle_ok then 'bad_merkle_root'
         when not witness_ok then 'bad_witness_commitment' end"""


@scratch_scope()
def run_linearization(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rejects_dir: str,
    file_bytes: int = NODE_FILE_BYTES,
    archive: RestoredFolder | None = None,
) -> DataFrame:
    """Write each valid best-chain block once, to `blk<n>.dat` files of about `file_bytes` each.

    Overwrites existing output. Writes three tables to `rejects_dir`: `failed_files`, `left_out`
    (excluded records with reasons) and `kept`, which is also returned. If the input was restored
    from an `archive`, files are reported by their archived names. Tasks write through Arrow file
    systems.
    """
    folders.check_no_overlap(spark, input_dir, output_dir, rejects_dir)
    records = rebalance_records(scan_files(spark, input_dir))
    records = materialize(
        _validate_records(archive.named(records) if archive else records)
    )
    failed_files = records.where("fault is not null").selectExpr(
        "file_path", "fault as reason"
    )
    write_table(failed_files, rejects_dir, "failed_files")

    classified = materialize(
        _with_chain_position(
            records.where("fault is null and flaw is null").drop("payload")
        )
    )
    reasons = classified.select(*_RECORD_KEY, "reason").union(
        records.select(*_RECORD_KEY, "flaw")
    )
    write_table(reasons.where("reason is not null"), rejects_dir, "left_out")

    accepted = classified.where("reason is null").select(
        *_RECORD_KEY, "block_hash", *_CHAIN_ORDER, "size"
    )
    accepted = running_totals(accepted, [], _CHAIN_ORDER, ends=col("size"))
    accepted = accepted.selectExpr(
        "* except (size, ends)", f"(ends - size) div {file_bytes} as file_no"
    )
    accepted = write_table(accepted, rejects_dir, "kept")
    _write_files(accepted, records, output_dir)
    return accepted


def linearize_block_files(
    spark: SparkSession, data_dir: str, file_bytes: int = 2**20
) -> DataFrame:
    """Rewrite the archived block files in chain order, then read back and list each record."""
    restored = restore_folder(read_table(spark, data_dir, "block_files"))
    output_dir = new_folder(spark, "linear")
    rejects_dir = new_folder(spark, "rejects")
    accepted = run_linearization(
        spark, restored.path, output_dir, rejects_dir, file_bytes, restored
    )

    header = header_fields(substring("payload", 1, HEADER_BYTES))
    written = read_block_records(scan_files(spark, output_dir, ".dat")).select(
        header["block_hash"].alias("block_hash"),
        regexp_substr("file_path", lit(r"\d+")).cast("bigint").alias("file_no"),
        "byte_offset",
        sha2("payload", 256).alias("payload_sha256"),
    )
    return accepted.select("block_hash", *_CHAIN_ORDER).join(
        written, "block_hash", "right"
    )


def _validate_records(records: DataFrame) -> DataFrame:
    checked = with_commitment_checks(
        decode_blocks(records, "payload", keep_source=True)
    )
    has_valid_pow = meets_target(col("block_hash"), col("bits"))
    return checked.withColumn("meets_target", has_valid_pow).selectExpr(
        *_RECORD_KEY,
        "fault",
        "payload",
        "block_hash",
        "prev_block_hash",
        "bits",
        f"bigint(length(payload)) + {PREFIX_BYTES} as size",
        f"if(fault is null, {_REJECT_REASON_SQL}, null) as flaw",
    )


def _with_chain_position(valid_records: DataFrame) -> DataFrame:
    """Add each record's chain position and its exclusion `reason`, if any."""
    first_occurrences = valid_records.groupBy("block_hash").agg(
        F.min(struct(*_RECORD_KEY)).alias("first")
    )
    chains = resolve_best_chain_from_headers(
        valid_records.select("block_hash", "prev_block_hash", "bits").distinct()
    )
    blocks = first_occurrences.join(
        chains.select("block_hash", *_CHAIN_ORDER, "on_best"), "block_hash"
    )
    is_duplicate = struct(*_RECORD_KEY) != col("first")
    reason = when(is_duplicate, "repeated").when(~col("on_best"), "stale")
    return skew_join(valid_records, blocks, "block_hash").withColumn("reason", reason)


def _write_files(accepted: DataFrame, records: DataFrame, output_dir: str) -> None:
    with_counts = accepted.withColumn(
        "n_records", count("*").over(Window.partitionBy("file_no"))
    )
    blocks = records.select(*_RECORD_KEY, "payload").join(with_counts, _RECORD_KEY)
    sorted_blocks = blocks.repartition("file_no").sortWithinPartitions(
        "file_no", *_CHAIN_ORDER
    )
    rows = sorted_blocks.select("file_no", "n_records", "payload")
    with publishing_anew(accepted.sparkSession, output_dir) as sink:
        materialize(
            rows.mapInArrow(partial(_write_records, sink=sink), "file_no bigint")
        )


def _write_records(
    batches: Iterator[pa.RecordBatch], sink: FileSink
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (file_no, n_remaining), records in groupby(rows, key=lambda row: row[:2]):
        with sink.create(f"blk{file_no:05d}.dat") as file:
            for *_, payload in records:
                file.write(MAGIC + len(payload).to_bytes(4, "little") + payload)
                n_remaining -= 1
            if n_remaining:
                raise EOFError(f"The records of file {file_no} broke off.")
        yield pa.record_batch({"file_no": [file_no]})
