"""A graph whose files are partitioned by shard, so each shard can be rebuilt independently.

A single task decompresses and decodes a shard, renders its documents and publishes its files,
without a shuffle or an intermediate table. The *ledger* (a commit log) then commits the shard by
recording those files.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    nvl2,
    struct,
    to_json,
    when,
)

from ledgerloom.labels import LABELS
from ledgerloom.operators.decode import decode_blocks
from ledgerloom.operators.documents import GraphFormat, explode_block_documents
from ledgerloom.plans.decoded import rebalance_parts
from ledgerloom.sources.batches import limit_arrow_batch_size
from ledgerloom.sources.contents import map_file_contents
from ledgerloom.sources.files import Folder, Volume, repartition_by_size
from ledgerloom.sources.graph_lines import parse_elements
from ledgerloom.sources.text_lines import read_listed_lines
from ledgerloom.storage import folders
from ledgerloom.storage.batch_table import BatchTable, upsert_by
from ledgerloom.storage.shard_files import (
    FILE_STATS_FIELDS,
    REJECTED,
    FileStats,
    parse_folder_label,
    shard_files,
)
from ledgerloom.storage.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
    write_snapshot,
)

# Shards are built in parts of this many bytes of hex text.
PART_BYTES = 256 * 2**20

_ALL_LABELS = (*LABELS, REJECTED)
_BAD_LINE_COLUMNS = {
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
    "message": "string",
}
_LEDGER_SCHEMA = """
    file_path string, version string, status string, fault string,
    files array<struct<label string, name string, n_lines bigint, n_bytes bigint, crc32 bigint>>"""
_VERIFICATION_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "label": pa.string(),
        "name": pa.string(),
        "n_lines": pa.int64(),
        "n_bytes": pa.int64(),
        "is_intact": pa.bool_(),
    }
)
_CHUNK_BYTES = 2**20


class ShardGraph:
    """Graph files stored as `<output_dir>/<label>/<shard>.txt`, together with their metadata.

    `records_dir` holds the rejected lines and the ledger. The ledger marks a shard `open` before
    any of its files is modified, and `done` or `broken` once all are published. Read methods use
    only the files listed in the ledger, so the shards of an interrupted build are not visible and
    the build can simply be rerun. Only one build may run on a graph at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        records_dir: str,
        style: GraphFormat = GraphFormat(),
        part_bytes: int = PART_BYTES,
    ):
        self._spark = spark
        self._style = style
        self._part_bytes = part_bytes
        self._graph_dir, self._rejects_dir = self._tops = (
            output_dir,
            f"{records_dir}/bad_lines",
        )
        merge = upsert_by("file_path")
        self.ledger = BatchTable(
            spark, f"{records_dir}/ledger", _LEDGER_SCHEMA, merge, "file_path"
        )

    @scratch_scope()
    def build(self, bucket: Folder, shards: DataFrame, again: bool = True) -> None:
        """Overwrite the output of the given shards, leaving all other shards unchanged.

        `shards` must have one `file_path, file_size, version` row per shard. `version` is an
        arbitrary string that identifies in the ledger what was built. If `again` is false, shards
        already committed at the same version are skipped.
        """
        existing = self.ledger.matching(shards.select("file_path"), "status", "version")
        candidates = shards.select("file_path", "file_size", "version").join(
            existing.withColumnRenamed("version", "last_version"), "file_path", "left"
        )
        needs_build = lit(again) | expr(
            "status = 'open' or not version <=> last_version"
        )
        pending = write_snapshot(
            candidates.where(needs_build), n_known="count(status)", **Volume.METRICS
        )
        volume = Volume.of_metrics(pending.metrics)
        entries = pending.rows["file_path", "version"]
        if not volume.n_files:
            return

        def mark_open_and_truncate() -> None:
            self._record(entries.withColumn("status", lit("open")))
            if pending.metrics["n_known"]:
                previously_started = pending.rows.where("status is not null")
                writer.empty(previously_started, self._label_folders(_ALL_LABELS))

        def plan_build() -> DataFrame:
            lines = rebalance_parts(
                bucket.open(pending.rows, volume), volume, self._part_bytes
            )
            write_results = writer.write(self._rendered(lines))
            return write_results.groupBy("file_path").agg(
                expr("if(count(fault) = 0, 'done', 'broken') as status"),
                F.max("fault").alias("fault"),
                expr("sort_array(flatten(collect_list(files))) as files"),
            )

        with shard_files(self._spark, *self._tops) as writer:
            _, outcomes = run_concurrently(
                self._spark, [mark_open_and_truncate, plan_build]
            )
            with limit_arrow_batch_size(outcomes.sparkSession):
                self._record(outcomes.join(entries, "file_path"))

    @scratch_scope()
    def retire(self, shards: DataFrame, labels: Sequence[str] | None = None) -> None:
        """Remove the output of `shards`, matched by `file_path`, for `labels` (default: all).

        The files are first removed from the ledger and then truncated by tasks. The shards stay
        committed, so they are rebuilt only if they change or a manifest requests it.
        """
        labels = labels or _ALL_LABELS
        entries = materialize(self.ledger.lookup(shards.select("file_path")))
        retained_files = F.filter("files", lambda file: ~file["label"].isin(*labels))
        self._record(entries.withColumn("files", retained_files))
        with shard_files(self._spark, *self._tops) as writer:
            writer.empty(entries, self._label_folders(labels))

    def committed(self) -> DataFrame:
        """Return the ledger entries of shards whose status is `done` or `broken`."""
        return self.ledger.read().where("status != 'open'")

    def lines(self) -> DataFrame:
        """Return each document as `line_text`, with its shard's `file_path`."""
        lines = read_listed_lines(
            self._folder(self._graph_dir), self._listed(LABELS), "shard"
        )
        return lines.withColumnRenamed("shard", "file_path")

    def elements(self) -> DataFrame:
        """Return `file_path, label, id, src, dst` for every document."""
        return parse_elements(self.lines()).select(
            "file_path", "label", "id", "src", "dst"
        )

    def bad_lines(self) -> DataFrame:
        """Return the lines that failed to decode in their shard's latest build."""
        lines = read_listed_lines(
            self._folder(self._rejects_dir), self._listed([REJECTED]), "shard"
        )
        fields = from_json(
            "line_text", ", ".join(map(" ".join, _BAD_LINE_COLUMNS.items()))
        )
        return lines.select("shard", fields.alias("bad")).selectExpr(
            "shard as file_path", "bad.*"
        )

    def read_back(self) -> DataFrame:
        """Re-read each committed file; return `file_path, label, name, n_lines, n_bytes, is_intact`.

        A file is intact if its size and checksum match those reported by the task that wrote it.
        """
        listing = write_snapshot(self._listed(_ALL_LABELS), **Volume.METRICS)
        files = repartition_by_size(listing.rows, Volume.of_metrics(listing.metrics))
        graph_uri, rejects_uri = (
            folders.to_uri(self._spark, root) for root in self._tops
        )
        root_uri = when(col("label") == REJECTED, rejects_uri).otherwise(graph_uri)
        files = files.withColumn("location", array(root_uri, "file_path"))
        return map_file_contents(
            files,
            _verify_file,
            _VERIFICATION_SCHEMA,
            "name",
            ["shard", "label", *FILE_STATS_FIELDS],
        )

    def counts(self) -> DataFrame:
        """Return line counts as `file_path, label, elements`; failed shards get label `broken`."""
        labels = nvl2("fault", lit(["broken"]), lit(list(_ALL_LABELS)))
        zero_counts = self.committed().select("file_path", explode(labels), lit(0))
        line_counts = (
            self.read_back().select("file_path", "label", "n_lines").union(zero_counts)
        )
        return line_counts.groupBy("file_path", "label").agg(
            F.sum("n_lines").alias("elements")
        )

    def _rendered(self, lines: DataFrame) -> DataFrame:
        """Render each line as graph documents or a reject record, preserving line order."""
        bad_line = when(
            col("reason").isNotNull(), to_json(struct("file_path", *_BAD_LINE_COLUMNS))
        )
        blocks = decode_blocks(lines, "line_text").withColumn("bad_line", bad_line)
        rows = explode_block_documents(
            blocks, ["file_path", "part", "fault", "bad_line"], self._style
        )
        label = nvl2("bad_line", lit(REJECTED), "label")
        return rows.withColumns(
            {"label": label, "document": coalesce("document", "bad_line")}
        )

    def _record(self, entries: DataFrame) -> None:
        self.ledger.write(self.ledger.next_batch_id(), entries)

    def _folder(self, path: str) -> Folder:
        return Folder(self._spark, path, is_direct=True)

    def _label_folders(self, labels: Sequence[str]) -> list[str]:
        names = (
            name
            for root in self._tops
            for name in folders.list_entry_names(self._spark, root)
        )
        return [name for name in names if parse_folder_label(name) in labels]

    def _listed(self, labels: Sequence[str]) -> DataFrame:
        files = self.committed().selectExpr("file_path as shard", "inline(files)")
        matching = files.where(col("label").isin(*labels))
        return matching.selectExpr(
            "name as file_path", "n_bytes as file_size", "* except (name)"
        )


def _verify_file(
    name: str, file: pa.NativeFile | None, shard: str, label: str, *reported: int
) -> Iterator[tuple]:
    actual = FileStats()
    while file and (chunk := file.read_buffer(_CHUNK_BYTES)):
        actual.add(chunk)
    yield shard, label, name, actual.n_lines, actual.n_bytes, astuple(
        actual
    ) == reported
