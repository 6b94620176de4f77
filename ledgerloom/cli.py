"""Convert Bitcoin block files into tables and a property graph, and run reports on them."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import extracts
from ledgerloom.catalog import discover_queries
from ledgerloom.graph import wallets
from ledgerloom.labels import GRAPH_NAME, LABELS
from ledgerloom.operators.documents import GraphFormat
from ledgerloom.plans import (
    address_backfill,
    address_book,
    bulk_export,
    chain_tables,
    extraction,
    graph_audit,
    graph_build,
    graph_files,
    graph_import,
    graph_upkeep,
    linearization,
    manifest_build,
    shard_graph,
    shard_repair,
    summary_export,
)
from ledgerloom.session import build_session
from ledgerloom.sources.files import Folder, scan_files
from ledgerloom.sources.shards import SHARD_PREFIX, SHARD_SUFFIX, decompress_shards
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.sources.text_lines import scan_lines
from ledgerloom.storage.folders import check_no_overlap
from ledgerloom.streaming import (
    address_watch,
    block_store,
    chain_monitor,
    coins,
    shard_ingest,
)
from ledgerloom.streaming.feeds import read_table_stream
from ledgerloom.streaming.folder_job import FILES_PER_BATCH
from ledgerloom.streaming.job import StreamConfig

# Streaming views that depend only on input streams, with the source table of each stream.
_VIEWS = {
    "hourly-volume": (chain_monitor.HourlyVolume, ["parsed_blocks"]),
    "chain-tips": (chain_monitor.ChainTips, ["graph_blocks"]),
    "address-balances": (coins.AddressBalances, ["graph_txouts", "graph_spends"]),
    "address-sessions": (address_watch.AddressSessions, ["parsed_blocks"]),
    "quick-respends": (coins.QuickRespends, ["parsed_blocks"]),
    "unspent-outputs": (coins.UnspentOutputs, ["parsed_blocks"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
    else:
        args.run(spark or build_session(), args)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Split block files into gzipped hex shards."""
    extraction.run_extraction(spark, args.input, args.output, args.errors, args.shards)


def _dispatch(spark: SparkSession, args: Namespace) -> None:
    """Write a manifest of the shards in a bucket."""
    listing = Folder(spark, args.bucket).listing()
    n_shards = extraction.write_manifest(listing, args.manifest, args.prefix)
    print(f"{n_shards} shards sent")


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build graph files from hex shards."""
    graph_format = GraphFormat(args.graph_name, args.previous_edges, args.origin)
    paths = args.shards, args.output, args.rejects
    if args.manifest:
        manifest_build.run_manifest_build(spark, args.manifest, *paths, graph_format)
    else:
        graph_build.run_graph_build(spark, *paths, graph_format)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair shards in place if they are uncompressed or have whitespace around their lines."""
    shard_repair.run_shard_repair(spark, args.shards).groupBy("outcome").count().show()


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Verify graph files against their commit log, and write a manifest of shards to rebuild."""
    files = shard_graph.ShardGraph(spark, args.graph_files, args.records).read_back()
    corrupt_shards = files.where("not is_intact").selectExpr(
        "file_path", "bigint(null) as file_size"
    )
    n_shards = extraction.write_manifest(
        corrupt_shards.distinct(), args.manifest, prefix=""
    )
    print(f"{n_shards} shards damaged")


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Find incomplete blocks in graph files, and write a manifest of shards to rebuild."""
    paths = args.graph_files, args.report, args.manifest
    graph_audit.run_graph_audit(spark, *paths, args.prefix).groupBy(
        "redo"
    ).count().show()


def _retire(spark: SparkSession, args: Namespace) -> None:
    """Remove the graph files for the shards in a manifest, optionally filtered by label."""
    graph = shard_graph.ShardGraph(spark, args.graph_files, args.records)
    graph.retire(extraction.read_manifest(spark, args.manifest), args.label)


def _build_direct(spark: SparkSession, args: Namespace) -> None:
    """Build graph files directly from block files."""
    graph_format = GraphFormat(args.graph_name, args.previous_edges, origin=True)
    graph_build.run_direct_build(
        spark, args.input, args.output, args.errors, graph_format
    )


def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Export summary nodes from block files."""
    summary_export.run_summary_export(
        spark, args.input, args.output, args.errors, args.max_files
    )


def _linearize(spark: SparkSession, args: Namespace) -> None:
    """Rewrite block files with valid best-chain blocks, deduplicated and ordered by height."""
    linearization.run_linearization(
        spark, args.input, args.output, args.rejects, args.file_bytes
    )


def _parse(spark: SparkSession, args: Namespace) -> None:
    """Decode block files into a data directory's parsed blocks table."""
    chain_tables.write_parsed_blocks(scan_files(spark, args.input), args.data)


def _load_chain(spark: SparkSession, args: Namespace) -> None:
    """Decode hex shards into typed tables partitioned by month."""
    lines = decompress_shards(scan_files(spark, args.shards, SHARD_SUFFIX))
    chain_tables.write_chain_tables(lines, args.output)


def _load_graph(spark: SparkSession, args: Namespace) -> None:
    """Load graph files into one typed table per label."""
    graph_files.write_label_tables(_read_graph_lines(spark, args), args.output)


def _import_graph(spark: SparkSession, args: Namespace) -> None:
    """Import graph files as a data directory's stored graph."""
    graph_import.write_stored_graph(_read_graph_lines(spark, args), args.data)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact graph files, removing duplicate elements."""
    check_no_overlap(spark, args.graph_files, args.output)
    graph_files.write_compacted(_read_graph_lines(spark, args), args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Write a stored graph from parsed blocks, optionally merged with an existing graph."""
    graph_upkeep.write_merged_graph(
        _read_parsed_blocks(spark, args), args.onto, args.output
    )


def _index_inputs(spark: SparkSession, args: Namespace) -> None:
    """Store the transaction input order from parsed blocks, as required for coin tracing."""
    graph_upkeep.write_input_order(_read_parsed_blocks(spark, args), args.data)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Copy stored outputs and spends, backfilling addresses for P2SH and witness scripts."""
    backfilled = address_backfill.write_backfilled_graph(spark, args.data, args.output)
    backfilled.groupBy("kind").count().show()


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Copy a stored graph, excluding stale forks."""
    graph_upkeep.write_without_forks(spark, args.data, args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a stored graph as CSV files for bulk import."""
    bulk_export.run_bulk_export(spark, args.data, args.output)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Sample complete transactions into a smaller stored graph."""
    extracts.write_sample(spark, args.data, args.output, args.one_in)


def _cases(spark: SparkSession, args: Namespace) -> None:
    """Extract the subgraph for each case on the watchlist."""
    extracts.write_case_graphs(spark, args.data, args.output)


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap an address, wallet or UTXO table from a stored graph."""
    graph = StoredGraph(spark, args.data)
    if args.table == "addresses":
        address_book.AddressBook(spark, args.folder).seed(graph)
    elif args.table == "wallets":
        wallets.WalletTable(spark, args.folder).update(
            wallets.get_stored_signers(graph)
        )
    else:
        coins.UnspentOutputs(spark, args.folder).seed(graph)


def _upsert_addresses(spark: SparkSession, args: Namespace) -> None:
    """Upsert addresses from parsed blocks into an address table."""
    address_book.AddressBook(spark, args.folder).upsert(
        _read_parsed_blocks(spark, args)
    )


def _update_wallets(spark: SparkSession, args: Namespace) -> None:
    """Update a wallet table with the signers in parsed blocks."""
    signers = wallets.extract_block_signers(_read_parsed_blocks(spark, args))
    wallets.WalletTable(spark, args.folder).update(signers)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Build graph files from shards as they arrive."""
    graph_format = GraphFormat(args.graph_name, args.previous_edges, args.origin)
    job = shard_ingest.ShardIngest(
        spark, args.shards, args.output, args.progress, graph_format
    )
    job.follow(args.files_per_batch, StreamConfig(args.every)).awaitTermination()


def _store_blocks(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and store blocks from incoming block files."""
    job = block_store.BlockStore(spark, args.input, args.folder)
    job.follow(args.files_per_batch, StreamConfig(args.every)).awaitTermination()


def _alert(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts for watchlist addresses in a stream of parsed blocks."""
    blocks = read_table_stream(spark, args.feed, "parsed_blocks", args.files_per_batch)
    job = address_watch.WatchlistAlerts(
        spark, args.folder, spark.read.parquet(args.watchlist)
    )
    job.start(blocks, pace=StreamConfig(args.every)).awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view from directories of incoming Parquet files."""
    view_cls, tables = _VIEWS[args.view]
    if len(args.feeds) != len(tables):
        raise SystemExit(f"{args.view} needs one feed each of: {', '.join(tables)}")
    streams = [
        read_table_stream(spark, *source, args.files_per_batch)
        for source in zip(args.feeds, tables)
    ]
    view_cls(spark, args.folder).start(
        *streams, pace=StreamConfig(args.every)
    ).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a data directory, and show or save its result."""
    _save_or_show(discover_queries()[args.name](spark, args.data), args)


def _view(spark: SparkSession, args: Namespace) -> None:
    """Show or save the current state of a streaming view."""
    view_cls, _ = _VIEWS[args.view]
    _save_or_show(view_cls(spark, args.folder).read(), args)


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _read_graph_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.records:
        return shard_graph.ShardGraph(spark, args.graph_files, args.records).lines()
    return scan_lines(spark, args.graph_files)


def _read_parsed_blocks(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["parsed_blocks"]).parquet(args.blocks)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser(
        "list", help="List the queries that the report command can run."
    )

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    report_parser = add_command("report", _report, "data")
    report_parser.add_argument("name", choices=discover_queries(), metavar="name")
    view_parser = add_command("view", _view)
    view_parser.add_argument("view", choices=_VIEWS)
    view_parser.add_argument("folder")
    for command_parser in (report_parser, view_parser):
        command_parser.add_argument(
            "--save", help="a new folder to write the result to as Parquet"
        )

    extract_parser = add_command("extract", _extract, "input", "output", "errors")
    extract_parser.add_argument("--shards", type=int, default=extraction.DEFAULT_SHARDS)
    dispatch_parser = add_command("dispatch", _dispatch, "bucket", "manifest")
    dispatch_parser.add_argument("--prefix", default=SHARD_PREFIX)
    build_parser = add_command("build", _build, "shards", "output", "rejects")
    ingest_parser = add_command("ingest", _ingest, "shards", "output", "progress")
    for command_parser in (build_parser, ingest_parser):
        command_parser.add_argument(
            "--origin", action="store_true", help="name its shard in each document"
        )
    build_parser.add_argument(
        "--manifest", help="build just these shards of the bucket, keep the rest"
    )
    add_command("repair", _repair, "shards")
    add_command("verify", _verify, "graph_files", "records", "manifest")
    audit_parser = add_command("audit", _audit, "graph_files", "report", "manifest")
    audit_parser.add_argument(
        "--prefix", default="", help="where the label folders lie, like epgm/"
    )
    retire_parser = add_command("retire", _retire, "graph_files", "records", "manifest")
    retire_parser.add_argument("--label", action="append", choices=LABELS)
    direct_parser = add_command(
        "build-direct", _build_direct, "input", "output", "errors"
    )
    for command_parser in (build_parser, ingest_parser, direct_parser):
        command_parser.add_argument("--graph-name", default=GRAPH_NAME)
        command_parser.add_argument(
            "--previous-edges", action="store_true", help="link blocks to parents"
        )
    summarise_parser = add_command("summarise", _summarise, "input", "output", "errors")
    summarise_parser.add_argument(
        "--max-files", type=int, default=summary_export.DEFAULT_NUM_FILES
    )
    linearize_parser = add_command(
        "linearize", _linearize, "input", "output", "rejects"
    )
    linearize_parser.add_argument(
        "--file-bytes", type=int, default=linearization.NODE_FILE_BYTES
    )

    add_command("parse", _parse, "input", "data")
    add_command("load-chain", _load_chain, "shards", "output")
    for command_parser in (
        add_command("load-graph", _load_graph, "graph_files", "output"),
        add_command("import-graph", _import_graph, "graph_files", "data"),
        add_command("compact", _compact, "graph_files", "output"),
    ):
        command_parser.add_argument(
            "--records", help="read only the files that the ledger there commits"
        )
    merge_parser = add_command("merge", _merge, "blocks", "output")
    merge_parser.add_argument("--onto", help="the data folder of the graph so far")
    add_command("index-inputs", _index_inputs, "blocks", "data")
    add_command("backfill-addresses", _backfill, "data", "output")
    add_command("rollback", _rollback, "data", "output")
    add_command("export", _export, "data", "output")
    sample_parser = add_command("sample", _sample, "data", "output")
    sample_parser.add_argument("--one-in", type=int, default=extracts.SAMPLE_ONE_IN)
    add_command("cases", _cases, "data", "output")
    seed_parser = add_command("seed", _seed)
    seed_parser.add_argument(
        "table", choices=["addresses", "wallets", "unspent-outputs"]
    )
    seed_parser.add_argument("data")
    seed_parser.add_argument("folder")
    add_command("upsert-addresses", _upsert_addresses, "blocks", "folder")
    add_command("update-wallets", _update_wallets, "blocks", "folder")

    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("view", choices=_VIEWS)
    follow_parser.add_argument("feeds", nargs="+")
    follow_parser.add_argument("folder")
    for command_parser in (
        follow_parser,
        ingest_parser,
        add_command("store-blocks", _store_blocks, "input", "folder"),
        add_command("alert", _alert, "feed", "watchlist", "folder"),
    ):
        command_parser.add_argument(
            "--files-per-batch", type=int, default=FILES_PER_BATCH
        )
        command_parser.add_argument(
            "--every", help="keep running with this interval, like '1 minute'"
        )
    return parser
