"""Run one corpus query over a data folder and save its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerloom.catalog import get_module_queries
from ledgerloom.llm import queries
from ledgerloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, creating a Spark session if none is provided."""
    queries_by_name = get_module_queries(queries)
    parser = ArgumentParser(prog="ledgerloom.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    queries_by_name[args.query](spark or build_session(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
