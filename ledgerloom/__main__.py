"""CLI entry point for `python -m ledgerloom` and `spark-submit`."""

from ledgerloom.cli import main

main()
