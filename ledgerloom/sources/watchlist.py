"""Read the watchlist of addresses monitored by analysts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import read_table


def read_watchlist_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct `case_name, address` pairs in the watchlist."""
    entries = read_table(spark, data_dir, "watchlist").where("address is not null")
    return entries.select("case_name", "address").distinct()


def read_watchlist_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct `address` values in the watchlist."""
    return read_watchlist_cases(spark, data_dir).select("address").distinct()
