"""Read and write folders of text files, with LF as the only line separator."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.labels import LABELS
from ledgerloom.session import changed_settings
from ledgerloom.storage.folders import NO_CHECKSUM_OPTIONS, is_empty_or_output

# Hashes and signatures compress poorly, so higher levels cost several times more for little gain.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "zlib.compress.level": "BEST_SPEED",
}


def write_lines(
    lines: DataFrame,
    folder: str,
    *partition_by: str,
    compression: str = "none",
    lines_per_file: int | None = None,
) -> None:
    """Overwrite a folder with the single text column of `lines`, partitioned by `partition_by`.

    Raises `FileExistsError` if the folder is neither empty nor the output of a previous run.
    """
    if not is_empty_or_output(lines.sparkSession, folder):
        raise FileExistsError(
            f"{folder} is not the output of an earlier run, so it is left alone."
        )
    writer = lines.write.mode("overwrite").options(
        **_WRITE_OPTIONS, **NO_CHECKSUM_OPTIONS
    )
    if lines_per_file:
        writer = writer.option("maxRecordsPerFile", lines_per_file)
    writer.partitionBy(*partition_by).text(
        folder, compression=compression, lineSep="\n"
    )


def read_lines(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively read all lines under the folders into a `line_text` column."""
    lines = spark.read.text(list(folders), lineSep="\n", recursiveFileLookup=True)
    return lines.withColumnRenamed("value", "line_text")


def write_graph(documents: DataFrame, folder: str) -> None:
    """Overwrite a folder with JSON lines, partitioned into `label=<label>` subfolders."""
    # Allow one concurrent writer per label so that tasks can skip sorting their documents.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(LABELS) + 1)}
    with changed_settings(documents.sparkSession, writer_conf):
        write_lines(documents.select("document", "label"), folder, "label")


def read_json_lines(spark: SparkSession, schema: str, *folders: str) -> DataFrame:
    """Recursively read all JSON lines under the folders, keeping the fields in `schema`."""
    return spark.read.json(list(folders), schema, recursiveFileLookup=True)
