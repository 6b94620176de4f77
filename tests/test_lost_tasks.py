"""Check that job results are unchanged when each file-publishing task is killed once.

This requires a Spark session with task retries enabled, so the jobs run in a subprocess.
"""

import os
import subprocess
import sys
from contextlib import contextmanager
from pathlib import Path

from pyspark import TaskContext

from ledgerloom.session import build_session
from ledgerloom.storage.staging import FileSink
from tests import test_raw_stages


def test_task_retries_do_not_lose_or_duplicate_data(awkward_dir, tmp_path):
    command = [sys.executable, "-m", __name__, awkward_dir, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True, timeout=600)
    assert {"shards", "graph", "linear"} <= {
        marker.name for marker in tmp_path.iterdir()
    }


def run_with_task_failures(data_dir, marker_dir):
    original_create = FileSink.create

    @contextmanager
    def create_and_crash_on_first_attempt(sink, name):
        with original_create(sink, name) as file:
            yield file
            if TaskContext.get().attemptNumber() == 0:
                Path(marker_dir, Path(sink.folder_uri).name.partition("-")[0]).touch()
                file.flush()
                os._exit(1)

    FileSink.create = create_and_crash_on_first_attempt
    settings = {"spark.sql.shuffle.partitions": "2", "spark.log.level": "OFF"}
    spark = build_session("local[2, 3]", settings)
    test_raw_stages.test_extract_blocks(spark, data_dir)
    test_raw_stages.test_build_from_manifest(spark, data_dir)
    test_raw_stages.test_linearize_block_files(spark, data_dir)


if __name__ == "__main__":
    run_with_task_failures(*sys.argv[1:])
