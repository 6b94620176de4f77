"""Size-bounded Arrow batches that keep large blocks from exhausting Python worker memory."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ledgerloom.session import changed_settings

BATCH_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 200


def build_bounded_batches(
    rows: Iterable[tuple], schema: pa.Schema, largest_column: str
) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow batches of about `BATCH_BYTES`, estimated from `largest_column`."""
    column_index = schema.get_field_index(largest_column)
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += _ROW_OVERHEAD_BYTES + len(row[column_index] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))


def slice_batches(
    batches: Iterable[pa.RecordBatch], largest_column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `BATCH_BYTES`, estimated from `largest_column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[largest_column]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the batches Spark sends to Python workers to about `BATCH_BYTES`.

    The default allows up to 64 MB per batch in each of a task's concurrent workers.
    """
    return changed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )
