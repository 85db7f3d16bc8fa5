"""Bounded pieces of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Has Spark hand at most 8 MB at a time to Python, in all later jobs of the session.

    Spark builds a batch outside its heap, in buffers that double as they grow;
    with long texts and its default of 64 MB they take much of an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``size`` bytes.

    Runs are copied, so that a batch can go before the next one is read, whatever
    the caller still holds.  Memory that Arrow keeps is given back at the end.
    """
    while (batch := next(batches, None)) is not None:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, size))
        for start in range(0, batch.num_rows, rows):
            yield batch.take(pa.array(range(start, min(start + rows, batch.num_rows))))
        del batch
    pa.default_memory_pool().release_unused()
