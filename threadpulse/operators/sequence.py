"""Row positions and sliding row windows over long, possibly skewed series.

A window partitioned by series puts a whole series in one task.  Here rows
are first numbered inside (series, bucket) pieces, where the bucket is a
coarse function of the ordering key; per-bucket counts (a small table) give
each bucket's offset, so every row gets its exact position in its series.
Sliding windows then run over fixed-size chunks of positions, each chunk
carrying a copy of the last rows of the chunk before it, so a chunk sees
every row its frames need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = "_pos"
CHUNK_ROWS = 100_000


def with_position(df: DataFrame, series_cols: Sequence[str], order_cols: Sequence[Column],
                  bucket: Column) -> DataFrame:
    """Adds ``_pos``: the 0-based position of each row in its series.

    ``bucket`` must not decrease along ``order_cols`` (for example the leading
    order key divided by a constant), and ``order_cols`` must order rows
    totally within a series.
    """
    keyed = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*series_cols, "_bucket").orderBy(*order_cols)
    keyed = keyed.withColumn("_local", F.row_number().over(in_bucket) - 1)
    counts = keyed.groupBy(*series_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*series_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    return (keyed.join(offsets.drop("_n"), [*series_cols, "_bucket"])
            .withColumn(POSITION, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


def with_halo_chunks(df: DataFrame, rows_before: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Assigns each positioned row to its chunk and copies the last
    ``rows_before`` rows of every chunk into the next one (``_halo`` true)."""
    if rows_before > chunk_rows:
        raise ValueError("a chunk must be at least as long as the frame")
    own = df.withColumn("_chunk", F.floor(F.col(POSITION) / chunk_rows)).withColumn(
        "_halo", F.lit(False))
    copies = (df.filter(F.pmod(F.col(POSITION), F.lit(chunk_rows)) >= chunk_rows - rows_before)
              .withColumn("_chunk", F.floor(F.col(POSITION) / chunk_rows) + 1)
              .withColumn("_halo", F.lit(True)))
    return own.unionByName(copies)


def sliding_rows(df: DataFrame, series_cols: Sequence[str], rows: int,
                 aggregates: dict[str, Column], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For each positioned row, ``aggregates`` over it and the ``rows - 1``
    rows before it in its series; halo copies are dropped from the result."""
    chunked = with_halo_chunks(df, rows - 1, chunk_rows)
    frame = (Window.partitionBy(*series_cols, "_chunk").orderBy(POSITION)
             .rowsBetween(-(rows - 1), 0))
    out = chunked.select("*", *[agg.over(frame).alias(name) for name, agg in aggregates.items()])
    return out.filter(~F.col("_halo")).drop("_chunk", "_halo")
