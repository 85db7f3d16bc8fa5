"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.session import fresh_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it
    back, so that later steps neither recompute it nor depend on the executors
    that made it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with a different number ``_row`` in each row.

    Where all rows have different ids, these are the numbers, and no text is
    written; ``documents`` is computed again by each step that reads it.
    Otherwise rows are counted and stored, since their order may change.
    """
    if dict(documents.dtypes)["doc_id"] in ("int", "bigint"):
        rows, ids = documents.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
        if rows == ids:
            return documents.withColumn("_row", F.col("doc_id").cast("bigint"))
    return stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
