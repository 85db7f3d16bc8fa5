"""Idempotent per-batch outputs and their current state.

Each micro-batch writes its rows under ``<root>/batch_id=<n>``; a retried
batch overwrites the same folder.  Appended outputs are read as the union of
all batch folders; revised outputs (changelogs) are read as the latest
revision of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int,
                partition_cols: Sequence[str] = ()) -> None:
    """Writes one micro-batch's rows; a retry of the same batch replaces them."""
    out = df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, BATCH_COL).parquet(root))


def path_exists(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All batch rows with their ``batch_id``, or None before the first batch."""
    if not path_exists(spark, root):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(root)
    except AnalysisException as err:
        # Only empty batches so far: nothing to infer a schema from.
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_appended(spark: SparkSession, root: str, columns: Sequence[str],
                  schema: str) -> DataFrame:
    """Union of all batches of an appended output."""
    df = read_batches(spark, root, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*columns)


def latest_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Per key, the row of the greatest batch id (one row per key)."""
    w = Window.partitionBy(*key_cols).orderBy(F.col(BATCH_COL).desc())
    return (df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .drop("_r"))


def latest_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group, all rows of the greatest batch id that wrote the group.

    A revision of a group (a period's whole ranking) replaces the previous
    one, so no stale row of an older revision survives.
    """
    last = df.groupBy(*group_cols).agg(F.max(BATCH_COL).alias("_last"))
    return (df.join(last, list(group_cols))
            .filter(F.col(BATCH_COL) == F.col("_last")).drop("_last"))


def read_latest(spark: SparkSession, root: str, key_cols: Sequence[str],
                columns: Sequence[str], schema: str,
                whole_groups: bool = False) -> DataFrame:
    """Current state of a revised output."""
    df = read_batches(spark, root, f"{schema}, {BATCH_COL} bigint")
    if df is None:
        return spark.createDataFrame([], schema)
    current = latest_groups(df, key_cols) if whole_groups else latest_rows(df, key_cols)
    return current.select(*columns)


def start_publish_kafka(spark: SparkSession, out_root: str, schema: str, value: Column,
                        bootstrap_servers: str, topic: str, checkpoint: str,
                        key: Column | None = None, trigger: str | None = "available"):
    """Streams the rows of an output folder to a Kafka topic as they appear.

    ``value`` (and ``key``) are column expressions over the output's columns;
    they are sent as their string form unless already binary.  Delivery is
    at least once, as Kafka's sink provides; consumers key on the period.
    Needs the Kafka connector on the class path.
    """
    from threadpulse.streaming.ingest import apply_trigger

    rows = spark.readStream.schema(schema).parquet(out_root)
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.insert(0, key.cast("string").alias("key"))
    writer = (rows.select(*cols).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()
