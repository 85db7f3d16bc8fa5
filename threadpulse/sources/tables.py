"""Readers of the stored raw tables and of the comment export as CSV.

Every raw comment field is a string bound by its header name, so readers
select the fifteen fields by name and never by position.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The fifteen fields of a comment record, as named in the export header and in
# the JSON messages of the topic.
WIRE_FIELDS = (
    "approveDate", "articleID", "articleWordCount", "commentID", "commentType",
    "createDate", "depth", "editorsSelection", "inReplyTo",
    "parentUserDisplayName", "recommendations", "sectionName",
    "userDisplayName", "userID", "userLocation",
)

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in WIRE_FIELDS])

FEED_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def table_file(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(table_file(folder, name))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The comment export as fifteen string columns, bound by name."""
    return read_table(spark, folder, "comment_archive").select(*WIRE_FIELDS)


def read_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """The comment export as a CSV file with a header row.

    Columns bind by header name; values stay strings, quoted fields may hold
    commas, quotes and line breaks.  A quoted empty field reads as an empty
    string and an unquoted empty field as NULL.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("nullValue", "\u0000").option("emptyValue", "")
           .option("escape", '"').option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(*WIRE_FIELDS)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The comment topic as stored messages (partition, offset, time, value)."""
    return read_table(spark, folder, "comment_feed").select(*FEED_SCHEMA.names)


def single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    A streaming file source needs a folder or a pattern; a single file is
    addressed with a one-file pattern on its last character.
    """
    path = path.rstrip("/")
    if os.path.isdir(path) or not path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_feed_files(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The comment topic as a stream over Parquet message files.

    ``path`` is a folder of message files, a glob, or a single file.  Files
    are taken in modification order, each once; the checkpoint of the query
    records which files were read.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(single_file_glob(path))


def stream_feed_kafka(spark: SparkSession, bootstrap_servers: str,
                      topic: str = "comments",
                      starting_offsets: str = "earliest") -> DataFrame:
    """The comment topic read from a Kafka broker.

    Needs the Kafka connector on the class path.  The result has the same
    columns as the stored messages.
    """
    from pyspark.sql import functions as F

    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", "true")
           .load())
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"),
    )


def read_metric_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw poller files as ``file, line_no, line`` rows.

    ``path`` names the files (a folder of ``RUN/METRICraw.txt`` files or a
    glob).  ``file`` is the run folder and file name; lines are numbered from
    1 within each file.  Each file is one run's series of one metric, so a
    file is read whole by one task.
    """
    from pyspark.sql import functions as F

    whole = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    named = whole.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("file"),
        F.split(F.col("value"), "\n", -1).alias("_lines"))
    numbered = named.select("file", (F.size("_lines") - 1).alias("_last"),
                            F.posexplode("_lines").alias("_i", "line"))
    # A final newline ends the last line rather than starting an empty one.
    return (numbered.filter(~((F.col("_i") == F.col("_last")) & (F.col("line") == "")))
            .select("file", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line"))
