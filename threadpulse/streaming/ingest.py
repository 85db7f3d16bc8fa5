"""Reading the comment topic once into a table of parsed messages.

Every message is parsed and validated once and written to a file-sink table
partitioned by ``accepted``: accepted messages carry the typed comment
columns, rejected ones their reason.  The file sink commits each micro-batch
in its metadata log, so the table holds every message exactly once across
stops, restarts and retries, and downstream streams read it as a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadpulse.operators.ingest import COMMENT_COLUMNS, FEED_POSITION, feed_outcomes
from threadpulse.sources.tables import FEED_SCHEMA

COMMENT_SCHEMA = T.StructType([
    T.StructField("approve_date", T.LongType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("article_word_count", T.LongType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("comment_type", T.StringType()),
    T.StructField("create_date", T.LongType()),
    T.StructField("depth", T.LongType()),
    T.StructField("editors_selection", T.BooleanType()),
    T.StructField("in_reply_to", T.LongType()),
    T.StructField("parent_user_display_name", T.StringType()),
    T.StructField("recommendations", T.LongType()),
    T.StructField("section_name", T.StringType()),
    T.StructField("user_display_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

OUTCOME_SCHEMA = T.StructType(
    COMMENT_SCHEMA.fields + FEED_SCHEMA.fields
    + [T.StructField("reason", T.StringType()), T.StructField("accepted", T.BooleanType())])

FEED_COMMENT_COLUMNS = COMMENT_COLUMNS + FEED_POSITION
REJECT_COLUMNS = tuple(FEED_SCHEMA.names) + ("reason",)


# Session setting naming the number of state partitions of new streaming
# queries; by default one per core of the cluster.
STATE_PARTITIONS_CONF = "threadpulse.streaming.statePartitions"


# With one stateful operator per query, Spark can hold late rows against the
# newest watermark instead of the one before it.
ONE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


class _StartableWithSettings:
    """A stream writer whose ``start`` fixes the settings of stateful operators.

    Spark records the number of shuffle partitions and the late-row rule in a
    query's checkpoint when the query first starts, and its state keeps them for
    life.  The session's partition number is meant for batch shuffles (and may
    be far too high or low for state), so both are set only while the query
    starts.
    """

    def __init__(self, writer):
        self._writer = writer

    def start(self, *args, **kwargs):
        spark = getattr(self._writer, "_spark", None) or SparkSession.active()
        partitions = spark.conf.get(STATE_PARTITIONS_CONF, None) or str(
            spark.sparkContext.defaultParallelism)
        wanted = {"spark.sql.shuffle.partitions": partitions} | ONE_WATERMARK
        previous = {name: spark.conf.get(name) for name in wanted}
        try:
            for name, value in wanted.items():
                spark.conf.set(name, value)
            return self._writer.start(*args, **kwargs)
        finally:
            for name, value in previous.items():
                spark.conf.set(name, value)


def apply_trigger(writer, trigger: str | None):
    """``available`` reads what is there and stops; otherwise a processing-time
    interval such as ``"10 seconds"``.  The returned writer's ``start`` sizes
    the query's state partitions (see ``STATE_PARTITIONS_CONF``)."""
    if trigger in (None, "available"):
        return _StartableWithSettings(writer.trigger(availableNow=True))
    return _StartableWithSettings(writer.trigger(processingTime=trigger))


def start_feed_ingest(messages: DataFrame, table_path: str, checkpoint: str,
                      trigger: str | None = "available") -> StreamingQuery:
    """Starts the query that parses the topic into the message table."""
    writer = (feed_outcomes(messages).writeStream.format("parquet")
              .partitionBy("accepted").option("compression", "zstd")
              .option("path", table_path)
              .option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Waits for a query with an ``availableNow`` trigger and surfaces errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_feed_comments(spark: SparkSession, table_path: str) -> DataFrame:
    """Accepted messages as typed comments with their broker position."""
    return (spark.read.schema(OUTCOME_SCHEMA).parquet(table_path)
            .filter(F.col("accepted")).select(*FEED_COMMENT_COLUMNS))


def read_feed_rejects(spark: SparkSession, table_path: str) -> DataFrame:
    """Rejected messages with their reason."""
    return (spark.read.schema(OUTCOME_SCHEMA).parquet(table_path)
            .filter(~F.col("accepted")).select(*REJECT_COLUMNS))


def stream_feed_comments(spark: SparkSession, table_path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted messages as a stream of typed comments."""
    reader = spark.readStream.schema(OUTCOME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(table_path).filter(F.col("accepted"))
            .select(*FEED_COMMENT_COLUMNS))
