"""The live job: one read of the topic feeding every ranking and profile.

The topic is parsed once into the message table; each output is its own
checkpointed query over that table and writes one message per closed period to
its own folder (its topic), so outputs fail, restart and catch up independently.
``streaming.sinks.start_publish_kafka`` forwards such a folder to a broker.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse.functions.periods import period_start
from threadpulse.operators.filters import DIRECT_TYPE
from threadpulse.operators.ranking import ordered_list
from threadpulse.streaming import activity, threads
from threadpulse.streaming.ingest import apply_trigger, run_to_end, stream_feed_comments
from threadpulse.streaming.sinks import read_appended


@dataclass(frozen=True)
class Output:
    """One output of the live job: a question and its period."""
    query: str
    period: str
    name: str


LIVE_OUTPUTS = (
    Output("query1", "hour", "top_articles_hour"),
    Output("query1", "day", "top_articles_day"),
    Output("query1", "thursday_week", "top_articles_week"),
    Output("query2", "day", "slot_profile_day"),
    Output("query2", "monday_week", "slot_profile_week"),
    Output("query2", "month", "slot_profile_month"),
    Output("query3", "month", "top_users_month"),
)

# How each output's period is named in the published messages.
PERIOD_LABELS = {"hour": "hour", "day": "day", "thursday_week": "week",
                 "monday_week": "week", "month": "month"}


MESSAGE_SCHEMA = "query string, period string, window_start timestamp, value string"

# Per question: the column that orders a period's list, and its id and count.
LIST_COLUMNS = {"query1": ("pos", "article_id", "n_comments"),
                "query2": ("slot", "slot", "n_comments"),
                "query3": ("pos", "user_id", "score")}


def period_messages(rows: DataFrame, out: Output) -> DataFrame:
    """One message per period with the period's whole list."""
    order_col, id_col, count_col = LIST_COLUMNS[out.query]
    listed = ordered_list(rows, ["window_start"], order_col, [id_col, count_col], "l")
    entries = F.transform("l", lambda e: F.struct(e[id_col].alias("id"),
                                                   e[count_col].alias("count")))
    return listed.select(
        F.lit(out.query).alias("query"), F.lit(PERIOD_LABELS[out.period]).alias("period"),
        "window_start",
        F.to_json(F.struct(F.unix_millis("window_start").alias("time"),
                           entries.alias("list"))).alias("value"))


def start_live_outputs(spark: SparkSession, table_path: str, archive_comments: DataFrame,
                       work_root: str, trigger: str | None = "available"
                       ) -> list[StreamingQuery]:
    """Starts one checkpointed query per output over the message table."""
    started = []
    for out in LIVE_OUTPUTS:
        comments = stream_feed_comments(spark, table_path)
        root = f"{work_root}/{out.name}"
        ckpt = f"{work_root}/_checkpoints/{out.name}"
        shape = partial(period_messages, out=out)
        if out.query == "query1":
            q = activity.start_closed_article_ranks(comments, out.period, root, ckpt,
                                                    trigger=trigger, shape=shape)
        elif out.query == "query2":
            q = activity.start_closed_slot_counts(comments, out.period, root, ckpt,
                                                  trigger=trigger, shape=shape)
        else:
            q = threads.start_top_users(comments, archive_comments, out.period, root, ckpt,
                                        mode="closed", trigger=trigger, shape=shape)
        started.append(q)
    return started


def run_live_outputs(spark: SparkSession, table_path: str, archive_comments: DataFrame,
                     work_root: str) -> None:
    """Runs every output over the available input and waits for all of them."""
    for q in start_live_outputs(spark, table_path, archive_comments, work_root):
        run_to_end(q)


def read_live_outputs(spark: SparkSession, work_root: str) -> DataFrame:
    """All published messages: ``query, period, window_start, value``."""
    columns = ["query", "period", "window_start", "value"]
    # The user ranking keeps its messages beside its parent index.
    folders = [f"{work_root}/{out.name}" + ("/ranks" if out.query == "query3" else "")
               for out in LIVE_OUTPUTS]
    return reduce(DataFrame.unionByName,
                  (read_appended(spark, folder, columns, MESSAGE_SCHEMA) for folder in folders))


# ---------------------------------------------------------------------------
# Late rows


def run_period_totals(comments: DataFrame, work_root: str, delay: str = activity.DELAY) -> None:
    """Counts the comments of each period on the stream, for every kind of period
    that the live job uses."""
    started = [activity.start_period_totals(comments, period, f"{work_root}/{period}",
                                            f"{work_root}/_checkpoints/{period}", delay)
               for period in PERIOD_LABELS]
    for q in started:
        run_to_end(q)


def late_rows(arrived: DataFrame, work_root: str) -> DataFrame:
    """Holds what the stream counted against all comments that arrived.

    One row per output and period: ``query, period, window_start``, the rows
    that ``arrived`` for it, and ``late_rows``, those among them that the stream
    left out because the period had closed.
    """
    frames = []
    for out in LIVE_OUTPUTS:
        counted = activity.read_period_totals(arrived.sparkSession, f"{work_root}/{out.period}")
        rows, column = arrived.filter("ts is not null"), "n_comments"
        if out.query == "query2":
            rows, column = rows.filter(F.col("comment_type") == DIRECT_TYPE), "n_direct"
        totals = rows.groupBy(period_start(F.col("create_date"), out.period)
                              .alias("window_start")).agg(F.count(F.lit(1)).alias("arrived"))
        frames.append(totals.join(counted, "window_start", "left").select(
            F.lit(out.query).alias("query"), F.lit(PERIOD_LABELS[out.period]).alias("period"),
            "window_start", "arrived",
            (F.col("arrived") - F.coalesce(column, F.lit(0))).alias("late_rows")))
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------------------
# Stream-stream join of direct comments and their replies

OUTER_JOIN_SCHEMA = ("comment_id bigint, user_id bigint, day_start timestamp, "
                     "reply_id bigint, reply_user_id bigint")


def start_reply_outer_join(spark: SparkSession, table_path: str, out_path: str,
                           checkpoint: str, delay: str = "7 days",
                           trigger: str | None = "available") -> StreamingQuery:
    """Left-joins the stream of direct comments with the stream of user replies
    created on the same UTC day.

    Both sides carry a watermark and the join condition bounds the reply time
    to the comment's day, so state for a day is dropped once the watermark
    passes it; a comment without replies is emitted with NULL reply columns
    at that point.
    """
    direct = (stream_feed_comments(spark, table_path)
              .filter(F.col("comment_type") == DIRECT_TYPE)
              .select("comment_id", "user_id", F.col("ts").alias("c_ts"),
                      period_start(F.col("create_date"), "day").alias("day_start"))
              .withWatermark("c_ts", delay))
    replies = (stream_feed_comments(spark, table_path)
               .filter(F.col("comment_type") == "userReply")
               .select(F.col("comment_id").alias("reply_id"),
                       F.col("user_id").alias("reply_user_id"),
                       F.col("in_reply_to").alias("r_parent"),
                       F.col("ts").alias("r_ts"))
               .withWatermark("r_ts", delay))
    cond = ((direct.comment_id == replies.r_parent)
            & (replies.r_ts >= direct.day_start)
            & (replies.r_ts < direct.day_start + F.expr("INTERVAL 1 DAY"))
            & (replies.r_ts >= direct.c_ts - F.expr("INTERVAL 1 DAY"))
            & (replies.r_ts <= direct.c_ts + F.expr("INTERVAL 1 DAY")))
    joined = direct.join(replies, cond, "leftOuter").select(
        "comment_id", "user_id", "day_start", "reply_id", "reply_user_id")
    writer = (joined.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return apply_trigger(writer, trigger).start()


# ---------------------------------------------------------------------------
# Console view of the running user rankings


# A ranking has ten rows per period; the console prints them all.
ALL_ROWS = 2_000_000_000


def start_console_rankings(spark: SparkSession, ranks_root: str, checkpoint: str,
                           trigger: str | None = "available",
                           rows: int = ALL_ROWS) -> StreamingQuery:
    """Prints each new revision of the user rankings to the driver console."""
    schema = "window_start timestamp, pos bigint, user_id bigint, score double, batch_id bigint"
    revisions = spark.readStream.schema(schema).parquet(ranks_root)
    writer = (revisions.writeStream.format("console").option("truncate", False)
              .option("numRows", rows).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()

