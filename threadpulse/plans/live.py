"""Streaming queries over the comment topic.

Each plan streams the stored topic messages of ``folder`` through its job
until the available input is used up, in a fresh folder under the session's
checkpoint root, and returns the job's resulting table.  The jobs themselves
take any message stream (files or a broker) and any trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators.ingest import valid_comments
from threadpulse.session import fresh_dir, use_utc
from threadpulse.sources.tables import read_archive, stream_feed_files, table_file
from threadpulse.streaming import activity, ingest, live, threads
from threadpulse.streaming.ingest import run_to_end, stream_feed_comments

# Parents are remembered for 931,812 s of event time (see plans.batch).
PARENT_HORIZON_SECONDS = 931_812


def ingest_topic(spark: SparkSession, folder: str) -> str:
    """Reads ``folder``'s topic into a new message table and returns its path."""
    use_utc(spark)
    work = fresh_dir(spark, "messages")
    table = os.path.join(work, "table")
    messages = stream_feed_files(spark, table_file(folder, "comment_feed"))
    run_to_end(ingest.start_feed_ingest(messages, table, os.path.join(work, "_ck")))
    return table


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return valid_comments(read_archive(spark, folder))


def feed_to_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic into the message table; returns the typed comments with their position."""
    return ingest.read_feed_comments(spark, ingest_topic(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic into the message table; returns the rejected messages with their
    reason."""
    return ingest.read_feed_rejects(spark, ingest_topic(spark, folder))


def _closed_ranks(spark: SparkSession, folder: str, period: str, name: str) -> DataFrame:
    work = fresh_dir(spark, name)
    table = ingest_topic(spark, folder)
    out = os.path.join(work, "ranks")
    run_to_end(activity.start_closed_article_ranks(
        stream_feed_comments(spark, table), period, out, os.path.join(work, "_ck")))
    return activity.read_closed_ranks(spark, out)


def stream_top_articles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and emits each closed hour's three most-commented articles."""
    return _closed_ranks(spark, folder, "hour", "stream_top_articles_hourly")


def stream_top_articles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and emits each closed day's three most-commented articles."""
    return _closed_ranks(spark, folder, "day", "stream_top_articles_daily")


def stream_top_articles_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and emits each closed Thursday week's top three articles."""
    return _closed_ranks(spark, folder, "thursday_week", "stream_top_articles_weekly")


def _closed_slots(spark: SparkSession, folder: str, period: str, name: str) -> DataFrame:
    work = fresh_dir(spark, name)
    table = ingest_topic(spark, folder)
    out = os.path.join(work, "slots")
    run_to_end(activity.start_closed_slot_counts(
        stream_feed_comments(spark, table), period, out, os.path.join(work, "_ck")))
    return activity.read_closed_slots(spark, out)


def stream_slot_profile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and emits each closed day's slot profile."""
    return _closed_slots(spark, folder, "day", "stream_slot_profile_daily")


def stream_slot_profile_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and emits each closed Monday week's slot profile."""
    return _closed_slots(spark, folder, "monday_week", "stream_slot_profile_weekly")


def stream_slot_profile_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and keeps revised monthly slot counts, open months included."""
    work = fresh_dir(spark, "stream_slot_profile_monthly")
    table = ingest_topic(spark, folder)
    out = os.path.join(work, "slots")
    run_to_end(activity.start_revised_slot_counts(
        stream_feed_comments(spark, table), "month", out, os.path.join(work, "_ck")))
    return activity.read_revised_slots(spark, out)


def stream_running_top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and keeps each day's top three revised as comments arrive."""
    work = fresh_dir(spark, "stream_running_top_articles")
    table = ingest_topic(spark, folder)
    run_to_end(activity.start_running_article_ranks(
        stream_feed_comments(spark, table), work, os.path.join(work, "_ck")))
    return activity.read_running_ranks(spark, work)


def live_slot_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic, publishing every revision of a day's slot count as binary records;
    returns the final state."""
    work = fresh_dir(spark, "live_slot_changelog")
    table = ingest_topic(spark, folder)
    out = os.path.join(work, "changelog")
    run_to_end(activity.start_slot_changelog(
        stream_feed_comments(spark, table), out, os.path.join(work, "_ck")))
    return activity.read_slot_changelog_state(spark, out)


def _top_users(spark: SparkSession, folder: str, period: str, mode: str,
               name: str, horizon: int | None = None) -> DataFrame:
    work = fresh_dir(spark, name)
    table = ingest_topic(spark, folder)
    run_to_end(threads.start_top_users(
        stream_feed_comments(spark, table), _archive(spark, folder), period, work,
        os.path.join(work, "_ck"), mode=mode, horizon=horizon))
    if mode == "closed":
        return threads.read_closed_user_ranks(spark, work)
    return threads.read_revised_user_ranks(spark, work)


def stream_top_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and emits each closed day's top ten users, resolving parents from
    archive and stream."""
    return _top_users(spark, folder, "day", "closed", "stream_top_users_daily")


def stream_top_users_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and emits each closed Monday week's top ten users."""
    return _top_users(spark, folder, "monday_week", "closed", "stream_top_users_weekly")


def stream_top_users_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and keeps each month's top ten users revised, open months included."""
    return _top_users(spark, folder, "month", "update", "stream_top_users_monthly")


def stream_top_users_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Like the monthly ranking, but a reply credits only parents and roots at most 931,812
    seconds older than itself."""
    return _top_users(spark, folder, "month", "update", "stream_top_users_horizon",
                      PARENT_HORIZON_SECONDS)


def live_comment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The live job: one topic read feeding seven outputs, each in its own folder; returns all
    messages."""
    return published_stats(spark, ingest_topic(spark, folder), _archive(spark, folder))


def published_stats(spark: SparkSession, table: str, export: DataFrame) -> DataFrame:
    """Runs the live job over a message table and the typed export; returns all messages."""
    work = fresh_dir(spark, "live_comment_stats")
    live.run_live_outputs(spark, table, export, work)
    return live.read_live_outputs(spark, work)


def parent_index(spark: SparkSession, folder: str) -> DataFrame:
    """Maintains the expiring index of possible parents from archive and stream; returns its
    state."""
    work = fresh_dir(spark, "parent_index")
    table = ingest_topic(spark, folder)
    index_root = os.path.join(work, "index")
    run_to_end(threads.start_parent_index(
        stream_feed_comments(spark, table), _archive(spark, folder), index_root,
        os.path.join(work, "_ck")))
    return threads.current_parent_index(spark, index_root, PARENT_HORIZON_SECONDS)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic and tells, per output and period, how many comments arrived and how
    many of them the stream left out because their period had closed."""
    work = fresh_dir(spark, "stream_late_rows")
    table = ingest_topic(spark, folder)
    live.run_period_totals(stream_feed_comments(spark, table), work)
    return live.late_rows(ingest.read_feed_comments(spark, table), work)


def stream_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left-joins the stream of direct comments with the stream of same-day user replies."""
    work = fresh_dir(spark, "stream_outer_join")
    table = ingest_topic(spark, folder)
    out = os.path.join(work, "joined")
    run_to_end(live.start_reply_outer_join(spark, table, out, os.path.join(work, "_ck")))
    return spark.read.schema(live.OUTER_JOIN_SCHEMA).parquet(out)


def console_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the monthly user ranking stream and prints each revision to the console; returns
    the rankings."""
    work = fresh_dir(spark, "console_rankings")
    table = ingest_topic(spark, folder)
    run_to_end(threads.start_top_users(
        stream_feed_comments(spark, table), _archive(spark, folder), "month", work,
        os.path.join(work, "_ck"), mode="update"))
    run_to_end(live.start_console_rankings(spark, os.path.join(work, "ranks"),
                                           os.path.join(work, "_ck_console")))
    return threads.read_revised_user_ranks(spark, work).orderBy("window_start", "pos")
