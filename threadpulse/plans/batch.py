"""Batch queries over the stored comment export.

Every query reads ``comment_archive`` from ``folder``, validates it, and
runs the operators of its question.  Only the validated fields each query
needs are kept after the scan; validation itself reads the checked fields.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators import activity, export, filters, ingest, threads
from threadpulse.session import fresh_dir, use_utc
from threadpulse.sources.tables import read_archive

# Parent retention for the horizon variant, in event-time seconds: 360 s of
# wall-clock retention while 107.8 days of comments are replayed in one hour.
PARENT_HORIZON_SECONDS = 931_812


def comments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed comments of the export in ``folder``."""
    use_utc(spark)
    return ingest.valid_comments(read_archive(spark, folder))


# Columns the thread and score queries use.
THREAD_COLUMNS = ("comment_id", "user_id", "depth", "in_reply_to", "comment_type",
                  "recommendations", "editors_selection", "create_date")


def materialized_comments(spark: SparkSession, folder: str,
                          columns: tuple[str, ...] | None = THREAD_COLUMNS) -> DataFrame:
    """Valid comments, reduced to ``columns`` (all when None) and written once
    to the shared checkpoint folder.

    The thread queries read comments in up to five branches (entries,
    replies, parents, roots); scanning the typed columns is much cheaper than
    validating the raw strings again in each branch, every branch reads only
    the columns it needs, and a lost executor does not replay the validation.
    """
    typed = comments(spark, folder)
    if columns is not None:
        typed = typed.select(*columns)
    path = fresh_dir(spark, "comments")
    typed.write.parquet(path)
    return spark.read.parquet(path)


# --- ingest and filters ------------------------------------------------------

def archive_to_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the typed comment table and its quarantine in one pass; returns the comments."""
    use_utc(spark)
    out = fresh_dir(spark, "archive")
    ingest.write_archive(read_archive(spark, folder), out)
    return ingest.read_comments(spark, out)


def comment_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine of rejected export rows; returns it."""
    use_utc(spark)
    out = os.path.join(fresh_dir(spark, "quarantine"), "rejects")
    ingest.comment_rejects(read_archive(spark, folder)).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def archive_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the export as JSON messages to a text folder; returns them."""
    use_utc(spark)
    out = os.path.join(fresh_dir(spark, "feed_messages"), "messages")
    export.write_messages_text(ingest.archive_to_feed(read_archive(spark, folder)), out)
    return spark.read.text(out)


def direct_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid comments whose type is exactly `comment` (depth not consulted)."""
    return filters.direct_comments(comments(spark, folder))


def user_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Valid comments whose type is exactly `userReply`."""
    return filters.user_replies(comments(spark, folder))


def weighted_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-1 comments with their likes as a double, a tenth more for an editor's pick."""
    return filters.weighted_likes(comments(spark, folder))


def reply_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-2 comments as edges to their parent id, with author and creation time."""
    return filters.reply_edges(comments(spark, folder))


def route_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment's first matching branch: depth1, depth2 or reply; others left out."""
    return filters.route_comments(comments(spark, folder))


def comment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment with the start of every period holding it and its two-hour slot."""
    return activity.comment_periods(comments(spark, folder))


# --- most-commented articles -------------------------------------------------

def top_articles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The three most-commented articles of each UTC hour."""
    return activity.top_articles(comments(spark, folder), "hour")


def top_articles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The three most-commented articles of each UTC day."""
    return activity.top_articles(comments(spark, folder), "day")


def top_articles_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The three most-commented articles of each Thursday-aligned week."""
    return activity.top_articles(comments(spark, folder), "thursday_week")


def article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per UTC hour and article, every type and depth."""
    return activity.article_counts(comments(spark, folder), "hour")


def article_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    # Counted directly per day: one map-side combined aggregate instead of an
    # hourly aggregate followed by a second shuffle; the result is the same.
    """Comments per UTC day and article."""
    return activity.article_counts(comments(spark, folder), "day")


def article_counts_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per Thursday week and article."""
    return activity.article_counts(comments(spark, folder), "thursday_week")


def section_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per UTC day and newspaper section, every type and depth; comments
    without a section form a group of their own."""
    return activity.section_counts(comments(spark, folder), "day")


# --- slot profile ------------------------------------------------------------

def slot_profile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Direct comments per UTC day and two-hour slot; empty slots omitted."""
    return activity.slot_counts(comments(spark, folder), "day")


def slot_profile_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Direct comments per Monday week and two-hour slot."""
    return activity.slot_counts(comments(spark, folder), "monday_week")


def slot_profile_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Direct comments per calendar month and two-hour slot."""
    return activity.slot_counts(comments(spark, folder), "month")


def slot_profile_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """Direct comments per fixed 30-day period and two-hour slot."""
    return activity.slot_counts(comments(spark, folder), "days30")


# --- users and threads -------------------------------------------------------

def top_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most points per UTC day."""
    return threads.top_users(materialized_comments(spark, folder), "day")


def top_users_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most points per Monday week."""
    return threads.top_users(materialized_comments(spark, folder), "monday_week")


def top_users_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most points per calendar month."""
    return threads.top_users(materialized_comments(spark, folder), "month")


def top_users_daily_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top ten when a parent or root credits only if at most the horizon older than the
    reply."""
    return threads.top_users(materialized_comments(spark, folder), "day",
                             horizon=PARENT_HORIZON_SECONDS)


def top_users_weekly_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly top ten counting, per parent, only the replies of its last day with replies."""
    return threads.top_users(materialized_comments(spark, folder), "monday_week", last_day=True)


def top_users_monthly_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly top ten counting, per parent, only the replies of its last day with replies."""
    return threads.top_users(materialized_comments(spark, folder), "month", last_day=True)


def reply_counts(spark: SparkSession, folder: str) -> DataFrame:
    """User replies per UTC day and parent id, whether or not the parent exists."""
    return threads.reply_counts(comments(spark, folder), "day")


def reply_counts_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per Monday week and parent id, the latest day with replies and that day's count."""
    return threads.reply_counts_last_day(comments(spark, folder), "monday_week")


def user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and credited user: weighted likes and the number of reply credits."""
    return threads.user_totals(materialized_comments(spark, folder), "day")


def user_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and credited user: 0.3 x likes + 0.7 x replies, exactly."""
    return threads.user_scores(materialized_comments(spark, folder), "day")


def user_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Every single credit per UTC day before summing: likes, entries, reply and root credits."""
    return threads.user_contributions(materialized_comments(spark, folder), "day")


def join_root_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's depth-1 comments full-outer-joined with that day's reply counts."""
    return threads.join_root_replies(materialized_comments(spark, folder), "day")


def join_nested_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's depth-2 comments full-outer-joined with that day's reply counts."""
    return threads.join_nested_replies(materialized_comments(spark, folder), "day")


def thread_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and depth-1 comment: its likes and the reply and root credits it earned."""
    return threads.thread_rollup(materialized_comments(spark, folder), "day")


def parent_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a user reply and a depth-1 or depth-2 comment it answers, with the gap in
    seconds."""
    return threads.parent_lookup(materialized_comments(spark, folder))


def resolvable_replies(spark: SparkSession, folder: str) -> DataFrame:
    """User replies whose parent exists with depth 1 or 2."""
    return threads.resolvable_replies(materialized_comments(spark, folder, None))


def orphan_replies(spark: SparkSession, folder: str) -> DataFrame:
    """User replies without a depth-1 or depth-2 parent; they credit nobody."""
    return threads.orphan_replies(materialized_comments(spark, folder, None))


# --- result shapes and exports ----------------------------------------------

def ordered_slot_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's slot profile packed into one list in slot order."""
    return export.ordered_slot_list(slot_profile_daily(spark, folder))


def padded_article_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's article ranking as exactly three entries, NULL-filled."""
    return export.padded_article_rank(top_articles_daily(spark, folder))


def padded_user_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's user ranking as exactly ten entries, filled with user 0 and score 0."""
    return export.padded_user_rank(top_users_daily(spark, folder))


def _published(spark: SparkSession, messages: DataFrame, name: str) -> DataFrame:
    """Writes one message per row to a fresh folder and reads them back."""
    out = os.path.join(fresh_dir(spark, name), "messages")
    messages.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def _text_lines(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Writes tuple lines to a fresh text folder and reads them back in period order."""
    out = os.path.join(fresh_dir(spark, name), "lines")
    export.write_text_lines(lines, out)
    start = F.regexp_extract(F.col("value"), r"^\((-?[0-9]+),", 1).cast("bigint")
    return spark.read.text(out).orderBy(start).select(F.col("value").alias("line"))


def export_top_articles_json(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one JSON message per day (period time, id/count list) to a text folder; returns
    them."""
    messages = export.period_list_json(top_articles_daily(spark, folder), "pos",
                                       "article_id", "n_comments")
    out = os.path.join(fresh_dir(spark, "top_articles_json"), "messages")
    export.write_messages_text(messages, out)
    return spark.read.text(out)


def export_slot_profile_text(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each day's slot profile as a tuple-text line, refusing to overwrite; returns the
    lines."""
    lines = export.tuple_lines(slot_profile_daily(spark, folder), "slot", "slot", "n_comments")
    return _text_lines(spark, lines, "slot_profile_text")


def export_top_users_text(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each day's user ranking as a tuple-text line, refusing to overwrite; returns the
    lines."""
    lines = export.tuple_lines(top_users_daily(spark, folder), "pos", "user_id", "score")
    return _text_lines(spark, lines, "top_users_text")


def export_article_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes each day's article ranking as key 1 and a JSON array of three records."""
    records = export.article_rank_records(top_articles_daily(spark, folder))
    return _published(spark, records, "article_rank")


def export_user_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes each day's user ranking keyed by period start, as ten JSON records."""
    records = export.user_rank_records(top_users_daily(spark, folder))
    return _published(spark, records, "user_rank")


def export_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes each daily slot count as big-endian binary key and value."""
    records = export.slot_count_records(slot_profile_daily(spark, folder))
    return _published(spark, records, "slot_counts")
