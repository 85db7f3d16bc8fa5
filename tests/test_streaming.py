"""Streams against batch: several micro-batches, a stop and a restart.

The stored topic is split into four files in creation order; the first two
are streamed, the jobs stop, the other two arrive and the jobs resume from
their checkpoints.  On the resulting tables, closed periods must equal the
batch computation over the same rows, and revised outputs their final state.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from threadpulse.functions.periods import period_end_seconds
from threadpulse.operators import activity, threads
from threadpulse.operators.ingest import feed_comments, valid_comments
from threadpulse.sources.tables import read_archive, read_feed, stream_feed_files
from threadpulse.streaming import activity as sactivity
from threadpulse.streaming import ingest as singest
from threadpulse.streaming import threads as sthreads
from threadpulse.streaming.ingest import run_to_end, stream_feed_comments

WEEK = 7 * 86400


@pytest.fixture(scope="module")
def streamed(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    table = pq.read_table(os.path.join(sf001, "comment_feed.parquet"))
    frame = table.to_pandas()
    parsed = feed_comments(read_feed(spark, sf001)).select(
        "topic_partition", "msg_offset", "create_date").toPandas()
    frame = frame.merge(parsed, on=["topic_partition", "msg_offset"], how="left")
    frame = frame.sort_values(["create_date", "topic_partition", "msg_offset"],
                              na_position="first").drop(columns=["create_date"])
    parts = [frame.iloc[k * len(frame) // 4:(k + 1) * len(frame) // 4] for k in range(4)]
    archive = valid_comments(read_archive(spark, sf001))

    def run_all():
        msgs = stream_feed_files(spark, inbox, max_files_per_trigger=1)
        run_to_end(singest.start_feed_ingest(msgs, f"{root}/table", f"{root}/ck/ingest"))
        src = lambda: stream_feed_comments(spark, f"{root}/table", max_files_per_trigger=1)
        run_to_end(sactivity.start_closed_article_ranks(
            src(), "day", f"{root}/ranks", f"{root}/ck/ranks"))
        run_to_end(sactivity.start_revised_slot_counts(
            src(), "month", f"{root}/slots", f"{root}/ck/slots"))
        run_to_end(sactivity.start_running_article_ranks(
            src(), f"{root}/running", f"{root}/ck/running"))
        run_to_end(sthreads.start_top_users(
            src(), archive, "day", f"{root}/users", f"{root}/ck/users", mode="closed"))
        run_to_end(sthreads.start_top_users(
            src(), archive, "month", f"{root}/users_m", f"{root}/ck/users_m", mode="update"))

    for k, part in enumerate(parts):
        pq.write_table(type(table).from_pandas(part, schema=table.schema, preserve_index=False),
                       os.path.join(inbox, f"part-{k}.parquet"))
        if k == 1:
            run_all()
    run_all()
    return root, archive


def _feed_rows(spark, sf001):
    return feed_comments(read_feed(spark, sf001))


def _closed(df, period, w):
    end = period_end_seconds(F.unix_seconds("window_start"), period)
    return df.filter(end <= F.lit(w))


def test_ingest_keeps_each_message_once(spark, sf001, streamed):
    root, _ = streamed
    got = singest.read_feed_comments(spark, f"{root}/table")
    assert_same_rows(got, _feed_rows(spark, sf001).toPandas())
    rejects = singest.read_feed_rejects(spark, f"{root}/table")
    assert got.count() + rejects.count() == read_feed(spark, sf001).count()


def test_closed_ranks_equal_batch(spark, sf001, streamed):
    root, _ = streamed
    rows = _feed_rows(spark, sf001)
    w = rows.agg(F.max("create_date")).first()[0] - WEEK
    expected = _closed(activity.top_articles(rows, "day"), "day", w)
    assert_same_rows(sactivity.read_closed_ranks(spark, f"{root}/ranks"), expected.toPandas())


def test_revised_month_slots_equal_batch(spark, sf001, streamed):
    root, _ = streamed
    expected = activity.slot_counts(_feed_rows(spark, sf001), "month")
    assert_same_rows(sactivity.read_revised_slots(spark, f"{root}/slots"), expected.toPandas())


def test_running_ranks_equal_batch(spark, sf001, streamed):
    root, _ = streamed
    expected = activity.top_articles(_feed_rows(spark, sf001), "day")
    assert_same_rows(sactivity.read_running_ranks(spark, f"{root}/running"),
                     expected.toPandas())


def test_user_ranks_equal_batch(spark, sf001, streamed):
    root, archive = streamed
    rows = _feed_rows(spark, sf001).drop("topic_partition", "msg_offset", "msg_time")
    lookup = rows.unionByName(archive)
    w = rows.agg(F.max("create_date")).first()[0] - WEEK
    expected = _closed(threads.top_users(rows, "day", lookup=lookup), "day", w)
    assert_same_rows(sthreads.read_closed_user_ranks(spark, f"{root}/users"),
                     expected.toPandas())
    monthly = threads.top_users(rows, "month", lookup=lookup)
    assert_same_rows(sthreads.read_revised_user_ranks(spark, f"{root}/users_m"),
                     monthly.toPandas())


@pytest.mark.parametrize("name,period,kind", [
    ("stream_top_articles_hourly", "hour", "articles"),
    ("stream_top_articles_weekly", "thursday_week", "articles"),
    ("stream_slot_profile_daily", "day", "slots"),
    ("stream_slot_profile_weekly", "monday_week", "slots"),
    ("stream_top_users_weekly", "monday_week", "users"),
])
def test_registered_stream_plans_equal_batch(spark, sf001, name, period, kind):
    from threadpulse.plans import live
    rows = _feed_rows(spark, sf001)
    w = rows.agg(F.max("create_date")).first()[0] - WEEK
    if kind == "articles":
        expected = activity.top_articles(rows, period)
    elif kind == "slots":
        expected = activity.slot_counts(rows, period)
    else:
        archive = valid_comments(read_archive(spark, sf001))
        plain = rows.drop("topic_partition", "msg_offset", "msg_time")
        expected = threads.top_users(plain, period, lookup=plain.unionByName(archive))
    got = getattr(live, name)(spark, sf001)
    assert_same_rows(got, _closed(expected, period, w).toPandas())


def test_live_job_messages_equal_batch(spark, sf001):
    import json

    from threadpulse.plans import live
    got = {(r.query, r.period, r.window_start): json.loads(r.value)
           for r in live.live_comment_stats(spark, sf001).collect()}
    rows = _feed_rows(spark, sf001)
    w = rows.agg(F.max("create_date")).first()[0] - WEEK
    daily = _closed(activity.top_articles(rows, "day"), "day", w).collect()
    for r in daily:
        msg = got[("query1", "day", r.window_start)]
        assert msg["list"][r.pos - 1] == {"id": r.article_id, "count": r.n_comments}
    monthly = _closed(activity.slot_counts(rows, "month"), "month", w).collect()
    for r in monthly:
        entries = got[("query2", "month", r.window_start)]["list"]
        assert {"id": r.slot, "count": r.n_comments} in entries
    assert {k[:2] for k in got} <= {("query1", "hour"), ("query1", "day"), ("query1", "week"),
                                    ("query2", "day"), ("query2", "week"), ("query2", "month"),
                                    ("query3", "month")}


def test_parent_index_equals_batch_rule(spark, sf001):
    from pyspark.sql import Window

    from threadpulse.plans import live
    archive = valid_comments(read_archive(spark, sf001))
    feed = _feed_rows(spark, sf001).drop("topic_partition", "msg_offset", "msg_time")
    both = archive.unionByName(feed)
    newest = both.agg(F.max("create_date")).first()[0]
    both = both.filter(F.col("depth").isin(1, 2))
    order = Window.partitionBy("comment_id").orderBy(
        F.col("approve_date").desc(), F.col("recommendations").desc(), F.col("user_id").asc())
    expected = (both.withColumn("_r", F.row_number().over(order)).filter("_r = 1")
                .filter(F.col("create_date") >= newest - live.PARENT_HORIZON_SECONDS)
                .select("comment_id", "user_id", "depth",
                        F.col("recommendations").alias("likes"), "in_reply_to", "create_date"))
    assert_same_rows(live.parent_index(spark, sf001), expected.toPandas())


def test_slot_changelog_state_equals_daily_profile(spark, sf001):
    from threadpulse.plans import live
    state = {(r.window_start, int.from_bytes(r.key, "big", signed=True)):
             int.from_bytes(r.value, "big", signed=True)
             for r in live.live_slot_changelog(spark, sf001).collect()}
    expected = {(r.window_start, r.slot): r.n_comments
                for r in activity.slot_counts(_feed_rows(spark, sf001), "day").collect()}
    assert state == expected


def test_outer_join_matches_batch_join(spark, sf001):
    from threadpulse.functions.periods import period_start
    from threadpulse.plans import live
    got = live.stream_outer_join(spark, sf001).cache()
    rows = _feed_rows(spark, sf001)
    day = period_start(F.col("create_date"), "day")
    direct = rows.filter(F.col("comment_type") == "comment").select(
        "comment_id", "user_id", day.alias("day_start"))
    replies = rows.filter(F.col("comment_type") == "userReply").select(
        F.col("comment_id").alias("reply_id"), F.col("user_id").alias("reply_user_id"),
        F.col("in_reply_to").alias("comment_id"), day.alias("day_start"))
    matched = direct.join(replies, ["comment_id", "day_start"]).select(
        "comment_id", "user_id", "day_start", "reply_id", "reply_user_id")
    assert_same_rows(got.filter(F.col("reply_id").isNotNull()), matched.toPandas())
    unmatched = got.filter(F.col("reply_id").isNull())
    assert unmatched.join(replies, ["comment_id", "day_start"], "left_semi").count() == 0
    assert unmatched.join(direct, ["comment_id", "day_start"], "left_anti").count() == 0
    assert unmatched.count() > 0
