"""Hand-made streams: late rows, month closing, parents arriving after replies.

All records are made up for the tests.  Each micro-batch is one message file,
written before the stream runs with one file per trigger.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.fixtures import raw_frame, raw_row
from threadpulse.operators.ingest import valid_comments
from threadpulse.sources.tables import WIRE_FIELDS, stream_feed_files
from threadpulse.streaming import activity as sactivity
from threadpulse.streaming import ingest as singest
from threadpulse.streaming import live as slive
from threadpulse.streaming import threads as sthreads
from threadpulse.streaming.ingest import run_to_end, stream_feed_comments


def _write_files(inbox: str, batches: list[list[tuple]]) -> None:
    os.makedirs(inbox, exist_ok=True)
    offset = 0
    for k, rows in enumerate(batches):
        values = []
        for row in rows:
            values.append(json.dumps(dict(zip(WIRE_FIELDS, row))))
        table = pa.table({
            "topic_partition": pa.array([0] * len(values), pa.int32()),
            "msg_offset": pa.array(range(offset, offset + len(values)), pa.int64()),
            "msg_time": pa.array([dt.datetime(2024, 1, 1)] * len(values), pa.timestamp("us")),
            "value": pa.array(values, pa.string()),
        })
        offset += len(values)
        path = os.path.join(inbox, f"part-{k:03d}.parquet")
        pq.write_table(table, path)
        stamp = time.time() - 1000 + k
        os.utime(path, (stamp, stamp))


def _ingest(spark, root, batches):
    _write_files(f"{root}/inbox", batches)
    msgs = stream_feed_files(spark, f"{root}/inbox", max_files_per_trigger=1)
    run_to_end(singest.start_feed_ingest(msgs, f"{root}/table", f"{root}/ck_in"))
    return stream_feed_comments(spark, f"{root}/table", max_files_per_trigger=1)


def _direct(cid, when):
    return raw_row(cid, when, "A", 1, "comment", 1, 0, 0, False)


def test_month_stream_closes_and_drops_late_rows(spark, scratch_dir):
    # One row per micro-batch, watermark delay 1 day, a leap February.
    times = ["2024-02-10 00:00:00", "2024-03-01 12:00:00", "2024-03-01 13:00:00",
             "2024-02-29 23:59:59", "2024-03-02 00:00:01", "2024-03-02 01:00:00",
             "2024-02-29 10:00:00", "2024-05-01 00:00:00"]
    batches = [[_direct(i + 1, t)] for i, t in enumerate(times)]
    comments = _ingest(spark, scratch_dir, batches)
    run_to_end(sactivity.start_closed_slot_counts(
        comments, "month", f"{scratch_dir}/out", f"{scratch_dir}/ck", delay="1 day"))
    got = sactivity.read_closed_slots(spark, f"{scratch_dir}/out").groupBy(
        "window_start").agg(F.sum("n_comments").alias("n")).collect()
    assert {r.window_start: r.n for r in got} == {
        dt.datetime(2024, 2, 1): 2, dt.datetime(2024, 3, 1): 4}


def test_late_rows_are_counted(spark, scratch_dir):
    batches = [[_direct(1, "2024-01-20 00:00:00")],
               [_direct(2, "2024-01-05 10:00:00"), _direct(3, "2024-01-19 00:00:00")]]
    comments = _ingest(spark, scratch_dir, batches)
    slive.run_period_totals(comments, f"{scratch_dir}/totals")
    arrived = singest.read_feed_comments(spark, f"{scratch_dir}/table")
    late = {(r.query, r.period, r.window_start): (r.arrived, r.late_rows)
            for r in slive.late_rows(arrived, f"{scratch_dir}/totals").collect()}
    # W = Jan 13: the Jan 5 row is late for hour, day and both weeks, not for its month.
    assert late[("query1", "day", dt.datetime(2024, 1, 5))] == (1, 1)
    assert late[("query1", "hour", dt.datetime(2024, 1, 5, 10))] == (1, 1)
    assert late[("query2", "week", dt.datetime(2024, 1, 1))] == (1, 1)
    assert late[("query3", "month", dt.datetime(2024, 1, 1))] == (3, 0)
    assert late[("query1", "day", dt.datetime(2024, 1, 19))] == (1, 0)


def test_revised_streams_drop_rows_of_closed_periods(spark, scratch_dir):
    batches = [[_direct(1, "2024-01-05 10:00:00")],
               [_direct(2, "2024-03-20 00:00:00")],
               [_direct(3, "2024-01-05 10:30:00"), _direct(4, "2024-03-20 01:00:00")]]
    comments = _ingest(spark, scratch_dir, batches)
    run_to_end(sactivity.start_running_article_ranks(
        comments, f"{scratch_dir}/running", f"{scratch_dir}/ck_running"))
    run_to_end(sactivity.start_revised_slot_counts(
        comments, "month", f"{scratch_dir}/months", f"{scratch_dir}/ck_months"))
    run_to_end(sactivity.start_slot_changelog(
        comments, f"{scratch_dir}/changes", f"{scratch_dir}/ck_changes"))
    ranks = sactivity.read_running_ranks(spark, f"{scratch_dir}/running").collect()
    assert {r.window_start: r.n_comments for r in ranks} == {
        dt.datetime(2024, 1, 5): 1, dt.datetime(2024, 3, 20): 2}
    months = sactivity.read_revised_slots(spark, f"{scratch_dir}/months").groupBy(
        "window_start").agg(F.sum("n_comments").alias("n")).collect()
    assert {r.window_start: r.n for r in months} == {
        dt.datetime(2024, 1, 1): 1, dt.datetime(2024, 3, 1): 2}
    changes = sactivity.read_slot_changelog_state(spark, f"{scratch_dir}/changes").collect()
    assert sorted((r.window_start, int.from_bytes(r.value, "big")) for r in changes) == [
        (dt.datetime(2024, 1, 5), 1), (dt.datetime(2024, 3, 20), 2)]


def test_reply_credits_parent_arriving_later(spark, scratch_dir):
    reply = raw_row(2, "2024-01-10 10:00:00", "A", 20, "userReply", 2, 1, 0, False)
    parent = raw_row(1, "2024-01-10 09:00:00", "A", 10, "comment", 1, 0, 3, False)
    closer = raw_row(3, "2024-01-20 00:00:00", "B", 30, "comment", 1, 0, 0, False)
    # The reply comes first, its parent in the next batch, then time moves on.
    comments = _ingest(spark, scratch_dir, [[reply], [parent], [closer]])
    archive = valid_comments(spark.createDataFrame([], "approveDate string, articleID string, "
                                                       "articleWordCount string, commentID string, "
                                                       "commentType string, createDate string, "
                                                       "depth string, editorsSelection string, "
                                                       "inReplyTo string, parentUserDisplayName "
                                                       "string, recommendations string, "
                                                       "sectionName string, userDisplayName string,"
                                                       " userID string, userLocation string"))
    run_to_end(sthreads.start_top_users(comments, archive, "day", f"{scratch_dir}/users",
                                        f"{scratch_dir}/ck", mode="closed"))
    ranks = sthreads.read_closed_user_ranks(spark, f"{scratch_dir}/users").collect()
    day10 = [(r.user_id, r.score) for r in sorted(ranks, key=lambda r: r.pos)
             if r.window_start == dt.datetime(2024, 1, 10)]
    assert day10 == [(10, 1.6), (20, 0.0)]


def test_article_stream_drops_rows_of_emitted_periods(spark, scratch_dir):
    def row(cid, when, article):
        return raw_row(cid, when, article, 1, "comment", 1, 0, 0, False)
    batches = [[row(1, "2024-01-05 10:00:00", "A"), row(2, "2024-01-20 11:00:00", "B")],
               [row(3, "2024-02-20 00:00:00", "E")],   # closes Jan 5 (W = Jan 13 11:00)
               [row(4, "2024-01-05 12:00:00", "C")]]   # Jan 5 already emitted: dropped
    comments = _ingest(spark, scratch_dir, batches)
    run_to_end(sactivity.start_closed_article_ranks(
        comments, "day", f"{scratch_dir}/ranks", f"{scratch_dir}/ck"))
    got = {(r.window_start, r.article_id): r.n_comments
           for r in sactivity.read_closed_ranks(spark, f"{scratch_dir}/ranks").collect()}
    # Each closed day once; Feb 20 is still open (W ends at Feb 13).
    assert got == {(dt.datetime(2024, 1, 5), "A"): 1, (dt.datetime(2024, 1, 20), "B"): 1}


def test_article_stream_drops_rows_arriving_after_their_period_closed(spark, scratch_dir):
    def row(cid, when, article):
        return raw_row(cid, when, article, 1, "comment", 1, 0, 0, False)
    batches = [[row(1, "2024-01-20 10:00:00", "A"), row(2, "2024-01-20 11:00:00", "B")],
               [row(3, "2024-01-05 10:00:00", "C"),    # its day closed at W = Jan 13: dropped
                row(4, "2024-01-14 10:00:00", "D")],   # still open: kept
               [row(5, "2024-02-20 00:00:00", "E")]]   # moves W past Jan 20
    comments = _ingest(spark, scratch_dir, batches)
    run_to_end(sactivity.start_closed_article_ranks(
        comments, "day", f"{scratch_dir}/ranks", f"{scratch_dir}/ck"))
    got = {(r.window_start, r.article_id): r.n_comments
           for r in sactivity.read_closed_ranks(spark, f"{scratch_dir}/ranks").collect()}
    assert got == {(dt.datetime(2024, 1, 14), "D"): 1,
                   (dt.datetime(2024, 1, 20), "A"): 1, (dt.datetime(2024, 1, 20), "B"): 1}


def test_old_parents_are_forgotten(spark, scratch_dir):
    def row(cid, when, user, kind="comment", depth=1, parent=0):
        return raw_row(cid, when, "A", user, kind, depth, parent, 0, False)
    archive = valid_comments(raw_frame(spark, [row(1, "2024-01-01 00:00:00", 10)]))
    comments = _ingest(spark, scratch_dir, [
        [row(2, "2024-03-01 00:00:00", 20), row(3, "2024-03-02 00:00:00", 30, "userReply", 2, 2)],
        [row(4, "2024-06-01 00:00:00", 40), row(5, "2024-06-02 00:00:00", 50, "userReply", 2, 2),
         row(6, "2024-06-03 00:00:00", 60, "userReply", 2, 4)],
        [row(7, "2024-06-04 00:00:00", 70, "userReply", 2, 1), row(8, "2024-01-02 00:00:00", 80)]])
    run_to_end(sthreads.start_top_users(comments, archive, "month", f"{scratch_dir}/users",
                                        f"{scratch_dir}/ck", mode="update", horizon=10 * 86400))
    ranks = sthreads.read_revised_user_ranks(spark, f"{scratch_dir}/users").collect()
    credited = {(r.window_start.month, r.user_id) for r in ranks if r.score > 0}
    assert credited == {(3, 20), (6, 40)}

    newest = int(dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc).timestamp())
    index = f"{scratch_dir}/users/index"
    assert 8 not in [r[0] for r in spark.read.parquet(index).select("comment_id").collect()]
    left = sthreads.known_parents(spark, index, 9, newest - 48 * 86400)
    assert {r.comment_id for r in left.collect()} == {4, 5, 6, 7}


def test_parents_expire_by_newest_comment_of_any_depth(spark, scratch_dir):
    old = raw_row(1, "2024-01-01 00:00:00", "A", 10, "comment", 1, 0, 0, False)
    recent = raw_row(2, "2024-01-03 00:00:00", "A", 20, "comment", 1, 0, 0, False)
    nested = raw_row(3, "2024-01-04 00:00:00", "A", 30, "userReply", 3, 2, 0, False)
    comments = _ingest(spark, scratch_dir, [[recent], [nested]])
    archive = valid_comments(raw_frame(spark, [old]))
    run_to_end(sthreads.start_parent_index(comments, archive, f"{scratch_dir}/index",
                                           f"{scratch_dir}/ck"))

    def ids(days):
        index = sthreads.current_parent_index(spark, f"{scratch_dir}/index", days * 86400)
        return sorted(r.comment_id for r in index.collect())

    # Counted from the second comment, the first would still be within two days.
    assert ids(2) == [2]
    assert ids(3) == [1, 2]
