"""Messages and times outside the expected range."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.fixtures import raw_frame, raw_row
from threadpulse.functions.periods import instant, period_start
from threadpulse.operators.ingest import check_feed, valid_comments
from threadpulse.operators.threads import thread_rollup, top_users, user_contributions, user_totals


def test_messages_with_anything_beside_one_object_are_rejected(spark):
    """The messages are made up."""
    good = '{"commentID": "1"}'
    values = [good + " xyz", good + good, good + "}", good + ",0", "[1]", good]
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    checked = check_feed(spark.createDataFrame(
        rows, "topic_partition int, msg_offset bigint, msg_time timestamp, value string"))
    reasons = {r.msg_offset: r.reason for r in checked.collect()}
    assert [reasons[i] for i in range(5)] == ["json"] * 5 and reasons[5] != "json"


def test_times_beyond_a_timestamp_are_null(spark):
    seconds = spark.createDataFrame([(1577836800000000,), (0,)], "s long")
    found = seconds.select("s", instant(F.col("s")).isNull().alias("null"),
                           period_start(F.col("s"), "day").isNull().alias("day")).collect()
    assert {r.s: (r.null, r.day) for r in found} == {1577836800000000: (True, True),
                                                     0: (False, False)}


def test_likes_near_the_64_bit_limit_are_summed(spark):
    likes = 2 ** 62
    comments = valid_comments(raw_frame(spark, [
        raw_row(i, "2018-01-01 00:10:00", "A", user, "comment", 1, 0, n, True)
        for i, user, n in ((1, 10, likes), (2, 10, likes), (3, 20, 10))]))
    ranks = {r.user_id: r.score for r in top_users(comments, "day").collect()}
    assert ranks == {10: 2 * likes * 33 / 100, 20: 3.3}
    totals = {r.user_id: r.likes for r in user_totals(comments).collect()}
    assert totals == {10: 2 * likes * 11 / 10, 20: 11.0}
    assert thread_rollup(comments).count() == 3
    assert sorted(r.points or 0 for r in user_contributions(comments).collect()) == [0, 0, 330]
