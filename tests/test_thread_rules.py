"""The ranking rules on a small hand-checked thread."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import THREAD_ROWS, raw_frame
from threadpulse.operators import activity, threads
from threadpulse.operators.ingest import valid_comments


@pytest.fixture(scope="module")
def comments(spark):
    return valid_comments(raw_frame(spark, THREAD_ROWS)).cache()


def by_period(df, key, value):
    out = {}
    for r in df.orderBy("window_start", *(["pos"] if "pos" in df.columns else [key])).collect():
        out.setdefault(r.window_start, []).append((r[key], r[value]))
    return out


def day(y, m, d):
    return dt.datetime(y, m, d)


def test_top_articles(comments):
    daily = by_period(activity.top_articles(comments, "day"), "article_id", "n_comments")
    assert daily[day(2018, 1, 1)] == [("A", 3), ("B", 2), ("C", 1)]
    weekly = by_period(activity.top_articles(comments, "thursday_week"), "article_id",
                       "n_comments")
    assert weekly[day(2017, 12, 28)] == [("A", 3), ("B", 2), ("C", 1)]
    assert weekly[day(2018, 1, 4)] == [("A", 2)]


def test_slot_profile(comments):
    daily = by_period(activity.slot_counts(comments, "day"), "slot", "n_comments")
    assert daily[day(2018, 1, 1)] == [(0, 3), (2, 1)]
    monthly = by_period(activity.slot_counts(comments, "month"), "slot", "n_comments")
    assert monthly[day(2018, 1, 1)] == [(0, 3), (2, 1), (22, 1)]


def test_top_users_periods(comments):
    daily = by_period(threads.top_users(comments, "day"), "user_id", "score")
    assert daily[day(2018, 1, 1)] == [(10, 4.7), (20, 3.7), (50, 0.3), (40, 0.0), (60, 0.0)]
    assert daily[day(2018, 1, 4)] == [(10, 0.7), (70, 0.0)]
    weekly = by_period(threads.top_users(comments, "monday_week"), "user_id", "score")
    assert weekly[day(2018, 1, 1)] == [(10, 5.4), (20, 3.7), (50, 0.3), (40, 0.0),
                                       (60, 0.0), (70, 0.0)]
    assert weekly[day(2018, 1, 29)] == [(20, 6.7), (30, 0.0)]
    monthly = by_period(threads.top_users(comments, "month"), "user_id", "score")
    assert monthly[day(2018, 1, 1)] == [(20, 9.7), (10, 5.4), (50, 0.3), (40, 0.0),
                                        (60, 0.0), (70, 0.0)]
    assert monthly[day(2018, 2, 1)] == [(20, 0.7), (30, 0.0)]


def test_last_day_rule_keeps_only_the_latest_day(comments):
    weekly = by_period(threads.top_users(comments, "monday_week", last_day=True),
                       "user_id", "score")
    # Replies to comment 1 on Jan 1 are superseded by the single reply of Jan 4.
    assert dict(weekly[day(2018, 1, 1)])[10] == 4.7


def test_horizon_drops_old_parents(comments):
    # Comment 8 answers comment 1, 3 days older; a 1-day horizon drops that credit.
    daily = by_period(threads.top_users(comments, "day", horizon=86400), "user_id", "score")
    assert daily[day(2018, 1, 4)] == [(10, 0.0), (70, 0.0)]


def test_contributions_sum_to_scores(comments):
    contrib = threads.user_contributions(comments, "day").groupBy(
        "window_start", "user_id").sum("points").collect()
    scores = {(r.window_start, r.user_id): r.score
              for r in threads.user_scores(comments, "day").collect()}
    assert {(r.window_start, r.user_id): r["sum(points)"] / 100 for r in contrib} == scores


def test_orphans_and_resolvable_partition_user_replies(comments):
    orphans = {r.comment_id for r in threads.orphan_replies(comments).collect()}
    resolved = {r.comment_id for r in threads.resolvable_replies(comments).collect()}
    assert orphans == {9}
    assert resolved == {3, 4, 8, 11}


def test_custom_weights(comments):
    from decimal import Decimal

    from threadpulse.operators.threads import ScoreWeights
    weights = ScoreWeights(like=Decimal("1"), reply=Decimal("2"), pick_boost=Decimal("2"))
    daily = by_period(threads.top_users(comments, "day", weights=weights), "user_id", "score")
    # User 10: 10 picked likes (20) + a reply (2) + a root credit (2); user 20: 10 likes + a reply.
    assert daily[day(2018, 1, 1)] == [(10, 24.0), (20, 12.0), (50, 1.0), (40, 0.0), (60, 0.0)]
