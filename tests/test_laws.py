"""Laws between queries: roll-ups, partitions of the input, exports."""

from __future__ import annotations

import json

import pytest

from tests.compare import assert_same_rows
from threadpulse.operators import activity
from threadpulse.plans import batch


@pytest.fixture(scope="module")
def comments(spark, sf001):
    return batch.materialized_comments(spark, sf001, None)


def test_article_rollups_equal_direct_counts(comments):
    hourly = activity.article_counts(comments, "hour")
    for period in ("day", "thursday_week"):
        rolled = activity.rollup_counts(hourly, period, ["article_id"])
        assert_same_rows(rolled.select("window_start", "article_id", "n_comments"),
                         activity.article_counts(comments, period).toPandas())


def test_slot_rollups_equal_direct_counts(comments):
    daily = activity.slot_counts(comments, "day")
    for period in ("monday_week", "month"):
        rolled = activity.rollup_counts(daily, period, ["slot"])
        assert_same_rows(rolled.select("window_start", "slot", "n_comments"),
                         activity.slot_counts(comments, period).toPandas())


def test_hourly_counts_sum_to_input(comments):
    total = activity.article_counts(comments, "hour").agg({"n_comments": "sum"}).first()[0]
    assert total == comments.count()


def test_registered_exports_match_their_sources(spark, sf0001):
    slots = batch.slot_profile_daily(spark, sf0001).collect()
    lines = [r.line for r in batch.export_slot_profile_text(spark, sf0001).collect()]
    assert len(lines) == len({r.window_start for r in slots})
    starts = [int(line[1:line.index(",")]) for line in lines]
    assert starts == sorted(starts)
    records = batch.export_slot_counts(spark, sf0001).collect()
    assert sorted((int.from_bytes(r.key, "big"), int.from_bytes(r.value, "big"))
                  for r in records) == sorted((r.slot, r.n_comments) for r in slots)
    top = batch.top_articles_daily(spark, sf0001).collect()
    messages = [json.loads(r.value) for r in batch.export_top_articles_json(spark, sf0001)
                .collect()]
    assert sum(len(m["list"]) for m in messages) == len(top)


def test_results_ignore_row_order_and_partitioning(comments):
    from threadpulse.operators import threads
    shuffled = comments.repartition(5, "user_id").sortWithinPartitions("comment_id")
    assert_same_rows(threads.top_users(shuffled, "day"),
                     threads.top_users(comments, "day").toPandas())
    assert_same_rows(activity.top_articles(shuffled, "thursday_week"),
                     activity.top_articles(comments, "thursday_week").toPandas())


def test_monthly_points_are_sums_of_daily_points(comments):
    from pyspark.sql import functions as F

    from threadpulse.operators import threads
    daily = threads.user_points(comments, "day").withColumn(
        "window_start", F.date_trunc("month", "window_start"))
    summed = daily.groupBy("window_start", "user_id").agg(
        F.sum("points").cast("bigint").alias("points"))
    assert_same_rows(summed, threads.user_points(comments, "month").toPandas())


def test_any_weekday_can_start_a_week(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from threadpulse.functions.periods import period_start
    df = spark.createDataFrame([(1704326400,)], "s long")  # Thursday 2024-01-04 00:00 UTC
    got = df.select(*[period_start(F.col("s"), f"{d}_week").alias(d) for d in
                      ("monday", "sunday", "thursday", "friday")]).first()
    assert got.monday == dt.datetime(2024, 1, 1)
    assert got.sunday == dt.datetime(2023, 12, 31)
    assert got.thursday == dt.datetime(2024, 1, 4)
    assert got.friday == dt.datetime(2023, 12, 29)
