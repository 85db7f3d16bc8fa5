"""All published results, rebuilt from the whole history, and their corrections.

Counts and points are gathered once, for the shortest period of each question;
longer periods add them up.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.periods import period_start_seconds
from threadpulse.operators import activity, threads
from threadpulse.session import fresh_dir
from threadpulse.streaming.live import MESSAGE_SCHEMA, Output, period_messages

OUTPUTS = tuple(Output(query, period, f"{query}_{period}") for query, periods in (
    ("query1", ("hour", "day", "thursday_week")), ("query2", ("day", "monday_week", "month")),
    ("query3", ("day", "monday_week", "month"))) for period in periods)
_VALUE = "struct<time: bigint, list: array<struct<id: string, count: double>>>"


def _longer(rows: DataFrame, period: str, key: str, measure: str) -> DataFrame:
    """Adds up the rows of shorter periods; a measure keeps its type."""
    start = F.timestamp_seconds(period_start_seconds(F.unix_seconds("window_start"), period))
    return rows.groupBy(start.alias("window_start"), key).agg(
        F.sum(measure).cast(rows.schema[measure].dataType).alias(measure))


def write_results(comments: DataFrame, root: str) -> None:
    """Writes the nine results over ``comments``, each to its own folder in ``root``.

    ``comments`` holds each comment once.
    """
    spark = comments.sparkSession
    base = {}
    for query, rows in (("query1", activity.article_counts(comments, "hour")),
                        ("query2", activity.slot_counts(comments, "day")),
                        ("query3", threads.user_points(comments, "day"))):
        path = fresh_dir(spark, f"{query}-base")
        rows.write.parquet(path)
        base[query] = spark.read.parquet(path)
    for out in OUTPUTS:
        rows = base[out.query]
        if out.query == "query1":
            rows = activity.rank_articles(_longer(rows, out.period, "article_id", "n_comments"))
        elif out.query == "query2":
            rows = _longer(rows, out.period, "slot", "n_comments")
        else:
            rows = threads.rank_users(_longer(rows, out.period, "user_id", "points"))
        period_messages(rows, out).write.parquet(os.path.join(root, out.name))


def read_results(spark, root: str) -> DataFrame:
    """All rebuilt messages: ``query, period, window_start, value``."""
    return reduce(DataFrame.unionByName, (
        spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(root, out.name)) for out in OUTPUTS))


def _content(value: str) -> Column:
    """What a message says: its time and list, with counts in whole hundredths."""
    parsed = F.from_json(value, _VALUE)
    return F.struct(parsed["time"].alias("time"), F.transform(parsed["list"], lambda e: F.struct(
        e["id"].alias("id"), F.round(e["count"] * 100).cast("bigint").alias("count"))).alias("list"))


def corrections(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Every published message that the rebuilt results contradict.

    ``corrected`` is null where there is no such result.  Counts may differ by
    less than a hundredth; the order of a list matters, its formatting doesn't.

    Columns: query, period, window_start, published, corrected.
    """
    keys = ["query", "period", "window_start"]
    held = published.withColumnRenamed("value", "published").join(
        rebuilt.withColumnRenamed("value", "corrected"), keys, "left")
    wrong = F.col("corrected").isNull() | ~_content("published").eqNullSafe(_content("corrected"))
    return held.filter(wrong).select(*keys, "published", "corrected")
