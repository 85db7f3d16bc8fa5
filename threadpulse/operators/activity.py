"""Article activity (most-commented articles) and the daily slot profile.

Counts are grouped aggregates: Spark combines rows map-side before the
shuffle, so a hot article or a busy slot costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.periods import (
    period_start, period_start_seconds, slot_of_day)
from threadpulse.operators.filters import DIRECT_TYPE
from threadpulse.operators.ranking import top_k

ARTICLES_K = 3


def article_counts(comments: DataFrame, period: str = "hour") -> DataFrame:
    """Comments of every type and depth per period and article.

    Columns ``window_start, article_id, n_comments``; a repeated row counts
    again and periods without rows have no row.
    """
    return (comments
            .groupBy(period_start(F.col("create_date"), period).alias("window_start"),
                     "article_id")
            .agg(F.count(F.lit(1)).alias("n_comments")))


def section_counts(comments: DataFrame, period: str = "day") -> DataFrame:
    """Comments of every type and depth per period and newspaper section."""
    return (comments
            .groupBy(period_start(F.col("create_date"), period).alias("window_start"),
                     "section_name")
            .agg(F.count(F.lit(1)).alias("n_comments")))


def rollup_counts(counts: DataFrame, period: str, key_cols: list[str],
                  count_col: str = "n_comments") -> DataFrame:
    """Re-aggregates counts of finer periods into a longer ``period``.

    ``counts`` has ``window_start`` (a timestamp) and the key columns; every
    finer period must lie inside one longer period (hours in days, days in
    weeks or months).
    """
    seconds = F.unix_seconds(F.col("window_start"))
    return (counts
            .groupBy(F.timestamp_seconds(period_start_seconds(seconds, period))
                     .alias("window_start"), *key_cols)
            .agg(F.sum(count_col).cast("bigint").alias(count_col)))


def rank_articles(counts: DataFrame, k: int = ARTICLES_K) -> DataFrame:
    """The ``k`` articles with the most comments per period.

    Ties go to the smaller ``article_id`` in byte order.  Columns
    ``window_start, pos, article_id, n_comments``.
    """
    return (top_k(counts, ["window_start"],
                  [F.col("n_comments").desc(), F.col("article_id").asc()], k)
            .select("window_start", "pos", "article_id", "n_comments"))


def top_articles(comments: DataFrame, period: str, k: int = ARTICLES_K) -> DataFrame:
    """The ``k`` most-commented articles of each period."""
    return rank_articles(article_counts(comments, period), k)


def slot_counts(comments: DataFrame, period: str, slot_hours: int = 2) -> DataFrame:
    """Direct comments per period and two-hour slot of the UTC day.

    Only rows whose type is exactly ``comment`` count.  Empty slots and
    periods have no row.  Columns ``window_start, slot, n_comments``.
    """
    return (comments.filter(F.col("comment_type") == DIRECT_TYPE)
            .groupBy(period_start(F.col("create_date"), period).alias("window_start"),
                     slot_of_day(F.col("create_date"), slot_hours).alias("slot"))
            .agg(F.count(F.lit(1)).alias("n_comments")))


def comment_periods(comments: DataFrame) -> DataFrame:
    """Each comment with the start of every period holding it and its slot."""
    cd = F.col("create_date")
    return comments.select(
        "comment_id", "ts",
        period_start(cd, "hour").alias("hour_start"),
        period_start(cd, "day").alias("day_start"),
        period_start(cd, "thursday_week").alias("thursday_week_start"),
        period_start(cd, "monday_week").alias("monday_week_start"),
        period_start(cd, "month").alias("month_start"),
        period_start(cd, "days30").alias("days30_start"),
        slot_of_day(cd).alias("slot"),
    )
