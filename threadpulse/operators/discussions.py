"""Whole discussions as nested documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _comment(replies: Column) -> Column:
    return F.struct(F.col("comment_id").alias("id"), F.col("user_id").alias("user"),
                    F.col("user_display_name").alias("name"), F.col("create_date").alias("time"),
                    F.col("recommendations").alias("likes"), replies.alias("replies"))


def _answers(comments: DataFrame, replies: Column, size: Column) -> DataFrame:
    """The given comments, gathered under the comment they answer, oldest first."""
    listed = F.array_sort(F.collect_list(F.struct(
        F.col("create_date").alias("time"), "comment_id", _comment(replies).alias("comment"))))
    return comments.groupBy(F.col("in_reply_to").alias("answered")).agg(
        listed.alias("listed"), F.sum(size).alias("size")).select(
        "answered", F.col("listed.comment").alias("answers"), "size")


def thread_documents(comments: DataFrame) -> DataFrame:
    """One nested document per direct comment, put together from the leaves up.

    ``comments`` holds each comment once.  Replies are found by id and depth
    alone.  A reply whose parent is missing is in no document, nor is what
    answers it.  Columns: root_id, article_id, n_comments, value (JSON).
    """
    leaves = _answers(comments.filter("depth = 3"), F.array().cast("array<string>"), F.lit(1))
    no_leaves = F.array().cast(leaves.schema["answers"].dataType)
    inner = comments.filter("depth = 2").join(leaves, F.col("comment_id") == F.col("answered"), "left")
    replies = _answers(inner, F.coalesce("answers", no_leaves), 1 + F.coalesce("size", F.lit(0)))
    no_replies = F.array().cast(replies.schema["answers"].dataType)
    roots = comments.filter("depth = 1").join(replies, F.col("comment_id") == F.col("answered"), "left")
    return roots.select(
        F.col("comment_id").alias("root_id"), "article_id",
        (1 + F.coalesce("size", F.lit(0))).cast("bigint").alias("n_comments"),
        F.to_json(_comment(F.coalesce("answers", no_replies)), {"ignoreNullFields": "false"}).alias("value"))
