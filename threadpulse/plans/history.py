"""Queries over the whole history: export and topic merged, each comment once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import discussions, influence, rebuild, versions
from threadpulse.operators.ingest import COMMENT_COLUMNS
from threadpulse.plans import batch, live
from threadpulse.session import fresh_dir, stored
from threadpulse.streaming.ingest import run_to_end, stream_feed_comments


def _merged(spark: SparkSession, export: DataFrame, table: str) -> DataFrame:
    """Stores the typed export and merges the message table into it as a stream."""
    root = fresh_dir(spark, "current_comments")
    versions.merge_comments(export, root)
    messages = stream_feed_comments(spark, table)
    run_to_end(versions.start_comment_merge(messages.select(*COMMENT_COLUMNS), root,
                                            os.path.join(root, "_ck")))
    return versions.read_current(spark, root)


def current_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the export, merges the topic into it as a stream and returns each comment in its
    latest version."""
    return _merged(spark, batch.comments(spark, folder), live.ingest_topic(spark, folder))


def thread_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each direct comment with all its replies as one nested JSON document."""
    return discussions.thread_documents(current_comments(spark, folder))


def user_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's influence, passed on by those who answer them."""
    return influence.user_influence(current_comments(spark, folder))


def _rebuilt(spark: SparkSession, comments: DataFrame) -> DataFrame:
    root = fresh_dir(spark, "rebuilt_results")
    rebuild.write_results(comments, root)
    return rebuild.read_results(spark, root)


def rebuild_results(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the rankings and profiles of all periods, each comment counted once."""
    return _rebuilt(spark, current_comments(spark, folder))


def correct_live_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the live job, holds its messages against the rebuilt results and publishes a
    correction for each that is wrong.

    Both read the same message table and typed export, so the raw rows are checked once.
    """
    table = live.ingest_topic(spark, folder)
    export = stored(batch.comments(spark, folder), "export")
    wrong = rebuild.corrections(live.published_stats(spark, table, export),
                                _rebuilt(spark, _merged(spark, export, table)))
    out = os.path.join(fresh_dir(spark, "live_corrections"), "messages")
    wrong.write.parquet(out)
    return spark.read.parquet(out)
