"""Streaming article rankings and slot profiles.

Every job is a windowed aggregate under Spark's watermark, which drops rows
that arrive after their period closed.  Closed-period outputs run in ``append``
mode: Spark hands over all counts of a period in the batch that closes it, where
``foreachBatch`` ranks and writes them.

Revised outputs run in ``update`` mode and write each batch's revisions; the
current state is the latest revision of each key (or of each period, for
rankings).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse.functions.formatting import big_endian_int, big_endian_long
from threadpulse.functions.periods import slot_of_day
from threadpulse.operators.activity import rank_articles
from threadpulse.operators.filters import DIRECT_TYPE
from threadpulse.streaming.ingest import apply_trigger
from threadpulse.streaming.sinks import (
    BATCH_COL, latest_rows, read_appended, read_batches, read_latest, write_batch)
from threadpulse.streaming.windows import period_window, window_start, with_event_clock

DELAY = "7 days"

RANK_SCHEMA = "window_start timestamp, pos bigint, article_id string, n_comments bigint"
SLOT_SCHEMA = "window_start timestamp, slot int, n_comments bigint"
CHANGELOG_SCHEMA = "window_start timestamp, key binary, value binary"
TOTALS_SCHEMA = "window_start timestamp, n_comments bigint, n_direct bigint"

Shape = Callable[[DataFrame], DataFrame]


def _article_counts(comments: DataFrame, period: str, delay: str) -> DataFrame:
    clocked = with_event_clock(comments, period, delay)
    return (clocked.groupBy(period_window(period).alias("w"), "article_id")
            .agg(F.count(F.lit(1)).alias("n_comments")))


def _slot_counts(comments: DataFrame, period: str, delay: str) -> DataFrame:
    # Counting with count_if keeps rows of other types in the aggregate, so
    # they still advance the watermark; empty slots are dropped afterwards.
    clocked = with_event_clock(comments, period, delay)
    return (clocked.groupBy(period_window(period).alias("w"),
                            slot_of_day(F.col("create_date")).alias("slot"))
            .agg(F.count_if(F.col("comment_type") == DIRECT_TYPE).alias("n_comments")))


def _start(counts: DataFrame, mode: str, emit: Callable[[DataFrame, int], None],
           checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = (counts.writeStream.outputMode(mode).foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def start_closed_article_ranks(comments: DataFrame, period: str, out_root: str,
                               checkpoint: str, k: int = 3, delay: str = DELAY,
                               trigger: str | None = "available",
                               shape: Shape | None = None) -> StreamingQuery:
    """Top ``k`` articles of each period, written once when the period closes;
    ``shape`` turns the ranks of whole periods into the rows to write."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(window_start(F.col("w"), period).alias("window_start"),
                              "article_id", "n_comments")
        ranks = rank_articles(counts, k)
        write_batch(shape(ranks) if shape else ranks, out_root, batch_id)

    return _start(_article_counts(comments, period, delay), "append", emit, checkpoint, trigger)


def start_closed_slot_counts(comments: DataFrame, period: str, out_root: str,
                             checkpoint: str, delay: str = DELAY,
                             trigger: str | None = "available",
                             shape: Shape | None = None) -> StreamingQuery:
    """Direct comments per slot of each period, written once when it closes;
    ``shape`` turns the counts of whole periods into the rows to write."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        counts = _used_slots(batch, period)
        write_batch(shape(counts) if shape else counts, out_root, batch_id)

    return _start(_slot_counts(comments, period, delay), "append", emit, checkpoint, trigger)


def _used_slots(batch: DataFrame, period: str) -> DataFrame:
    return batch.filter(F.col("n_comments") > 0).select(
        window_start(F.col("w"), period).alias("window_start"), "slot", "n_comments")


def start_revised_slot_counts(comments: DataFrame, period: str, out_root: str,
                              checkpoint: str, delay: str = DELAY,
                              trigger: str | None = "available") -> StreamingQuery:
    """Revised direct-comment counts per period and slot, open periods included."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(_used_slots(batch, period), out_root, batch_id)

    return _start(_slot_counts(comments, period, delay), "update", emit, checkpoint, trigger)


def start_period_totals(comments: DataFrame, period: str, out_root: str, checkpoint: str,
                        delay: str = DELAY,
                        trigger: str | None = "available") -> StreamingQuery:
    """Comments that each period counted, all and direct, revised per batch."""
    totals = (with_event_clock(comments, period, delay).groupBy(period_window(period).alias("w"))
              .agg(F.count(F.lit(1)).alias("n_comments"),
                   F.count_if(F.col("comment_type") == DIRECT_TYPE).alias("n_direct")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(window_start(F.col("w"), period).alias("window_start"),
                                 "n_comments", "n_direct"), out_root, batch_id)

    return _start(totals, "update", emit, checkpoint, trigger)


def start_slot_changelog(comments: DataFrame, out_root: str, checkpoint: str,
                         delay: str = DELAY,
                         trigger: str | None = "available") -> StreamingQuery:
    """Every revision of a day's slot count as a binary big-endian record.

    A published record carries the slot (4 bytes) and the count (8 bytes);
    ``window_start`` is kept beside it to identify the state row.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(_used_slots(batch, "day").select(
            "window_start", big_endian_int(F.col("slot")).alias("key"),
            big_endian_long(F.col("n_comments")).alias("value")), out_root, batch_id)

    return _start(_slot_counts(comments, "day", delay), "update", emit, checkpoint, trigger)


def start_running_article_ranks(comments: DataFrame, work_root: str, checkpoint: str,
                                k: int = 3, delay: str = DELAY,
                                trigger: str | None = "available") -> StreamingQuery:
    """The daily article ranking, revised as comments arrive.

    Each batch upserts the revised per-day totals into a totals log
    partitioned by day, then re-ranks only the days the batch touched; days
    before the earliest of them aren't read.
    """
    totals_root = f"{work_root}/totals"
    ranks_root = f"{work_root}/ranks"

    def emit(batch: DataFrame, batch_id: int) -> None:
        start = window_start(F.col("w"), "day")
        revised = batch.select(start.alias("window_start"), "article_id", "n_comments",
                               F.unix_date(F.to_date(start)).alias("day_key")).persist()
        try:
            earliest = revised.agg(F.min("day_key")).first()[0]
            if earliest is None:
                return
            write_batch(revised, totals_root, batch_id, ["day_key"])
            log = read_batches(batch.sparkSession, totals_root).filter(
                (F.col("day_key") >= earliest) & (F.col(BATCH_COL) <= batch_id))
            touched = revised.select("day_key").distinct()
            current = latest_rows(log.join(touched, "day_key", "left_semi"),
                                  ["window_start", "article_id"])
            write_batch(rank_articles(current.select("window_start", "article_id",
                                                     "n_comments"), k),
                        ranks_root, batch_id)
        finally:
            revised.unpersist()

    return _start(_article_counts(comments, "day", delay), "update", emit, checkpoint, trigger)


def read_closed_ranks(spark: SparkSession, out_root: str) -> DataFrame:
    return read_appended(spark, out_root, ["window_start", "pos", "article_id", "n_comments"],
                         RANK_SCHEMA)


def read_closed_slots(spark: SparkSession, out_root: str) -> DataFrame:
    return read_appended(spark, out_root, ["window_start", "slot", "n_comments"], SLOT_SCHEMA)


def read_revised_slots(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest(spark, out_root, ["window_start", "slot"],
                       ["window_start", "slot", "n_comments"], SLOT_SCHEMA)


def read_period_totals(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest(spark, out_root, ["window_start"],
                       ["window_start", "n_comments", "n_direct"], TOTALS_SCHEMA)


def read_slot_changelog_state(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest(spark, out_root, ["window_start", "key"],
                       ["window_start", "key", "value"], CHANGELOG_SCHEMA)


def read_running_ranks(spark: SparkSession, work_root: str) -> DataFrame:
    return read_latest(spark, f"{work_root}/ranks", ["window_start"],
                       ["window_start", "pos", "article_id", "n_comments"], RANK_SCHEMA,
                       whole_groups=True)
