"""Streaming user rankings and the parent index.

A reply may arrive before the comment it answers, and parents come from the
archive as well as from the stream, so user scores are not a plain windowed
aggregate.  Each micro-batch (in ``foreachBatch``):

1. reads the greatest event time of earlier batches from a progress log,
   giving the watermark ``W_prev`` the batch arrived under;
2. appends its rows to the parent index (seeded once from the archive) and
   its on-time rows (period still open at ``W_prev``) to the crediting rows,
   which are stored by period so later batches read only the periods they
   rank;
3. ranks the periods that close with this batch (``closed`` mode) or every
   period still open (``update`` mode), resolving replies against the whole
   index as it stands.

All writes go to per-batch folders that a retry overwrites, so the outputs
hold each batch once.  A reply credits any parent that arrived before the
reply's period closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse.functions.periods import (
    period_end_seconds, period_start, period_start_seconds)
from threadpulse.operators.threads import DEFAULT_WEIGHTS, ScoreWeights, top_users
from threadpulse.streaming.ingest import apply_trigger
from threadpulse.streaming.sinks import (
    BATCH_COL, path_exists, read_batches, read_latest, read_appended, write_batch)

DELAY_SECONDS = 7 * 86400
SEED_BATCH = -1

# Crediting rows are stored in 30-day spans of their period start, parents in
# spans of their creation.
SPAN_SECONDS = 30 * 86400
LONGEST_PERIOD = 31 * 86400

THREAD_COLUMNS = ("comment_id", "user_id", "depth", "in_reply_to", "comment_type",
                  "recommendations", "editors_selection", "create_date")

USER_RANK_SCHEMA = "window_start timestamp, pos bigint, user_id bigint, score double"


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def seed_index(archive_comments: DataFrame, index_root: str) -> None:
    """Writes the archive's possible parents into the index, once."""
    spark = archive_comments.sparkSession
    if path_exists(spark, f"{index_root}/_seeded"):
        return
    write_parents(archive_comments, index_root, SEED_BATCH)
    spark.range(1).write.mode("overwrite").parquet(f"{index_root}/_seeded")


def write_parents(comments: DataFrame, index_root: str, batch_id: int,
                  oldest: int | None = None) -> None:
    """Adds the possible parents of a batch, without those created before ``oldest``."""
    parents = comments.filter(F.col("depth").isin(1, 2)).select(*THREAD_COLUMNS)
    if oldest is not None:
        parents = parents.filter(F.col("create_date") >= oldest)
    write_batch(parents.withColumn("span", F.floor(F.col("create_date") / SPAN_SECONDS)),
                index_root, batch_id, ["span"])


def known_parents(spark: SparkSession, index_root: str, batch_id: int,
                  oldest: int | None = None) -> DataFrame | None:
    """The parents that arrived up to a batch.  Folders that only hold comments
    created before ``oldest`` are not read."""
    lookup = read_batches(spark, index_root)
    if lookup is None:
        return None
    lookup = lookup.filter(F.col(BATCH_COL) <= batch_id)
    if oldest is not None:
        lookup = lookup.filter((F.col("span") >= oldest // SPAN_SECONDS)
                               & (F.col("create_date") >= oldest))
    return lookup.drop(BATCH_COL, "span")


def start_top_users(comments: DataFrame, archive_comments: DataFrame, period: str,
                    work_root: str, checkpoint: str, mode: str = "closed", k: int = 10,
                    delay_seconds: int = DELAY_SECONDS,
                    trigger: str | None = "available",
                    weights: ScoreWeights = DEFAULT_WEIGHTS, horizon: int | None = None,
                    shape: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Starts the ranking of the top ``k`` users per ``period`` on a stream.

    ``mode='closed'`` writes each period once, when the watermark passes its
    end; ``mode='update'`` rewrites the ranking of every open period on each
    batch, so the latest revision of a period is its current ranking.  With a
    ``horizon`` (seconds), replies credit only parents at most that much older,
    and parents too old for every reply that may still count are forgotten.
    ``shape`` turns the ranks of whole periods into the rows to write.
    """
    if mode not in ("closed", "update"):
        raise ValueError("mode must be 'closed' or 'update'")
    index_root = f"{work_root}/index"
    rows_root = f"{work_root}/rows"
    progress_root = f"{work_root}/progress"
    out_root = f"{work_root}/ranks"
    seed_index(archive_comments, index_root)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*THREAD_COLUMNS).persist()
        try:
            progress = read_batches(spark, progress_root)
            prev_max = None if progress is None else _scalar(
                progress.filter(F.col(BATCH_COL) < batch_id).agg(F.max("max_create_date")))
            w_prev = None if prev_max is None else prev_max - delay_seconds
            ends = period_end_seconds(F.col("create_date"), period)
            on_time = rows if w_prev is None else rows.filter(ends > F.lit(w_prev))

            # Replies of periods that end after W_prev can't reach further back.
            oldest = (None if w_prev is None or horizon is None
                      else w_prev - LONGEST_PERIOD - horizon)
            write_parents(rows, index_root, batch_id, oldest)
            # Crediting rows are stored by period, so a batch reads only the
            # periods it closes (or, in update mode, those still open).
            keyed = on_time.withColumn(
                "period_key", period_start_seconds(F.col("create_date"), period))
            write_batch(keyed.withColumn("span", F.floor(F.col("period_key") / F.lit(SPAN_SECONDS))),
                        rows_root, batch_id, ["span"])
            batch_max = _scalar(rows.agg(F.max("create_date")))
            if batch_max is not None:
                write_batch(spark.createDataFrame([(int(batch_max),)],
                                                  "max_create_date bigint"),
                            progress_root, batch_id)
            seen = [v for v in (prev_max, batch_max) if v is not None]
            if not seen:
                return
            w_new = max(seen) - delay_seconds

            crediting = read_batches(spark, rows_root)
            if crediting is None:
                return
            crediting = crediting.filter(F.col(BATCH_COL) <= batch_id)
            if w_prev is not None:
                # Periods last at most 31 days: a period ending after W_prev
                # starts after W_prev - 31 days, so older spans are not read.
                first_span = (w_prev - LONGEST_PERIOD) // SPAN_SECONDS
                crediting = crediting.filter(F.col("span") >= F.lit(first_span))
            ends = period_end_seconds(F.col("period_key"), period)
            if mode == "closed":
                chosen = crediting.filter(ends <= F.lit(w_new))
                if w_prev is not None:
                    chosen = chosen.filter(ends > F.lit(w_prev))
            else:
                chosen = crediting if w_prev is None else crediting.filter(ends > F.lit(w_prev))
            lookup = known_parents(spark, index_root, batch_id, oldest)
            if lookup is None:
                return
            ranked = top_users(chosen.drop(BATCH_COL, "period_key", "span"), period, k,
                               horizon=horizon, lookup=lookup, weights=weights)
            write_batch(shape(ranked) if shape else ranked, out_root, batch_id)
        finally:
            rows.unpersist()

    writer = (comments.writeStream.foreachBatch(step)
              .option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def read_closed_user_ranks(spark: SparkSession, work_root: str) -> DataFrame:
    return read_appended(spark, f"{work_root}/ranks",
                         ["window_start", "pos", "user_id", "score"], USER_RANK_SCHEMA)


def read_revised_user_ranks(spark: SparkSession, work_root: str) -> DataFrame:
    return read_latest(spark, f"{work_root}/ranks", ["window_start"],
                       ["window_start", "pos", "user_id", "score"], USER_RANK_SCHEMA,
                       whole_groups=True)


# ---------------------------------------------------------------------------
# Expiring parent index

INDEX_COLUMNS = ("comment_id", "user_id", "depth", "recommendations", "in_reply_to",
                 "create_date", "approve_date")
INDEX_SCHEMA = ("comment_id bigint, user_id bigint, depth bigint, likes bigint, "
                "in_reply_to bigint, create_date bigint")


def _index_rows(comments: DataFrame) -> DataFrame:
    """The possible parents, and one row without an id that holds the newest
    creation time of all comments, from which expiry is counted."""
    newest = comments.agg(F.max("create_date").alias("create_date")).filter(
        "create_date is not null")
    return (comments.filter(F.col("depth").isin(1, 2)).select(*INDEX_COLUMNS)
            .unionByName(newest, allowMissingColumns=True)
            .withColumn("create_day", F.to_date(period_start(F.col("create_date"), "day"))))


def start_parent_index(comments: DataFrame, archive_comments: DataFrame, index_root: str,
                       checkpoint: str, trigger: str | None = "available") -> StreamingQuery:
    """Maintains the parent index: seeded from the archive, upserted per batch.

    Rows are stored by creation day and micro-batch; a retried batch
    replaces its own rows.
    """
    spark = archive_comments.sparkSession
    if not path_exists(spark, f"{index_root}/_seeded"):
        write_batch(_index_rows(archive_comments), index_root, SEED_BATCH, ["create_day"])
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(
            f"{index_root}/_seeded")

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(_index_rows(batch), index_root, batch_id, ["create_day"])

    writer = (comments.writeStream.foreachBatch(step)
              .option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def current_parent_index(spark: SparkSession, index_root: str,
                         horizon_seconds: int) -> DataFrame:
    """The index as it stands: one row per comment id, from its occurrence with
    the latest approval, then most likes, then smallest author; entries
    created more than ``horizon_seconds`` before the newest comment of any
    depth have expired.
    """
    log = spark.read.parquet(index_root)
    if "create_day" not in log.columns:
        return spark.createDataFrame([], INDEX_SCHEMA)
    newest = _scalar(log.agg(F.max("create_date")))
    if newest is None:
        return spark.createDataFrame([], INDEX_SCHEMA)
    entry = F.struct("user_id", "depth", "recommendations", "in_reply_to", "create_date")
    rank = F.struct("approve_date", "recommendations", (-F.col("user_id")).alias("_u"))
    best = (log.filter("comment_id is not null").groupBy("comment_id")
            .agg(F.max_by(entry, rank).alias("e")).select("comment_id", "e.*"))
    return (best.filter(F.col("create_date") >= F.lit(newest - horizon_seconds))
            .select("comment_id", "user_id", "depth",
                    F.col("recommendations").alias("likes"), "in_reply_to", "create_date"))
