"""The stored table that holds each comment once, in its latest version.

The export and the topic deliver comments repeatedly, some with newer likes or a
later approval.  The table keeps one row per comment and is cut into spans of
comment ids.  A merge writes only the spans in which something changed, as a new
version of each; the list of a version's spans is written last and makes it
count, so a merge that fails halfway leaves the table as it was.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse.operators.ingest import COMMENT_COLUMNS
from threadpulse.operators.ranking import top_k
from threadpulse.session import stored
from threadpulse.streaming.ingest import COMMENT_SCHEMA, apply_trigger

# Ids rise with time, so new comments and late votes touch few spans.  A span has
# room for some 100,000 comments even where only every hundredth id is in use.
SPAN_IDS = 1 << 23


def latest_versions(comments: DataFrame) -> DataFrame:
    """Each comment once: the version approved last, then the one with the most likes.

    Versions still tied are told apart column by column, smallest first, nulls
    first; of equal ones, the one that is ``stored`` stays, where there is such a
    column.  The row is taken whole; the order of the input doesn't matter.  Each
    partition of the result holds a range of ids, so it is shuffled only once on
    its way to the table.
    """
    kept = [c for c in comments.columns if c in (*COMMENT_COLUMNS, "stored")]
    order = [F.desc("approve_date"), F.desc("recommendations"),
             *(F.asc_nulls_first(c) for c in COMMENT_COLUMNS),
             *(F.desc(c) for c in kept if c == "stored")]
    return top_k(comments.select(*kept).repartitionByRange("comment_id"), ["comment_id"], order, 1).drop("pos")


def _newest_spans(spark: SparkSession, root: str) -> dict[int, int]:
    """For each span its newest version; a small table, one row per span and merge."""
    try:
        listed = spark.read.schema("span bigint, version bigint").parquet(os.path.join(root, "spans", "*"))
    except AnalysisException:  # nothing merged yet
        return {}
    return {row["span"]: row["version"]
            for row in listed.groupBy("span").agg(F.max("version").alias("version")).collect()}


def _read_spans(spark: SparkSession, root: str, newest: dict[int, int]) -> DataFrame:
    if not newest:
        return spark.createDataFrame([], COMMENT_SCHEMA)
    return spark.read.schema(COMMENT_SCHEMA).parquet(*(
        os.path.join(root, "comments", f"version={version}", f"span={span}")
        for span, version in sorted(newest.items()))).select(*COMMENT_COLUMNS)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The merged table: one row per comment."""
    return _read_spans(spark, root, _newest_spans(spark, root))


def merge_comments(comments: DataFrame, root: str) -> int:
    """Merges typed comments into the table at ``root``; returns how many rows changed.

    Merging the same comments again, or in another order, changes and writes
    nothing.  One merge may run at a time.
    """
    spark = comments.sparkSession
    span = F.floor(F.col("comment_id") / SPAN_IDS).cast("bigint")
    newest = _newest_spans(spark, root)
    version = max(newest.values(), default=-1) + 1
    known = {}
    if newest:
        touched = {row["span"] for row in comments.select(span.alias("span")).distinct().collect()}
        known = {s: v for s, v in newest.items() if s in touched}
    if known:
        both = _read_spans(spark, root, known).withColumn("stored", F.lit(True)).unionByName(
            comments.select(*COMMENT_COLUMNS, F.lit(False).alias("stored")))
        merged = stored(latest_versions(both).withColumn("span", span), "merged-comments")
        changes = {row["span"]: row["count"] for row in
                   merged.filter(~F.col("stored")).groupBy("span").count().collect()}
        if not changes:
            return 0
        merged = merged.filter(F.col("span").isin(*changes)).drop("stored")
    elif comments.isEmpty():
        return 0
    else:
        merged = latest_versions(comments).withColumn("span", span)
    path = os.path.join(root, "comments", f"version={version}")
    merged.write.partitionBy("span").parquet(path, compression="zstd")
    if not known:  # all rows are new; those just written are cheaper to count than the input
        changes = {row["span"]: row["count"] for row in
                   spark.read.schema(merged.schema).parquet(path).groupBy("span").count().collect()}
    spark.createDataFrame([(s, version) for s in changes], "span bigint, version bigint").coalesce(
        1).write.parquet(os.path.join(root, "spans", f"merge-{version}"))
    return sum(changes.values())


def start_comment_merge(comments: DataFrame, root: str, checkpoint: str,
                        trigger: str | None = "available") -> StreamingQuery:
    """Starts the query that merges a stream of typed comments into the table.

    A batch that runs again after a stop finds its rows merged and changes nothing.
    """
    def merge(batch: DataFrame, _: int) -> None:
        merge_comments(batch, root)

    writer = comments.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()
