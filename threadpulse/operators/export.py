"""Result shapes and message encodings of the rankings and slot profiles.

Each period's list is bounded (three articles, ten users, twelve slots), so
packing a period into one row is safe at any input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse.functions.formatting import big_endian_int, big_endian_long, number_text
from threadpulse.operators.ranking import ordered_list, padded

ARTICLE_ENTRY = "struct<article_id:string,n_comments:bigint>"


def ordered_slot_list(slots: DataFrame) -> DataFrame:
    """Each period's slot profile as one list in ascending slot order."""
    return ordered_list(slots, ["window_start"], "slot", ["slot", "n_comments"], "slots")


def padded_article_rank(top: DataFrame, k: int = 3) -> DataFrame:
    """Each period's article ranking as exactly ``k`` entries, NULL-filled."""
    listed = ordered_list(top, ["window_start"], "pos", ["article_id", "n_comments"], "r")
    filler = F.lit(None).cast(ARTICLE_ENTRY)
    return listed.select("window_start", padded(F.col("r"), k, filler).alias("ranking"))


def padded_user_rank(top: DataFrame, k: int = 10) -> DataFrame:
    """Each period's user ranking as exactly ``k`` entries, filled with user 0
    and score 0."""
    listed = ordered_list(top, ["window_start"], "pos", ["user_id", "score"], "r")
    filler = F.struct(F.lit(0).cast("bigint").alias("user_id"),
                      F.lit(0.0).cast("double").alias("score"))
    return listed.select("window_start", padded(F.col("r"), k, filler).alias("ranking"))


def period_list_json(ranked: DataFrame, order_col: str, id_col: str,
                     count_col: str) -> DataFrame:
    """One JSON message per period: ``{"time": ms, "list": [{"id", "count"}]}``.

    The field is named ``count`` whatever the measure is.
    """
    listed = ordered_list(ranked, ["window_start"], order_col, [id_col, count_col], "l")
    entries = F.transform("l", lambda e: F.struct(e[id_col].alias("id"),
                                                   e[count_col].alias("count")))
    return listed.select(F.to_json(F.struct(
        F.unix_millis("window_start").alias("time"), entries.alias("list"))).alias("value"))


def tuple_lines(ranked: DataFrame, order_col: str, id_col: str, value_col: str) -> DataFrame:
    """One ``(ms,[(id,value), (id,value)])`` text line per period, in period order.

    Whole numbers print plain and doubles as Java prints them.  The result is
    sorted by period; written as text, its part files follow that order.
    """
    types = dict(ranked.dtypes)
    id_text = number_text(F.col(id_col), types[id_col] in ("double", "float"))
    value_text = number_text(F.col(value_col), types[value_col] in ("double", "float"))
    pairs = ranked.select("window_start", order_col,
                          F.concat(F.lit("("), id_text, F.lit(","), value_text,
                                   F.lit(")")).alias("pair"))
    listed = ordered_list(pairs, ["window_start"], order_col, ["pair"], "l")
    line = F.concat(F.lit("("), F.unix_millis("window_start").cast("string"), F.lit(",["),
                    F.array_join(F.transform("l", lambda e: e["pair"]), ", "), F.lit("])"))
    return listed.orderBy("window_start").select(line.alias("line"))


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Writes a ``line`` column as a text folder; fails if ``path`` exists."""
    lines.select("line").write.mode("error").text(path)


def article_rank_records(top: DataFrame, k: int = 3) -> DataFrame:
    """Key 1 and a JSON array of exactly ``k`` article rank records per period.

    A record is ``{"articleID", "nComments", "timestamp"}`` with the period
    start as ``yyyy-MM-ddTHH:mm`` in UTC; missing positions are JSON null.
    """
    stamp = F.date_format("window_start", "yyyy-MM-dd'T'HH:mm")
    records = top.select("window_start", "pos", F.struct(
        F.col("article_id").alias("articleID"),
        F.col("n_comments").alias("nComments"),
        stamp.alias("timestamp")).alias("rec"))
    listed = ordered_list(records, ["window_start"], "pos", ["rec"], "l")
    entry_type = T.StructType([T.StructField("articleID", T.StringType()),
                               T.StructField("nComments", T.LongType()),
                               T.StructField("timestamp", T.StringType())])
    recs = F.transform("l", lambda e: e["rec"])
    return listed.select(
        F.lit(1).cast("bigint").alias("key"),
        F.to_json(padded(recs, k, F.lit(None).cast(entry_type))).alias("value"))


def user_rank_records(top: DataFrame, k: int = 10) -> DataFrame:
    """Key = period start in ms; value = JSON array of ``k`` ``{"userId", "score"}``,
    filled with user 0 and score 0."""
    listed = ordered_list(top, ["window_start"], "pos", ["user_id", "score"], "l")
    recs = F.transform("l", lambda e: F.struct(e["user_id"].alias("userId"),
                                                e["score"].alias("score")))
    filler = F.struct(F.lit(0).cast("bigint").alias("userId"),
                      F.lit(0.0).cast("double").alias("score"))
    return listed.select(F.unix_millis("window_start").alias("key"),
                         F.to_json(padded(recs, k, filler)).alias("value"))


def slot_count_records(slots: DataFrame) -> DataFrame:
    """Binary big-endian slot key (4 bytes) and count value (8 bytes).

    The period is not carried, so equal records may repeat.
    """
    return slots.select(big_endian_int(F.col("slot")).alias("key"),
                        big_endian_long(F.col("n_comments")).alias("value"))


def write_messages_text(messages: DataFrame, path: str) -> None:
    """Writes a ``value`` column as a text folder, one message per line;
    fails if ``path`` exists."""
    messages.select("value").write.mode("error").text(path)


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publishes ``value`` (and ``key`` when present) as one record per row.

    Needs the Kafka connector on the class path.  Keys and values that are
    not binary are sent as their string form.
    """
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in messages.columns:
        key = F.col("key")
        if dict(messages.dtypes)["key"] != "binary":
            key = key.cast("string").cast("binary")
        cols.insert(0, key.alias("key"))
    (messages.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
