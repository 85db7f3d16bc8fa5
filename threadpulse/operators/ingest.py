"""Validation and typing of comment records, from the export or the topic.

A record passes when each of its eight numeric fields is an optional sign and
ASCII digits that fit a signed 64-bit integer, and when ``articleID``,
``commentType`` and ``editorsSelection`` are present.  A failing record keeps
its original text and gets the name of the first failing field as its reason,
so that accepted plus rejected rows always give back the input.

Topic messages are parsed as JSON into a variant value, which keeps each
field's JSON type: a numeric field may be a JSON string or a JSON integer,
and a text field must be a JSON string (or null where that is allowed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.periods import instant
from threadpulse.functions.validate import flag_true, strict_long
from threadpulse.sources.tables import FEED_SCHEMA, WIRE_FIELDS

# Fields that must hold a signed 64-bit integer.
NUMERIC_FIELDS = ("approveDate", "articleWordCount", "commentID", "createDate",
                  "depth", "inReplyTo", "recommendations", "userID")

# Text fields that must be present.
REQUIRED_TEXT = ("articleID", "commentType", "editorsSelection")

# Order in which fields are checked; a rejected record is labelled with the
# first failing field in this order.
CHECK_ORDER = ("approveDate", "articleID", "articleWordCount", "commentID",
               "commentType", "createDate", "depth", "editorsSelection",
               "inReplyTo", "recommendations", "userID")

# Optional text fields; on the topic they fail only when they hold a JSON
# value that is not a string, and are checked after the fields above.
OPTIONAL_TEXT = ("parentUserDisplayName", "sectionName", "userDisplayName",
                 "userLocation")

COLUMN_NAMES = {
    "approveDate": "approve_date",
    "articleID": "article_id",
    "articleWordCount": "article_word_count",
    "commentID": "comment_id",
    "commentType": "comment_type",
    "createDate": "create_date",
    "depth": "depth",
    "editorsSelection": "editors_selection",
    "inReplyTo": "in_reply_to",
    "parentUserDisplayName": "parent_user_display_name",
    "recommendations": "recommendations",
    "sectionName": "section_name",
    "userDisplayName": "user_display_name",
    "userID": "user_id",
    "userLocation": "user_location",
}

COMMENT_COLUMNS = tuple(COLUMN_NAMES[f] for f in WIRE_FIELDS) + ("ts",)
FEED_POSITION = ("topic_partition", "msg_offset", "msg_time")

_TYPED = "_typed_"


def _typed_expr(field: str, text: Column) -> Column:
    name = COLUMN_NAMES[field]
    if field in NUMERIC_FIELDS:
        return strict_long(text).alias(name)
    if field == "editorsSelection":
        return flag_true(text).alias(name)
    return text.alias(name)


def _reason_expr(fails: dict[str, Column]) -> Column:
    order = [f for f in CHECK_ORDER + OPTIONAL_TEXT if f in fails]
    return F.coalesce(*[F.when(fails[f], F.lit(f)) for f in order], F.lit(None).cast("string"))


def _with_checks(df: DataFrame, text: dict[str, Column],
                 type_fail: dict[str, Column] | None = None) -> DataFrame:
    """Adds typed comment columns (prefixed) and ``reason`` to ``df``."""
    type_fail = type_fail or {}
    typed = df.select("*", *[
        _typed_expr(f, text[f]).alias(_TYPED + COLUMN_NAMES[f]) for f in WIRE_FIELDS])
    fails: dict[str, Column] = {}
    for f in WIRE_FIELDS:
        tf = type_fail.get(f)
        if f in NUMERIC_FIELDS:
            cond = F.col(_TYPED + COLUMN_NAMES[f]).isNull()
        elif f in REQUIRED_TEXT:
            cond = text[f].isNull()
        else:
            cond = None
        if tf is not None:
            cond = tf if cond is None else (tf | cond)
        if cond is not None:
            fails[f] = cond
    return typed.withColumn("reason", _reason_expr(fails))


def _typed_columns() -> list[Column]:
    cols = [F.col(_TYPED + COLUMN_NAMES[f]).alias(COLUMN_NAMES[f]) for f in WIRE_FIELDS]
    cols.append(instant(F.col(_TYPED + "create_date")).alias("ts"))
    return cols


def check_archive(raw: DataFrame) -> DataFrame:
    """Raw export rows with typed columns and the reason of rejection."""
    return _with_checks(raw, {f: F.col(f) for f in WIRE_FIELDS})


def valid_comments(raw: DataFrame) -> DataFrame:
    """Typed comments from the raw export rows that pass validation.

    Repeats are kept.  Columns are the fifteen fields in snake case plus
    ``ts``, the UTC instant of ``create_date``.
    """
    return check_archive(raw).filter(F.col("reason").isNull()).select(*_typed_columns())


def comment_rejects(raw: DataFrame) -> DataFrame:
    """Raw export rows that fail validation, unchanged, with ``reason``."""
    return (check_archive(raw).filter(F.col("reason").isNotNull())
            .select(*WIRE_FIELDS, "reason"))


def write_archive(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Validates the export once and writes every row to one table, partitioned by
    ``accepted`` and UTC creation day: typed comments, and rejected rows unchanged
    with their reason.

    Rows are spread so that a day's files have about the advised size, whatever
    the order and the skew of the export.
    """
    ok = F.col("reason").isNull()
    rows = check_archive(raw).select(
        *_typed_columns(), F.when(~ok, F.struct(*WIRE_FIELDS)).alias("rejected"), "reason",
        ok.alias("accepted"))
    (rows.withColumn("create_day", F.when(F.col("accepted"), F.to_date("ts")))
     .hint("rebalance", "accepted", "create_day")
     .write.mode(mode).partitionBy("accepted", "create_day").parquet(path))


def read_comments(spark, path: str) -> DataFrame:
    """Typed comments written by :func:`write_archive`."""
    return spark.read.parquet(path).filter(F.col("accepted").cast("boolean")).select(
        *COMMENT_COLUMNS)


def read_rejects(spark, path: str) -> DataFrame:
    """Rejected rows written by :func:`write_archive`, with ``reason``."""
    return spark.read.parquet(path).filter(~F.col("accepted").cast("boolean")).select(
        "rejected.*", "reason")


# ---------------------------------------------------------------------------
# Topic messages

# Found in every JSON value but an object of strings and nulls: another kind of value at
# the start or after a colon, or anything after a closing brace.  Some text holds it too.
_OTHER_KINDS = r"\A\s*+[^\s{]|:\s*+[^\s\"n]|\}\s*+\S"


def check_feed(messages: DataFrame) -> DataFrame:
    """Topic messages with typed comment columns and the reason of rejection.

    ``reason`` is ``json`` when the value is not one JSON object, else the
    first failing field, else NULL.  Nearly all messages hold only strings and
    nulls and are read with a schema of strings; the JSON type of each field is
    looked up in the others alone.  Parsing is staged through named columns so
    that every expression is evaluated once and the generated code stays small.
    """
    # The parser stops after the first JSON value; inside a list, anything that
    # follows the object is an error or a further element.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(",0]")))
    parsed = messages.withColumn("_l", listed).withColumn(
        "_plain", F.col("_l").isNotNull() & ~F.col("value").rlike(_OTHER_KINDS))
    alone = F.try_variant_get("_l", "$[2]", "variant").isNull()
    texts, variants = ("struct<" + ",".join(f"{f}:{kind}" for f in WIRE_FIELDS) + ">"
                       for kind in ("string", "variant"))
    parsed = parsed.select(
        *messages.columns,
        F.when(F.col("_plain"), F.from_json("value", texts))
        .when(alone, F.try_variant_get("_l", "$[0]", texts)).alias("_x"),
        F.when(~F.col("_plain"), F.try_variant_get("_l", "$[0]", variants)).alias("_v"))
    parsed = parsed.select(*messages.columns, "_x", F.when(F.col("_v").isNotNull(), F.struct(*[
        F.schema_of_variant(F.col("_v")[f]).alias(f) for f in WIRE_FIELDS])).alias("_t"))
    type_fail = {f: F.coalesce(~F.col("_t")[f].isin(
        "STRING", "BIGINT" if f in NUMERIC_FIELDS else "VOID"), F.lit(False)) for f in WIRE_FIELDS}
    checked = _with_checks(parsed, {f: F.col("_x")[f] for f in WIRE_FIELDS}, type_fail)
    return checked.withColumn(
        "reason", F.when(F.col("_x").isNull(), F.lit("json")).otherwise(F.col("reason")))


def _rows_where(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """The rows of ``df`` where ``keep`` holds, projected to ``columns``.

    Emitted through ``inline`` of a zero- or one-element array rather than a
    filter: a filter on a computed column would be pushed below the
    projection with the parse substituted into it, parsing every message
    twice.
    """
    return df.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))


def feed_comments(messages: DataFrame) -> DataFrame:
    """Typed comments from the topic messages that pass, with their position."""
    return _rows_where(check_feed(messages), F.col("reason").isNull(),
                       [*_typed_columns(), *[F.col(c) for c in FEED_POSITION]])


def feed_rejects(messages: DataFrame) -> DataFrame:
    """Topic messages that fail parsing or validation, with ``reason``."""
    return _rows_where(check_feed(messages), F.col("reason").isNotNull(),
                       [F.col(c) for c in (*FEED_SCHEMA.names, "reason")])


def feed_outcomes(messages: DataFrame) -> DataFrame:
    """Every message once: the typed comment columns, its position, ``reason``,
    ``accepted``, and the ``value`` of a rejected one.

    One pass over the topic feeds both the comment table and the quarantine.
    """
    rejected = F.col("reason").isNotNull()
    return check_feed(messages).select(
        *_typed_columns(), *FEED_POSITION, F.when(rejected, F.col("value")).alias("value"),
        "reason", (~rejected).alias("accepted"))


def archive_to_feed(raw: DataFrame) -> DataFrame:
    """Each export row as one keyless JSON message of its fifteen strings.

    Null fields are written as JSON null; no row is validated or dropped.
    """
    return raw.select(F.to_json(
        F.struct(*[F.col(f) for f in WIRE_FIELDS]),
        {"ignoreNullFields": "false"}).alias("value"))
