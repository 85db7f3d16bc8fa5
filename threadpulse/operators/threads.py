"""Reply threads and user scores.

Each comment credits users in its own period, in hundredths of a point:

* a depth-1 comment gives its author 30 points per like, 33 for an editor's
  pick;
* a depth-2 comment gives its author 0 points, which enters them in the
  ranking;
* a ``userReply`` gives 70 points to the author of each depth-1 or depth-2
  comment it answers, from any period; when that parent has depth 2, the
  author of each depth-1 root it answers gets 70 points too.

Replies to unknown parents credit nobody, replies to oneself count, and
repeated rows credit again.  A user's score is points / 100, which is
``0.3 * likes + 0.7 * replies`` computed without rounding error.

Replies are counted per (period, parent) before they are joined with the
parents, so a thread with a huge number of replies costs one joined row per
period.  With a time horizon each reply is tested on its own, so replies are
only combined per (period, parent, second).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.periods import period_start
from threadpulse.operators.filters import WIDE, like_tenths, user_replies
from threadpulse.operators.ranking import top_k

USERS_K = 10


@dataclass(frozen=True)
class ScoreWeights:
    """Score = ``like * likes + reply * replies``, where an editor's pick counts
    its likes ``pick_boost`` times.

    Weights are decimals, so points are whole numbers of ``1 / scale`` and
    sums are exact; the score is divided by ``scale`` once, at the end.
    """

    like: Decimal = Decimal("0.3")
    reply: Decimal = Decimal("0.7")
    pick_boost: Decimal = Decimal("1.1")

    @property
    def scale(self) -> int:
        """The smallest power of ten that makes every point value whole."""
        values = (self.like, self.like * self.pick_boost, self.reply)
        for digits in range(0, 13):
            scale = 10 ** digits
            if all((v * scale) == (v * scale).to_integral_value() for v in values):
                return scale
        raise ValueError("weights need at most 12 decimal places")

    @property
    def like_points(self) -> int:
        return int(self.like * self.scale)

    @property
    def pick_points(self) -> int:
        return int(self.like * self.pick_boost * self.scale)

    @property
    def reply_points(self) -> int:
        return int(self.reply * self.scale)


# The default weights: in hundredths of a point, 30 per like, 33 per like of
# an editor's pick and 70 per reply.
DEFAULT_WEIGHTS = ScoreWeights()


def _window(period: str) -> Column:
    return period_start(F.col("create_date"), period).alias("window_start")


def _parents(comments: DataFrame) -> DataFrame:
    return (comments.filter(F.col("depth").isin(1, 2))
            .select(F.col("comment_id").alias("parent_id"),
                    F.col("user_id").alias("parent_user_id"),
                    F.col("depth").alias("parent_depth"),
                    F.col("in_reply_to").alias("parent_in_reply_to"),
                    F.col("create_date").alias("parent_create_date")))


def _roots(comments: DataFrame) -> DataFrame:
    return (comments.filter(F.col("depth") == 1)
            .select(F.col("comment_id").alias("root_id"),
                    F.col("user_id").alias("root_user_id"),
                    F.col("create_date").alias("root_create_date")))


def reply_counts(comments: DataFrame, period: str = "day") -> DataFrame:
    """User replies per period and parent id: ``window_start, parent_id, n_replies``.

    Whether the parent exists is not checked.
    """
    return (user_replies(comments)
            .groupBy(_window(period), F.col("in_reply_to").alias("parent_id"))
            .agg(F.count(F.lit(1)).alias("n_replies")))


def reply_counts_last_day(comments: DataFrame, period: str = "monday_week") -> DataFrame:
    """Per period and parent id, the reply count of the latest UTC day with replies.

    Columns ``window_start, parent_id, last_day, n_replies``.  This keeps a
    longer period's reply credit equal to that of its last active day.
    """
    daily = (user_replies(comments)
             .groupBy(_window(period), F.col("in_reply_to").alias("parent_id"),
                      period_start(F.col("create_date"), "day").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (daily.groupBy("window_start", "parent_id")
            .agg(F.max("day").alias("last_day"),
                 F.max_by("n", "day").alias("n_replies")))


def _hop_credits(comments: DataFrame, period: str, last_day: bool = False,
                 horizon: int | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Reply and root credits, each worth ``n`` times 70 points.

    Columns ``window_start, kind, credited_id, credited_depth, user_id, n``;
    ``kind`` is ``reply`` for the parent's author and ``root`` for the author
    of the parent's depth-1 root.  Replies come from ``comments``; parents
    and roots from ``lookup`` (``comments`` itself by default).
    """
    lookup = comments if lookup is None else lookup
    parents = _parents(lookup)
    roots = _roots(lookup)
    if horizon is None:
        if last_day:
            counts = reply_counts_last_day(comments, period).select(
                "window_start", "parent_id", F.col("n_replies").alias("n"))
        else:
            counts = reply_counts(comments, period).withColumnRenamed("n_replies", "n")
        hop = counts.join(parents, "parent_id")
        via = (hop.filter(F.col("parent_depth") == 2)
               .groupBy("window_start", F.col("parent_in_reply_to").alias("root_id"))
               .agg(F.sum("n").alias("n")))
        root_hits = via.join(roots, "root_id")
    else:
        if last_day:
            raise ValueError("the last-day rule does not combine with a horizon")
        counts = (user_replies(comments)
                  .groupBy(_window(period), F.col("in_reply_to").alias("parent_id"),
                           F.col("create_date").alias("reply_create_date"))
                  .agg(F.count(F.lit(1)).alias("n")))
        hop = counts.join(parents, (counts.parent_id == parents.parent_id) & (
            parents.parent_create_date >= counts.reply_create_date - F.lit(horizon))
        ).drop(parents.parent_id)
        via = (hop.filter(F.col("parent_depth") == 2)
               .groupBy("window_start", F.col("parent_in_reply_to").alias("root_id"),
                        "reply_create_date")
               .agg(F.sum("n").alias("n")))
        root_hits = via.join(roots, (via.root_id == roots.root_id) & (
            roots.root_create_date >= via.reply_create_date - F.lit(horizon))
        ).drop(roots.root_id)
    reply_credit = hop.select(
        "window_start", F.lit("reply").alias("kind"),
        F.col("parent_id").alias("credited_id"),
        F.col("parent_depth").alias("credited_depth"),
        F.col("parent_user_id").alias("user_id"), "n")
    root_credit = root_hits.select(
        "window_start", F.lit("root").alias("kind"),
        F.col("root_id").alias("credited_id"),
        F.lit(1).cast("bigint").alias("credited_depth"),
        F.col("root_user_id").alias("user_id"), "n")
    return reply_credit.unionByName(root_credit)


def _like_points(weights: ScoreWeights) -> Column:
    return F.col("recommendations").cast("decimal(19,0)") * F.when(
        F.col("editors_selection"), F.lit(weights.pick_points)).otherwise(
        F.lit(weights.like_points))


def _entry_points(comments: DataFrame, period: str, weights: ScoreWeights) -> DataFrame:
    """Like points of depth-1 rows and zero entries of depth-2 rows."""
    points = (F.when(F.col("depth") == 1, _like_points(weights))
              .otherwise(F.lit(0)).cast(WIDE))
    return (comments.filter(F.col("depth").isin(1, 2))
            .select(_window(period), "user_id", points.alias("points")))


def user_points(comments: DataFrame, period: str, last_day: bool = False,
                horizon: int | None = None, lookup: DataFrame | None = None,
                weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Points per period and credited user: ``window_start, user_id, points``,
    in units of ``1 / weights.scale``.

    ``lookup`` holds the rows replies are resolved against; by default the
    crediting rows themselves.
    """
    credits = _hop_credits(comments, period, last_day, horizon, lookup).select(
        "window_start", "user_id", (F.col("n") * F.lit(weights.reply_points)).alias("points"))
    return (_entry_points(comments, period, weights).unionByName(credits)
            .groupBy("window_start", "user_id")
            .agg(F.sum("points").alias("points")))


def rank_users(points: DataFrame, k: int = USERS_K, scale: int = DEFAULT_WEIGHTS.scale
               ) -> DataFrame:
    """The ``k`` users with the most points per period, ties by smaller id.

    Columns ``window_start, pos, user_id, score`` with score = points / scale.
    """
    return (top_k(points, ["window_start"],
                  [F.col("points").desc(), F.col("user_id").asc()], k)
            .select("window_start", "pos", "user_id",
                    (F.col("points") / F.lit(float(scale))).alias("score")))


def top_users(comments: DataFrame, period: str, k: int = USERS_K,
              last_day: bool = False, horizon: int | None = None,
              lookup: DataFrame | None = None,
              weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """The ``k`` top-scoring users of each period.

    ``horizon`` (seconds) credits a parent or root only when it is at most that
    much older than the reply.  ``last_day`` counts, per period and parent,
    only the replies of the latest day that had any.  ``weights`` sets the
    like and reply weights and the editor's-pick boost.
    """
    return rank_users(user_points(comments, period, last_day, horizon, lookup, weights), k,
                      weights.scale)


def user_totals(comments: DataFrame, period: str = "day") -> DataFrame:
    """Weighted likes and received reply credits per period and credited user.

    Columns ``window_start, user_id, likes, replies``; depth-2 authors appear
    with zero likes.
    """
    tenths = (comments.filter(F.col("depth").isin(1, 2))
              .select(_window(period), "user_id",
                      F.when(F.col("depth") == 1,
                             like_tenths(F.col("recommendations"), F.col("editors_selection")))
                      .otherwise(F.lit(0)).cast(WIDE).alias("tenths"),
                      F.lit(0).cast("bigint").alias("n")))
    credits = _hop_credits(comments, period).select(
        "window_start", "user_id", F.lit(0).cast("bigint").alias("tenths"), "n")
    return (tenths.unionByName(credits)
            .groupBy("window_start", "user_id")
            .agg((F.sum("tenths") / F.lit(10.0)).alias("likes"),
                 F.sum("n").cast("bigint").alias("replies")))


def user_scores(comments: DataFrame, period: str = "day",
                weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Every credited user's score per period: ``window_start, user_id, score``."""
    return user_points(comments, period, weights=weights).select(
        "window_start", "user_id", (F.col("points") / F.lit(float(weights.scale))).alias("score"))


def user_contributions(comments: DataFrame, period: str = "day",
                       weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Every single credit before summing, one row per credit.

    Columns ``window_start, user_id, kind, source_comment_id, points``; kind is
    ``likes``, ``entry``, ``reply`` or ``root`` and the source is the crediting
    row.  Points beyond 64 bits are null.
    """
    entries = (comments.filter(F.col("depth").isin(1, 2))
               .select(_window(period), "user_id",
                       F.when(F.col("depth") == 1, F.lit("likes"))
                       .otherwise(F.lit("entry")).alias("kind"),
                       F.col("comment_id").alias("source_comment_id"),
                       F.when(F.col("depth") == 1, _like_points(weights))
                       .otherwise(F.lit(0)).try_cast("bigint").alias("points")))
    replies = user_replies(comments).select(
        _window(period), F.col("comment_id").alias("source_comment_id"),
        F.col("in_reply_to").alias("parent_id"))
    hop = replies.join(_parents(comments), "parent_id")
    reply_rows = hop.select("window_start", F.col("parent_user_id").alias("user_id"),
                            F.lit("reply").alias("kind"), "source_comment_id",
                            F.lit(weights.reply_points).cast("bigint").alias("points"))
    root_rows = (hop.filter(F.col("parent_depth") == 2)
                 .join(_roots(comments), F.col("parent_in_reply_to") == F.col("root_id"))
                 .select("window_start", F.col("root_user_id").alias("user_id"),
                         F.lit("root").alias("kind"), "source_comment_id",
                         F.lit(weights.reply_points).cast("bigint").alias("points")))
    return entries.unionByName(reply_rows).unionByName(root_rows)


def join_root_replies(comments: DataFrame, period: str = "day") -> DataFrame:
    """Each period's depth-1 comments full-outer-joined with its reply counts.

    Columns ``window_start, comment_id, user_id, likes, replies``; ids only
    on the reply side have NULL author and likes.
    """
    roots = (comments.filter(F.col("depth") == 1)
             .groupBy(_window(period), "comment_id")
             .agg(F.min("user_id").alias("user_id"),
                  F.sum(like_tenths(F.col("recommendations"),
                                    F.col("editors_selection"))).alias("tenths")))
    counts = reply_counts(comments, period).withColumnRenamed("parent_id", "comment_id")
    return (roots.join(counts, ["window_start", "comment_id"], "full")
            .select("window_start", "comment_id", "user_id",
                    (F.col("tenths") / F.lit(10.0)).alias("likes"),
                    F.coalesce(F.col("n_replies"), F.lit(0)).cast("bigint").alias("replies")))


def join_nested_replies(comments: DataFrame, period: str = "day") -> DataFrame:
    """Each period's depth-2 comments full-outer-joined with its reply counts.

    Columns ``window_start, comment_id, user_id, parent_id, replies``.
    """
    nested = (comments.filter(F.col("depth") == 2)
              .groupBy(_window(period), "comment_id")
              .agg(F.min("user_id").alias("user_id"),
                   F.min("in_reply_to").alias("parent_id")))
    counts = (reply_counts(comments, period)
              .select("window_start", F.col("parent_id").alias("comment_id"), "n_replies"))
    return (nested.join(counts, ["window_start", "comment_id"], "full")
            .select("window_start", "comment_id", "user_id", "parent_id",
                    F.coalesce(F.col("n_replies"), F.lit(0)).cast("bigint").alias("replies")))


def thread_rollup(comments: DataFrame, period: str = "day") -> DataFrame:
    """Per period and depth-1 comment, its likes and the credits its author
    earned through it: direct replies plus replies to its depth-2 children.

    Columns ``window_start, root_id, user_id, likes, replies``.
    """
    depth1 = comments.filter(F.col("depth") == 1)
    likes = (depth1.groupBy(_window(period), F.col("comment_id").alias("root_id"))
             .agg(F.sum(like_tenths(F.col("recommendations"),
                                    F.col("editors_selection"))).alias("tenths")))
    authors = depth1.groupBy(F.col("comment_id").alias("root_id")).agg(
        F.min("user_id").alias("user_id"))
    # An id may occur at depth 1 and 2; credits of either row count for it.
    credited = (_hop_credits(comments, period)
                .groupBy("window_start", F.col("credited_id").alias("root_id"))
                .agg(F.sum("n").alias("replies"))
                .join(authors.select("root_id"), "root_id", "left_semi"))
    return (likes.join(credited, ["window_start", "root_id"], "full")
            .join(authors, "root_id", "left")
            .select("window_start", "root_id", "user_id",
                    (F.coalesce(F.col("tenths"), F.lit(0)) / F.lit(10.0)).alias("likes"),
                    F.coalesce(F.col("replies"), F.lit(0)).cast("bigint").alias("replies")))


def parent_lookup(comments: DataFrame) -> DataFrame:
    """Every pair of a user reply and a depth-1 or depth-2 row it answers.

    Columns ``reply_id, reply_create_date, parent_id, parent_user_id,
    parent_depth, parent_in_reply_to, parent_create_date, gap_seconds``.
    """
    replies = user_replies(comments).select(
        F.col("comment_id").alias("reply_id"),
        F.col("create_date").alias("reply_create_date"),
        F.col("in_reply_to").alias("parent_id"))
    return (replies.join(_parents(comments), "parent_id")
            .select("reply_id", "reply_create_date", "parent_id", "parent_user_id",
                    "parent_depth", "parent_in_reply_to", "parent_create_date",
                    (F.col("reply_create_date") - F.col("parent_create_date"))
                    .alias("gap_seconds")))


def _parent_ids(comments: DataFrame) -> DataFrame:
    return comments.filter(F.col("depth").isin(1, 2)).select(
        F.col("comment_id").alias("_parent_id"))


def resolvable_replies(comments: DataFrame) -> DataFrame:
    """User replies whose parent exists with depth 1 or 2, each once."""
    return user_replies(comments).join(
        _parent_ids(comments), F.col("in_reply_to") == F.col("_parent_id"), "left_semi")


def orphan_replies(comments: DataFrame) -> DataFrame:
    """User replies with no depth-1 or depth-2 parent; they credit nobody."""
    return user_replies(comments).join(
        _parent_ids(comments), F.col("in_reply_to") == F.col("_parent_id"), "left_anti")
