"""Row filters and projections over typed comments.

Comment types compare exactly: ``Comment`` or ``comment `` is not a direct
comment, and ``editorReply`` is not a user reply.  Depth is not consulted by
the type filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIRECT_TYPE = "comment"
REPLY_TYPE = "userReply"

# Likes of an editor's pick count 1.1 times; in tenths of a like so that sums
# stay exact integers until the final division.
PICK_TENTHS = 11
PLAIN_TENTHS = 10


def direct_comments(comments: DataFrame) -> DataFrame:
    """Rows whose type is exactly ``comment``."""
    return comments.filter(F.col("comment_type") == DIRECT_TYPE)


def user_replies(comments: DataFrame) -> DataFrame:
    """Rows whose type is exactly ``userReply``."""
    return comments.filter(F.col("comment_type") == REPLY_TYPE)


# Any 64-bit count of likes, weighted, and any sum of such counts fit in this type.
WIDE = "decimal(30,0)"


def like_tenths(recommendations: Column, pick: Column) -> Column:
    """Likes in tenths: recommendations times 11 for an editor's pick, else 10."""
    return recommendations.cast("decimal(19,0)") * F.when(pick, F.lit(PICK_TENTHS)).otherwise(F.lit(PLAIN_TENTHS))


def weighted_likes(comments: DataFrame) -> DataFrame:
    """Depth-1 rows with their likes, boosted by a tenth for an editor's pick."""
    return (comments.filter(F.col("depth") == 1)
            .select("comment_id", "user_id", "create_date",
                    (like_tenths(F.col("recommendations"), F.col("editors_selection"))
                     / F.lit(10.0)).alias("likes")))


def reply_edges(comments: DataFrame) -> DataFrame:
    """Depth-2 rows as edges from comment to parent, with their author."""
    return (comments.filter(F.col("depth") == 2)
            .select("comment_id", "user_id", "in_reply_to", "create_date"))


def route_comments(comments: DataFrame) -> DataFrame:
    """Each row's first matching branch: depth 1, depth 2 or user reply.

    Rows that match no branch are left out.  Writing the branch as a column
    lets a job partition its output by branch instead of filtering three times.
    """
    return routed_comments(comments).select("comment_id", "depth", "comment_type", "branch")


def routed_comments(comments: DataFrame) -> DataFrame:
    """Full comment rows with their branch; rows matching no branch left out."""
    branch = (F.when(F.col("depth") == 1, F.lit("depth1"))
              .when(F.col("depth") == 2, F.lit("depth2"))
              .when(F.col("comment_type") == REPLY_TYPE, F.lit("reply")))
    return comments.withColumn("branch", branch).filter(F.col("branch").isNotNull())


def write_routed(comments: DataFrame, path: str) -> None:
    """Writes each comment under its branch folder (``branch=depth1`` ...), so
    each consumer reads only its branch; fails if ``path`` exists."""
    routed_comments(comments).write.mode("error").partitionBy("branch").parquet(path)
