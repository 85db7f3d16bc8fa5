"""Top-k per group, ordered lists and padded rankings.

``top_k`` is a ``row_number`` filter; Spark plans it as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task sends at most ``k`` rows per group, however large or skewed the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
          k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1.

    Groups with fewer rows keep all of them.  ``order_cols`` must make the
    order total so that ties are broken deterministically.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(pos_col, F.row_number().over(w).cast("bigint"))
            .filter(F.col(pos_col) <= k))


def ordered_list(df: DataFrame, group_cols: Sequence[str], order_col: str,
                 fields: Sequence[str], list_col: str) -> DataFrame:
    """One row per group with its rows packed into a list sorted by ``order_col``.

    Use only where a group is bounded (a ranking of ``k`` rows, or the twelve
    slots of a day), since a group's list is built in one task.
    """
    packed = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"),
                                                  *[F.col(f) for f in fields])))
    return (df.groupBy(*group_cols).agg(packed.alias("_l"))
            .select(*group_cols, F.transform(
                "_l", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(list_col)))


def padded(list_col: Column, k: int, filler: Column) -> Column:
    """``list_col`` cut or filled with ``filler`` to exactly ``k`` entries."""
    return F.slice(F.concat(list_col, F.array_repeat(filler, k)), 1, k)
