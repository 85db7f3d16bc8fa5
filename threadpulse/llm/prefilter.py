"""Dropping most rows that a join would not match, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def _marked(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_likely``: false only where ``key`` is not in ``wanted``.

    The hashed keys of ``wanted`` set bits of a map with at most 262,144 words,
    so it is small enough to broadcast at any size of the tables.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(1 << BITS))
    mask = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))")
    marked = wanted.groupBy(F.shiftright(bit, 6).alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return (rows.withColumn("_word", F.shiftright(bit, 6)).join(F.broadcast(marked), "_word", "left")
            .withColumn("_likely", F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False)))
            .drop("_word", "_bits"))


def likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``.  An exact join
    has to follow."""
    return _marked(rows, wanted, key).filter("_likely").drop("_likely")


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``dropped``; most of them need no shuffle."""
    marked = _marked(rows, dropped, key)
    return (marked.filter("not _likely")
            .unionByName(marked.filter("_likely").join(dropped, key, "left_anti")).drop("_likely"))
