"""Influence of users in the network of replies.

A user passes influence on to those whom they answer, in proportion to how often;
whoever answers nobody passes it on to all alike.  As everyone gets the same share
of that and of the base, the scores are those of a network without it, scaled to
a sum of one.  These are a series: each term is what the one before passes on.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.filters import user_replies
from threadpulse.session import stored

PASSED_ON = 0.85
# Largest relative error of a score.
TOLERANCE = 0.0005
# Terms of the series between two written tables.
STEPS = 5


def reply_network(comments: DataFrame) -> DataFrame:
    """Who answers whom, how often: ``source, target, n``; answers to oneself don't count."""
    parents = comments.filter(F.col("depth").isin(1, 2)).select(
        F.col("comment_id").alias("parent_id"), F.col("user_id").alias("target"))
    # Replies are counted per author and parent first, so a hot parent joins as few rows.
    return (user_replies(comments).groupBy(F.col("user_id").alias("source"),
                                           F.col("in_reply_to").alias("parent_id"))
            .agg(F.count(F.lit(1)).alias("n")).join(parents, "parent_id")
            .filter("source <> target").groupBy("source", "target").agg(F.sum("n").alias("n")))


def _add_terms(edges: DataFrame, scores: DataFrame) -> tuple[DataFrame, float]:
    """Adds the next terms of the series to ``scores`` (source, score, term), where ``term``
    is what a score lacks of its base and what others pass on to it.

    The terms are weighted so that the squares of what is lacking then are least.
    Where plain terms leave less in sum, they are taken, as their sum always shrinks.
    Also returns the largest amount that is lacking.
    """
    names = [f"t{i}" for i in range(STEPS + 1)]
    terms = [scores]
    for _ in range(STEPS):
        terms.append(edges.join(terms[-1], "source").groupBy(F.col("target").alias("source")).agg(
            F.sum(F.col("share") * F.col("term")).alias("term"), F.lit(0.0).alias("score")))
    rows = reduce(DataFrame.unionByName, (t.select("source", "score", *(
        (F.col("term") if i == at else F.lit(0.0)).alias(n) for i, n in enumerate(names)))
        for at, t in enumerate(terms)))
    rows = stored(rows.groupBy("source").agg(*(F.sum(c).alias(c) for c in ("score", *names))), "influence-terms")
    met = [F.col(a) - F.col(b) for a, b in pairwise(names)]
    sums = np.array(rows.agg(*(F.coalesce(F.sum(a * b), F.lit(0.0)) for a in met
                               for b in (*met, F.col("t0")))).first())
    sums = sums.reshape(STEPS, STEPS + 1)
    choices = [np.linalg.lstsq(sums[:, :-1], sums[:, -1])[0].tolist(), [1.0] * STEPS]
    lacking = [F.col("t0") - sum(w * m for w, m in zip(weights, met)) for weights in choices]
    found = rows.agg(*(F.coalesce(f(F.abs(x)), F.lit(0.0)) for x in lacking for f in (F.sum, F.max))).first()
    best = 0 if found[0] < found[2] else 1
    added = sum(w * F.col(n) for w, n in zip(choices[best], names))
    return rows.select("source", (F.col("score") + added).alias("score"),
                       lacking[best].alias("term")), found[2 * best + 1]


def user_influence(comments: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every user's influence; all sum to one.

    ``comments`` holds each comment once.  Terms are added until what the scores
    still lack is small for every user: its largest value bounds the relative
    error of each score, however many users there are.

    Columns: user_id, n_replies (answers received), influence.
    """
    network = stored(reply_network(comments), "reply-network")
    given = network.groupBy("source").agg(F.sum("n").alias("given"))
    edges = stored(network.join(given, "source").select(
        "source", "target", (PASSED_ON * F.col("n") / F.col("given")).alias("share")), "reply-shares")
    received = network.groupBy(F.col("target").alias("user_id")).agg(F.sum("n").alias("n_replies"))
    # Only those who answer pass influence on, so the series is summed for them alone.
    inner = edges.join(given.select(F.col("source").alias("target")), "target", "left_semi").select(
        "source", "target", "share").repartition("source").persist()
    scores = stored(given.select("source", F.lit(0.0).alias("score"), F.lit(1.0).alias("term")),
                    "influence-start")
    left = float("inf")
    while 2 * left > tolerance:
        scores, left = _add_terms(inner, scores)
    inner.unpersist()
    passed = edges.join(scores, "source").groupBy(F.col("target").alias("user_id")).agg(
        F.sum(F.col("share") * F.col("score")).alias("passed"))
    users = stored(comments.select("user_id").distinct().join(passed, "user_id", "left").select(
        "user_id", (1 + F.coalesce("passed", F.lit(0.0))).alias("score")), "influence-scores")
    total = users.agg(F.sum("score")).first()[0]
    return users.join(received, "user_id", "left").select(
        "user_id", F.coalesce("n_replies", F.lit(0)).alias("n_replies"),
        (F.col("score") / F.lit(total)).alias("influence"))
