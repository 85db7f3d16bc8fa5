"""Measurement summaries against direct computations with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest


def test_sliding_rows_across_small_chunks(spark):
    from pyspark.sql import functions as F

    from threadpulse.operators.sequence import POSITION, sliding_rows, with_position
    rows = [("a", i, (i * 37) % 11) for i in range(40)] + [("b", i, i) for i in range(7)]
    df = spark.createDataFrame(rows, "s string, t long, v long")
    positioned = with_position(df, ["s"], [F.col("t")], F.floor(F.col("t") / 6))
    got = sliding_rows(positioned, ["s"], 5, {"total": F.sum("v"), "n": F.count("v")},
                       chunk_rows=8).collect()
    for r in got:
        series = [v for s, t, v in rows if s == r.s and t <= r.t][-5:]
        assert r[POSITION] == sum(1 for s, t, _ in rows if s == r.s and t < r.t)
        assert (r.total, r.n) == (sum(series), len(series))
    assert len(got) == len(rows)
