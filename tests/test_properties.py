"""Generated inputs against straightforward Python statements of the rules."""

from __future__ import annotations

import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from threadpulse.functions.formatting import java_double
from threadpulse.functions.validate import strict_long

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def python_strict_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if LONG_MIN <= value <= LONG_MAX else None


def test_strict_long_matches_python_rule(spark):
    rng = random.Random(7)
    alphabet = "0123456789+-. e\n\t１"
    values = []
    for _ in range(400):
        kind = rng.randrange(3)
        if kind == 0:
            values.append(rng.choice(["", "+", "-"]) + "".join(
                rng.choice("0123456789") for _ in range(rng.randint(1, 21))))
        elif kind == 1:
            values.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))))
        else:
            values.append(str(rng.randint(LONG_MIN - 5, LONG_MAX + 5)))
    values.append(None)
    values += [str(LONG_MAX), str(LONG_MIN), str(LONG_MAX + 1), str(LONG_MIN - 1),
               "+0", "-0", "007", " 1", "1 ", "1\n", ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(strict_long(df.s).alias("v")).collect()]
    assert got == [python_strict_long(v) for v in values]


@settings(max_examples=500, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_java_double_round_trips_and_uses_java_layout(x):
    text = java_double(x)
    assert float(text) == x
    magnitude = abs(x)
    if magnitude == 0 or 1e-3 <= magnitude < 1e7:
        assert "E" not in text and "." in text
        assert re.fullmatch(r"-?[0-9]+\.[0-9]+", text)
    else:
        assert re.fullmatch(r"-?[0-9]\.[0-9]+E-?[0-9]+", text)
    digits = text.lstrip("-").split("E")[0].replace(".", "").strip("0")
    assert len(digits) <= 17 or math.isclose(float(text), x)


def _python_period_start(seconds: int, period: str) -> int:
    import calendar
    import datetime as dt

    moment = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)
    if period == "hour":
        start = moment.replace(minute=0, second=0)
    elif period == "day":
        start = moment.replace(hour=0, minute=0, second=0)
    elif period == "month":
        start = moment.replace(day=1, hour=0, minute=0, second=0)
    elif period.endswith("_week"):
        names = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
        first = names.index(period[:-5])
        day = moment.replace(hour=0, minute=0, second=0)
        start = day - dt.timedelta(days=(day.weekday() - first) % 7)
    else:
        base = dt.datetime(1970, 1, 28)
        days = (moment - base).days
        start = base + dt.timedelta(days=days - days % 30)
    return calendar.timegm(start.timetuple())


def test_period_starts_match_calendar(spark):
    from pyspark.sql import functions as F

    from threadpulse.functions.periods import period_start_seconds, slot_of_day
    rng = random.Random(11)
    # Instants from 1900 to 2100, leap days and pre-epoch times included.
    seconds = [rng.randint(-2208988800, 4102444800) for _ in range(300)]
    seconds += [951782400, 951868799, 1709164800, -1, 0, 86399, 86400]
    periods = ["hour", "day", "month", "monday_week", "thursday_week", "sunday_week", "days30"]
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    got = df.select("s", *[period_start_seconds(F.col("s"), p).alias(p) for p in periods],
                    slot_of_day(F.col("s")).alias("slot")).collect()
    for row in got:
        for p in periods:
            assert row[p] == _python_period_start(row.s, p), (row.s, p)
        assert row.slot == ((row.s % 86400) // 3600) // 2 * 2


def test_top_k_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from threadpulse.operators.ranking import top_k
    rng = random.Random(5)
    rows = [(rng.randrange(6), f"k{rng.randrange(40):02d}", rng.randrange(5)) for _ in range(600)]
    # Distinct (group, key) pairs with summed measures, many ties.
    totals = {}
    for g, k, m in rows:
        totals[(g, k)] = totals.get((g, k), 0) + m
    df = spark.createDataFrame([(g, k, m) for (g, k), m in totals.items()],
                               "g int, k string, m long")
    got = sorted((r.g, r.pos, r.k) for r in
                 top_k(df, ["g"], [F.col("m").desc(), F.col("k").asc()], 3).collect())
    want = []
    for g in sorted({g for g, _ in totals}):
        ranked = sorted(((-m, k) for (gg, k), m in totals.items() if gg == g))[:3]
        want += [(g, i + 1, k) for i, (_, k) in enumerate(ranked)]
    assert got == want
