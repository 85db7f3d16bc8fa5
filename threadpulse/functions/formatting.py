"""Text and binary encodings used by the result exports."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def java_double(x: float | None) -> str | None:
    """A double as Java prints it, with the shortest round-trip digits.

    Plain notation with at least one fractional digit for magnitudes in
    [1e-3, 1e7), else ``d.dddE<n>``.
    """
    if x is None:
        return None
    x = float(x)
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exponent = Decimal(repr(x)).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    # value = 0.<text> * 10^point, i.e. the decimal point sits after `point` digits
    point = len(digits) + exponent
    prefix = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            body = "0." + "0" * (-point) + text
        elif point >= len(text):
            body = text + "0" * (point - len(text)) + ".0"
        else:
            body = text[:point] + "." + text[point:]
        return prefix + body
    mantissa = text[0] + "." + (text[1:] or "0")
    return f"{prefix}{mantissa}E{point - 1}"


@pandas_udf(T.StringType())
def java_double_text(values: pd.Series) -> pd.Series:
    """Vectorised :func:`java_double` over a double column (NULL stays NULL)."""
    return values.map(lambda v: None if pd.isna(v) else java_double(v))


def number_text(col: Column, is_double: bool) -> Column:
    """Whole numbers print plain; doubles print as Java does."""
    return java_double_text(col) if is_double else col.cast("string")


def big_endian_int(col: Column) -> Column:
    """A 4-byte big-endian two's-complement encoding of an int column."""
    return F.unhex(F.lpad(F.hex(col.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def big_endian_long(col: Column) -> Column:
    """An 8-byte big-endian two's-complement encoding of a bigint column."""
    return F.unhex(F.lpad(F.hex(col.cast("bigint")), 16, "0"))
