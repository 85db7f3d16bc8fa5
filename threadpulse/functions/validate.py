"""Strict parsing of the string fields of a comment record.

A Spark cast from string to bigint trims white space and a ``$`` anchor
accepts a final newline, so both are guarded by an explicit full-match
pattern that admits only an optional sign and ASCII digits.  ``try_cast``
then rejects values beyond 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only, anchored at both ends of the
# text (\A and \z, so a trailing newline does not match).
LONG_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_long(col: Column) -> Column:
    """The bigint written by ``col``, or NULL when it is not a plain integer."""
    return F.when(col.rlike(LONG_PATTERN), col.try_cast("bigint"))


def flag_true(col: Column) -> Column:
    """True exactly when the text is ``true`` in any letter case."""
    return F.coalesce(F.lower(col) == F.lit("true"), F.lit(False))
