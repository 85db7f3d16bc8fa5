"""Mixing documents to target weights by iterative proportional fitting.

Tokens are summed per cell of source, language and topic.  Raking scales the
cells until the totals of every source, every language and every topic meet
their targets, while the pattern inside the cells stays as close to the corpus
as those targets allow.  A cell's scaled weight over its own tokens is the
number of times its documents are wanted; documents are drawn accordingly.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.storage import stored

MARGINS = ("source", "lang", "topic")
ROUNDS = 6
BATCHES = 5
TOLERANCE = 0.001


def text_topic() -> Column:
    """Coarse topic of a text by its form: legal notes, tables, records or prose."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (F.when(text.contains("icense"), "legal").when(text.contains(" | "), "table")
            .when(text.rlike("[0-9]{4}"), "record").otherwise("prose"))


def tempered_targets(cells: DataFrame, exponents: Mapping[str, float]) -> DataFrame:
    """Target share of every value of every margin: its share of the tokens to
    the power of the margin's exponent.  1 keeps the shares, 0 makes them equal."""
    tables = [cells.groupBy(F.col(margin).alias("value"))
              .agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))
              .select(F.lit(margin).alias("margin"), "value", "share")
              for margin, exponent in exponents.items()]
    return reduce(DataFrame.unionByName, tables)


def rake(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``weight``: tokens wanted from each cell, as many in all as there are.

    ``targets`` has the columns margin, value and share; shares are relative
    within their margin.  Cells with a value that has no target get weight 0.
    Targets that contradict one another are met as nearly as the last round
    leaves them.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    sums = {r[0]: r[1] for r in targets.groupBy("margin").agg(F.sum("share")).collect()}
    state = cells.withColumn("weight", F.col("tokens").cast("double"))
    for m in MARGINS:
        wanted = targets.filter(F.col("margin") == m).select(
            F.col("value").alias("_value"), (F.col("share") / sums.get(m, 1) * total).alias(f"_{m}"))
        state = state.join(wanted, F.col(m).eqNullSafe(F.col("_value")), "left").drop("_value")
    state = state.fillna(0.0, [f"_{m}" for m in MARGINS])
    for _ in range(BATCHES):
        for _ in range(ROUNDS):
            for m in MARGINS:
                reached = F.sum("weight").over(Window.partitionBy(m))
                state = state.withColumn("weight", F.when(
                    reached > 0, F.col("weight") * F.col(f"_{m}") / reached).otherwise(0.0))
        state = stored(state, "raked-cells")
        first = MARGINS[0]
        missed = state.groupBy(first).agg(
            F.abs(F.sum("weight") - F.first(f"_{first}")).alias("missed"))
        if (missed.agg(F.sum("missed")).first()[0] or 0) <= TOLERANCE * total:
            break
    return state.select(*MARGINS, "tokens", "weight")


def _measured(documents: DataFrame, topic: Column) -> DataFrame:
    size = F.octet_length(F.coalesce(F.col("text"), F.lit("")))
    return documents.select("doc_id", "source", "lang", topic.alias("topic"),
                            F.greatest(F.ceil(size / 4), F.lit(1)).alias("tokens"))


def _wanted(rows: DataFrame, exponents: Mapping[str, float], budget: float = 1.0,
            targets: DataFrame | None = None) -> DataFrame:
    """How often the documents of each cell are wanted: _source, _lang, _topic, _wanted."""
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    raked = rake(cells, targets if targets is not None else tempered_targets(cells, exponents))
    return raked.select(*[F.col(m).alias(f"_{m}") for m in MARGINS],
                        (F.col("weight") / F.col("tokens") * budget).alias("_wanted"))


def _copies() -> Column:
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    return (F.floor("_wanted") + (chance < F.col("_wanted") % 1).cast("int")).cast("int")


def mix_documents(documents: DataFrame, exponents: Mapping[str, float],
                  topic: Column | None = None, budget: float = 1.0,
                  targets: DataFrame | None = None) -> DataFrame:
    """How often each document is drawn so that the mix meets its targets.

    ``topic`` is a column over ``documents``, by default the form of the text.
    Tokens are estimated at four bytes each, one at least.  ``budget`` is the
    size of the mix as a multiple of the corpus.  ``targets`` replaces the
    targets that ``exponents`` give.  A document wanted 2.3 times is drawn
    twice, and a third time with probability 0.3; the draw depends on its id
    alone.  Null sources and languages are values of their own.  Repeated rows
    are drawn together.

    Columns: doc_id, source, lang, topic, tokens, wanted, copies.
    """
    rows = stored(_measured(documents, topic if topic is not None else text_topic()), "mixing-rows")
    same_cell = reduce(Column.__and__, [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS])
    return rows.join(_wanted(rows, exponents, budget, targets), same_cell).select(
        "doc_id", *MARGINS, "tokens", F.col("_wanted").alias("wanted"), _copies().alias("copies"))


def keep_mixed(documents: DataFrame, exponents: Mapping[str, float]) -> DataFrame:
    """Every document as often as it is drawn, with its columns unchanged."""
    wanted = _wanted(_measured(documents, text_topic()), exponents)
    same_cell = (F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang"))
                 & text_topic().eqNullSafe(F.col("_topic")))
    return (documents.join(wanted, same_cell)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), _copies())))
            .select(documents.columns))
