"""Language identification as inference of a mixture.

A language is a distribution over hashed byte trigrams, learned from labelled
texts.  A document is taken as a mixture of languages: expectation-maximisation
estimates their proportions from the document's trigrams.  Languages leave the
set one by one while the loss of log-likelihood stays below a penalty per
language; the largest remaining share names the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.batches import limit_batches, slices

GRAMS = 1 << 14
ROUNDS = 12
SMOOTHING = 0.5
# Log-likelihood, per trigram on average, that a further language must add;
# neighbouring trigrams overlap, so a plain information criterion is too lax.
PENALTY = 0.01
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """Counts of a whole text's hashed byte trigrams, in lower case."""
    raw = np.frombuffer(f"  {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    joint = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    return np.bincount(joint >> np.uint32(18), minlength=GRAMS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        for lang, text in zip(batch["lang"], batch["text"]):
            lang = lang.as_py()
            totals[lang] = totals.get(lang, 0) + gram_counts(text.as_py())
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen)), pa.array(seen, pa.int32()),
             pa.array(counts[seen], pa.int64())], names=["lang", "gram", "n"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram probabilities, from every row with a text
    and a language.  The model has 16,384 values per language."""
    counts = (labelled.select("lang", "text").filter("lang is not null and text is not null")
              .mapInArrow(_count, "lang string, gram int, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), GRAMS), SMOOTHING)
    table[np.searchsorted(languages, counts["lang"]), counts["gram"]] += counts["n"]
    return languages, table / table.sum(axis=1, keepdims=True)


def infer_mixture(counts: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Share of each language in a document with these trigram counts."""
    seen = np.flatnonzero(counts)
    n, likely = counts[seen], model[:, seen]
    total = n.sum()

    def fit(chosen: np.ndarray) -> tuple[float, np.ndarray]:
        own, share = likely[chosen], np.full(len(chosen), 1 / len(chosen))
        for _ in range(ROUNDS if len(chosen) > 1 else 0):
            share = share * (own @ (n / (share @ own))) / total
        return float(n @ np.log(share @ own)), share

    chosen = np.arange(len(model))
    best, share = fit(chosen)
    while len(chosen) > 1:
        fewer = np.delete(chosen, share.argmin())
        fewer_best, fewer_share = fit(fewer)
        if best - fewer_best > PENALTY * total + np.log(total):
            break
        chosen, best, share = fewer, fewer_best, fewer_share
    mixture = np.zeros(len(model))
    mixture[chosen] = share
    return mixture


def _languages(documents: DataFrame, training: Column) -> Column:
    """Language, its score and the shares of all languages of ``text``.  Learns from
    ``documents``.  Python gets the texts alone, one after another."""
    limit_batches(documents.sparkSession)
    languages, model = learn_languages(documents.filter(training))

    def predict(text: str | None) -> tuple[str, float, list[tuple[str, float]]]:
        found = []
        if languages and text and any(map(str.isalpha, text)):
            mixture = infer_mixture(gram_counts(text), model)
            found = [(languages[i], float(mixture[i])) for i in np.flatnonzero(mixture)]
        name, score = max(found, key=lambda x: x[1], default=(UNKNOWN, 0.0))
        return name, min(score, 1.0), found

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [predict(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate(
                    (pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64())))],
                ["lang", "score", "languages"])
            del texts  # before the next batch is read

    # Declared as not deterministic, so that Spark doesn't run it once for each use.
    return F.arrow_udf(run, "lang string, score double, languages map<string, double>"
                       ).asNondeterministic()("text")


def identify_languages(documents: DataFrame, training: Column) -> DataFrame:
    """The languages of every whole text.

    Learns from the rows for which ``training`` holds; ``lang`` may be null
    there.  Texts that are null or hold no letter are ``und`` with score 0, and
    so is every text when nothing can be learned.  Ties go to the language
    that comes first in alphabetical order.

    Columns: doc_id, lang_pred, score (share of that language), languages (map
    of each language in the document to its share).
    """
    found = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             _languages(documents, training).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.languages")


def keep_identified(documents: DataFrame, training: Column) -> DataFrame:
    """Drops documents without an identifiable language and sets ``lang`` of the
    others to the language found.  Every row is judged by itself, whatever its id."""
    found = documents.withColumn("_found", _languages(documents, training)).filter(
        F.col("_found.lang") != UNKNOWN)
    return found.withColumn("lang", F.col("_found.lang")).select(documents.columns)
