"""Scan for secrets with a random forest that removes false findings.

Every long run of key-like characters is a candidate, and so is every value,
however short, after a credential's name or in the user part of a URL.  What it
looks like (length, changes between character classes, words inside it, path
signs) and the words beside it describe it to a random forest, trained from
findings that someone has labelled.  Only what the forest takes for a secret
is reported.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.storage import stored

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
CREDENTIAL = r"(?i)pass|pwd|secret|token|credential|auth|key"
ASSIGNED = re.compile(r"""(?<![\w-])([\w-]++)["']?\s*+(?:=>|[=:])\s*+"""
                      r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',;.)\]}>]))""")
URL_USER = re.compile(r"://(?:[^\s/:@]*+:)?([^\s/]+)@")
NEIGHBOUR_LETTERS = 40
DICTIONARY_WORDS = 2_000
WORD_BUCKETS = 16
TREES = 20
DEPTH = 8


def candidate_places(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate.  A value may hold a run that is a
    candidate as well."""
    places = {m.span() for m in CANDIDATE.finditer(text)}
    places |= {m.span(m.lastindex) for m in ASSIGNED.finditer(text) if re.search(CREDENTIAL, m[1])}
    places |= {m.span(1) for m in URL_USER.finditer(text)}
    return sorted(places)


def find_candidates(documents: DataFrame) -> DataFrame:
    """Columns: doc_id, start, end (code points), value, before, after."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found += [(doc_id, start, end, text[start:end],
                           text[max(0, start - NEIGHBOUR_LETTERS):start],
                           text[end:end + NEIGHBOUR_LETTERS])
                          for start, end in candidate_places(text)]
            names = ["doc_id", "start", "end", "value", "before", "after"]
            kinds = [pa.int64()] * 3 + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], names)

    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, start bigint, end bigint, value string, before string, after string")


def covered(value: str, dictionary: frozenset[str]) -> float:
    """Share of a candidate's letters that dictionary words of three letters or
    more cover, the longest word first."""
    low, at, count = value.lower(), 0, 0
    while at < len(low):
        length = next((n for n in range(12, 2, -1) if low[at:at + n] in dictionary), 0)
        count += length
        at += length or 1
    return count / len(low)


def describe(value: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """Features of a candidate and its neighbourhood."""
    n = len(value)
    classes = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s"
               for c in value]
    words = re.findall(r"\w+", before.lower())[-2:]
    near = [0.0] * WORD_BUCKETS
    for word in words:
        near[zlib.crc32(word.encode()) % WORD_BUCKETS] = 1.0
    return [float(n), sum(a != b for a, b in zip(classes, classes[1:])) / n,
            len(set(value)) / n, *(classes.count(c) / n for c in "duls"),
            float(re.fullmatch("[0-9a-f]+", value) is not None), covered(value, dictionary),
            float(value.count("/") + (before[-1:] in "/." and before != "")),
            float(before.rstrip(" \"'")[-1:] in ("=", ":")),
            float(after[:1] in ("\"", "'")), *near]


def scan_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Places that hold a secret, in every whole text.

    ``findings`` are labelled places: doc_id, start, end and label (1 for a
    secret, 0 for a false finding; null labels are left out).  Null and empty
    texts have no findings.  If all labels are of one kind, so are all
    candidates: with false findings only nothing is reported, with secrets only
    everything, with score 1.  Labels that match no candidate are an error
    unless there are no candidates.  Rows that repeat a document are reported
    each, but count once in training.

    Columns: doc_id, start, end (code points, end exclusive), score.
    """
    candidates = stored(find_candidates(documents), "secret-candidates")
    beside = F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+")
    words = (candidates.select(F.explode(beside).alias("word")).filter("length(word) > 2")
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS))
    dictionary = frozenset(row[0] for row in words.collect())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            features = [describe(v, b, a, dictionary)
                        for v, b, a in zip(rows["value"], rows["before"], rows["after"])]
            yield rows[["doc_id", "start", "end"]].assign(features=features)

    described = stored(candidates.mapInPandas(
        run, "doc_id bigint, start bigint, end bigint, features array<double>").withColumn(
        "features", array_to_vector("features")), "secret-features")
    place = ["doc_id", "start", "end"]
    labels = findings.filter("label is not null").groupBy(*place).agg(
        F.max(F.col("label").cast("double")).alias("label"))
    known = stored(described.join(labels, place).dropDuplicates(place), "secret-labels")
    kinds = {row[0] for row in known.select("label").distinct().collect()}
    if not kinds and not described.isEmpty():
        raise ValueError("no labelled finding matches a candidate")
    if len(kinds) < 2:
        return described.filter(F.lit(kinds == {1.0})).select(*place, F.lit(1.0).alias("score"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(known)
    return forest.transform(described).filter("prediction = 1").select(
        *place, vector_to_array("probability")[1].alias("score"))
