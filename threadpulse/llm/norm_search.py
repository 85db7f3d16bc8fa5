"""Ranked lexical search over impact vectors in buckets of similar length.

A document's vector holds, for each term that some query uses, the impact of
the term on its score; a query's score is the sum over its terms.  Vectors are
ordered by length and cut into buckets.  By the Cauchy-Schwarz inequality no
score in a bucket exceeds the query's length times that of the longest vector,
so buckets that cannot reach the results so far are skipped.  In the others the
largest impact of each term bounds what the query's common terms can add: only
documents with one of its telling terms are candidates, and those that can still
reach the results are scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.batches import slices
from threadpulse.llm.storage import stored

BUCKET_ROWS = 2048
# Text of the queries answered in one pass over the documents.
BLOCK_BYTES = 4 << 20
# Vectors searched first, the longest of all, to find scores that others must reach.
FIRST_ROWS = 4096

# A to Z become small letters; other signs below 128 than letters and digits part terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The terms of a whole text in order, in UTF-8."""
    return text.encode().translate(_LETTERS).split()


def term_weight(texts: int, with_term: int) -> int:
    """Weight of a term that ``with_term`` of ``texts`` texts hold."""
    return math.floor(1000 * math.log((2 * texts + 2) / (2 * with_term + 1)))


def _counted(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Terms of each document: how many in all, and how often those of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.keys()
        for batch in slices(batches):
            totals, found, counts = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                held = Counter(filter(known.__contains__, words))
                totals.append(len(words))
                found.append([vocabulary[w] for w in held])
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()),
                 pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter(
        "doc_id is not null and text is not null").mapInArrow(
        run, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def _impacts(counted: DataFrame, weights: np.ndarray, texts: int, all_terms: int) -> DataFrame:
    """Impact vectors and their lengths; documents without any impact are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sizes = batch["n"].to_numpy(), batch["terms"].value_lengths().to_numpy()
            found, tf = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
            long = np.repeat(10 + 90 * n * texts // max(1, all_terms), sizes)
            impacts = weights[found] * (1_000_000_000 * tf // (1000 * tf + 8 * long))
            squares = np.append(0, np.cumsum(impacts.astype(float) ** 2))
            ends = np.append(0, np.cumsum(sizes))
            lengths = np.sqrt(np.maximum(0, squares[ends[1:]] - squares[ends[:-1]]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths), batch["terms"],
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impacts))],
                names=["doc_id", "length", "terms", "impacts"])

    return counted.mapInArrow(
        run, "doc_id bigint, length double, terms array<int>, impacts array<bigint>").filter(
        "length > 0")


class Searcher:
    """The best documents of a task for every query, bucket by bucket."""

    def __init__(self, queries: list[np.ndarray], vocabulary: int, k: int, least: np.ndarray):
        self.queries, self.vocabulary, self.k, self.least = queries, vocabulary, k, least.copy()
        self.roots = np.sqrt([len(q) for q in queries])
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def search(self, ids: np.ndarray, longest: float, owners: np.ndarray, found: np.ndarray,
               impacts: np.ndarray) -> None:
        """One bucket: entries of document ``owners``, term ``found`` and their impact."""
        reached = np.flatnonzero(self.roots * longest * (1 + 1e-9) >= self.least)
        if not len(reached):
            return
        order = np.argsort(found, kind="stable")
        found, owners, impacts = found[order], owners[order], impacts[order]
        edges = np.searchsorted(found, np.arange(self.vocabulary + 1))
        most = np.zeros(self.vocabulary, np.int64)
        held = np.flatnonzero(np.diff(edges))
        most[held] = np.maximum.reduceat(impacts, edges[held])
        for q in reached:
            own = self.queries[q]
            own = own[np.argsort(-most[own], kind="stable")]
            # What the terms from each place on can add at most.
            rest = np.append(np.cumsum(most[own][::-1])[::-1], 0)
            telling = int(np.count_nonzero(rest >= max(1, self.least[q])))
            if not telling:
                continue
            total = np.zeros(len(ids), np.int64)
            for i, term in enumerate(own):
                # Documents without a telling term are out; are all others out as well?
                if i >= telling and total.max() + rest[i] < self.least[q]:
                    break
                part = slice(edges[term], edges[term + 1])
                total[owners[part]] += impacts[part]
            self._keep(q, ids, total)

    def _keep(self, q: int, ids: np.ndarray, total: np.ndarray) -> None:
        new = np.flatnonzero(total >= max(1, self.least[q]))
        if len(new):
            scores = np.append(self.best[q][0], total[new])
            documents = np.append(self.best[q][1], ids[new])
            first = np.lexsort((documents, -scores))[:self.k]
            self.best[q] = scores[first], documents[first]
            if len(first) == self.k:
                self.least[q] = max(self.least[q], scores[first[-1]])


def _search(vectors: DataFrame, queries: list[np.ndarray], vocabulary: int, k: int,
            least: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(queries, vocabulary, k, least)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            for start in range(0, len(order), BUCKET_ROWS):
                bucket = batch.take(pa.array(order[start:start + BUCKET_ROWS]))
                owners = np.repeat(np.arange(bucket.num_rows),
                                   bucket["terms"].value_lengths().to_numpy())
                searcher.search(bucket["doc_id"].to_numpy(), lengths[order[start]], owners,
                                bucket["terms"].flatten().to_numpy(),
                                bucket["impacts"].flatten().to_numpy())
        for q, (scores, documents) in enumerate(searcher.best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([q] * len(scores), pa.int32()), pa.array(documents), pa.array(scores)],
                names=["query", "doc_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (vectors.mapInArrow(run, "query int, doc_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def _answer(documents: DataFrame, items: list, k: int) -> DataFrame:
    """The results of one block of items."""
    spark = documents.sparkSession
    own = [sorted(set(terms(item["text"]))) for item in items]
    vocabulary = {term: i for i, term in enumerate(sorted({t for words in own for t in words}))}
    counted = stored(_counted(documents, vocabulary), "term-counts")
    texts, all_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)),
                                   F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), term_weight(texts, 0))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(texts, n)
    vectors = stored(_impacts(counted, weights, texts, all_terms), "impact-vectors")
    queries = [np.array([vocabulary[t] for t in words], dtype=np.int64) for words in own]

    share = 1 - FIRST_ROWS / max(vectors.count(), FIRST_ROWS)
    long = vectors.agg(F.percentile_approx("length", share, 10_000)).first()[0] or 0.0
    first = _search(vectors.filter(F.col("length") >= long), queries, len(vocabulary), k,
                    np.zeros(len(queries), np.int64))
    least = np.zeros(len(queries), np.int64)
    for q, score in first.filter(F.col("rank") == k).select("query", "score").collect():
        least[q] = score
    names = spark.createDataFrame([(q, item["item_id"]) for q, item in enumerate(items)],
                                  "query int, item_id bigint")
    return _search(vectors, queries, len(vocabulary), k, least).join(names, "query").select(
        "item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each item's text.

    A term counts once for an item.  Its impact grows with its rarity and with
    its occurrences in the document, and shrinks with the document's length.
    Scores are integers; equal ones go by ascending ``doc_id``.  Documents with
    score 0 are no results, and neither are those without an id or text.
    Items without a term have no rows; repeated items are answered one by one.
    Items are taken in blocks, each with a pass over all documents.

    Columns: item_id, rank (from 1), doc_id, score.
    """
    asked = stored(items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").filter(
        "text is not null"), "search-items")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for i in range(blocks):
        part = _answer(documents, asked.filter(block == i).collect(), k)
        found = part if found is None else found.unionByName(part)
    return found
