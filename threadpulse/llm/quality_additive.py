"""Quality classifier: an additive model with pairwise interactions.

Every feature is cut into bins.  Boosting visits the features in turn and fits
a shallow tree on one of them at a time; as such a tree is a step function,
its steps add up in one lookup table per feature.  The feature pairs that
explain most of what is left get small two-way tables, boosted likewise.
Scoring a document adds one value per table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.storage import stored

FEATURES = ("letters", "capitals", "digits", "marks", "symbols", "bars", "breaks",
            "word_length", "distinct_words", "repeated_words", "squeeze", "marked_words",
            "worst_capitals", "worst_symbols", "worst_bars", "worst_repeats")
SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 60
RATE = 0.3
STRIPE = 50


def _classes() -> np.ndarray:
    """For each byte, membership in letters, capitals, digits, marks, symbols, bars, breaks."""
    groups = (bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:?!",
              b"*#$%&@^~=<>_\\/", b"|", b"\n")
    return np.array([np.isin(np.arange(256), list(g)) for g in groups], dtype=float).T


def describe(text: str, classes: np.ndarray = _classes()) -> np.ndarray:
    """Features of a whole text; the worst stripe of 50 words counts as well."""
    raw, words = text.encode(), text.split()
    if not words:
        return np.zeros(len(FEATURES))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ classes / len(raw)
    hashes = np.array([hash(w) for w in words])
    repeats = np.append(False, hashes[1:] == hashes[:-1]).astype(float)
    capitals = np.array([len(w) > 1 and w.isupper() for w in words], dtype=float)
    symbols = np.array([w[-1] in "*#$%&!" for w in words], dtype=float)
    bars = np.array([w == "|" for w in words], dtype=float)
    starts = np.arange(0, len(words), STRIPE)
    sizes = np.minimum(STRIPE, len(words) - starts) + 5
    worst = [(np.add.reduceat(x, starts) / sizes).max() for x in (capitals, symbols, bars, repeats)]
    return np.array([*shares, len(text) / len(words), len(np.unique(hashes)) / len(words) ** 0.8,
                     repeats.mean(), len(zlib.compress(raw, 1)) / len(raw), symbols.mean(), *worst])


def text_features(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the features of each whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))],
                names=["doc_id", "features"])

    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, features array<double>")


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, and over pairs of them."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(e, features[:, i], side="right")
                         for i, e in enumerate(self.edges)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        coarse = bins * PAIR_BINS // BINS
        total = np.full(bins.shape[1], self.base)
        for i, table in enumerate(self.single):
            total += table[bins[i]]
        for (a, b), table in zip(self.pairs, self.double):
            total += table[coarse[a] * PAIR_BINS + coarse[b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.bins(features)), -30, 30)))


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree with up to four leaves over ordered bins, as one value per bin."""
    def split(low: int, high: int, depth: int) -> None:
        g, h = gradient[low:high].sum(), weight[low:high].sum()
        left_g, left_h = np.cumsum(gradient[low:high])[:-1], np.cumsum(weight[low:high])[:-1]
        if depth and len(left_g):
            gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1)
            at = int(gain.argmax())
            if gain[at] > g ** 2 / (h + 1) + 1e-6:
                split(low, low + at + 1, depth - 1)
                split(low + at + 1, high, depth - 1)
                return
        values[low:high] = g / (h + 1)

    values = np.zeros(len(gradient))
    split(0, len(gradient), 2)
    return values


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fits the tables to labels 0 and 1 by cyclic boosting of the log loss."""
    n = features.shape[1]
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) for f in features.T]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))), np.zeros((n, BINS)), [],
                          np.zeros((0, PAIR_BINS ** 2)))
    bins = model.bins(features)
    coarse = bins * PAIR_BINS // BINS
    margin = model.margin(bins)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i in range(n):
            g, h = residual()
            step = RATE * _step(np.bincount(bins[i], g, BINS), np.bincount(bins[i], h, BINS))
            model.single[i] += step
            margin += step[bins[i]]
    g, h = residual()
    gains = []
    for a, b in combinations(range(n), 2):
        cell = coarse[a] * PAIR_BINS + coarse[b]
        sums = np.bincount(cell, g, PAIR_BINS ** 2), np.bincount(cell, h, PAIR_BINS ** 2)
        gains.append(((sums[0] ** 2 / (sums[1] + 1)).sum(), a, b))
    model.pairs = [(a, b) for _, a, b in sorted(gains, reverse=True)[:PAIRS]]
    model.double = np.zeros((len(model.pairs), PAIR_BINS ** 2))
    for _ in range(ROUNDS):
        for i, (a, b) in enumerate(model.pairs):
            g, h = residual()
            cell = coarse[a] * PAIR_BINS + coarse[b]
            step = RATE * np.bincount(cell, g, PAIR_BINS ** 2) / (
                np.bincount(cell, h, PAIR_BINS ** 2) + 1)
            model.double[i] += step
            margin += step[cell]
    return model


def score_quality(documents: DataFrame, labels: DataFrame, training: Column,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Likelihood that a document is of good quality, for every whole text.

    Learns from labelled documents for which ``training`` (over ``doc_id``)
    holds, from at most ``sample_rows`` of them chosen by a hash of their id.
    Null labels are left out.  Null texts count as empty, and empty texts are
    scored as well.  Without any label every score is one half.  Repeated
    document rows are scored one by one.

    Columns: doc_id, score (0 to 1).
    """
    features = stored(text_features(documents), "text-features")
    labelled = stored(features.filter(training).join(
        labels.select("doc_id", "quality").filter("quality is not null"), "doc_id"),
        "labelled-features")
    # Hashes are spread evenly, so about this many rows lie below the bound; only
    # they are sent to the driver.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    bound = int((1 << 40) * sample_rows * 0.95 / max(labelled.count(), 1))
    sample = (labelled.filter(place < bound).orderBy(place, "doc_id").limit(sample_rows)
              .select("features", "quality").toPandas())
    width = len(FEATURES)
    model = fit(np.array(sample["features"].tolist(), dtype=float).reshape(-1, width)
                if len(sample) else np.zeros((1, width)),
                sample["quality"].to_numpy(dtype=float) if len(sample) else np.array([0.5]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["features"].flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(rows))],
                                             names=["doc_id", "score"])

    return features.mapInArrow(run, "doc_id bigint, score double")
