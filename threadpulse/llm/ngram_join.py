"""Exact similarity join on word n-grams with a token-group matrix.

Two texts are linked if the Jaccard similarity of their n-gram sets reaches a
threshold.  Then the sets differ in few n-grams, so of the segments into which
the range of hash values is cut, some are the same in both.  Every set lists
its fullest segments, enough of them for linked sets to share one.  Sets that
share a segment form a region; no link leaves a region.

A region's sets are dealt into blocks of about the same size, sets with the same
smallest hash together as far as they fit.  Each block's union of n-grams is
kept as a bit map, which bounds from above how much of a set the block can hold.
A set is sent only to the blocks that may hold enough of it, and compared there.
Equal sets count as one throughout; their copies return at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.batches import limit_batches, slices
from threadpulse.llm.components import connected_components
from threadpulse.llm.prefilter import likely, without
from threadpulse.llm.storage import numbered, stored

BLOCK_SETS = 256
# Blocks whose unions a set meets in one task.
UNION_BLOCKS = 64
# Segments per n-gram in which linked sets can differ; more than 1.
SPREAD = 1.5
_FACTOR = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over their range."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams of ``width`` words.

    A to Z are lowered; ASCII white space separates words.  A shorter text is
    one n-gram, a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_FACTOR) + hashes[i:len(words) - width + 1 + i]
    return np.unique(_mixed(total))


class Segments:
    """Which segments of a set to list, for a threshold in hundredths.

    Sets are classed by size.  A set is listed in its own class and in that of
    the largest set it may be linked with, so two linked sets meet in the class
    of the larger one.
    """

    def __init__(self, percent: int):
        self.percent = percent
        ratio = max(1.5, (100 / percent) ** 4)
        self.bounds = np.unique(np.ceil(ratio ** np.arange(1, 60)).clip(max=2 ** 40)).astype(int)

    def difference(self, size: int, other: int) -> int:
        """Most n-grams in which linked sets of these sizes can differ."""
        return (100 - self.percent) * (size + other) // (100 + self.percent)

    def list(self, tokens: np.ndarray) -> np.ndarray:
        size, largest, out = len(tokens), len(tokens) * 100 // self.percent, []
        sums = np.append(np.uint64(0), np.cumsum(tokens))
        own, last = np.searchsorted(self.bounds, [size, largest], side="right")
        for group in range(own, last + 1):
            end = int(self.bounds[group]) - 1
            count = int(self.difference(end, end) * SPREAD) + 1
            edges = (np.arange(1, count) * (2.0 ** 64 / count)).astype(np.uint64)
            at = np.concatenate(([0], np.searchsorted(tokens, edges), [size]))
            wanted = self.difference(size, min(largest, end)) + 1
            fullest = np.argsort(-np.diff(at), kind="stable")[:wanted].astype(np.int64)
            content = sums[at[fullest + 1]] - sums[at[fullest]]
            place = fullest.astype(np.uint64) * np.uint64(64) + np.uint64(group)
            out.append(_mixed(content + _mixed(place + np.uint64(_FACTOR))))
        return np.concatenate(out).view(np.int64)


def _describe(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Each text's set and, once per task and set, its segments with a number (``node``).

    Numbers rise from row to row, so they take little room beside the segments
    when these are shuffled.
    """
    limit_batches(documents.sparkSession)
    segments = Segments(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copies in one task list their segments once.
        listed = set()
        for batch in slices(batches):
            sets = [shingles(text.as_py(), width) for text in batch["text"]]
            digests = [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets]
            lists, nodes = [], []
            for tokens, digest, node in zip(sets, digests, batch["node"].to_pylist()):
                known = digest is None or digest in listed
                lists.append([] if known else segments.list(tokens))
                nodes.append(None if known else node)
                listed.add(digest)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()),
                 pa.array([s[:1].view(np.int64)[0] if len(s) else None for s in sets], pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(nodes, pa.int64()),
                 pa.array(lists, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "least", "digest", "node", "segments"])

    return _texts(documents).withColumn("node", F.monotonically_increasing_id()).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, least bigint, digest binary, node bigint, "
             "segments array<bigint>")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.coalesce(F.col("text"), F.lit("")).alias("text"))


def _with_texts(members: DataFrame, documents: DataFrame) -> DataFrame:
    return members.join(likely(_texts(documents), members, "doc_id"), "doc_id").select(
        "doc_id", "copies", "region", "block", "blocks", "text")


def _with_tokens(members: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = [shingles(text.as_py(), width).tobytes() for text in batch["text"]]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "tokens", pa.array(tokens, pa.binary()))

    return _with_texts(members, documents).mapInArrow(
        run, "doc_id bigint, copies bigint, region bigint, block int, blocks int, tokens binary")


def union_bits(sets: list[np.ndarray]) -> bytes:
    """Bit map of all n-grams of a block, with 8 to 16 bits for each."""
    tokens = np.unique(np.concatenate(sets))
    bits = np.zeros(8 << int(len(tokens)).bit_length(), dtype=bool)
    bits[tokens & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def may_hold(union: bytes, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets may have enough n-grams in a block to be linked with a member."""
    bits = np.unpackbits(np.frombuffer(union, dtype=np.uint8))
    sizes = np.array([len(s) for s in sets])
    held = bits[np.concatenate(sets) & np.uint64(len(bits) - 1)]
    return 100 * np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64) >= percent * sizes


def _sets(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(t, dtype=np.uint64) for t in rows["tokens"]]


def _qualifying(tokens: DataFrame, percent: int) -> DataFrame:
    """The sets, once for every block of their region that may hold enough of them
    (``other``)."""
    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[["region", "block", "blocks"]].head(1).assign(bits=union_bits(_sets(rows)))

    def choose(rows: pd.DataFrame, unions: pd.DataFrame) -> pd.DataFrame:
        others = [[] for _ in range(len(rows))]
        if len(rows):
            sets = _sets(rows)
            for other, bits in zip(unions["block"], unions["bits"]):
                for i in np.flatnonzero(may_hold(bits, sets, percent)):
                    others[i].append(other)
        return rows.drop(columns="part").assign(
            others=pd.Series(others, index=rows.index, dtype=object))

    unions = stored(tokens.groupBy("region", "block").applyInPandas(
        unite, "region bigint, block int, blocks int, bits binary"), "block-unions")
    parts = F.floor((F.col("blocks") - 1) / UNION_BLOCKS).cast("int")
    asked = tokens.withColumn("part", F.explode(F.sequence(F.lit(0), parts)))
    met = (unions.withColumn("part", F.floor(F.col("block") / UNION_BLOCKS).cast("int"))
           .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (asked.groupBy("region", "block", "part")
            .cogroup(met.groupBy("region", "at", "part"))
            .applyInPandas(choose, tokens.withColumn("others", F.array("block")).schema)
            .withColumn("other", F.explode("others")).drop("others"))


def block_links(queries: list[np.ndarray], members: list[np.ndarray],
                percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query set, the members it is linked with, by position."""
    tokens = np.concatenate(members)
    owners = np.repeat(np.arange(len(members)), [len(m) for m in members])
    order = np.argsort(tokens, kind="stable")
    tokens, owners, sizes = tokens[order], owners[order], np.array([len(m) for m in members])
    for i, query in enumerate(queries):
        low, high = np.searchsorted(tokens, query), np.searchsorted(tokens, query, side="right")
        held = high - low
        if 100 * np.count_nonzero(held) >= percent * len(query):
            places = np.repeat(high - np.cumsum(held), held) + np.arange(held.sum())
            common = np.bincount(owners[places], minlength=len(members))
            yield i, np.flatnonzero(100 * common >= percent * (len(query) + sizes - common))


def _solve(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = _sets(rows)
        ids, copies = rows["doc_id"].to_numpy(), rows["copies"].to_numpy()
        upper = np.flatnonzero(rows["block"] == rows["high"].iloc[0])
        lower = np.flatnonzero(rows["block"] == rows["low"].iloc[0])
        same = rows["high"].iloc[0] == rows["low"].iloc[0]
        links, least = np.zeros(len(rows), dtype=np.int64), ids.copy()
        if not len(lower) or not len(upper):
            return pd.DataFrame({"a": ids, "b": least, "links": links})
        for i, found in block_links([sets[i] for i in upper], [sets[i] for i in lower], percent):
            own, others = upper[i], lower[found]
            others = others[others != own]
            links[own] += copies[others].sum()
            if not same:
                links[others] += copies[own]
            if len(others):
                joined = least[np.append(others, own)]
                least[np.isin(least, joined)] = joined.min()
        return pd.DataFrame({"a": ids, "b": least, "links": links})
    return run


def _solve_texts(width: int, percent: int):
    """Links in a region with a single block.  Its texts are smaller than their sets."""
    solve = _solve(percent)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        tokens = [shingles(text, width).tobytes() for text in rows["text"]]
        return solve(rows.drop(columns="text").assign(tokens=tokens, low=0, high=0))
    return run


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar n-gram sets, directly or in steps.

    Two documents are linked if the sets of their ``width``-word n-grams have
    a Jaccard similarity of at least ``percent`` hundredths.  Texts that are
    null, empty or without words have an empty set and no links.  Repeated
    rows are linked copies of each other.

    Columns: doc_id, n_shingles, component_id (smallest linked doc_id, in any
    number of steps), n_links (documents linked directly).
    """
    described = stored(_describe(documents, width, percent), "shingle-segments")
    sets = stored(described.filter("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
        F.min("least").alias("least"), F.min("node").alias("node"),
        F.collect_set("node").alias("nodes")), "distinct-sets")
    # Of equal sets listed by several tasks, one list is enough.
    again = sets.select(F.explode("nodes").alias("again"), "node").filter("again <> node")
    lists = without(described.select("node", "segments").filter("node is not null"),
                    again.select(F.col("again").alias("node")), "node")
    first = F.min("a").over(Window.partitionBy("segment"))
    regions = connected_components(
        lists.select(F.col("node").alias("a"), F.explode("segments").alias("segment"))
        .select("a", first.alias("b")).filter("a <> b"))
    blocks = regions.groupBy(F.col("component").alias("region")).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    members = stored(sets.select("doc_id", "copies", "least", "node").join(
        regions.select("node", F.col("component").alias("region")), "node").drop("node")
        .join(blocks, "region"), "region-members")
    # More sets with the same smallest hash than a block takes are spread over several.
    crowded = (members.filter("blocks > 1").groupBy("region", "least")
               .agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("spread")).filter("spread > 1"))
    spot = F.pmod(F.xxhash64("doc_id"), F.coalesce("spread", F.lit(1)))
    members = members.join(crowded, ["region", "least"], "left").withColumn(
        "block", F.pmod(F.xxhash64("least", spot), "blocks").cast("int"))
    tokens = stored(_with_tokens(members.filter("blocks > 1"), documents, width), "region-tokens")
    # Every pair of blocks that may share links meets once.
    pairs = (_qualifying(tokens, percent).withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other")))
    columns = "a bigint, b bigint, links bigint"
    found = stored(
        pairs.groupBy("region", "low", "high").applyInPandas(_solve(percent), columns).unionByName(
            _with_texts(members.filter("blocks = 1"), documents).groupBy("region").applyInPandas(
                _solve_texts(width, percent), columns)), "similar-pairs")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    joined = connected_components(found.filter("a <> b"))
    classes = (sets.select("digest", "copies", "doc_id")
               .join(links, F.col("doc_id") == F.col("a"), "left")
               .join(joined, F.col("doc_id") == F.col("node"), "left")
               .select("digest", F.coalesce("component", "doc_id").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return described.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keeps the first row of every group, with its columns unchanged: the one with the
    smallest ``doc_id``, or the first in the table if ids are missing or repeated.

    Rows are told apart by a number of their own, so such ids take no other text along.
    """
    rows = numbered(documents)
    found = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), width, percent)
    dropped = stored(found.filter("doc_id <> component_id").select(F.col("doc_id").alias("_row")),
                     "similar-documents")
    return without(rows, dropped, "_row").select(documents.columns)
