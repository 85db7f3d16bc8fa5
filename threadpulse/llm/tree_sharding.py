"""Sharding by a k-d tree over document metadata.

Each node of the tree covers a range of shards.  It is split along the
metadata dimension in which its documents spread widest, at the weighted
median of their bytes, until every leaf is one shard.  Medians are found for
all nodes of a level at once from histograms of 63-bit sort keys, each pass
narrowing the range around the median, so no rows are sorted or collected.

A sort key holds the coordinate, then a hash of the text, then a hash of the
document id: equal texts lie side by side and stay in one shard unless their
group is too heavy for an even split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.storage import stored
from threadpulse.operators.sequence import POSITION, with_position

BINS = 1024
# A cut may miss the wanted weight by half this share of its node's bytes.
TOLERANCE = 0.004
SLOT_BUCKET_ROWS = 50_000


@dataclass
class _Node:
    """A range of shards, and the part of the key range that holds its median."""

    node: int
    shards: int
    weight: int = 0
    dimension: int = 0
    low: int = 0
    shift: int = 0
    below: int = 0
    cut: int | None = None


def text_dimensions() -> list[Column]:
    """Length, share of multi-byte characters and share of line breaks, each 0 to 1."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text) + 1
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return [F.log2(size) / 32, (F.octet_length(text) - F.length(text)) / size,
            F.sqrt(breaks / size)]


def _keyed(documents: DataFrame, dimensions: list[Column]) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    tail = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 16).bitwiseOR(
        F.pmod(F.xxhash64("doc_id"), F.lit(65536)))

    def key(value: Column) -> Column:
        unit = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.nanvl(value, F.lit(0.0)),
                                                                    F.lit(0.0))))
        return F.shiftleft(F.floor(unit * 65535).cast("bigint"), 47).bitwiseOR(tail)

    return documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.array(*map(key, dimensions)).alias("keys"))


def _descend(rows: DataFrame, nodes: list[_Node]) -> DataFrame:
    """Moves each row from a split node to its lower or upper child."""
    cuts = rows.sparkSession.createDataFrame(
        [(n.node, n.dimension, n.cut) for n in nodes if n.cut is not None],
        "node int, dimension int, cut bigint")
    upper = (F.get("keys", F.col("dimension")) >= F.col("cut")).cast("int")
    # One row per shard at most, so the table is small by construction.
    return rows.join(F.broadcast(cuts), "node", "left").select(
        "doc_id", "size", "text_crc32", "keys",
        F.when(F.col("cut").isNull(), F.col("node") * 2)
        .otherwise(F.col("node") * 2 + upper).alias("node"))


def _measure(rows: DataFrame, nodes: list[_Node], dimensions: int) -> None:
    """Sets each node's weight and widest dimension."""
    spread = [f(F.get("keys", F.lit(d))) for d in range(dimensions) for f in (F.min, F.max)]
    found = {r[0]: r[1:] for r in rows.groupBy("node").agg(F.sum("size"), *spread).collect()}
    for n in nodes:
        if n.node in found:
            n.weight, *ends = found[n.node]
            widths = [(ends[2 * d + 1] >> 47) - (ends[2 * d] >> 47) for d in range(dimensions)]
            n.dimension = widths.index(max(widths))
            n.low, high = ends[2 * n.dimension], ends[2 * n.dimension + 1]
            n.shift = max(0, (high - n.low).bit_length() - BINS.bit_length() + 1)


def _narrow(rows: DataFrame, nodes: list[_Node]) -> None:
    """One histogram pass: either fixes a node's cut or narrows its key range."""
    ranges = rows.sparkSession.createDataFrame(
        [(n.node, n.dimension, n.low, n.shift) for n in nodes],
        "node int, dimension int, low bigint, shift int")
    offset = F.get("keys", F.col("dimension")) - F.col("low")
    binned = (rows.join(F.broadcast(ranges), "node")
              .select("node", "size", offset.alias("offset"),
                      F.expr("shiftright(keys[dimension] - low, shift)").alias("bin"))
              .filter((F.col("offset") >= 0) & (F.col("bin") < BINS)))
    histograms: dict[int, list[tuple[int, int]]] = {n.node: [] for n in nodes}
    for node, position, weight in binned.groupBy("node", "bin").agg(F.sum("size")).collect():
        histograms[node].append((position, weight))
    for n in nodes:
        wanted = n.weight * (n.shards // 2) / n.shards
        for position, weight in sorted(histograms[n.node]):
            if n.below + weight >= wanted:
                break
            n.below += weight
        edge = n.low + (position << n.shift)
        if weight <= TOLERANCE * n.weight or n.shift == 0:
            n.cut = edge + ((1 << n.shift) if n.below + weight - wanted < wanted - n.below else 0)
        else:
            n.low, n.shift = edge, max(0, n.shift - BINS.bit_length() + 1)


def shard_documents(documents: DataFrame, shards: int | None = None,
                    target_bytes: int | None = None,
                    dimensions: list[Column] | None = None) -> DataFrame:
    """Puts every document into one of ``shards`` shards of nearly equal bytes.

    Give either ``shards`` or ``target_bytes``, the wanted bytes per shard.
    ``dimensions`` are columns between 0 and 1 (null counts as 0) that the tree
    may split on; by default they describe the text.  A document weighs the
    UTF-8 bytes of its text plus 1; a null text weighs 1.  A single document
    is never split, so a shard can exceed its share by one document.  Repeated
    rows are separate documents; an empty table gives no rows.

    Columns: doc_id, size, text_crc32, shard (from 0), slot (from 0, gapless
    within the shard).
    """
    dimensions = dimensions or text_dimensions()
    rows = stored(_keyed(documents, dimensions), "shard-keys").withColumn("node", F.lit(0))
    n_rows, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = shards or max(1, -(-total // target_bytes))
    level = [_Node(0, shards)]
    while any(n.shards > 1 for n in level):
        _measure(rows, level, len(dimensions))
        open_nodes = [n for n in level if n.shards > 1 and n.weight]
        while open_nodes:
            _narrow(rows, open_nodes)
            open_nodes = [n for n in open_nodes if n.cut is None]
        rows = _descend(rows, level)
        level = [child for n in level for child in (
            [_Node(2 * n.node, n.shards)] if n.shards == 1 else
            [_Node(2 * n.node, n.shards // 2), _Node(2 * n.node + 1, n.shards - n.shards // 2)])]
    names = rows.sparkSession.createDataFrame(
        [(n.node, i) for i, n in enumerate(sorted(level, key=lambda n: n.node))],
        "node int, shard int")
    buckets = max(16, n_rows // max(1, shards) // SLOT_BUCKET_ROWS)
    sharded = rows.join(F.broadcast(names), "node").select(
        "doc_id", "size", "text_crc32", "shard",
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("part"))
    return with_position(sharded, ["shard"], [F.col("part"), F.col("doc_id")],
                         F.col("part")).select(
        "doc_id", "size", "text_crc32", "shard", F.col(POSITION).alias("slot"))
