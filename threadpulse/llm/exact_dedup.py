"""Exact deduplication against a minimal perfect hash index of known texts.

The distinct SHA-256 digests of earlier documents are split into segments of
bounded size.  Each segment is a minimal perfect hash table: a digest's words
choose a displacement, the displacement gives its slot, and the slot holds the
full digest, the document that stays and the number of copies.  A lookup is a
hit only if the slot's digest equals the sought one byte for byte.  New texts
are grouped by digest before the lookup, so a text copied a billion times is
looked up once; texts the index does not know form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.prefilter import without
from threadpulse.llm.storage import numbered, stored

SEGMENT_DIGESTS = 16_384
# Stands for a missing id while groups are compared; below every other id.
NO_ID = -2 ** 63
INDEX_SCHEMA = ("segment bigint, displacements array<int>, digests binary, "
                "winners array<bigint>, copies array<bigint>")


def text_digests(documents: DataFrame, *carried: str) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each text, and the ``carried``
    columns; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), *carried)


def group_digests(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest ``doc_id``, or NO_ID where no row has one,
    and the number of rows."""
    return digests.groupBy("digest").agg(F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("winner"),
                                         F.count(F.lit(1)).alias("copies"))


def _segment(segments: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(segments))


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def _displaced(words: np.ndarray, displacements: np.ndarray, size: int) -> np.ndarray:
    """Slot of each digest under a displacement; each one scatters digests anew."""
    moved = words[:, 1] + displacements.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((moved * (words[:, 2] | np.uint64(1))) >> np.uint64(32)) % np.uint64(size)


def _slots(words: np.ndarray, displacements: np.ndarray, size: int) -> np.ndarray:
    """Slot of each digest.  A negative displacement names the slot itself."""
    d = displacements[(words[:, 0] % np.uint64(len(displacements))).astype(np.int64)]
    return np.where(d < 0, -d - 1, _displaced(words, d, size).astype(np.int64))


def place(words: np.ndarray) -> np.ndarray:
    """Displacements that send distinct digests to the slots 0 to n - 1, one each.

    Buckets are placed from the fullest to the emptiest; a bucket with a
    single digest takes any slot still free.
    """
    size = len(words)
    buckets = (words[:, 0] % np.uint64(max(1, size // 2))).astype(np.int64)
    displacements = np.zeros(max(1, size // 2), dtype=np.int32)
    members = np.argsort(buckets, kind="stable")
    counts = np.bincount(buckets, minlength=len(displacements))
    starts = np.cumsum(counts) - counts
    taken = np.zeros(size, dtype=bool)
    for bucket in np.argsort(-counts, kind="stable"):
        if counts[bucket] < 2:
            break
        own = words[members[starts[bucket]:starts[bucket] + counts[bucket]]]
        first, chunk = 0, 64
        while True:
            steps = np.arange(first, first + chunk)[:, None]
            slots = np.sort(_displaced(own, steps, size))
            fits = ~taken[slots].any(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
            if fits.any():
                displacements[bucket] = first + int(fits.argmax())
                taken[slots[fits.argmax()]] = True
                break
            first, chunk = first + chunk, min(4096, chunk * 2)
    displacements[counts == 1] = -np.flatnonzero(~taken) - 1
    return displacements


def _build_segment(rows: pd.DataFrame) -> pd.DataFrame:
    words = _words(rows["digest"].tolist())
    displacements = place(words)
    order = np.argsort(_slots(words, displacements, len(words)))
    return pd.DataFrame({
        "segment": [rows["segment"].iloc[0]], "displacements": [displacements],
        "digests": [words[order].tobytes()], "winners": [rows["winner"].to_numpy()[order]],
        "copies": [rows["copies"].to_numpy()[order]]})


def build_index(known: DataFrame, segments: int) -> DataFrame:
    """Index over grouped digests: one row per segment, its slots in arrays."""
    return (known.withColumn("segment", _segment(segments)).groupBy("segment")
            .applyInPandas(_build_segment, INDEX_SCHEMA))


def _merge_segment(index: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    if index.empty:
        return new[["digest", "winner", "copies"]]
    slots = index.iloc[0]
    known = _words([slots["digests"]])
    winners, copies = np.array(slots["winners"]), np.array(slots["copies"])
    hit = np.zeros(len(new), dtype=bool)
    if len(new):
        sought = _words(new["digest"].tolist())
        at = _slots(sought, np.asarray(slots["displacements"]), len(known))
        hit = (known[at] == sought).all(axis=1)
        winners[at[hit]] = np.maximum(winners[at[hit]], new["winner"].to_numpy()[hit])
        copies[at[hit]] += new["copies"].to_numpy()[hit]
    raw = slots["digests"]
    merged = pd.DataFrame({"digest": [raw[i:i + 32] for i in range(0, len(raw), 32)],
                           "winner": winners, "copies": copies})
    return pd.concat([merged, new.loc[~hit, ["digest", "winner", "copies"]]])


def merge_groups(index: DataFrame, new: DataFrame, segments: int) -> DataFrame:
    """Looks new grouped digests up in the index.  One row per distinct digest
    of either side, with the document that stays and the number of copies."""
    keyed = new.withColumn("segment", _segment(segments))
    return (index.groupBy("segment").cogroup(keyed.groupBy("segment"))
            .applyInPandas(_merge_segment, "digest binary, winner bigint, copies bigint"))


def _with_winners(digests: DataFrame) -> DataFrame:
    """Adds to stored digests the ``winner`` and the number of ``copies`` of each."""
    rows, first, last = digests.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    segments = rows // SEGMENT_DIGESTS + 1
    earlier = F.coalesce(F.col("doc_id") <= ((first or 0) + (last or 0)) // 2, F.lit(False))
    index = build_index(group_digests(digests.filter(earlier)), segments)
    groups = merge_groups(index, group_digests(digests.filter(~earlier)), segments)
    return digests.join(groups.withColumn("winner", F.nullif("winner", F.lit(NO_ID))), "digest")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every document, the one that stays of those with the same text.

    Texts are equal when identical; null counts as empty.  The row with the
    largest ``doc_id`` stays.  The documents in the lower half of the id range
    are indexed, the later ones are looked up.  Rows that repeat a ``doc_id``
    count as copies and stay or go together; rows without one never stay while
    another copy has one.  An empty table gives no rows.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    return _with_winners(stored(text_digests(documents), "text-digests")).select(
        "doc_id", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per text, with its columns unchanged: one with the largest ``doc_id``.

    Rows are told apart by a number of their own, so neither repeated ids nor
    missing ones take other texts along.
    """
    rows = numbered(documents)
    found = stored(_with_winners(stored(text_digests(rows, "_row"), "text-digests")), "text-winners")
    staying = (found.filter(F.col("doc_id").eqNullSafe(F.col("winner")))
               .groupBy("digest").agg(F.min("_row").alias("_row")))
    dropped = stored(found.select("_row").join(staying, "_row", "left_anti"), "repeated-documents")
    return without(rows, dropped, "_row").select(documents.columns)
