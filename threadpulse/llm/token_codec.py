"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A piece of text has exactly one encoding, and so has each of its prefixes; the
last token of a prefix is therefore unique.  An automaton over the vocabulary
lists the tokens that end at each position.  One of them is the prefix's last
token if it may follow the last token of the prefix before it.  Whether two
tokens may stand side by side depends on the two alone: merging their joint
bytes from scratch has to give the same pair.  Following the stored tokens
back from the end of the piece gives its ids.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.batches import limit_batches, slices

# The split pattern of byte-level vocabularies: contractions, then letters,
# digits and other signs with an optional leading space, then white space.
PIECES = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
          r"|\s++$|\s+(?!\S)|\s")
# Pieces kept per generation, at most 40 MB; the one before is kept as well.
CACHED_PIECES = 200_000
CACHED_LETTERS = 40
# Pairs of tokens whose adjacency is kept, at most 50 MB.
CACHED_PAIRS = 500_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    return letters | {b: chr(256 + i) for i, b in enumerate(
        b for b in range(256) if b not in letters)}


class Adjacency(dict):
    """Whether a token may follow another, by ``first id << 32 | second id``.

    While the joint bytes of two tokens are merged, each token grows through
    the parts it is made of.  The pair breaks if the parts that meet at the
    boundary would merge before either is used up by its own token; of equal
    merges the leftmost comes first.
    """

    def __init__(self, merges: list[tuple[int, int, int]], size: int):
        super().__init__()
        self.rank = {a << 32 | b: rank for rank, (a, b, _) in enumerate(merges)}
        self.made = [-1] * size
        self.parts = [(i, i) for i in range(size)]
        self.size = size
        for rank, (a, b, merged) in enumerate(merges):
            if self.made[merged] < 0:
                self.made[merged], self.parts[merged] = rank, (a, b)

    def __missing__(self, pair: int) -> bool:
        left, right = pair >> 32, pair & 0xFFFFFFFF
        if left == self.size:
            return True
        if len(self) >= CACHED_PAIRS:
            self.clear()
        left_used = right_used = len(self.rank)
        while True:
            rank = self.rank.get(left << 32 | right)
            if rank is not None and rank < left_used and rank <= right_used:
                return self.setdefault(pair, False)
            if self.made[left] > self.made[right]:
                left_used, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                right_used, right = self.made[right], self.parts[right][0]
            else:
                return self.setdefault(pair, True)


class Codec(dict):
    """Encodes and decodes with one vocabulary; maps known pieces to their ids
    as little-endian 32-bit bytes."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        model = spec["model"]
        values = {letter: b for b, letter in byte_letters().items()}
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.bytes[i] = bytes(values[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.adjacent = Adjacency([(ids[a], ids[b], ids[a + b]) for a, b in pairs],
                                  len(self.bytes))
        self.start = len(self.bytes)  # stands before the first token
        self.automaton = ahocorasick.Automaton()
        for i in ids.values():
            self.automaton.add_word(self.bytes[i].decode("latin-1"), (i, len(self.bytes[i])))
        self.automaton.make_automaton()
        self.older: dict[str, bytes] = {}
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None

    def encode_piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1")
        adjacent = self.adjacent
        last: list[int | None] = [None] * (len(letters) + 1)
        last[0] = self.start
        starts = last.copy()
        for end, (token, length) in self.automaton.iter(letters):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if before is not None and adjacent[before << 32 | token]:
                    last[end + 1], starts[end + 1] = token, end + 1 - length
        ids, end = [], len(letters)
        while end:
            ids.append(last[end])
            end = starts[end]
        ids.reverse()
        return array("I", ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        encoded = self.older.get(piece) or self.encode_piece(piece)
        if len(piece) <= CACHED_LETTERS:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = encoded
        return encoded

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        parts = self.specials.split(text) if self.specials else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(np.array([self.special[part]], dtype="<u4").tobytes())
            else:
                out.extend(map(self.__getitem__, self.pieces.findall(part)))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=1)
def codec(vocabulary: str) -> Codec:
    """One codec per Python worker, kept between tasks."""
    return Codec(vocabulary)


def _map_texts(documents: DataFrame, vocabulary_path: str, schema: str,
               columns: Callable[[Codec, list[str]], dict[str, pa.Array]]) -> DataFrame:
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in slices(batches):
            found = columns(own, batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.values()],
                                             names=["doc_id", *found])

    limit_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id bigint, {schema}")


def encode_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token ids of every whole text.

    ``vocabulary_path`` names a byte-level BPE file of the tokenizers library,
    readable where the job is started.  A special token's string in a text
    becomes that token; none are added.  Null texts count as empty and give an
    empty list.  Repeated rows are encoded one by one.

    Columns: doc_id, n_tokens, ids.
    """
    def columns(own: Codec, texts: list[str]) -> dict[str, pa.Array]:
        ids = [own.encode(text) for text in texts]
        sizes = [len(i) // 4 for i in ids]
        return {"n_tokens": pa.array(sizes, pa.int64()), "ids": pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *sizes]), pa.int32()),
            pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))}

    return _map_texts(documents, vocabulary_path, "n_tokens bigint, ids array<int>", columns)


def round_trip_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encodes every whole text, decodes the ids again and returns digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded text in UTF-8).
    """
    def columns(own: Codec, texts: list[str]) -> dict[str, pa.Array]:
        encoded = [own.encode(text) for text in texts]
        decoded = [own.decode(np.frombuffer(ids, dtype="<u4")) for ids in encoded]
        return {"n_tokens": pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
                "decoded_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest()
                                            for text in decoded])}

    return _map_texts(documents, vocabulary_path,
                      "n_tokens bigint, ids_sha256 string, decoded_sha256 string", columns)
