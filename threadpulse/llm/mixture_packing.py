"""Token sequences of one length, each filled from all sources in proportion.

Every source has a queue of documents.  Sequences are filled by deficit
round-robin: a queue is credited its share of each sequence and serves as many
whole tokens; what it is owed is carried to the next.  Until a queue runs dry
the tokens it has served follow from the number of the sequence alone, so every
task can place its documents by itself, with all deficits carried across tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadpulse.llm.batches import slices
from threadpulse.llm.storage import stored
from threadpulse.llm.token_codec import PIECES, byte_letters

# Sources with a smaller share of the mixture stand in one queue together, so
# there are at most 65 queues and each serves whole tokens to every sequence.
LEAST_SHARE = 1 / 64
CREDITS = 1 << 16


class Encoder:
    """Ids of whole texts, equal to those of the tokenizers library."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        values = {letter: b for b, letter in byte_letters().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(values.__getitem__, token)): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.vocabulary = vocabulary
        self.fast = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks,
                                      special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space beyond the stack of the fast splitter
            slow = Tokenizer.from_str(self.vocabulary)
            return np.array(slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(vocabulary)


@dataclass
class Phase:
    """Sequences filled at the same shares: ``count`` of them from number ``first``."""

    first: int
    count: int
    size: int
    credits: list[int]
    served: list[int]


def _last_shares(left: Sequence[int], credits: Sequence[int], size: int) -> list[int]:
    """One sequence in which a queue runs dry: the others take over what it lacks."""
    given = [0] * len(left)
    while room := size - sum(given):
        open_queues = [k for k in range(len(left)) if left[k] > given[k]]
        total = sum(credits[k] for k in open_queues)
        for k in open_queues:
            wanted = max(1, room * credits[k] // total)
            given[k] += min(wanted, left[k] - given[k], size - sum(given))
    return given


def fill_plan(tokens: Sequence[int], shares: Sequence[float], length: int) -> list[Phase]:
    """Phases in which queues of ``tokens`` fill sequences of ``length`` tokens.

    Only the first queue's share may be below one token a sequence.  Tokens left
    at the end fill sequences whose lengths are powers of two.
    """
    credits = [max(1, round(CREDITS * share / sum(shares))) for share in shares]
    left, phases, first = list(tokens), [], 0
    while total := sum(left):
        size = length if total >= length else 1 << total.bit_length() - 1
        own = [c if n else 0 for c, n in zip(credits, left)]
        count = min((n - 1) * sum(own) // (size * c) for c, n in zip(own, left) if c)
        if count < 1 or size < length:
            count, own = 1, _last_shares(left, credits, size)
        phases.append(Phase(first, count, size, own, [t - n for t, n in zip(tokens, left)]))
        ends = np.cumsum([0, *own], dtype=object) * (count * size) // sum(own)
        left = [n - int(b - a) for n, a, b in zip(left, ends, ends[1:])]
        first += count
    return phases


class Places:
    """Where the tokens of each queue lie, from the phases of a plan."""

    def __init__(self, phases: Sequence[Phase], tokens: Sequence[int]):
        end = phases[-1].first + phases[-1].count if phases else 0
        phases = [*phases, Phase(end, 1, 0, [1] * len(tokens), list(tokens))]
        self.end = end
        self.first = np.array([p.first for p in phases])
        self.size = np.array([p.size for p in phases])
        self.credits = np.array([np.cumsum([0, *p.credits]) for p in phases])
        self.served = np.array([np.cumsum([0, *p.served]) for p in phases])

    def before(self, queue: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Tokens that all queues before ``queue`` serve to the sequences before ``sequence``."""
        phase = np.searchsorted(self.first, sequence, side="right") - 1
        filled = (sequence - self.first[phase]) * self.size[phase]
        return (self.served[phase, queue]
                + filled * self.credits[phase, queue] // self.credits[phase, -1])

    def served_to(self, queue: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        return self.before(queue + 1, sequence) - self.before(queue, sequence)

    def sequence_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The sequence that holds a queue's token at ``position``."""
        low, high = np.zeros_like(position), np.full_like(position, self.end)
        while (high - low > 1).any():
            middle = (low + high) // 2
            held = self.served_to(queue, middle) <= position
            low, high = np.where(held, middle, low), np.where(held, high, middle)
        return low

    def cut(self, queue: np.ndarray, position: np.ndarray, length: np.ndarray) -> dict:
        """Pieces of runs of tokens: row, start in the run, length, sequence_id, offset."""
        first = self.sequence_of(queue, position)
        many = self.sequence_of(queue, position + length - 1) - first + 1
        row = np.repeat(np.arange(len(many)), many)
        sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        queue, position, end = queue[row], position[row], (position + length)[row]
        served = self.served_to(queue, sequence)
        start = np.maximum(served, position)
        size = np.minimum(self.served_to(queue, sequence + 1), end) - start
        others = self.before(queue, sequence + 1) - self.before(queue, sequence)
        pieces = {"row": row, "start": start - position, "length": size,
                  "sequence_id": sequence, "offset": others + start - served}
        return {name: values[size > 0] for name, values in pieces.items()}


def _encoded(documents: DataFrame, vocabulary: str, end_token: int) -> DataFrame:
    """Ids of each text, its task and the tokens of its source before it in the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), {}
        encode = encoder(vocabulary).encode
        for batch in slices(batches):
            ids, places = [], []
            for source, text in zip(batch["source"].to_pylist(), batch["text"]):
                found = np.append(encode(text.as_py()), end_token)
                places.append(before.get(source, 0))
                before[source] = places[-1] + len(found)
                ids.append(found.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([task] * len(ids), pa.int32()),
                 pa.array(places, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "source", "task", "before", "doc_tokens", "ids"])

    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInArrow(run, "doc_id bigint, source string, task int, before bigint, "
                                        "doc_tokens bigint, ids binary"), "token-ids", "zstd")


def pack_documents(documents: DataFrame, vocabulary_path: str, length: int = 2048,
                   end_token: int = 1, mixture: Mapping[str, float] | None = None) -> DataFrame:
    """Packs all documents, each with ``end_token`` at its end, into sequences.

    ``mixture`` gives the share of a sequence that each source is to fill, by
    default its share of all tokens.  Sources that it doesn't name, or gives less
    than a 64th, fill the rest together.  When a queue runs dry, the others take
    its place, so every token is packed once.  All sequences are ``length`` tokens
    long but the last few, whose lengths are powers of two.

    Null texts count as empty and give their end token; a null source counts as
    an empty one.  Repeated rows are packed one by one.

    Columns: doc_id, source, start (of the piece in its document), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.
    """
    if length < 1 / LEAST_SHARE:
        raise ValueError("a sequence must have room for a token of every queue")
    with open(vocabulary_path, encoding="utf-8") as file:
        encoded = _encoded(documents, file.read(), end_token)
    totals = stored(encoded.groupBy("task", "source").agg(F.sum("doc_tokens").alias("tokens")),
                    "source-tokens")
    every = totals.agg(F.sum("tokens")).first()[0] or 0
    if mixture is None:
        large = totals.groupBy("source").agg(F.sum("tokens").alias("tokens")).filter(
            F.col("tokens") >= every * LEAST_SHARE)
        mixture = {row["source"]: row["tokens"] / every for row in large.collect()}
    whole = max(1.0, sum(mixture.values()))
    mixture = {s: share / whole for s, share in mixture.items() if share >= LEAST_SHARE * whole}
    named = sorted(mixture)
    queue = F.coalesce(F.array_position(F.array(*map(F.lit, named)).cast("array<string>"),
                                        F.col("source")), F.lit(0)).cast("int")

    # A queue's documents follow one another by task and source.
    in_task = Window.partitionBy("task", "queue").orderBy("source")
    tasks = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    queued = totals.withColumn("queue", queue)
    earlier = queued.groupBy("queue", "task").agg(F.sum("tokens").alias("tokens")).select(
        "queue", "task", F.coalesce(F.sum("tokens").over(tasks), F.lit(0)).alias("earlier"))
    offsets = stored(queued.withColumn("own", F.sum("tokens").over(in_task) - F.col("tokens"))
                     .join(earlier, ["queue", "task"])
                     .select("task", "source", "queue", (F.col("own") + F.col("earlier"))
                             .alias("earlier")), "queue-places")
    sums = dict(queued.groupBy("queue").agg(F.sum("tokens")).collect())
    tokens = [sums.get(k, 0) for k in range(len(named) + 1)]
    shares = [max(0.0, 1 - sum(mixture[s] for s in named)), *(mixture[s] for s in named)]
    places = Places(fill_plan(tokens, shares, length), tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = places.cut(batch["queue"].to_numpy().astype(np.int64),
                               batch["position"].to_numpy(), batch["doc_tokens"].to_numpy())
            ids = [batch["ids"][row].as_buffer()[4 * start:4 * (start + size)].to_pybytes()
                   for row, start, size in zip(*(found[c].tolist()
                                                 for c in ("row", "start", "length")))]
            row = pa.array(found.pop("row"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(row), batch["source"].take(row),
                 batch["doc_tokens"].take(row), pa.array(ids, pa.binary()),
                 *map(pa.array, found.values())],
                names=["doc_id", "source", "doc_tokens", "ids", *found])

    return encoded.join(offsets, ["task", "source"]).select(
        "doc_id", "source", "queue", (F.col("earlier") + F.col("before")).alias("position"),
        "doc_tokens", "ids").mapInArrow(
        run, "doc_id bigint, source string, doc_tokens bigint, ids binary, start bigint, "
             "length bigint, sequence_id bigint, offset bigint")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves.  Columns: sequence_id, ids (of all its pieces in order)."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(
        ordered["ids"], F.lit("").cast("binary"),
        lambda joined, piece: F.concat(joined, piece)).alias("ids"))
