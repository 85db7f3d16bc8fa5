"""Texts rearranged for learning to fill in a missing middle.

Two cuts at line ends part a text into prefix, middle and suffix.  The text is
held in one byte array: sentinels are inserted at the cuts, and segments change
places by rotation, which reverses both segments and then their joint range.
A rotation is undone by rotating back, so the original text returns exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadpulse.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = (PREFIX, SUFFIX, MIDDLE)
PLAIN = "plain"


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchanges ``buffer[start:cut]`` and ``buffer[cut:end]`` by three reversals."""
    for low, high in ((start, cut), (cut, end), (start, end)):
        buffer[low:high] = buffer[low:high][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line of a text ends; a last line may lack its line break."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if text.endswith(b"\n") or not text else np.append(ends, len(text))


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its middle, between two byte positions, at the end.

    ``psm`` gives prefix, suffix, middle and ``spm`` suffix, prefix, middle,
    each behind its sentinel.
    """
    buffer = bytearray(text)
    for place, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    rotate(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    moved = buffer.index(SUFFIX)
    rest = buffer.index(MIDDLE if form == "psm" else PREFIX)
    rotate(buffer, moved, rest, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(sentinel)
        del buffer[place:place + len(sentinel)]
    return bytes(buffer)


def _characters(text: bytes) -> int:
    return len(text.decode())


def _fill(text: bytes, doc_id: int | None, seed: str, percent: int,
          suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, chosen, order = (int(h) for h in np.frombuffer(digest[:16], ">u4"))
    ends = np.append(0, line_ends(text))
    if not text or chosen % 100 >= percent or any(s in text for s in SENTINELS):
        return len(ends) - 1, PLAIN, None, None, text
    first, second = (int(ends[i]) for i in sorted((one % len(ends), two % len(ends))))
    form = "spm" if order % 100 < suffix_first else "psm"
    return (len(ends) - 1, form, _characters(text[:first]), _characters(text[first:second]),
            rearrange(text, first, second, form))


def fill_in_middle(documents: DataFrame, seed: str = "7", percent: int = 100,
                   suffix_first: int = 50) -> DataFrame:
    """Moves the middle of each whole text to its end, behind sentinels.

    The cuts, whether a text is rearranged (``percent`` of them) and whether the
    suffix comes first (``suffix_first`` of a hundred) follow from ``seed`` and
    ``doc_id``.  Empty texts and those that hold a sentinel stay as they are,
    with the form ``plain``.  Null texts count as empty.  Rows with the same
    id, or with none, are cut at the same line numbers.

    Columns: doc_id, n (lines), form, prefix_chars, middle_chars (code points,
    null if plain), output.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, forms, prefixes, middles, outputs = zip(*(
                _fill(text, doc_id, seed, percent, suffix_first) for text, doc_id in
                zip(batch["text"].to_pylist(), batch["doc_id"].to_pylist())))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(forms),
                 pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
                 pa.array(outputs, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, "
                                 "middle_chars bigint, output string")


def with_restored(rearranged: DataFrame) -> DataFrame:
    """Adds ``restored``: the original text, rebuilt from ``output`` and ``form`` alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [restore(output.encode(), form) for output, form in
                     zip(batch["output"].to_pylist(), batch["form"].to_pylist())]
            yield batch.append_column("restored", pa.array(texts, pa.binary()).cast(pa.string()))

    return rearranged.mapInArrow(run, StructType([*rearranged.schema]).add("restored", "string"))
