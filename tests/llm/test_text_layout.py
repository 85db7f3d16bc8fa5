"""Search, rearranged texts and packing against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadpulse.llm import fill_middle, mixture_packing, norm_search

COLUMNS = "doc_id long, text string, source string, ids string, rank int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " \n", "\n\n", "one", "same words here", "same words here", "ÀB é\n😀 c",
             "<|endoftext|>!\nx", "has <P> in it\n", "<", "P>\n<S", "long words\n" * 20_000]


def documents(spark, texts, sources=None):
    """Rows with two extra columns whose names the operators use as well."""
    return spark.createDataFrame([(i, t, sources[i] if sources else None, "x", 1)
                                  for i, t in enumerate(texts)], COLUMNS)


def ranked(texts, queries, k):
    """Every query against every text."""
    def words(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(c.lower() if c < "\x80" else c for c in w) for w in found]

    held = [Counter(words(t)) for t in texts]
    n_texts, every = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    spread = Counter(w for h in held for w in h)
    out = set()
    for item, query in enumerate(queries):
        scores = []
        for i, h in enumerate(held):
            m = 10 + 90 * sum(h.values()) * n_texts // every if every else 10
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * spread[w] + 1)))
                * (10 ** 9 * h[w] // (1000 * h[w] + 8 * m)) for w in set(words(query))), i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(norm_search, "FIRST_ROWS", 20)
    random.seed(3)
    common, rare = "the of and to in".split(), [f"w{i}" for i in range(200)]
    texts = ODD_TEXTS + [" ".join(random.choices(common, k=9) + random.choices(rare, k=random.randint(1, 40)))
                         for _ in range(400)] + ["The w1, w2; W3 copies"] * 30
    queries = [None, "", "?!", "w1 w1 W2 w3", "the", "nowhere", "ÀB É é", "long words",
               *(" ".join(random.sample(rare, 12) + common) for _ in range(20))]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    expected = ranked(texts, queries, 10)
    for block_bytes in (norm_search.BLOCK_BYTES, 400):
        monkeypatch.setattr(norm_search, "BLOCK_BYTES", block_bytes)
        found = norm_search.best_documents(documents(spark, texts), items).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_search_of_empty_tables(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert norm_search.best_documents(documents(spark, [None, ""]).limit(0), items).isEmpty()
    assert norm_search.best_documents(documents(spark, ["word"]), items.limit(0)).isEmpty()


def test_later_buckets_are_searched_only_as_far_as_needed():
    searcher = norm_search.Searcher([np.array([0, 1])], 2, 1, np.array([10]))
    one = np.zeros(1, np.int64)
    searcher.search(np.array([7]), 5.0, one, one, np.array([5]))
    assert not len(searcher.best[0][0])  # too short for a score of 10
    searcher.search(np.array([7]), 12.0, one, one, np.array([12]))
    searcher.search(np.array([3, 9]), 12.0, np.array([0, 1]), np.zeros(2, np.int64), np.array([12, 11]))
    assert [a.tolist() for a in searcher.best[0]] == [[12], [3]]


def test_middles_move_to_the_end_and_back(spark):
    texts = ODD_TEXTS + ["".join(random.choices(["a", "é", "\n", "<P", "S>", "😀"], k=40))
                         for _ in range(200)]
    moved = fill_middle.with_restored(fill_middle.fill_in_middle(documents(spark, texts))).collect()
    forms = Counter()
    for row in moved:
        text = texts[row.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted(x % (len(lines) + 1) for x in h[:2])
        parts = ["".join(lines[a:b]) for a, b in ((0, first), (first, second), (second, None))]
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}",
                  "spm": f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"}[form]
        sizes = (None, None) if form == "plain" else (len(parts[0]), len(parts[1]))
        assert tuple(row)[1:] == (len(lines), form, *sizes, output, text)
        forms[form] += 1
    assert len(moved) == len(texts) and min(forms[f] for f in ("plain", "psm", "spm")) >= 3


def test_rates_decide_which_texts_are_rearranged(spark):
    rows = documents(spark, ["a\nb\n"] * 50)
    forms = [{r.form for r in fill_middle.fill_in_middle(rows, "s", *rates).collect()}
             for rates in ((0, 50), (100, 0), (100, 100))]
    assert forms == [{"plain"}, {"psm"}, {"spm"}]
    assert fill_middle.with_restored(fill_middle.fill_in_middle(rows.limit(0))).isEmpty()


def packed(spark, texts, sources, **options):
    """Checks that every token of every document is packed once; returns the pieces."""
    pieces = mixture_packing.pack_documents(documents(spark, texts, sources), VOCABULARY, **options)
    rows = pieces.collect()
    reference, documents_ids, windows = Tokenizer.from_file(VOCABULARY), defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.length == len(row.ids) // 4 > 0 and row.start == len(documents_ids[row.doc_id])
        documents_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        windows[row.sequence_id].append((row.offset, row.length, row.ids))
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [1]
        assert documents_ids[i] == ids
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(ids)}
    assert sorted(windows) == list(range(len(windows)))
    length, lengths = options.get("length", 2048), []
    for _, parts in sorted(windows.items()):
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts[:-1])]).tolist()
        lengths.append(sum(p[1] for p in parts))
    tail = sum(lengths) % length
    assert lengths == [length] * (sum(lengths) // length) + [
        1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1]
    whole = {r.sequence_id: r.ids for r in mixture_packing.packed_sequences(pieces).collect()}
    assert whole == {k: b"".join(p[2] for p in parts) for k, parts in windows.items()}
    return rows


def test_packing_fills_each_sequence_in_proportion(spark):
    random.seed(5)
    texts = ODD_TEXTS + [" ".join(random.choices(["word", "other", "x1"], k=random.randint(0, 300)))
                         for _ in range(600)]
    sources = [random.choice(["big", "big", "big", "mid", None, *(f"s{i}" for i in range(90))])
               for _ in texts]
    rows = packed(spark, texts, sources, length=512)
    tokens = Counter()
    for row in rows:
        tokens[row.source] += row.length
    share = tokens["big"] / sum(tokens.values())
    full = max(r.sequence_id for r in rows) - 12
    held = Counter({i: 0 for i in range(full)})
    for row in rows:
        if row.source == "big" and row.sequence_id < full:
            held[row.sequence_id] += row.length
    assert all(abs(n - share * 512) <= 2 for n in held.values())
    assert abs(sum(held.values()) - share * 512 * full) <= 2  # deficits don't add up


def test_packing_to_a_given_mixture(spark):
    texts, sources = ["a b c d e f g"] * 300, ["one"] * 100 + ["two"] * 100 + ["three"] * 100
    rows = packed(spark, texts, sources, length=64, mixture={"one": 0.5, "two": 0.25})
    first = Counter()
    for row in rows:
        if row.sequence_id < 10:
            first[row.source] += row.length
    assert first["one"] == 320 and first["two"] == 160


def test_packing_of_few_rows(spark):
    assert not packed(spark, [], [])
    assert [r.length for r in packed(spark, [None], ["a"])] == [1]


@pytest.mark.parametrize("seed", range(5))
def test_plan_serves_every_token_once(seed):
    rng = random.Random(seed)
    tokens = [rng.randint(0, 50), *(rng.choice([0, 1, 70, 4_000, 90_000]) for _ in range(20))]
    shares = [0.0001, *(rng.choice([1, 2, 5]) for _ in range(20))]
    places = mixture_packing.Places(mixture_packing.fill_plan(tokens, shares, 512), tokens)
    for queue, total in enumerate(tokens):
        served = places.served_to(np.full(places.end + 1, queue), np.arange(places.end + 1))
        assert served[0] == 0 and served[-1] == total and (np.diff(served) >= 0).all()


def test_white_space_beyond_the_fast_splitter():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = mixture_packing.encoder(file.read())
    text = " " * 1_500_000 + "x"
    ids = Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert encoder.encode(text).tolist() == ids
