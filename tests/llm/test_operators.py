"""Training-data operators against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadpulse.llm import (exact_dedup, language_mixture, ngram_join, quality_additive,
                             secret_forest, source_raking, term_disclosure, token_codec,
                             tree_sharding, voronoi_topk)

COLUMNS = "doc_id long, text string, lang string, source string, digest string, size int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " \n", "one", "same words here", "same words here", "😀é <|endoftext|>!",
             "long " * 30_000]


def documents(spark, texts, lang="en"):
    """Rows with two extra columns whose names the operators use as well."""
    return spark.createDataFrame([(i, t, lang, None, "x", 1) for i, t in enumerate(texts)], COLUMNS)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ODD_TEXTS + ["copy"] * 50
    found = by_id(exact_dedup.exact_duplicates(documents(spark, texts)))
    groups = Counter(t or "" for t in texts)
    last = {t or "": i for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        row, own = found[i], text or ""
        assert (row.keep_id, row.group_size, row.kept) == (last[own], groups[own], last[own] == i)
        assert row.text_sha256 == hashlib.sha256(own.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(documents(spark, texts))
    assert kept.count() == len(groups) and "digest" in kept.columns


def test_odd_and_repeated_ids_lose_no_text_and_add_no_row(spark):
    rows = spark.createDataFrame(
        [(i, t, "en", None, "x", 1) for i, t in [
            (None, "no id"), (None, "no id"), (None, "none either"), (1, "repeated"),
            (1, "repeated"), (1, "repeated"), (2, "shared"), (2, "own text"), (3, "shared")]],
        COLUMNS)
    identified = language_mixture.keep_identified(rows, F.lit(True))
    assert sorted(identified.collect(), key=str) == sorted(rows.collect(), key=str)
    kept = exact_dedup.drop_exact_duplicates(identified).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([
        (None, "no id"), (None, "none either"), (1, "repeated"), (2, "own text"), (3, "shared")],
        key=str)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_hash_gives_every_digest_its_own_slot(size):
    words = np.random.default_rng(size).integers(0, 2 ** 63, (size, 4)).astype(np.uint64)
    slots = exact_dedup._slots(words, exact_dedup.place(words), size)
    assert sorted(slots) == list(range(size))


def test_encoding_equals_the_tokenizers_library(spark):
    random.seed(4)
    texts = ODD_TEXTS + ["".join(random.choices("the aeé😀 \n\t'sll19.-", k=30)) for _ in range(300)]
    reference = Tokenizer.from_file(VOCABULARY)
    found = by_id(token_codec.encode_documents(documents(spark, texts), VOCABULARY))
    own = token_codec.codec(open(VOCABULARY, encoding="utf-8").read())
    for i, text in enumerate(texts):
        assert found[i].ids == reference.encode(text or "", add_special_tokens=False).ids
        assert own.decode(np.array(found[i].ids, dtype=np.uint32)) == (text or "")


def brute_similar(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group, links = list(range(len(sets))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links.update((i, j))
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i], links[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    random.seed(width)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = random.choices([f"w{i}" for i in range(40)], k=random.randint(1, 80))
        for _ in range(random.randint(1, 12)):
            near = words.copy()
            near[random.randrange(len(near))] = "changed"
            texts.append(" ".join(near + ["more"] * random.randint(0, 3)))
    found = ngram_join.similar_documents(documents(spark, texts), width, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
            for r in found.collect()} == brute_similar(texts, width, percent)


def test_sets_meet_every_block_that_may_hold_a_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 3)
    monkeypatch.setattr(ngram_join, "UNION_BLOCKS", 2)
    random.seed(9)
    words, texts = [f"w{i}" for i in range(60)], list(ODD_TEXTS)
    for _ in range(60):
        words[random.randrange(60)] = f"changed{random.randrange(1000)}"
        texts += [" ".join(words)] * random.randint(1, 2)
    found = ngram_join.similar_documents(documents(spark, texts), 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
            for r in found.collect()} == brute_similar(texts, 4, 85)


def test_unions_bound_what_a_block_holds():
    sets = [ngram_join.shingles(f"{'a b c d e ' * 3} {i} f g h i j k", 3) for i in range(9)]
    union = ngram_join.union_bits(sets[:5])
    assert ngram_join.may_hold(union, sets[:5], 100).all()
    assert ngram_join.may_hold(union, sets[5:], 50).all()
    other = [ngram_join.shingles(" ".join(f"x{i}" for i in range(200)), 3)]
    assert not ngram_join.may_hold(union, other, 80).any()


def test_top_k_equals_brute_force_with_ties(spark):
    random.seed(1)
    vectors = [[random.randint(-3, 3) for _ in range(4)] for _ in range(200)] + [[1, 1, 1, 1]] * 30
    rows = list(enumerate(vectors)) + [(900, None), (901, [1, None, 1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = voronoi_topk.top_k(table, F.col("vec_id") % 20 == 0, 5, pivot_count=6).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    for q in range(0, len(vectors), 20):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)
        for rank, (score, i) in enumerate(scores[:5], 1):
            assert got[q, rank] == (i, -score)


def test_query_blocks_are_bounded():
    groups = pd.DataFrame({"cell": [4, 7, 8, 9, 10, 11], "n": [3, 3, 25, 2, 10, 1]})
    blocks = voronoi_topk.query_blocks(groups, rows=10)
    held = Counter()
    for cell, n in zip(groups["cell"], groups["n"]):
        first, spread = blocks[cell]
        assert n / spread <= 10
        held.update({b: n / spread for b in range(first, first + spread)})
    assert max(held.values()) <= 10 and sorted(held) == list(range(len(held)))


def test_top_k_over_many_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(voronoi_topk.query_blocks, "__defaults__", (7,))
    monkeypatch.setattr(voronoi_topk, "PART_ROWS", 30)
    rng = np.random.default_rng(3)
    centres = rng.integers(-60, 60, (9, 5))
    vectors = centres[rng.integers(0, 9, 400)] + rng.integers(-4, 4, (400, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<long>")
    found = voronoi_topk.top_k(table, F.col("vec_id") % 4 == 0, 6).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert len(got) == 600
    for q in range(0, 400, 4):
        scores = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)
        assert [got[q, r] for r in range(1, 7)] == [(i, -s) for s, i in scores[:6]]


def test_vectors_of_different_lengths_are_an_error(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1])], "vec_id long, embedding array<long>")
    with pytest.raises(ValueError):
        voronoi_topk.top_k(table, F.lit(True), 3)


def test_shards_are_even_and_slots_gapless(spark):
    random.seed(2)
    texts = ODD_TEXTS[:-1] + ["word " * random.randint(1, 60) for _ in range(2000)] + ["hot copy"] * 900
    rows = tree_sharding.shard_documents(documents(spark, texts), 6).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) and len(sizes) == 6
    assert sizes.max() / sizes.min() < 1.05
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])


def test_personal_data_spans_and_hiding(spark):
    texts = ODD_TEXTS + ["mail a.b@c.example.org or 10.0.0.256 or 10.0.0.25", "4111 1111 1111 1111",
                         "call +1 (555) 010-9999 now", "12" * 100_000]
    texts += [f"{place} Quillon wrote from q@mail.example.org {place}" for place in "uvwx"]
    texts += [f"wrote from here, day {i}" for i in range(60)]
    rows = documents(spark, texts)
    found = by_id(term_disclosure.personal_data(rows))
    n = len(ODD_TEXTS)
    values = [[(s.kind, (texts[i] or "")[s.start:s.end]) for s in found[i].spans]
              for i in range(len(texts))]
    assert values[n] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.25")]
    assert values[n + 1] == [("card", "4111 1111 1111 1111")]
    assert values[n + 2] == [("phone", "+1 (555) 010-9999")] and values[n + 3] == []
    assert ("term", "Quillon") in values[n + 4] and ("term", "from") not in values[n + 4]
    assert not any(values[:n])
    spans = term_disclosure.personal_data(rows)
    hidden = rows.join(spans, "doc_id").select(
        "doc_id", term_disclosure.hide_spans(F.col("text"), F.col("spans")).alias("text"))
    assert by_id(hidden)[n + 1].text == "[card]"


def test_revealing_terms_are_hidden_wherever_they_occur(spark):
    """Names and addresses are made up.  Quillon's address stands in two texts, far
    from the name, and one of them has many copies; Marwick's holds the name and stands
    in one, as does Tolland's, which doesn't."""
    far = " and so on" * 20
    texts = [f"Quillon came{far} q@mail.example.org {end}" for end in ("left", "day")]
    texts += [texts[0]] * 300 + ["then quillon left"] + ["Vesper lake"] * 300
    texts += [f"Marwick came{far} marwick.7@mail.example.org", "tell Marwick", "Tolland v@mail.example.org"]
    texts += [f"then came and left so on day {i}" for i in range(3000)]
    found = by_id(term_disclosure.personal_data(documents(spark, texts)))
    terms = [[texts[i][s.start:s.end] for s in found[i].spans if s.kind == "term"]
             for i in range(len(texts))]
    assert all(terms[i] == ["Quillon"] for i in range(302)) and terms[302] == ["quillon"]
    assert terms[603] == terms[604] == ["Marwick"] and not any(terms[303:603] + terms[605:])


def test_near_copies_do_not_make_their_words_revealing(spark):
    """The address is made up.  All texts with it are versions of one."""
    words = [f"rare{i}" for i in range(60)]
    texts = [" ".join(words[:i] + ["new"] + words[i + 1:30]) + " q@mail.example.org "
             + " ".join(words[30:]) for i in range(30)] + [f"came and went {i}" for i in range(500)]
    assert not [s for row in term_disclosure.personal_data(documents(spark, texts)).collect()
                for s in row.spans if s.kind == "term"]


def test_copies_do_not_hide_revealing_terms(spark):
    """The name and the address are made up."""
    texts = [f"Quillon {word} q@mail.example.org" for word in ("came", "went", "left")]
    texts += [texts[0]] * 1000 + [f"came went left {i}" for i in range(2000)]
    found = by_id(term_disclosure.personal_data(documents(spark, texts)))
    assert all([texts[i][s.start:s.end] for s in found[i].spans if s.kind == "term"] == ["Quillon"]
               for i in range(1003))


def test_raked_weights_meet_their_targets(spark):
    cells = spark.createDataFrame(
        [("a", "en", "t", 900), ("a", "de", "t", 50), ("b", "en", "t", 30), ("b", "de", None, 20)],
        "source string, lang string, topic string, tokens long")
    targets = source_raking.tempered_targets(cells, {"source": 0.0, "lang": 0.5, "topic": 1.0})
    raked = source_raking.rake(cells, targets).toPandas()
    assert raked.groupby("source")["weight"].sum().tolist() == pytest.approx([500, 500], rel=0.02)
    mixed = source_raking.mix_documents(documents(spark, ODD_TEXTS), {
        "source": 0.5, "lang": 0.5, "topic": 1.0})
    assert mixed.count() == len(ODD_TEXTS)


def test_mixed_documents_reach_their_target_shares(spark):
    rows = documents(spark, ["four"] * 4000).withColumn(
        "lang", F.when(F.col("doc_id") % 40 == 0, "es").otherwise("en"))
    mixed = source_raking.keep_mixed(rows, {"source": 1.0, "lang": 0.5, "topic": 1.0})
    counts = {r.lang: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert mixed.columns == rows.columns
    assert counts["es"] / sum(counts.values()) == pytest.approx(1 / (1 + 39 ** 0.5), rel=0.1)


def test_language_of_held_out_texts_and_of_mixtures(spark):
    english, german = "the cat and the dog are here ", "der hund und die katze sind hier "
    rows = documents(spark, [english * 3] * 5).union(
        documents(spark, [german * 3] * 5, "de").withColumn("doc_id", F.col("doc_id") + 10)).union(
        documents(spark, [None, "", "12 34", german, english * 4 + german * 2], None)
        .withColumn("doc_id", F.col("doc_id") + 20))
    found = by_id(language_mixture.identify_languages(rows, F.lit(True)))
    assert [found[i].lang_pred for i in range(20, 25)] == ["und", "und", "und", "de", "en"]
    assert set(found[24].languages) == {"en", "de"}


def test_quality_is_learned_and_scored_for_every_text(spark):
    good = ["Plain words stand in this text, number %s." % ("abc"[i % 3] * 5) for i in range(80)]
    bad = ["BUY!! NOW!! CHEAP!! " * (i % 5 + 2) for i in range(80)]
    rows = documents(spark, good + bad + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160)], "doc_id long, quality int")
    scores = by_id(quality_additive.score_quality(rows, labels, F.col("doc_id") % 2 == 0))
    assert all((scores[i].score >= 0.7) == (i < 80) for i in range(1, 160, 2))
    assert all(0 <= row.score <= 1 for row in scores.values()) and len(scores) == 168


def test_secret_forest_separates_keys_from_numbers(spark):
    """The keys are made up."""
    random.seed(5)
    def key():
        return "".join(random.choices("0123456789abcdef", k=24))
    texts = [f'text token = "{key()}" text' if i % 2 else f"order 2024{i:012d} text"
             for i in range(80)] + ODD_TEXTS
    rows = documents(spark, texts)
    labels = secret_forest.find_candidates(rows).select(
        "doc_id", "start", "end", (F.col("doc_id") % 2).alias("label")).filter("doc_id < 40")
    found = {r.doc_id for r in secret_forest.scan_secrets(rows, labels).collect()}
    assert found == {i for i in range(80) if i % 2}
    assert secret_forest.scan_secrets(rows, labels.filter("label = 0")).isEmpty()
    assert secret_forest.scan_secrets(rows, labels.filter("label = 1")).count() >= 80
    with pytest.raises(ValueError):
        secret_forest.scan_secrets(rows, labels.filter("label > 1"))
    assert secret_forest.scan_secrets(documents(spark, []), labels).isEmpty()


def test_short_signed_and_letter_only_secrets_are_candidates():
    """The credentials are made up."""
    for text, value in [("password = P@ssw0rd!2024, then", "P@ssw0rd!2024"), ("pwd: ab1", "ab1"),
                        ('{"db_password": "two words"}', "two words"),
                        ("see https://me:p!w@host.example.org/x", "p!w"),
                        ("the key QwErTyUiOpAsDfGhJkLz here", "QwErTyUiOpAsDfGhJkLz")]:
        assert value in [text[a:b] for a, b in secret_forest.candidate_places(text)]


def test_empty_tables(spark):
    empty = documents(spark, [])
    for result in (exact_dedup.exact_duplicates(empty), ngram_join.similar_documents(empty),
                   tree_sharding.shard_documents(empty, 4), term_disclosure.personal_data(empty),
                   source_raking.mix_documents(empty, {"source": 1.0, "lang": 1.0, "topic": 1.0}),
                   language_mixture.identify_languages(empty, F.lit(True)),
                   token_codec.encode_documents(empty, VOCABULARY),
                   quality_additive.score_quality(empty, spark.createDataFrame(
                       [], "doc_id long, quality int"), F.lit(True))):
        assert result.count() == 0
    assert voronoi_topk.top_k(spark.createDataFrame(
        [], "vec_id long, embedding array<long>"), F.lit(True), 3).count() == 0
