"""The merged comment table and what is built from it, against plain Python.

All comments are made up for the tests.
"""

from __future__ import annotations

import contextlib
import io
import json
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from threadpulse.operators import activity, discussions, influence, rebuild, threads, versions
from threadpulse.operators.ingest import COMMENT_COLUMNS, feed_outcomes
from threadpulse.plans import batch, history, live
from threadpulse.session import stored, use_utc
from threadpulse.sources.tables import FEED_SCHEMA, WIRE_FIELDS
from threadpulse.streaming.ingest import COMMENT_SCHEMA, run_to_end
from threadpulse.streaming.live import period_messages


def rows_of(spark, comments):
    """Typed comments from dictionaries; what they leave out is filled in."""
    use_utc(spark)
    filled = [{"approve_date": 100, "article_id": "A", "article_word_count": 1, "comment_type": "comment",
               "create_date": c["comment_id"] * 3600, "depth": 1, "editors_selection": False,
               "in_reply_to": 0, "recommendations": 0, "user_display_name": "n", "user_id": 1} | c
              for c in comments]
    rows = [tuple(c.get(f) for f in COMMENT_COLUMNS[:-1]) + (None,) for c in filled]
    return spark.createDataFrame(rows, COMMENT_SCHEMA).withColumn("ts", F.timestamp_seconds("create_date"))


def thread(seed, n=400, users=25):
    """Comments of all depths; some answer a comment that doesn't exist."""
    rng, comments = random.Random(seed), []
    for i in range(1, n + 1):
        depth = rng.choice([1, 1, 2, 2, 3]) if i > 10 else 1
        above = [c["comment_id"] for c in comments if c["depth"] == depth - 1]
        comments.append({"comment_id": i, "depth": depth, "user_id": rng.randint(1, users) ** 2,
                         "comment_type": "comment" if depth == 1 else rng.choice(["userReply"] * 4 + ["editorReply"]),
                         "in_reply_to": rng.choice([*above[:3], *above, 9999]) if depth > 1 else 0,
                         "user_display_name": rng.choice([None, "Zoë \"Z\"", ""]),
                         "recommendations": rng.randint(0, 9), "article_id": rng.choice("ABCD"),
                         "create_date": rng.randint(0, 90 * 86400), "editors_selection": rng.random() < 0.1})
    return comments


def test_merging_keeps_the_latest_version_whatever_the_order(spark, scratch_dir):
    rng = random.Random(1)
    delivered = [{"comment_id": rng.choice([1, 2, 3, 2 ** 21, 2 ** 40]), "create_date": 5, "approve_date": rng.randint(1, 3),
                  "recommendations": rng.randint(0, 2), "user_location": rng.choice([None, "", "b", "é"]),
                  "editors_selection": rng.random() < 0.5} for _ in range(120)]

    def order(c):
        place = c["user_location"]
        return (-c["approve_date"], -c["recommendations"], c["editors_selection"],
                place is not None, (place or "").encode())

    best = {}
    for c in delivered:
        best[c["comment_id"]] = min(best.get(c["comment_id"], c), c, key=order)
    expected = rows_of(spark, list(best.values())).toPandas()
    for name in ("one", "two"):
        root = f"{scratch_dir}/{name}"
        for part in (delivered[:50], delivered[30:], delivered[:10]):
            versions.merge_comments(rows_of(spark, part), root)
        assert_same_rows(versions.read_current(spark, root), expected)
        rng.shuffle(delivered)
    before = sorted(Path(root).rglob("*.parquet"))
    assert versions.merge_comments(rows_of(spark, delivered), root) == 0
    assert sorted(Path(root).rglob("*.parquet")) == before


def test_a_merge_shuffles_whole_comments_once(spark):
    comments = versions.latest_versions(rows_of(spark, [{"comment_id": i} for i in range(9)]))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        comments.repartition(3).explain()
    assert plan.getvalue().count("Exchange rangepartitioning(comment_id") == 1
    assert "Exchange hashpartitioning" not in plan.getvalue()


def test_a_first_merge_reads_its_input_at_most_twice(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    comments = rows_of(spark, [{"comment_id": i} for i in range(800)]).mapInArrow(count, COMMENT_SCHEMA)
    assert versions.merge_comments(comments.limit(0), scratch_dir) == 0
    read.value = 0
    assert versions.merge_comments(comments, scratch_dir) == 800
    # Once to find the ranges and once to deal out; a part shows that there are any.
    assert read.value < 3 * 800


def test_a_late_vote_rewrites_only_its_span(spark, scratch_dir):
    comments = [{"comment_id": i * versions.SPAN_IDS} for i in range(3)]
    assert versions.merge_comments(rows_of(spark, comments), scratch_dir) == 3
    assert versions.merge_comments(rows_of(spark, [comments[1] | {"recommendations": 5}]), scratch_dir) == 1
    assert [p.name for p in Path(scratch_dir, "comments", "version=1").glob("span=*")] == ["span=1"]
    likes = {r.comment_id: r.recommendations for r in versions.read_current(spark, scratch_dir).collect()}
    assert likes == {0: 0, versions.SPAN_IDS: 5, 2 * versions.SPAN_IDS: 0}


def test_a_stream_merges_into_the_table(spark, scratch_dir):
    for part, likes in enumerate((1, 4, 2)):
        rows_of(spark, [{"comment_id": i, "recommendations": likes} for i in range(part, part + 3)]).coalesce(
            1).write.mode("append").parquet(f"{scratch_dir}/in")
    for _ in range(2):
        stream = spark.readStream.schema(COMMENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
        run_to_end(versions.start_comment_merge(stream, f"{scratch_dir}/table", f"{scratch_dir}/ck"))
        likes = {r.comment_id: r.recommendations
                 for r in versions.read_current(spark, f"{scratch_dir}/table").collect()}
        assert likes == {0: 1, 1: 4, 2: 4, 3: 4, 4: 2}


def test_documents_nest_every_reply_under_its_parent(spark):
    comments = thread(2) + [{"comment_id": 5000 + i, "depth": 2, "in_reply_to": 1, "create_date": 5000 - i // 2}
                            for i in range(3000)]
    below = defaultdict(list)
    for c in comments:
        below[c["depth"], c["in_reply_to"]].append(c)

    def document(c):
        replies = sorted(below[c["depth"] + 1, c["comment_id"]], key=lambda r: (r["create_date"], r["comment_id"]))
        return {"id": c["comment_id"], "user": c.get("user_id", 1), "name": c.get("user_display_name", "n"),
                "time": c["create_date"], "likes": c.get("recommendations", 0),
                "replies": [document(r) for r in replies]}

    def size(d):
        return 1 + sum(map(size, d["replies"]))

    found = {r.root_id: r for r in discussions.thread_documents(rows_of(spark, comments)).collect()}
    roots = [c for c in comments if c["depth"] == 1]
    assert len(found) == len(roots)
    for root in roots:
        row, expected = found[root["comment_id"]], document(root)
        assert (json.loads(row.value), row.n_comments, row.article_id) == (
            expected, size(expected), root["article_id"])


def test_influence_equals_the_linear_solution(spark):
    comments = thread(3)
    authors = {c["comment_id"]: c["user_id"] for c in comments if c["depth"] < 3}
    users = sorted({c["user_id"] for c in comments})
    weights = np.zeros((len(users), len(users)))
    for c in comments:
        target = authors.get(c["in_reply_to"])
        if c["comment_type"] == "userReply" and target not in (None, c["user_id"]):
            weights[users.index(target), users.index(c["user_id"])] += 1
    given = weights.sum(axis=0)
    passed = np.where(given > 0, weights / np.maximum(given, 1), 1 / len(users))
    solution = np.linalg.solve(np.eye(len(users)) - 0.85 * passed, np.full(len(users), 0.15 / len(users)))
    found = influence.user_influence(rows_of(spark, comments)).orderBy("user_id").toPandas()
    assert found["user_id"].tolist() == users
    assert found["n_replies"].tolist() == weights.sum(axis=1).astype(int).tolist()
    assert found["influence"].to_numpy() == pytest.approx(solution, rel=1e-3)
    assert found["influence"].sum() == pytest.approx(1)


def test_influence_of_a_large_circle_needs_few_terms(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(influence, "stored", lambda df, name: tables.append(name) or stored(df, name))
    comments = [{"comment_id": i, "user_id": i} for i in range(2000)]
    comments += [{"comment_id": 5000 + i, "user_id": i, "depth": 2, "comment_type": "userReply",
                  "in_reply_to": (i + 1) % 2000} for i in range(2000)]
    found = influence.user_influence(rows_of(spark, comments)).toPandas()
    assert found["influence"].to_numpy() == pytest.approx(1 / 2000, rel=1e-3)
    assert tables.count("influence-terms") <= 2


def test_influence_without_replies_is_equal(spark):
    found = influence.user_influence(rows_of(spark, [{"comment_id": i, "user_id": i} for i in range(4)]))
    assert [(r.n_replies, r.influence) for r in found.collect()] == [(0, 0.25)] * 4


def test_rebuilt_results_equal_the_queries_of_each_period(spark, scratch_dir):
    comments = rows_of(spark, thread(4))
    rebuild.write_results(comments, scratch_dir)
    for out in rebuild.OUTPUTS:
        rows = {"query1": activity.top_articles, "query2": activity.slot_counts,
                "query3": threads.top_users}[out.query](comments, out.period)
        expected = period_messages(rows, out).toPandas()
        assert len(expected) > 2
        assert_same_rows(spark.read.parquet(f"{scratch_dir}/{out.name}"), expected)


def test_corrections_leave_only_rebuilt_results(spark):
    columns = "query string, period string, window_start string, value string"
    right = [("q", "day", str(i), json.dumps({"time": i, "list": [{"id": 7, "count": 1.25}, {"id": 8, "count": 1}]}))
             for i in range(4)]
    published = [right[0][:3] + ('{"list":[{"id":7,"count":1.2500001}, {"id":8,"count":1.0}], "time":0}',),
                 right[1][:3] + ('{"time":1,"list":[{"id":8,"count":1},{"id":7,"count":1.25}]}',),
                 right[2][:3] + ('{"time":2,"list":[{"id":7,"count":1.26},{"id":8,"count":1}]}',),
                 ("q", "day", "9", '{"time":9,"list":[]}')]
    found = rebuild.corrections(spark.createDataFrame(published, columns), spark.createDataFrame(right, columns))
    assert {r.window_start: (r.published, r.corrected) for r in found.collect()} == {
        "1": (published[1][3], right[1][3]), "2": (published[2][3], right[2][3]), "9": (published[3][3], None)}


def test_the_message_table_keeps_only_the_text_of_rejected_messages(spark):
    # Both messages are made up for the test.
    whole = json.dumps(dict.fromkeys(WIRE_FIELDS, "1"))
    messages = spark.createDataFrame([(0, 0, None, whole), (0, 1, None, whole[:-1])], FEED_SCHEMA)
    found = {r.msg_offset: (r.accepted, r.value, r.comment_id) for r in feed_outcomes(messages).collect()}
    assert found == {0: (True, None, 1), 1: (False, whole[:-1], None)}


def test_corrections_read_the_raw_tables_once(spark, sf0001, monkeypatch):
    read = []
    for module, name in ((live.ingest, "start_feed_ingest"), (batch, "read_archive"), (live, "read_archive")):
        monkeypatch.setattr(module, name, lambda *a, f=getattr(module, name), name=name: read.append(name) or f(*a))
    history.correct_live_stats(spark, sf0001)
    assert sorted(read) == ["read_archive", "start_feed_ingest"]


def test_streamed_ranking_with_expiring_parents_equals_the_batch_rule(spark, sf001):
    rows = live.feed_to_comments(spark, sf001).select(*COMMENT_COLUMNS)
    known = rows.unionByName(batch.comments(spark, sf001))
    expected = threads.top_users(rows, "month", horizon=live.PARENT_HORIZON_SECONDS, lookup=known)
    assert_same_rows(live.stream_top_users_horizon(spark, sf001), expected.toPandas())
