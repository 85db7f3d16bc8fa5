"""Result shapes and encodings."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from threadpulse.functions.formatting import java_double
from threadpulse.operators import export


@pytest.fixture(scope="module")
def ranks(spark):
    rows = [(dt.datetime(2020, 1, 1), 1, 10062542, 46.2), (dt.datetime(2020, 1, 1), 2, 1012682, 0.0),
            (dt.datetime(2020, 1, 2), 1, 5, 12345678.9)]
    return spark.createDataFrame(rows, "window_start timestamp, pos bigint, user_id bigint, "
                                       "score double")


def test_java_double_text():
    assert [java_double(v) for v in (0.0, 46.2, 1e7, 12345678.9, 100.0, 1e23, 0.001)] == [
        "0.0", "46.2", "1.0E7", "1.23456789E7", "100.0", "1.0E23", "0.001"]


def test_tuple_lines(ranks, scratch_dir, spark):
    lines = export.tuple_lines(ranks, "pos", "user_id", "score")
    assert [r.line for r in lines.collect()] == [
        "(1577836800000,[(10062542,46.2), (1012682,0.0)])",
        "(1577923200000,[(5,1.23456789E7)])"]
    target = os.path.join(scratch_dir, "lines")
    export.write_text_lines(lines, target)
    with pytest.raises(Exception):
        export.write_text_lines(lines, target)


def test_padded_user_rank_and_records(ranks):
    padded = {r.window_start: r.ranking for r in export.padded_user_rank(ranks).collect()}
    first = padded[dt.datetime(2020, 1, 1)]
    assert len(first) == 10 and first[0].user_id == 10062542
    assert all(e.user_id == 0 and e.score == 0.0 for e in first[2:])
    recs = {r.key: json.loads(r.value) for r in export.user_rank_records(ranks).collect()}
    assert recs[1577836800000][1] == {"userId": 1012682, "score": 0.0}
    assert recs[1577836800000][9] == {"userId": 0, "score": 0.0}


def test_article_exports(spark):
    rows = [(dt.datetime(2020, 1, 1), 1, "a", 5), (dt.datetime(2020, 1, 1), 2, "b", 3)]
    top = spark.createDataFrame(rows, "window_start timestamp, pos bigint, article_id string, "
                                      "n_comments bigint")
    padded = export.padded_article_rank(top).collect()[0].ranking
    assert padded[2] is None and padded[0].article_id == "a"
    rec = export.article_rank_records(top).collect()[0]
    assert rec.key == 1
    assert json.loads(rec.value) == [
        {"articleID": "a", "nComments": 5, "timestamp": "2020-01-01T00:00"},
        {"articleID": "b", "nComments": 3, "timestamp": "2020-01-01T00:00"}, None]
    msg = json.loads(export.period_list_json(top, "pos", "article_id", "n_comments")
                     .collect()[0].value)
    assert msg == {"time": 1577836800000,
                   "list": [{"id": "a", "count": 5}, {"id": "b", "count": 3}]}


def test_binary_slot_records(spark):
    rows = [(dt.datetime(2020, 1, 1), 22, 300)]
    slots = spark.createDataFrame(rows, "window_start timestamp, slot int, n_comments bigint")
    rec = export.slot_count_records(slots).collect()[0]
    assert bytes(rec.key) == (22).to_bytes(4, "big")
    assert bytes(rec.value) == (300).to_bytes(8, "big")
    listed = export.ordered_slot_list(slots).collect()[0]
    assert [(e.slot, e.n_comments) for e in listed.slots] == [(22, 300)]
