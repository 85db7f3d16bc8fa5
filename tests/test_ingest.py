"""Validation of export rows and topic messages."""

from __future__ import annotations

import json

from tests.fixtures import raw_frame, raw_row
from threadpulse.operators import ingest
from threadpulse.sources.tables import WIRE_FIELDS

BASE = dict(cid=1, when="2018-01-01 00:10:00", article="A", user=10, ctype="comment",
            depth=1, parent=0, likes=10, pick=True)


def outcome(spark, **override):
    row = raw_row(**BASE, fields=override)
    checked = ingest.check_archive(raw_frame(spark, [row])).collect()[0]
    return checked.reason


def test_numeric_fields_are_strict(spark):
    for bad in ["", "1.0", " 1", "1\n", "n/a", "１", "1e0", "99999999999999999999", None]:
        assert outcome(spark, depth=bad) == "depth", bad
    assert outcome(spark, articleWordCount="n/a") == "articleWordCount"
    assert outcome(spark, depth="+1") is None
    assert outcome(spark, recommendations="-0") is None


def test_first_failing_field_is_reported(spark):
    assert outcome(spark, approveDate="x", userID="y") == "approveDate"
    assert outcome(spark, articleID=None, commentType=None) == "articleID"
    assert outcome(spark, commentType=None) == "commentType"
    assert outcome(spark, editorsSelection=None) == "editorsSelection"


def test_flag_is_true_only_for_true(spark):
    rows = [raw_row(**{**BASE, "cid": i}, fields={"editorsSelection": v})
            for i, v in enumerate(["TRUE", "true", "True", "1", "yes", "False"])]
    got = {r.comment_id: r.editors_selection
           for r in ingest.valid_comments(raw_frame(spark, rows)).collect()}
    assert got == {0: True, 1: True, 2: True, 3: False, 4: False, 5: False}


def test_accepted_plus_rejected_is_the_input(spark, sf001):
    from threadpulse.sources.tables import read_archive
    raw = read_archive(spark, sf001)
    assert (ingest.valid_comments(raw).count() + ingest.comment_rejects(raw).count()
            == raw.count())


def _message(**changes):
    record = dict(zip(WIRE_FIELDS, raw_row(**BASE)))
    for k, v in changes.items():
        if v is _DROP:
            record.pop(k)
        else:
            record[k] = v
    return json.dumps(record)


_DROP = object()


def feed_reasons(spark, values):
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, "
                                     "msg_time timestamp, value string")
    return [r.reason for r in ingest.check_feed(df).orderBy("msg_offset").collect()]


def test_feed_message_rules(spark):
    values = [
        _message(),                              # clean
        _message(depth=1),                       # JSON integer accepted
        _message(depth=1.5),                     # fraction
        _message(depth="1e0"),                   # exponent in a string
        _message(createDate=_DROP),              # missing key
        _message(editorsSelection=None),         # JSON null flag
        _message(editorsSelection=True),         # non-string flag
        _message(sharing="x"),                   # unknown key ignored
        _message()[:-5],                         # truncated
        "[1, 2]",                                # not an object
        _message(userID=12345678901234567890),   # integer beyond 64 bits
    ]
    assert feed_reasons(spark, values) == [
        None, None, "depth", "depth", "createDate", "editorsSelection",
        "editorsSelection", None, "json", "json", "userID"]


def test_archive_to_feed_round_trips(spark, sf0001):
    from threadpulse.sources.tables import read_archive
    raw = read_archive(spark, sf0001)
    messages = ingest.archive_to_feed(raw).collect()
    original = sorted((tuple(r) for r in raw.collect()), key=repr)
    parsed = sorted((tuple(json.loads(m.value)[f] for f in WIRE_FIELDS) for m in messages),
                    key=repr)
    assert parsed == original
    assert all(len(json.loads(m.value)) == 15 for m in messages)


def test_csv_export_binds_by_header(spark, scratch_dir):
    import csv
    import os

    # Made-up rows; columns are shuffled and a location holds a comma and a newline.
    path = os.path.join(scratch_dir, "export.csv")
    header = list(reversed(WIRE_FIELDS))
    rows = [raw_row(**BASE), raw_row(**{**BASE, "cid": 2},
                                     fields={"userLocation": "Town, \"Quoted\"\nSecond line"})]
    with open(path, "w", newline="") as handle:
        writer = csv.writer(handle, quoting=csv.QUOTE_ALL)
        writer.writerow(header)
        for row in rows:
            record = dict(zip(WIRE_FIELDS, row))
            writer.writerow([record[f] for f in header])
    from threadpulse.sources.tables import read_archive_csv
    got = sorted(tuple(r) for r in read_archive_csv(spark, path).collect())
    assert got == sorted(rows)


def test_write_archive_splits_comments_and_rejects(spark, scratch_dir):
    import os
    rows = [raw_row(**BASE), raw_row(**{**BASE, "cid": 2}, fields={"depth": "x"})]
    out = os.path.join(scratch_dir, "typed")
    ingest.write_archive(raw_frame(spark, rows), out)
    assert [r.comment_id for r in ingest.read_comments(spark, out).collect()] == [1]
    assert [(r.commentID, r.depth, r.reason) for r in ingest.read_rejects(spark, out).collect()
            ] == [("2", "x", "depth")]


def test_metric_files_read_with_line_numbers(spark, scratch_dir):
    import os

    from threadpulse.sources.tables import read_metric_files
    # Made-up poller output: samples separated by empty lines, one cut-off line.
    run = os.path.join(scratch_dir, "metrics", "b01-0001")
    os.makedirs(run)
    with open(os.path.join(run, "utilizationraw.txt"), "w") as handle:
        handle.write("1591018886.2,50.5\n\n1591018887.2,None\n\n15910188")
    with open(os.path.join(run, "process-rate-inraw.txt"), "w") as handle:
        handle.write("1591018886.2,991.8\n\n")
    rows = sorted(tuple(r) for r in read_metric_files(
        spark, os.path.join(scratch_dir, "metrics")).collect())
    assert rows == [
        ("b01-0001/process-rate-inraw.txt", 1, "1591018886.2,991.8"),
        ("b01-0001/process-rate-inraw.txt", 2, ""),
        ("b01-0001/utilizationraw.txt", 1, "1591018886.2,50.5"),
        ("b01-0001/utilizationraw.txt", 2, ""),
        ("b01-0001/utilizationraw.txt", 3, "1591018887.2,None"),
        ("b01-0001/utilizationraw.txt", 4, ""),
        ("b01-0001/utilizationraw.txt", 5, "15910188")]


def test_routed_comments_written_by_branch(spark, scratch_dir):
    import os

    from threadpulse.operators.filters import write_routed
    rows = [raw_row(**BASE),
            raw_row(**{**BASE, "cid": 2, "ctype": "userReply", "depth": 3, "parent": 1}),
            raw_row(**{**BASE, "cid": 3, "ctype": "otherReply", "depth": 3, "parent": 1})]
    out = os.path.join(scratch_dir, "routed")
    write_routed(ingest.valid_comments(raw_frame(spark, rows)), out)
    got = {(r.comment_id, r.branch) for r in spark.read.parquet(out).collect()}
    assert got == {(1, "depth1"), (2, "reply")}
