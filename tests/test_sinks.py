"""Per-batch outputs: retries replace, revisions supersede."""

from __future__ import annotations

import os

from threadpulse.streaming.sinks import read_appended, read_batches, read_latest, write_batch

SCHEMA = "k string, pos bigint, v bigint"


def test_retried_batch_replaces_its_rows(spark, scratch_dir):
    root = os.path.join(scratch_dir, "out")
    first = spark.createDataFrame([("a", 1, 1), ("b", 1, 2)], SCHEMA)
    write_batch(first, root, 0)
    write_batch(spark.createDataFrame([("c", 1, 3)], SCHEMA), root, 1)
    write_batch(spark.createDataFrame([("c", 1, 4)], SCHEMA), root, 1)  # a retry of batch 1
    rows = sorted(tuple(r) for r in read_appended(spark, root, ["k", "v"], "k string, v bigint")
                  .collect())
    assert rows == [("a", 1), ("b", 2), ("c", 4)]


def test_latest_revision_per_key_and_per_group(spark, scratch_dir):
    root = os.path.join(scratch_dir, "rev")
    write_batch(spark.createDataFrame([("a", 1, 1), ("a", 2, 5), ("b", 1, 2)], SCHEMA), root, 0)
    write_batch(spark.createDataFrame([("a", 1, 9)], SCHEMA), root, 1)
    per_key = sorted(tuple(r) for r in read_latest(
        spark, root, ["k", "pos"], ["k", "pos", "v"], SCHEMA).collect())
    assert per_key == [("a", 1, 9), ("a", 2, 5), ("b", 1, 2)]
    per_group = sorted(tuple(r) for r in read_latest(
        spark, root, ["k"], ["k", "pos", "v"], SCHEMA, whole_groups=True).collect())
    # Group "a" was rewritten in batch 1 with one row; its older second row is stale.
    assert per_group == [("a", 1, 9), ("b", 1, 2)]


def test_empty_outputs_read_as_empty(spark, scratch_dir):
    root = os.path.join(scratch_dir, "none")
    assert read_batches(spark, root) is None
    write_batch(spark.createDataFrame([], SCHEMA), root, 0)
    assert read_appended(spark, root, ["k"], "k string").count() == 0
