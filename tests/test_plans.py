"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from threadpulse.plans import batch


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_articles_hourly", "top_articles_daily", "top_users_daily",
                                  "top_users_monthly", "top_users_daily_horizon"])
def test_top_k_is_limited_before_the_shuffle(spark, sf0001, name):
    text = plan_text(getattr(batch, name)(spark, sf0001))
    assert "WindowGroupLimit" in text
    assert "Partial" in text


@pytest.mark.parametrize("name", ["top_articles_daily", "slot_profile_monthly", "top_users_weekly",
                                  "thread_rollup", "user_contributions", "parent_lookup"])
def test_no_python_and_no_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(batch, name)(spark, sf0001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in text


def test_aggregates_combine_before_shuffle(spark, sf0001):
    text = plan_text(batch.article_counts(spark, sf0001))
    assert "partial_count" in text


def test_scan_reads_only_validated_columns(spark, sf0001):
    text = plan_text(batch.slot_profile_daily(spark, sf0001))
    assert "userLocation" not in text.split("ReadSchema")[1].split("\n")[0]
