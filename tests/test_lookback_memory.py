"""Test that lookback joins do not sort events or event-order pairs when the orders table is too large to broadcast."""

import re

import pytest

from clickloom import scratch, settings
from clickloom.operators import ranges
from clickloom.plans import available_plans, get_plan_sql
from tests.compare import assert_matches_sql
from tests.test_physical_plans import get_executed_plan


@pytest.fixture(scope="module")
def many_orders_spark(spark):
    """Return a Spark session that treats even a small orders table as too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    session.conf.set(settings.RANGE_HASH_JOIN_THRESHOLD.key, "1")
    return session


def find_period_join_stages(plan: str) -> list[str]:
    """Return the plan fragment from each period join up to the next downstream shuffle."""
    matches = re.finditer(r"Join\S* \[user_id#\w+, _period#", plan)
    return [plan[: match.end()].rpartition("Exchange ")[2] for match in matches]


@pytest.fixture
def run_unsorted(many_orders_spark, awkward_dir, monkeypatch):
    """Return a query runner that asserts period join stages have no sort, in both final and intermediate plans."""
    original_store, join_stages = scratch._store, []

    def spy_store(df, path):
        if "order_id" in df.columns:
            join_stages.extend(find_period_join_stages(get_executed_plan(df)))
        return original_store(df, path)

    def run_query(name):
        plan = available_plans()[name]
        result = plan(many_orders_spark, awkward_dir)
        join_stages.extend(find_period_join_stages(get_executed_plan(result)))
        assert join_stages and not [stage for stage in join_stages if "Sort" in stage]
        if sql := get_plan_sql(plan):
            assert assert_matches_sql(result, sql, awkward_dir) > 0
        return result

    monkeypatch.setattr(scratch, "_store", spy_store)
    return run_query


def test_attribution_touches_uses_shuffled_hash_join_unless_period_is_skewed(
    many_orders_spark, awkward_dir, monkeypatch
):
    def get_hash_join_flags():
        join_stages = find_period_join_stages(
            get_executed_plan(
                available_plans()["attribution_touches"](many_orders_spark, awkward_dir)
            )
        )
        return {"ShuffledHashJoin" in stage for stage in join_stages}

    assert get_hash_join_flags() == {True}
    monkeypatch.setattr(
        ranges,
        "SPLIT_SORT_ABOVE",
        settings.ThresholdSetting(settings.SPLIT_SORT_ABOVE.key, 1),
    )
    assert get_hash_join_flags() == {False}


def test_falls_back_to_sort_merge_join_when_orders_exceed_task_memory(
    many_orders_spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ranges, "_MAX_HASHED_RANGES", 1)
    result = available_plans()["attribution_lookback_sweep"](
        many_orders_spark, awkward_dir
    )
    assert [
        "SortMergeJoin" in stage
        for stage in find_period_join_stages(get_executed_plan(result))
    ] == [True]


def test_lookback_sweep_does_not_sort_events(run_unsorted):
    run_unsorted("attribution_lookback_sweep")


def test_restatements_do_not_sort_events(run_unsorted):
    run_unsorted("attribution_restatements")


def test_assisted_conversions_device_comparison_does_not_sort_events(run_unsorted):
    run_unsorted("assisted_conversions")


def test_export_attribution_does_not_sort_events(run_unsorted):
    run_unsorted("export_results_restart")


def test_last_touch_does_not_sort_events(run_unsorted):
    run_unsorted("last_touch_attribution")


def test_publish_named_tables_attribution_does_not_sort_events(run_unsorted):
    run_unsorted("publish_named_tables")


def test_daily_revenue_does_not_sort_events(run_unsorted):
    run_unsorted("referrer_revenue_daily")
