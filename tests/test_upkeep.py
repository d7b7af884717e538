"""Test that compaction and erasure modify only the targeted data and recover from interrupted writes."""

from datetime import timedelta

import pytest

from clickloom.incremental.event_store import EventStore
from clickloom.incremental.retention import RetainedActivity
from clickloom.plans.upkeep import event_store_compaction
from clickloom.sinks.partitioned import MergeTable
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.shops import Event, Order, at, day, make_dataframe


def inject_partial_overwrite_failure(monkeypatch):
    original_overwrite = MergeTable.overwrite_partitions

    def fail_after_partial_overwrite(table, df):
        original_overwrite(table, df.limit(1))
        raise InterruptedError

    monkeypatch.setattr(
        MergeTable, "overwrite_partitions", fail_after_partial_overwrite
    )


def test_compaction_report_matches_reference_sql(spark, awkward_dir):
    report_df = event_store_compaction(spark, awkward_dir)
    sql = """SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS events, count(DISTINCT user_id) AS users,
                    count(DISTINCT load_date) AS deliveries, min(event_ts) AS first_ts, max(event_ts) AS last_ts
             FROM shop_events GROUP BY event_date"""
    assert_matches_sql(
        report_df.drop("files_before", "bytes_before", "files_after"), sql, awkward_dir
    )
    assert report_df.filter(
        "files_before < deliveries OR files_after <> 1 OR bytes_before <= 0"
    ).isEmpty()


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    events = [
        Event(1, event_ts, load_date=day(delay_days))
        for event_ts in (at(), None)
        for delay_days in (0, 0, 1, 2)
    ]
    events.append(Event(2, at(days=1)))
    store = EventStore(spark, tmp_path)
    store.backfill(make_dataframe(spark, events))
    already_compact_files = set(tmp_path.glob("event_date=2024-01-02/*.parquet"))
    assert_rows_equal(
        store.file_sizes().drop("bytes"), [(day(0), 3), (None, 3), (day(1), 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_partial_overwrite_failure(patch)
        store.compact()

    EventStore(spark, tmp_path).compact()
    assert_rows_equal(store.read().drop("event_date"), events)
    files_after = set(tmp_path.glob("event_date=*/*.parquet"))
    assert len(files_after) == 3 and already_compact_files < files_after


def test_compaction_splits_large_partition_by_target_file_size(spark, tmp_path):
    store = EventStore(spark, tmp_path)
    store.backfill(
        make_dataframe(
            spark,
            [Event(user_id, load_date=day(user_id % 9)) for user_id in range(900)],
        )
    )
    store.compact(target_bytes=store.file_sizes().first().bytes // 3 + 1)
    assert (
        store.file_sizes().first().files == 3 and store.read().distinct().count() == 900
    )


def test_erasure_removes_inactive_user_ids_from_all_files_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    inactive_user, cutoff_user, recent_order_user, null_ts_user = range(1, 5)
    events = [
        Event(user, session_id=f"visit{user}")
        for user in (inactive_user, inactive_user, recent_order_user, None)
    ]
    events += [
        Event(cutoff_user, at(days=40)),
        Event(null_ts_user, None, load_date=day(40)),
    ]
    orders = [
        Order(1, inactive_user, at(days=39, hours=23), load_date=day(99)),
        Order(2, recent_order_user, at(days=50)),
    ]
    activity = RetainedActivity(spark, tmp_path)
    activity.backfill(make_dataframe(spark, events), make_dataframe(spark, orders))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_partial_overwrite_failure(patch)
        activity.erase_inactive(day(100), timedelta(days=60))

    activity.backfill(make_dataframe(spark, events), make_dataframe(spark, orders))
    activity.erase_inactive(day(100), timedelta(days=60))
    expected_by_table = {
        "events": [Event(None)] * 2 + events[2:],
        "orders": [orders[0]._replace(user_id=None), orders[1]],
    }
    for table_name, expected in expected_by_table.items():
        assert_rows_equal(getattr(activity, table_name).read(), expected)
        all_files_df = spark.read.parquet(
            *map(str, (tmp_path / table_name).rglob("*.parquet"))
        )
        assert all_files_df.filter(f"user_id = {inactive_user}").isEmpty()
