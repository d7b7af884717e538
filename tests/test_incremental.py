"""Test incremental tables for exactly-once batch processing, minimal partition I/O and failure recovery."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from clickloom.cli import main
from clickloom.incremental.funnel import FunnelTable
from clickloom.incremental.kpi_history import KpiHistory
from clickloom.incremental.orders import OrderTable
from clickloom.incremental.sessions import SessionTable
from clickloom.plans import get_plan_sql
from clickloom.plans.incremental import (
    funnel_incremental,
    orders_upsert,
    sessions_incremental,
)
from clickloom.plans.streams import stream_ingest_events, stream_sessions
from clickloom.sinks import partitioned
from clickloom.sinks.partitioned import AppendTable, MergeTable
from clickloom.sources.deliveries import LandingZone
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.shops import (
    Event,
    CatalogEntry,
    Order,
    ShopDataset,
    at,
    day,
    make_file_lines,
    make_dataframe,
)

COUNTS_SCHEMA = "day date, count bigint"


def add_counts(spark, path, batch_id, rows):
    def merge_counts(existing_df, delta_df):
        return (
            existing_df.union(delta_df)
            .groupBy("day")
            .agg(F.sum("count").alias("count"))
            .filter("count <> 0")
        )

    table = MergeTable(spark, path, COUNTS_SCHEMA, "day")
    table.merge(batch_id, spark.createDataFrame(rows, COUNTS_SCHEMA), merge_counts)
    return table.read()


def fail_during_write(marker_name, leaving=None):
    original_write_text = partitioned.write_text

    def interrupt_write(spark, path, text):
        if marker_name not in path.rpartition("_merge")[2]:
            return original_write_text(spark, path, text)
        if leaving is not None:
            original_write_text(spark, path, text[:leaving])
        raise InterruptedError

    return partitioned, "write_text", interrupt_write


def fail_during_partition_overwrite():
    original_overwrite = MergeTable.overwrite_partitions

    def interrupt_overwrite(table, df):
        original_overwrite(table, df.withColumn("count", F.lit(-999).cast("long")))
        raise InterruptedError

    return MergeTable, "overwrite_partitions", interrupt_overwrite


FAILURE_POINTS = {
    "after staging": fail_during_write("pending"),
    "in the note": fail_during_write("pending", leaving=5),
    "in the copy": fail_during_partition_overwrite(),
    "after the copy": fail_during_write("applied"),
}


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_merge_is_applied_exactly_once(spark, tmp_path, monkeypatch, stop):
    add_counts(spark, tmp_path, 0, [(day(0), 1), (day(1), 2), (day(2), 3), (None, 4)])
    batch = [(day(1), 10), (day(2), -3), (None, 10), (day(3), 10)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*FAILURE_POINTS[stop])
        add_counts(spark, tmp_path, 1, batch)

    expected = [(day(0), 1), (day(1), 12), (day(3), 10), (None, 14)]
    assert_rows_equal(add_counts(spark, tmp_path, 1, batch), expected)
    assert_rows_equal(add_counts(spark, tmp_path, 1, batch), expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("day", "count"), expected
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, tmp_path, COUNTS_SCHEMA, "day")
    for batch_id in ("007", "7", "7"):
        table.append(
            batch_id, spark.createDataFrame([(day(0), 1), (None, 2)], COUNTS_SCHEMA)
        )
    assert_rows_equal(table.read([None, day(5)]), [(None, 2, "007"), (None, 2, "7")])


def test_late_event_rewrites_only_its_date_partition(spark, tmp_path):
    catalog = make_dataframe(spark, [CatalogEntry()])
    FunnelTable(spark, tmp_path).apply(
        "first", make_dataframe(spark, [Event(), Event(event_ts=at(days=1))]), catalog
    )
    initial_files = set(tmp_path.glob("event_date=*/*.parquet"))
    for _ in range(2):
        FunnelTable(spark, tmp_path).apply(
            "late", make_dataframe(spark, [Event(event_type="add_to_cart")]), catalog
        )

    unchanged_files = initial_files & set(tmp_path.glob("event_date=*/*.parquet"))
    assert {path.parent.name for path in unchanged_files} == {"event_date=2024-01-02"}
    funnel = (
        FunnelTable(spark, tmp_path)
        .read()
        .select("event_date", "views", "adds", "view_to_add_rate")
    )
    assert_rows_equal(funnel, [(day(0), 1, 1, 1.0), (day(1), 1, 0, 0.0)])


def test_order_upsert_keeps_latest_version_with_out_of_order_batches(spark, tmp_path):
    batches = {
        "b": [
            Order(1, total_amount=None, load_date=day(5)),
            Order(None, load_date=day(5)),
        ],
        "a": [
            Order(1, load_date=day(2)),
            Order(-25, total_amount=1.0),
            Order(-25, total_amount=2.0),
        ],
    }
    for batch_id in "bab":
        table = OrderTable(spark, tmp_path, ids_per_bucket=10)
        table.apply(batch_id, make_dataframe(spark, batches[batch_id]))
    assert_rows_equal(
        table.read(),
        [(1, 1, at(), None, day(5), day(2)), (-25, 1, at(), 2.0, day(0), day(0))],
    )
    assert_rows_equal(
        table.quarantine.read().select("order_id", "batch_id"), [(None, "b")]
    )


def test_late_event_merges_sessions_across_midnight_and_renumbers_later_sessions(
    spark, tmp_path
):
    table = SessionTable(spark, tmp_path)
    table.apply(
        0,
        make_dataframe(
            spark, [Event(1, at(hours=hours)) for hours in (23.25, 24.25, 240)]
        ),
    )
    for _ in range(2):
        table.apply(1, make_dataframe(spark, [Event(1, at(hours=23.75))]))
    sessions = table.read_numbered().select(
        "derived_session_id", "session_start", "session_end", "events"
    )
    assert_rows_equal(
        sessions,
        [
            (1, at(hours=23.25), at(hours=24.25), 3),
            (2, at(hours=240), at(hours=240), 1),
        ],
    )


def test_late_event_extends_start_of_multi_day_session(spark, tmp_path):
    table = SessionTable(spark, tmp_path)
    table.apply(
        0,
        make_dataframe(
            spark, [Event(1, at(hours=12 + step / 2)) for step in range(200)]
        ),
    )
    table.apply(1, make_dataframe(spark, [Event(1, at(hours=11.5))]))
    assert_rows_equal(
        table.read().select("session_start", "events"), [(at(hours=11.5), 201)]
    )


def test_late_event_scans_later_partitions_only_if_sessions_overlap(spark, tmp_path):
    table = SessionTable(spark, tmp_path)
    long_session_events = [Event(1, at(hours=12 + step / 2)) for step in range(200)]
    table.apply(
        0,
        make_dataframe(
            spark,
            [*long_session_events, *[Event(2, at(days=days)) for days in range(5, 30)]],
        ),
    )
    scans = table._running_through({day(0), day(20)})
    assert [[row.user_id for row in scan.collect()] for scan in scans] == [[1], []]
    leaves = [
        scan._jdf.queryExecution().executedPlan().collectLeaves().head()
        for scan in scans
    ]
    assert [leaf.metrics().apply("numOutputRows").value() for leaf in leaves] == [1, 0]


def test_month_end_close_rerun_replaces_only_that_month(spark, tmp_path):
    history = KpiHistory(spark, tmp_path)
    orders = make_dataframe(spark, [Order()])
    events = make_dataframe(spark, [Event(), Event(load_date=day(40))])
    history.close(events, orders, day(0))
    history.close(events, orders, day(40))
    history.close(events.union(events), orders, day(35))
    assert_rows_equal(
        history.read().select("as_of_date", "total_events"),
        [(date(2024, 1, 31), 1), (date(2024, 2, 29), 4)],
    )


def test_landing_zone_batches_all_tables_in_load_date_order(spark, tmp_path):
    def land_and_get_load_dates(subdir, *tables):
        landing_zone = LandingZone(tmp_path / subdir, *tables)
        batches = [landing_zone.read(batch_id) for batch_id in landing_zone.land()]
        return [
            sorted(row.load_date for df in batch for row in df.collect())
            for batch in batches
        ]

    events = make_dataframe(spark, [Event(load_date=day(n)) for n in (1, 1, 2, 90)])
    orders = make_dataframe(spark, [Order()])
    assert land_and_get_load_dates("both", events, orders) == [
        [day(0)],
        [day(1), day(1)],
        [day(2), day(90)],
    ]
    assert land_and_get_load_dates("orders", orders) == [[day(0)]]
    assert land_and_get_load_dates("orders", orders) == []
    assert land_and_get_load_dates("orders", orders.union(orders)) == [[day(0)]]


@pytest.mark.parametrize(
    "plan", [orders_upsert, funnel_incremental, sessions_incremental, stream_sessions]
)
def test_rerun_ingests_backfilled_date_and_new_rows_for_latest_date(
    spark, tmp_path_factory, plan
):
    def write_dataset(*load_days):
        events = [Event(load_date=day(offset)) for offset in load_days]
        orders = [
            Order(order_id, load_date=day(offset))
            for order_id, offset in enumerate(load_days)
        ]
        return ShopDataset(events, orders, [CatalogEntry()]).write(
            tmp_path_factory.mktemp("shop")
        )

    location = tmp_path_factory.mktemp("stored")
    updated_data_dir = write_dataset(1, 5, 9, 3, 9)
    plan(spark, write_dataset(1, 5, 9), location)
    assert_matches_sql(
        plan(spark, updated_data_dir, location), get_plan_sql(plan), updated_data_dir
    )


def test_rerun_ingests_new_files_and_appended_lines(spark, tmp_path_factory):
    first_file_lines = make_file_lines(
        "deep/" * 60 + "a b%.csv", "device", "mobile", "device"
    )
    second_file_lines = make_file_lines("b.csv", "user_id", "7")
    location = tmp_path_factory.mktemp("stored")
    for lines in (first_file_lines[:2], first_file_lines + second_file_lines):
        data_dir = ShopDataset(event_file_lines=lines).write(
            tmp_path_factory.mktemp("shop")
        )
        ingested_df = stream_ingest_events(spark, data_dir, location)
    assert (
        assert_matches_sql(ingested_df, get_plan_sql(stream_ingest_events), data_dir)
        == 3
    )


def test_cli_resumes_from_existing_location(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("stored"))
    for order_id in (1, 2):
        shop = ShopDataset(shop_orders=[Order(order_id, load_date=day(order_id))])
        main(
            [
                "query",
                "orders_upsert",
                shop.write(tmp_path_factory.mktemp("shop")),
                "--location",
                location,
            ]
        )
    assert OrderTable(spark, location).read().count() == 2


@pytest.mark.parametrize(
    "plan", [funnel_incremental, stream_sessions, stream_ingest_events]
)
def test_backfill_resumes_after_new_source_data_arrives(
    spark, awkward, awkward_dir, tmp_path, plan
):
    initial_dataset = replace(
        awkward,
        shop_events=[
            event for event in awkward.shop_events if event.load_date < day(65)
        ],
    )
    plan(spark, initial_dataset.write(tmp_path), tmp_path / "stored")
    plan(spark, awkward_dir, tmp_path / "stored")
    assert_matches_sql(
        plan(spark, awkward_dir, tmp_path / "stored"), get_plan_sql(plan), awkward_dir
    )
