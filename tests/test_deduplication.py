"""Test shuffle behavior and output file layout when deduplicating tracker retries."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.streaming import ingest
from clickloom.streaming.ingest import EventDeduplication
from tests.compare import assert_rows_equal
from tests.shops import Event, at, make_dataframe
from tests.test_physical_plans import get_executed_plan


@pytest.fixture
def job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "_EVENTS_PER_TASK", 50)
    return EventDeduplication(spark, tmp_path)


def store(job, *batches):
    """Write each batch twice to simulate a replay after failure, and assert each distinct event is stored once."""
    for batch_id, events in enumerate(batches):
        for _ in range(2):
            job.store(job.transform(make_dataframe(job.spark, events)), batch_id)
    input_df = make_dataframe(
        job.spark, [event for events in batches for event in events]
    )
    assert_rows_equal(job.read(), input_df.drop("load_date").distinct())


def test_full_event_rows_are_shuffled_once_and_sorted_within_files(
    job, tmp_path, monkeypatch
):
    original_write, shuffles = job.events._write, []

    def spy_write(df, *subdirs):
        shuffles.append(re.findall(r"- Exchange (\w+)", get_executed_plan(df)))
        original_write(df, *subdirs)

    monkeypatch.setattr(job.events, "_write", spy_write)
    events = [Event(i % 7, at(minutes=20 * i)) for i in range(200)]
    store(job, events[:120], events[110:] * 2)
    assert shuffles == [["rangepartitioning"]] * 4
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist()
        for path in tmp_path.glob("events/*/*/*.parquet")
    ]
    assert rows_per_file and all(
        rows == sorted(rows, key=lambda row: (row["user_id"], row["event_ts"]))
        for rows in rows_per_file
    )


def test_deduplicates_across_tasks_and_batches_with_null_user_or_timestamp(job):
    events = [
        Event(user_id, ts, product_id=product_id)
        for user_id in (1, None)
        for ts in (at(), None)
        for product_id in range(40)
    ]
    store(job, events[::2] + [events[0]] * 200, events + [events[-1]] * 200)


def test_skewed_duplicates_are_dropped_before_repartitioning(job):
    events = job.transform(
        make_dataframe(
            job.spark, [Event(0)] * 500 + [Event(user_id) for user_id in range(1, 100)]
        )
    )
    counts = ingest._drop_skewed_duplicates(events, tasks=12).agg(
        F.count("*"), F.count_distinct("user_id")
    )
    assert_rows_equal(counts, [(100, 100)])
