"""Test that streaming jobs update their output for late-arriving data and recover after a restart."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.plans import streams
from clickloom.sources.tables import read_catalog, read_events, read_orders
from clickloom.streaming import funnel
from clickloom.streaming.attribution import StreamingAttribution
from clickloom.streaming.dashboards import HourlyKpis, TrendingProducts
from clickloom.streaming.funnel import ConversionAlerts, HourlyFunnel
from clickloom.streaming.ingest import EventDeduplication, EventIngest, read_file_stream
from clickloom.streaming.reminders import CartReminders
from clickloom.streaming.sessions import StreamingSessions
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.shops import Event, CatalogEntry, Order, at, day, make_dataframe

# Job class -> (static input readers, streaming input readers, reference SQL for the final output table).
JOBS = {
    EventDeduplication: ([], [read_events], streams.STREAM_DEDUPE_EVENTS_SQL),
    StreamingSessions: ([], [read_events], streams.STREAM_SESSIONS_SQL),
    HourlyFunnel: ([read_catalog], [read_events], streams.STREAM_FUNNEL_SQL),
    ConversionAlerts: ([read_catalog], [read_events], streams.STREAM_ANOMALIES_SQL),
    StreamingAttribution: (
        [],
        [read_events, read_orders],
        streams.STREAM_ATTRIBUTION_SQL,
    ),
    HourlyKpis: ([], [read_events, read_orders], streams.STREAM_HOURLY_KPIS_SQL),
    TrendingProducts: ([], [read_events], streams.STREAM_TRENDING_PRODUCTS_SQL),
    CartReminders: ([], [read_events], streams.STREAM_CART_REMINDERS_SQL),
}


def make_fail_once_job(job_type):
    """Return a subclass that fails once after writing its second micro-batch, before Spark commits it, and restarts."""

    class FailOnceJob(job_type):
        stopped = False

        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            if batch_id == 1 and not self.stopped:
                self.stopped = True
                raise InterruptedError("stopped on purpose")

        def start(self, *inputs):
            query = super().start(*inputs)
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                assert "stopped on purpose" in str(error)
                return super().start(*inputs)
            return query

    return FailOnceJob


@pytest.fixture(scope="module")
def interrupted_replays(spark, awkward_dir, tmp_path_factory):
    def replay(job_type, location):
        static_readers, stream_readers, _ = JOBS[job_type]
        job = make_fail_once_job(job_type)(
            spark, location, *[read(spark, awkward_dir) for read in static_readers]
        )
        job.replay(*[read(spark, awkward_dir) for read in stream_readers], batches=5)
        return job

    with ThreadPoolExecutor(max_workers=len(JOBS)) as pool:
        yield {
            job_type: pool.submit(replay, job_type, tmp_path_factory.mktemp("stream"))
            for job_type in JOBS
        }


@pytest.mark.parametrize("job_type", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(
    interrupted_replays, awkward_dir, job_type
):
    job = interrupted_replays[job_type].result()
    assert job.stopped
    assert_matches_sql(job.read(), JOBS[job_type][2], awkward_dir)


def ingest_and_process(job, *batches):
    """Append one batch to each input stream, process all available data, and return the job's output table."""
    inputs = []
    for index, df in enumerate(batches):
        df.write.parquet(job.path(f"landing{index}"), mode="append")
        inputs.append(
            job.spark.readStream.schema(df.schema).parquet(job.path(f"landing{index}"))
        )
    job.start(*inputs).awaitTermination()
    return job.read()


def test_reminder_is_emitted_after_due_time_and_retracted_by_late_purchase(
    spark, tmp_path
):
    job = CartReminders(spark, tmp_path)
    added_at = at(hours=23.5)
    due_at = at(hours=24.5)
    assert ingest_and_process(
        job,
        make_dataframe(spark, [Event(1, added_at, "add_to_cart"), Event(2, due_at)]),
    ).isEmpty()
    assert_rows_equal(
        ingest_and_process(job, make_dataframe(spark, [Event(2, at(days=9))])),
        [(1, 1, added_at, due_at)],
    )
    assert ingest_and_process(
        job, make_dataframe(spark, [Event(1, due_at, "purchase")])
    ).isEmpty()


def test_alert_is_retracted_when_late_events_change_baseline(spark, tmp_path):
    job = ConversionAlerts(spark, tmp_path, make_dataframe(spark, [CatalogEntry()]))
    events = [
        Event(1, at(), "add_to_cart"),
        Event(1, at(days=70), "add_to_cart"),
        Event(1, at(days=70), "purchase"),
    ]
    assert_rows_equal(
        ingest_and_process(job, make_dataframe(spark, events)),
        [("books", "mobile", "search", day(70), 1.0, 0.0, 1.0)],
    )
    assert ingest_and_process(
        job, make_dataframe(spark, [Event(1, at(), "purchase")])
    ).isEmpty()


def test_only_affected_segments_are_rescored_from_baseline_window_start(
    spark, tmp_path, monkeypatch
):
    job = ConversionAlerts(spark, tmp_path, make_dataframe(spark, [CatalogEntry()]))
    original_flag_anomalies = funnel.flag_anomalies
    scored_rows = []

    def flag_anomalies_spy(df):
        scored_rows.extend(df.select("referrer", "event_date").collect())
        return original_flag_anomalies(df)

    history = [
        Event(1, at(days=days), referrer=referrer)
        for days in range(20)
        for referrer in ("ads", "mail")
    ]
    ingest_and_process(job, make_dataframe(spark, history))
    monkeypatch.setattr(funnel, "flag_anomalies", flag_anomalies_spy)
    ingest_and_process(
        job,
        make_dataframe(spark, [Event(1, at(days=17), "add_to_cart", referrer="mail")]),
    )
    assert_rows_equal(scored_rows, [("mail", day(days)) for days in range(10, 20)])


def test_late_touch_updates_attribution(spark, tmp_path):
    job = StreamingAttribution(spark, tmp_path)
    empty_orders = make_dataframe(spark, [], Order)
    assert ingest_and_process(
        job,
        make_dataframe(spark, [], Event),
        make_dataframe(spark, [Order(order_ts=at(hours=25))]),
    ).isEmpty()
    for hours, referrer, expected_referrer in [
        (2, "ads", "ads"),
        (3, "mail", "mail"),
        (1, "search", "mail"),
    ]:
        attribution = ingest_and_process(
            job,
            make_dataframe(spark, [Event(1, at(hours=hours), referrer=referrer)]),
            empty_orders,
        )
        assert_rows_equal(
            attribution.select("order_id", "referrer"), [(1, expected_referrer)]
        )


def test_ingest_picks_up_new_files_and_quarantines_bad_lines(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = make_fail_once_job(EventIngest)(spark, tmp_path / "job")
    # Synthetic input files; the second is intentionally malformed.
    files = {
        "first file.csv": "user_id\ttimestamp\n1\t2024-01-02T00:00:00\n",
        "second.csv": "device\tuser_id\nmobile\t2\nmobile\ttwo\ndevice\tuser_id\n\n",
    }
    for name, text in files.items():
        (landing_dir / name).write_text(text)
        job.start(read_file_stream(spark, landing_dir)).awaitTermination()

    def select_with_file_name(df, *columns):
        return df.selectExpr("substring_index(file_name, '/', -1)", *columns)

    assert (
        job.stopped and (tmp_path / "job" / "events" / "event_date=2024-01-02").is_dir()
    )
    assert_rows_equal(
        select_with_file_name(job.read(), "user_id", "event_date"),
        [("first file.csv", 1, day(1)), ("second.csv", 2, None)],
    )
    reasons = ["bad_number", "repeated_header", "field_count"]
    assert_rows_equal(
        select_with_file_name(job.quarantine.read(), "reason"),
        [("second.csv", reason) for reason in reasons],
    )


def test_job_stays_active_with_processing_time_trigger(spark, tmp_path):
    events = make_dataframe(spark, [Event()])
    landing_dir = str(tmp_path / "landing")
    events.write.parquet(landing_dir)
    job = StreamingSessions(spark, tmp_path / "job")
    query = job.start(
        spark.readStream.schema(events.schema).parquet(landing_dir),
        interval="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        events.write.parquet(landing_dir, mode="append")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(job.read().select("events"), [(2,)])


def test_micro_batches_keep_aqe_enabled_for_skewed_keys(spark, tmp_path):
    aqe_settings = []

    class HourlyFunnelSpy(HourlyFunnel):
        def store(self, batch, batch_id):
            aqe_settings.append(
                batch.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    ingest_and_process(
        HourlyFunnelSpy(spark, tmp_path, make_dataframe(spark, [CatalogEntry()])),
        make_dataframe(spark, [Event()]),
    )
    assert aqe_settings == ["true"]


def test_state_partitions_are_independent_of_shuffle_partitions(spark, tmp_path):
    ingest_and_process(
        TrendingProducts(spark, tmp_path, state_partitions=2),
        make_dataframe(spark, [Event(event_type="purchase")]),
    )
    assert {
        path.name for path in (tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*")
    } == {"0", "1"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
