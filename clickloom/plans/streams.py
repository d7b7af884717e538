"""Queries that replay historical data through the streaming jobs.

Each runs a job at ``location`` (a new scratch directory by default) over all input batches and returns its final table.
Rerunning with the same location resumes from the checkpoint and processes only new data.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from clickloom.folders import join_path
from clickloom.plans.attribution import ATTRIBUTION_TOUCHES_SQL
from clickloom.plans.files import PARSED_LINES_CTE
from clickloom.plans.shared_sql import (
    EVENT_COLUMNS,
    KPI_EXPRS,
    LEDGER_CTE,
    SESSIONS_CTE,
    STAGE_COUNT_EXPRS,
    STEP_RATE_EXPRS,
    scored_funnel_cte,
)
from clickloom.scratch import new_scratch_path
from clickloom.sources.deliveries import NUM_BATCHES
from clickloom.sources.layouts import EVENTS
from clickloom.sources.line_archive import RestoredArchive
from clickloom.sources.tables import (
    read_catalog,
    read_events,
    read_line_archive,
    read_orders,
)
from clickloom.streaming.attribution import StreamingAttribution
from clickloom.streaming.dashboards import HourlyKpis, TrendingProducts
from clickloom.streaming.funnel import FUNNEL_INPUT, ConversionAlerts, HourlyFunnel
from clickloom.streaming.ingest import EventDeduplication, EventIngest, read_file_stream
from clickloom.streaming.reminders import CartReminders
from clickloom.streaming.sessions import StreamingSessions


def _read_event_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read only ``columns`` and ``load_date`` so that a replay does not stage unused columns."""
    return read_events(spark, data_dir).select(*columns, "load_date")


def stream_ingest_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest event files as they arrive into a typed, date-partitioned table, processing each line exactly once."""
    location = location or new_scratch_path(spark, "ingest")
    landing = RestoredArchive(spark, join_path(location, "landing"))
    num_new_files = landing.update(read_line_archive(spark, data_dir, EVENTS))
    job = EventIngest(spark, location, landing.with_archived_names)
    job.start(
        read_file_stream(
            spark, landing.files_folder, max(1, ceil(num_new_files / NUM_BATCHES))
        )
    ).awaitTermination()
    return job.read()


STREAM_INGEST_EVENTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, {EVENT_COLUMNS}, CAST(event_ts AS DATE) AS event_date FROM parsed_events WHERE reason IS NULL
"""


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the event stream, dropping tracker retries even when they arrive days later."""
    return EventDeduplication(
        spark, location or new_scratch_path(spark, "dedupe")
    ).replay(read_events(spark, data_dir))


STREAM_DEDUPE_EVENTS_SQL = f"SELECT DISTINCT {EVENT_COLUMNS} FROM shop_events"


def stream_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize the event stream, extending and merging sessions as events arrive out of order."""
    job = StreamingSessions(spark, location or new_scratch_path(spark, "live-sessions"))
    return job.replay(
        _read_event_columns(spark, data_dir, "user_id", "event_ts", "event_type")
    )


STREAM_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT user_id, session_start, session_end, events, views, adds, purchases FROM sessions
"""


def stream_funnel(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the hourly funnel per category, device and referrer from the event stream."""
    job = HourlyFunnel(
        spark,
        location or new_scratch_path(spark, "hourly-funnel"),
        read_catalog(spark, data_dir),
    )
    return job.replay(_read_event_columns(spark, data_dir, *FUNNEL_INPUT))


STREAM_FUNNEL_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, category, device, referrer, {STAGE_COUNT_EXPRS}, {STEP_RATE_EXPRS}
FROM shop_events JOIN shop_catalog USING (product_id)
WHERE event_ts IS NOT NULL
GROUP BY hour_start, category, device, referrer
"""


def stream_anomalies(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Raise and retract conversion anomaly alerts as events arrive."""
    job = ConversionAlerts(
        spark,
        location or new_scratch_path(spark, "alerts"),
        read_catalog(spark, data_dir),
    )
    return job.replay(_read_event_columns(spark, data_dir, *FUNNEL_INPUT))


STREAM_ANOMALIES_SQL = f"""
WITH {scored_funnel_cte("event_ts IS NOT NULL")}
SELECT category, device, referrer, event_date, add_to_purchase_rate, avg_7d, delta FROM scored WHERE anomaly
"""


def stream_attribution(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run last-touch attribution on the event and order streams, updating results for late-arriving touches."""
    job = StreamingAttribution(
        spark, location or new_scratch_path(spark, "live-attribution")
    )
    events = _read_event_columns(
        spark, data_dir, "user_id", "event_ts", "event_type", "referrer"
    )
    return job.replay(events, read_orders(spark, data_dir))


STREAM_ATTRIBUTION_SQL = f"""
SELECT order_id, user_id, referrer, total_amount, event_ts AS touch_ts
FROM ({ATTRIBUTION_TOUCHES_SQL}) WHERE touch_rank = 1
"""


def stream_hourly_kpis(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the five hourly KPIs from the event and order streams."""
    job = HourlyKpis(spark, location or new_scratch_path(spark, "hourly-kpis"))
    return job.replay(
        _read_event_columns(spark, data_dir, "event_ts"), read_orders(spark, data_dir)
    )


STREAM_HOURLY_KPIS_SQL = f"""
WITH {LEDGER_CTE}
SELECT date_trunc('hour', ts) AS hour_start, {KPI_EXPRS} FROM ledger WHERE ts IS NOT NULL GROUP BY hour_start
"""


def stream_trending_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the ten best-selling products per 24-hour window, sliding every 6 hours from midnight."""
    job = TrendingProducts(spark, location or new_scratch_path(spark, "trending"))
    return job.replay(
        _read_event_columns(spark, data_dir, "event_ts", "event_type", "product_id")
    )


STREAM_TRENDING_PRODUCTS_SQL = """
WITH windowed AS (
    SELECT product_id, time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM shop_events WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id) AS INTEGER) AS sales_rank,
       product_id, count(*) AS sold_count
FROM windowed GROUP BY window_start, product_id QUALIFY sales_rank <= 10
"""


def stream_cart_reminders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Emit abandoned cart reminders for products not purchased within an hour of being added."""
    job = CartReminders(spark, location or new_scratch_path(spark, "reminders"))
    return job.replay(
        _read_event_columns(
            spark, data_dir, "user_id", "product_id", "event_ts", "event_type"
        )
    )


STREAM_CART_REMINDERS_SQL = """
WITH known AS (
    SELECT * FROM shop_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
),
adds AS (
    SELECT DISTINCT user_id, product_id, event_ts AS added_ts, event_ts + INTERVAL 60 MINUTE AS due_ts
    FROM known WHERE event_type = 'add_to_cart'
)
SELECT * FROM adds a
WHERE due_ts < (SELECT max(event_ts) FROM known) AND NOT EXISTS (
    FROM known e
    WHERE e.user_id = a.user_id AND e.product_id = a.product_id AND event_ts <= due_ts
      AND (event_type = 'purchase' AND event_ts >= added_ts OR event_type = 'add_to_cart' AND event_ts > added_ts))
"""
