"""Sessionization, session metrics and path analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import paths, session_reports, sessions
from clickloom.plans.shared_sql import SESSIONS_CTE, seconds, session_events
from clickloom.sources.tables import read_events


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a per-user session number, starting a new session after over 30 minutes of inactivity."""
    return sessions.sessionize(read_events(spark, data_dir))


SESSIONIZE_SQL = f"""
SELECT * EXCLUDE (sec, pause),
       count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY event_ts NULLS FIRST)
           AS derived_session_id
FROM (
    SELECT *, {seconds("event_ts")} AS sec,
           sec - lag(sec) OVER (PARTITION BY user_id ORDER BY event_ts NULLS FIRST) AS pause
    FROM shop_events
)
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with start and end times, entry source and funnel counts."""
    return sessions.session_summary(read_events(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
WITH {SESSIONS_CTE}
SELECT user_id, sid AS derived_session_id, session_start, session_end, duration_seconds,
       referrer AS entry_referrer, device AS entry_device, events, views, adds, purchases,
       count(DISTINCT product_id) OVER (PARTITION BY user_id, sid) AS products
FROM sessions JOIN session_events USING (user_id, sid)
QUALIFY row_number() OVER (
    PARTITION BY user_id, sid ORDER BY event_ts, referrer DESC NULLS LAST, device DESC NULLS LAST) = 1
"""


def daily_session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session and user counts, bounce rate, duration and conversion rate per day and device."""
    return session_reports.compute_daily_session_kpis(read_events(spark, data_dir))


DAILY_SESSION_KPIS_SQL = f"""
WITH {SESSIONS_CTE},
entries AS (
    SELECT user_id, sid, device FROM session_events
    QUALIFY row_number() OVER (PARTITION BY user_id, sid ORDER BY event_ts, device DESC NULLS LAST) = 1
)
SELECT CAST(session_start AS DATE) AS session_date, device, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (events = 1) / count(*) AS bounce_rate,
       count(*) FILTER (purchases > 0) / count(*) AS conversion_rate,
       avg(duration_seconds) AS avg_seconds, median(duration_seconds) AS median_seconds
FROM sessions JOIN entries USING (user_id, sid)
GROUP BY session_date, device
"""


def session_timeout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and durations for timeouts from 5 minutes to 2 hours, to help tune the timeout."""
    return session_reports.compare_session_timeouts(read_events(spark, data_dir))


SESSION_TIMEOUT_SWEEP_SQL = " UNION ALL ".join(f"""
SELECT {minutes} AS timeout_minutes, count(*) AS sessions, count(*) FILTER (events = 1) AS single_event_sessions,
       count(*) FILTER (bought) AS purchase_sessions, avg(duration) AS avg_seconds
FROM (
    WITH {session_events(timeout_seconds=minutes * 60)}
    SELECT count(*) AS events, bool_or(event_type = 'purchase') AS bought, max(sec) - min(sec) AS duration
    FROM session_events GROUP BY user_id, sid
)""" for minutes in (5, 15, 30, 60, 120))


def session_id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tracker session IDs with sessions derived from inactivity gaps, per day."""
    return session_reports.reconcile_session_ids(read_events(spark, data_dir))


SESSION_ID_RECONCILIATION_SQL = f"""
WITH {SESSIONS_CTE},
tags AS (
    SELECT user_id, sid, count(*) OVER (PARTITION BY session_id) AS holders
    FROM (SELECT DISTINCT user_id, sid, session_id FROM session_events WHERE session_id <> '')
),
tagged AS (
    SELECT CAST(session_start AS DATE) AS session_date, count(holders) AS tags, max(holders) AS holders
    FROM sessions LEFT JOIN tags USING (user_id, sid)
    GROUP BY user_id, sid, session_start
)
SELECT session_date, count(*) AS sessions, count(*) FILTER (tags = 0) AS untagged,
       count(*) FILTER (tags = 1 AND holders = 1) AS matched, count(*) FILTER (tags = 1 AND holders > 1) AS shared_tag,
       count(*) FILTER (tags > 1) AS several_tags
FROM tagged GROUP BY session_date
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return session_reports.compute_peak_concurrent_sessions(
        read_events(spark, data_dir)
    )


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE},
open_seconds AS (
    SELECT user_id, sid,
           unnest(generate_series(date_trunc('second', session_start), session_end, INTERVAL 1 SECOND)) AS ts
    FROM sessions
),
levels AS (SELECT date_trunc('hour', ts) AS hour_start, ts, count(*) AS level FROM open_seconds GROUP BY ts),
hours AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT (user_id, sid)) AS open_sessions
    FROM open_seconds GROUP BY hour_start
)
SELECT hour_start, open_sessions, level AS peak_sessions, ts AS peak_ts
FROM hours JOIN levels USING (hour_start)
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY level DESC, ts) = 1
"""

_ADJACENT_EVENTS_CTE = f"""{session_events("event_type IS NOT NULL")},
neighbours AS (
    SELECT *, lag(event_type) OVER in_order AS previous_type, lead(event_type) OVER in_order AS next_type
    FROM session_events WINDOW in_order AS (PARTITION BY user_id, sid ORDER BY event_ts, event_type)
)"""


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between event types, including session entry and exit."""
    return paths.event_transitions(read_events(spark, data_dir))


EVENT_TRANSITIONS_SQL = f"""
WITH {_ADJACENT_EVENTS_CTE},
moves AS (
    SELECT previous_type AS from_type, event_type AS to_type FROM neighbours
    UNION ALL SELECT event_type, NULL FROM neighbours WHERE next_type IS NULL
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM moves GROUP BY from_type, to_type
"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common sequences of event types in a session."""
    return paths.top_session_paths(read_events(spark, data_dir))


TOP_SESSION_PATHS_SQL = f"""
WITH {_ADJACENT_EVENTS_CTE},
paths AS (
    SELECT user_id, string_agg(event_type, '>' ORDER BY event_ts, event_type) AS path
    FROM neighbours WHERE previous_type IS DISTINCT FROM event_type GROUP BY user_id, sid
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INTEGER) AS path_rank, path, count(*) AS sessions,
       count(DISTINCT user_id) AS users, count(*) / sum(count(*)) OVER () AS session_share
FROM paths GROUP BY path QUALIFY path_rank <= 100
"""
