"""Session-level reports. Events with a null user ID or timestamp are excluded."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    seconds_since_origin,
)
from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import count_measure
from clickloom.functions.stages import PURCHASE, is_event_type
from clickloom.operators.order_statistics import exact_median
from clickloom.operators.overlaps import compute_peak_overlap
from clickloom.operators.sessions import (
    SESSION_KEY,
    SESSION_TIMEOUT,
    build_activity_spans,
    duration_seconds,
    entry_event,
    filter_identified_events,
    build_sessions,
    sessionize,
)
from clickloom.scratch import materialize


def compute_daily_session_kpis(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Compute session and user counts, bounce rate, conversion rate and duration by start date and entry device."""
    sessions = build_sessions(
        events,
        timeout,
        {
            "entry": entry_event("device"),
            "purchases": count_measure(is_event_type(PURCHASE)),
        },
    )
    sessions = sessions.select(
        F.to_date("session_start").alias("session_date"),
        "entry.device",
        "user_id",
        (F.col("events") == 1).alias("bounced"),
        (F.col("purchases") > 0).alias("converted"),
        duration_seconds().alias("seconds"),
    )
    sessions = materialize(sessions, "sessions")
    group_cols = ["session_date", "device"]
    totals = sessions.groupBy(*group_cols).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        (F.count_if("bounced") / F.count("*")).alias("bounce_rate"),
        (F.count_if("converted") / F.count("*")).alias("conversion_rate"),
        F.avg("seconds").alias("avg_seconds"),
    )
    return join_null_safe(
        totals,
        exact_median(sessions, group_cols, F.col("seconds"), "median_seconds"),
        group_cols,
    )


def compare_session_timeouts(
    events: DataFrame, timeout_minutes: Sequence[int] = (5, 15, 30, 60, 120)
) -> DataFrame:
    """Compute session counts and mean duration, with one row per timeout.

    Activity spans built with the shortest timeout are valid for every longer one, so events are aggregated and
    sorted only once. The gaps between spans are then compared with each timeout.
    """
    timeout_minutes = sorted(set(timeout_minutes))
    spans = build_activity_spans(
        filter_identified_events(events),
        timeout_minutes[0] * MINUTE,
        {"purchases": count_measure(is_event_type(PURCHASE))},
    )
    spans = spans.withColumns(
        {
            "start": seconds_since_origin("session_start"),
            "end": seconds_since_origin("session_end"),
        }
    )

    user_window = Window.partitionBy("user_id").orderBy("start")
    has_purchase = F.col("purchases") > 0
    spans = spans.withColumns(
        {
            "pause_before": F.col("start") - F.lag("end").over(user_window),
            "pause_after": F.lead("start").over(user_window) - F.col("end"),
            "last_bought": F.max(F.when(has_purchase, F.col("start"))).over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )

    def is_session_boundary(gap_col: str, timeout: int) -> Column:
        return F.coalesce(F.col(gap_col) > timeout * 60, F.lit(True))

    def build_metrics(timeout: int) -> Column:
        starts_session = is_session_boundary("pause_before", timeout)
        ends_session = is_session_boundary("pause_after", timeout)
        has_prior_purchase = F.coalesce(
            F.col("last_bought") >= F.col(f"opened_{timeout}"), F.lit(False)
        )
        seconds = (
            F.col("end")
            - F.col("start")
            + F.when(starts_session, 0).otherwise(F.col("pause_before"))
        )
        return F.struct(
            F.lit(timeout).alias("timeout_minutes"),
            F.count_if(starts_session).alias("sessions"),
            F.count_if(starts_session & ends_session & (F.col("events") == 1)).alias(
                "single_event_sessions"
            ),
            F.count_if(has_purchase & ~has_prior_purchase).alias("purchase_sessions"),
            F.try_divide(F.sum(seconds), F.count_if(starts_session)).alias(
                "avg_seconds"
            ),
        )

    session_start_cols = {
        f"opened_{timeout}": F.max(
            F.when(is_session_boundary("pause_before", timeout), F.col("start"))
        ).over(user_window)
        for timeout in timeout_minutes
    }
    return (
        spans.withColumns(session_start_cols)
        .agg(F.array(*map(build_metrics, timeout_minutes)).alias("rows"))
        .select(F.inline("rows"))
    )


def reconcile_session_ids(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Reconcile derived sessions with the tracker's session IDs (tags) and report daily counts.

    Each session is classified as ``untagged``, ``several_tags``, ``matched`` (one tag, unique to the session) or
    ``shared_tag`` (one tag, also used by another session of any user). The comparison uses only aggregations, so
    a tag that appears on a large share of events does not cause skew.
    """
    session_tags = (
        sessionize(filter_identified_events(events), timeout)
        .groupBy(*SESSION_KEY, F.nullif("session_id", F.lit("")).alias("tag"))
        .agg(F.to_date(F.min("event_ts")).alias("session_date"))
    )
    session_tags = materialize(session_tags, "session-tags")
    exclusive_tag_sessions = (
        session_tags.filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(
            (F.count("*") == 1).alias("exclusive"),
            *[F.min(name).alias(name) for name in SESSION_KEY],
        )
        .filter("exclusive")
        .drop("tag")
    )
    sessions = (
        session_tags.unionByName(exclusive_tag_sessions, allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("session_date").alias("session_date"),
            F.count("tag").alias("tags"),
            F.count("exclusive").alias("exclusive_tags"),
        )
    )
    tag_count = F.col("tags")
    has_exclusive_tag = F.col("exclusive_tags") > 0
    return sessions.groupBy("session_date").agg(
        F.count("*").alias("sessions"),
        F.count_if(tag_count == 0).alias("untagged"),
        F.count_if((tag_count == 1) & has_exclusive_tag).alias("matched"),
        F.count_if((tag_count == 1) & ~has_exclusive_tag).alias("shared_tag"),
        F.count_if(tag_count > 1).alias("several_tags"),
    )


def compute_peak_concurrent_sessions(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Compute each clock hour's active session count, peak concurrency and the first second the peak is reached.

    A session is active from the second of its first event through the second of its last event, inclusive.
    """
    start = floor_time("session_start", SECOND)
    end = floor_time("session_end", SECOND) + F.lit(SECOND)
    hourly_peaks = compute_peak_overlap(
        build_sessions(events, timeout), [], start, end, HOUR
    )
    return hourly_peaks.withColumnsRenamed(
        {
            "slot_start": "hour_start",
            "intervals": "open_sessions",
            "peak": "peak_sessions",
        }
    )
