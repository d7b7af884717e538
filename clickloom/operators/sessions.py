"""Sessionization: split each user's events into sessions wherever the inactivity gap exceeds the timeout.

Gaps are measured between timestamps truncated to whole seconds. A gap equal to the timeout continues the session.

A window partitioned by user would put a crawler's entire history in a single task. To avoid this skew, events are
pre-aggregated into time slots too short to contain a session boundary. Only the slots are sorted per user, and a
30-minute timeout gives at most 48 per day regardless of the user's event count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import (
    interval_since_origin,
    time_bucket_index,
    seconds_since_origin,
)
from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import (
    Measure,
    Measures,
    aggregate_measures,
    greatest,
    least,
    merge_measures,
    count_measure,
)
from clickloom.functions.stages import STAGES, stage_counts
from clickloom.scratch import materialize

SESSION_TIMEOUT = timedelta(minutes=30)
SESSION_KEY = ("user_id", "derived_session_id")


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``user_id`` and ``event_ts``."""
    return events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())


def continues(
    previous_ts: Column | str, current_ts: Column | str, timeout: timedelta
) -> Column:
    """Check whether the gap between two timestamps is within the session timeout; false if either is null."""
    gap_seconds = seconds_since_origin(current_ts) - seconds_since_origin(previous_ts)
    return F.coalesce(gap_seconds <= timeout.total_seconds(), F.lit(False))


def session_slot(timestamp: Column | str, timeout: timedelta) -> Column:
    """Return the time slot index for a timestamp. A user's events in the same slot always share a session."""
    return time_bucket_index(
        timestamp, timedelta(seconds=timeout.total_seconds() // 1 + 1)
    )


def entry_event(*columns: str) -> Measure:
    """Build a measure that selects ``columns`` from the earliest event as a struct.

    Ties resolve to the greatest values, compared in the given column order.
    """
    return greatest(
        F.struct((-interval_since_origin("event_ts")).alias("earliness"), *columns)
    )


def _span_measures(measures: Measures | None) -> dict[str, Measure]:
    event_ts = F.col("event_ts")
    return {
        "session_start": least(event_ts),
        "session_end": greatest(event_ts),
        "events": count_measure(),
        **(measures or {}),
    }


def build_activity_spans(
    events: DataFrame,
    timeout: timedelta = SESSION_TIMEOUT,
    measures: Measures | None = None,
) -> DataFrame:
    """Aggregate events into partial sessions (spans), one per user and ``slot``.

    Each span has ``session_start``, ``session_end``, ``events`` and the given measures.
    """
    slot = session_slot("event_ts", timeout).alias("slot")
    return events.groupBy("user_id", slot).agg(
        *aggregate_measures(_span_measures(measures))
    )


def assign_span_session_ids(
    spans: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Add ``derived_session_id`` to activity spans, which may overlap.

    Events with a null timestamp sort first, and each increments the session ID by one.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    id_increment = (
        F.when(F.col("session_start").isNull(), F.col("events"))
        .when(continues(max_previous_end, "session_start", timeout), 0)
        .otherwise(1)
    )
    spans_with_ids = spans.withColumn("_opened", id_increment).withColumn(
        "derived_session_id", F.sum("_opened").over(user_window)
    )
    return spans_with_ids.drop("_opened")


def sessionize_slots(
    events: DataFrame,
    timeout: timedelta = SESSION_TIMEOUT,
    measures: Measures | None = None,
) -> DataFrame:
    """Return the spans from ``build_activity_spans`` with ``derived_session_id`` added."""
    return assign_span_session_ids(
        build_activity_spans(events, timeout, measures), timeout
    )


def merge_spans(
    spans: DataFrame,
    timeout: timedelta = SESSION_TIMEOUT,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge activity spans into one row per session. Complete sessions are also valid input spans."""
    return (
        assign_span_session_ids(spans, timeout)
        .groupBy(*SESSION_KEY)
        .agg(*merge_measures(_span_measures(measures)))
    )


def build_sessions(
    events: DataFrame,
    timeout: timedelta = SESSION_TIMEOUT,
    measures: Measures | None = None,
) -> DataFrame:
    """Aggregate identified events into one row per session with its key, start, end, event count and measures."""
    return merge_spans(
        build_activity_spans(filter_identified_events(events), timeout, measures),
        timeout,
        measures,
    )


def assign_sessions(
    event_subset: DataFrame,
    events: DataFrame,
    timeout: timedelta = SESSION_TIMEOUT,
    session_col: str = "derived_session_id",
) -> DataFrame:
    """Assign the rows of ``event_subset`` to sessions derived from all ``events``.

    ``session_col`` is the column to add: ``derived_session_id`` or ``session_start``.
    """
    slots = sessionize_slots(events, timeout)
    slots = slots.withColumn(
        "session_start", F.min("session_start").over(Window.partitionBy(*SESSION_KEY))
    )
    subset_with_slots = event_subset.withColumn(
        "slot", session_slot("event_ts", timeout)
    )
    return join_null_safe(
        subset_with_slots,
        slots.select("user_id", "slot", session_col),
        ["user_id", "slot"],
    ).drop("slot")


def sessionize(events: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Add ``derived_session_id`` to every event, numbering each user's sessions chronologically from 1.

    Events with a null ``user_id`` are treated as a single user. If a user has n events with a null timestamp, they
    all get session ID n, and the timestamped sessions start at n + 1.
    """
    return assign_sessions(events, events, timeout)


def duration_seconds() -> Column:
    """Return the session duration, with the start and end truncated to whole seconds."""
    return seconds_since_origin("session_end") - seconds_since_origin("session_start")


def session_summary(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Summarize each session with its timing, entry referrer and device, stage counts and distinct product count."""
    events = filter_identified_events(events)
    measures = {"entry": entry_event("referrer", "device"), **stage_counts()}
    slots = materialize(sessionize_slots(events, timeout, measures), "slots")
    sessions = slots.groupBy(*SESSION_KEY).agg(
        *merge_measures(_span_measures(measures))
    )
    slot_products = events.select(
        "user_id", session_slot("event_ts", timeout).alias("slot"), "product_id"
    )
    session_products = join_null_safe(
        slot_products, slots.select(*SESSION_KEY, "slot"), ["user_id", "slot"]
    )
    product_counts = session_products.groupBy(*SESSION_KEY).agg(
        F.count_distinct("product_id").alias("products")
    )
    return sessions.join(product_counts, list(SESSION_KEY)).select(
        *SESSION_KEY,
        "session_start",
        "session_end",
        duration_seconds().alias("duration_seconds"),
        F.col("entry.referrer").alias("entry_referrer"),
        F.col("entry.device").alias("entry_device"),
        "events",
        *STAGES,
        "products",
    )
