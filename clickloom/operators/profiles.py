"""Customer profile table for marketing, with one row per user."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import interval_since_origin
from clickloom.functions.frames import union_by_name
from clickloom.functions.measures import greatest
from clickloom.functions.money import to_cents
from clickloom.functions.stages import VIEW, is_event_type
from clickloom.operators.customers import current_orders
from clickloom.operators.funnel import product_categories
from clickloom.operators.sessions import (
    SESSION_TIMEOUT,
    filter_identified_events,
    sessionize_slots,
)


def _build_mode_candidates(df: DataFrame, column: str) -> DataFrame:
    """Build a (count, value) struct named ``column`` per user and non-null value. Its maximum gives the mode."""
    value_counts = (
        df.filter(F.col(column).isNotNull()).groupBy("user_id", column).count()
    )
    return value_counts.select(
        "user_id", F.struct("count", F.col(column).alias("value")).alias(column)
    )


def customer_profiles(
    events: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    timeout: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Build one row per user with session count, first referrer, main device, most viewed category and spend.

    Includes users with a timestamped event or order. Only the current version of each order is counted. Ties
    between referrers, devices or categories resolve to the greatest value. Each input is reduced separately and
    then combined in a single aggregation, so a crawler's events are never shuffled to a single task.
    """
    events = filter_identified_events(events)
    referrer = F.when(
        F.col("referrer").isNotNull(),
        F.struct(-interval_since_origin("event_ts"), F.col("referrer").alias("value")),
    )
    session_slots = sessionize_slots(events, timeout, {"source": greatest(referrer)})
    views = events.filter(is_event_type(VIEW)).join(
        product_categories(catalog), "product_id"
    )
    valid_orders = current_orders(orders).dropna(subset=["user_id", "order_ts"])
    facts = [
        session_slots,
        _build_mode_candidates(events, "device"),
        _build_mode_candidates(views, "category"),
        valid_orders,
    ]
    return (
        union_by_name(facts, fill=True)
        .groupBy("user_id")
        .agg(
            F.min(F.coalesce("session_start", "order_ts")).alias("first_seen"),
            F.max(F.coalesce("session_end", "order_ts")).alias("last_seen"),
            F.coalesce(F.max("derived_session_id"), F.lit(0)).alias("sessions"),
            F.max("source")["value"].alias("first_referrer"),
            F.max("device")["value"].alias("main_device"),
            F.max("category")["value"].alias("top_category"),
            F.count("order_ts").alias("orders"),
            F.sum(to_cents("total_amount")).alias("spent_cents"),
        )
    )
