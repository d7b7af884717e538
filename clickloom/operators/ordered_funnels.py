"""Funnels whose stages must occur in order. Events with the same timestamp count as in order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import WEEK, seconds_between
from clickloom.functions.frames import join_null_safe, union_by_name
from clickloom.functions.measures import greatest, least
from clickloom.functions.stages import (
    ADD_TO_CART,
    PURCHASE,
    VIEW,
    is_event_type,
    event_time_if_type,
)
from clickloom.operators.funnel import product_categories
from clickloom.operators.order_statistics import exact_median
from clickloom.operators.ranges import aggregate_ranges
from clickloom.operators.sessions import (
    SESSION_KEY,
    SESSION_TIMEOUT,
    assign_sessions,
    entry_event,
    filter_identified_events,
    session_slot,
    build_sessions,
)
from clickloom.scratch import materialize


def build_session_funnel(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Count sessions that view, then add to cart, then purchase, by their entry date, device and referrer."""
    measures = {
        "entry": entry_event("referrer", "device"),
        "first_view": least(event_time_if_type(VIEW)),
        "last_add": greatest(event_time_if_type(ADD_TO_CART)),
        "last_purchase": greatest(event_time_if_type(PURCHASE)),
    }
    grain = ["session_date", "device", "referrer"]
    sessions = build_sessions(events, timeout, measures).select(
        *SESSION_KEY,
        F.to_date("session_start").alias("session_date"),
        "entry.device",
        "entry.referrer",
        "first_view",
        "last_purchase",
        (F.col("last_add") >= F.col("first_view")).alias("added"),
        F.col("last_add")
        .between(F.col("first_view"), F.col("last_purchase"))
        .alias("purchased"),
    )
    sessions = materialize(sessions, "sessions")

    # If the last add-to-cart came after the last purchase, an earlier one may still fall between view and purchase.
    slots = F.sequence(
        session_slot("first_view", timeout), session_slot("last_purchase", timeout)
    )
    ambiguous_sessions = sessions.filter(
        F.col("added") & ~F.col("purchased")
    ).withColumn("slot", F.explode(slots))
    cart_adds = events.filter(is_event_type(ADD_TO_CART)).select("user_id", "event_ts")
    confirmed_conversions = (
        cart_adds.withColumn("slot", session_slot("event_ts", timeout))
        .join(ambiguous_sessions, ["user_id", "slot"])
        .filter(F.col("event_ts").between(F.col("first_view"), F.col("last_purchase")))
        .select(*SESSION_KEY, *grain)
        .distinct()
        .select(*grain, F.lit(True).alias("purchased"))
    )
    return (
        sessions.unionByName(confirmed_conversions, allowMissingColumns=True)
        .groupBy(*grain)
        .agg(
            F.count("user_id").alias("sessions"),
            F.count("first_view").alias("viewed"),
            F.count_if("added").alias("added"),
            F.count_if("purchased").alias("purchased"),
        )
    )


def cross_session_funnel(
    events: DataFrame, catalog: DataFrame, horizon: timedelta = WEEK
) -> DataFrame:
    """Track each user-product pair from first view through add-to-cart to purchase, all within ``horizon``.

    Returns, per category, the number of journeys reaching each stage and the median time from view to purchase.
    """
    journey_keys = ["user_id", "product_id"]
    events = filter_identified_events(events).filter(F.col("product_id").isNotNull())

    def advance_to_stage(journeys: DataFrame, stage: str) -> DataFrame:
        return (
            join_null_safe(events.filter(is_event_type(stage)), journeys, journey_keys)
            .filter(
                F.col("event_ts").between(
                    F.col("reached_ts"), F.col("start_ts") + F.lit(horizon)
                )
            )
            .groupBy(*journey_keys, "start_ts")
            .agg(F.min("event_ts").alias("reached_ts"))
        )

    viewed = (
        events.filter(is_event_type(VIEW))
        .groupBy(*journey_keys)
        .agg(F.min("event_ts").alias("start_ts"))
    )
    viewed = materialize(viewed, "journeys").withColumn("reached_ts", F.col("start_ts"))
    added = materialize(advance_to_stage(viewed, ADD_TO_CART), "journeys")
    purchased = materialize(advance_to_stage(added, PURCHASE), "journeys")

    categories = product_categories(catalog)
    stages = {"viewed": viewed, "added": added, "purchased": purchased}
    stage_rows = union_by_name(
        df.select("product_id", F.lit(stage).alias("step"))
        for stage, df in stages.items()
    )
    counts = (
        stage_rows.join(categories, "product_id")
        .groupBy("category")
        .agg(*[F.count_if(F.col("step") == stage).alias(stage) for stage in stages])
    )
    seconds = seconds_between("start_ts", "reached_ts")
    medians = exact_median(
        purchased.join(categories, "product_id"),
        ["category"],
        seconds,
        "median_seconds",
    )
    return join_null_safe(counts, medians, ["category"], "left")


def abandoned_carts(
    events: DataFrame,
    catalog: DataFrame,
    recovery_window: timedelta = WEEK,
    timeout: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Return products added to the cart but not purchased later in the session, with their highest list price.

    ``added_ts`` is the session's last add-to-cart of the product. ``recovered_ts`` is the user's first purchase of
    it within ``recovery_window`` after that.
    """
    events = filter_identified_events(events)
    cart_events = events.filter(
        is_event_type(ADD_TO_CART, PURCHASE) & F.col("product_id").isNotNull()
    )
    abandoned = (
        assign_sessions(cart_events, events, timeout, "session_start")
        .groupBy("user_id", "session_start", "product_id")
        .agg(
            F.max(event_time_if_type(ADD_TO_CART)).alias("added_ts"),
            F.max(event_time_if_type(PURCHASE)).alias("bought_ts"),
        )
        .filter(F.col("bought_ts").isNull() | (F.col("bought_ts") < F.col("added_ts")))
        .drop("bought_ts")
    )
    with_recovery = aggregate_ranges(
        materialize(abandoned, "abandoned"),
        cart_events.filter(is_event_type(PURCHASE)),
        keys=["user_id", "product_id"],
        start=F.col("added_ts"),
        length=recovery_window,
        time=F.col("event_ts"),
        measures={"recovered_ts": least(F.col("event_ts"))},
        keep_empty=True,
    )
    prices = catalog.groupBy("product_id").agg(F.max("price").alias("price"))
    return join_null_safe(with_recovery, prices, ["product_id"], "left").select(
        *abandoned.columns, "price", "recovered_ts"
    )
