"""Propensity models for in-session purchases and repeat orders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import timestamp_literal, seconds_between
from clickloom.functions.measures import least, count_measure
from clickloom.functions.stages import (
    ADD_TO_CART,
    PURCHASE,
    is_event_type,
    event_time_if_type,
)
from clickloom.models.effects import fit_log_odds
from clickloom.models.linear import fit_logistic, sigmoid
from clickloom.operators.kpis import ledger
from clickloom.operators.sessions import SESSION_TIMEOUT, entry_event, build_sessions
from clickloom.scratch import materialize

_ENTRY_COLUMNS = ["event_type", "referrer", "device"]


def _session_history() -> dict[str, Column]:
    """Build session features using only the user's previous sessions."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    prior_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    purchased = F.col("purchased")
    added_to_cart = F.col("adds") > 0
    prior_sessions = F.count("*").over(prior_window)
    gap_seconds = seconds_between(
        F.lag("session_end").over(user_window), "session_start"
    )
    return {
        "is_first_visit": (prior_sessions == 0).cast("double"),
        "visits": F.log1p(prior_sessions),
        "buying_visits": F.log1p(F.count_if(purchased).over(prior_window)),
        "buying_share": F.count_if(purchased).over(prior_window) / (prior_sessions + 3),
        "adding_share": F.count_if(added_to_cart).over(prior_window)
        / (prior_sessions + 3),
        "bought_last_time": F.lag(purchased.cast("double"), default=0.0).over(
            user_window
        ),
        "left_cart_last_time": F.lag(
            (added_to_cart & ~purchased).cast("double"), default=0.0
        ).over(user_window),
        "hours_away": F.coalesce(F.log1p(gap_seconds / 3600), F.lit(0.0)),
    }


def session_purchase_propensity(
    events: DataFrame, cutoff: date, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return the purchase probability and actual outcome of each session starting on or after ``cutoff``.

    A logistic regression is trained on events before the cutoff. Features come only from the session's first event
    and the user's previous sessions, so the score is available at session start.
    """
    measures = {
        "entry": entry_event(*_ENTRY_COLUMNS),
        "adds": count_measure(is_event_type(ADD_TO_CART)),
        "purchase_ts": least(event_time_if_type(PURCHASE)),
    }
    history_features = _session_history()
    sessions = (
        build_sessions(events, timeout, measures)
        .withColumn("purchased", F.col("purchase_ts").isNotNull())
        .withColumns(history_features)
        .select(
            "user_id",
            "session_start",
            "purchase_ts",
            "purchased",
            "entry.*",
            *history_features
        )
    )
    sessions = materialize(sessions, "session-features")

    is_training = F.col("session_start") < timestamp_literal(cutoff)
    purchased_before_cutoff = F.col("purchased") & (
        F.col("purchase_ts") < timestamp_literal(cutoff)
    )
    entry_effects = fit_log_odds(
        sessions.filter(is_training), _ENTRY_COLUMNS, purchased_before_cutoff
    )
    features = {name: F.col(name) for name in history_features} | entry_effects.features
    model = fit_logistic(
        entry_effects.attach(sessions.filter(is_training)),
        purchased_before_cutoff,
        features,
    )
    score = sigmoid(model.predict(features)).alias("score")
    return entry_effects.attach(sessions.filter(~is_training)).select(
        "user_id", "session_start", "purchased", score
    )


def _customer_features_as_of(
    user_days: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``reordered`` label for customers with an order before ``as_of``."""
    age_days = F.datediff(F.lit(as_of), "day")
    is_past = age_days > 0
    has_order = F.col("orders") > 0

    def decayed_count(condition: Column, half_life_days: int) -> Column:
        return F.sum(
            F.when(
                is_past & condition, F.pow(0.5, age_days / half_life_days)
            ).otherwise(0.0)
        )

    customers = user_days.groupBy("user_id").agg(
        F.sum(F.when(is_past, F.col("orders"))).alias("prior_orders"),
        F.max(has_order & ~is_past & (age_days > -horizon_days)).alias("reordered"),
        decayed_count(has_order, 14).alias("order_days"),
        decayed_count(F.lit(True), 14).alias("active_days"),
        decayed_count(F.lit(True), 4).alias("latest_active_days"),
    )
    return customers.filter(F.col("prior_orders") > 0)


def repeat_order_prediction(
    events: DataFrame, orders: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return each existing customer's reorder probability and actual outcome for ``horizon_days`` from ``cutoff``.

    The model is trained on a customer snapshot from one horizon earlier, whose labels are known by the cutoff.
    Activity counts decay exponentially, so features are comparable between the two dates despite the longer history.
    """
    user_days = (
        ledger(events, orders, "user_id")
        .dropna(subset=["user_id", "time"])
        .groupBy("user_id", F.to_date("time").alias("day"))
        .agg(F.count_if("is_order").alias("orders"))
    )
    user_days = materialize(user_days, "user-days")
    features = {
        name: F.log1p(name)
        for name in ("order_days", "active_days", "latest_active_days")
    }
    training = materialize(
        _customer_features_as_of(
            user_days, cutoff - timedelta(days=horizon_days), horizon_days
        ),
        "customers",
    )
    model = fit_logistic(training, F.col("reordered"), features)
    score = sigmoid(model.predict(features)).alias("score")
    return _customer_features_as_of(user_days, cutoff, horizon_days).select(
        "user_id", "prior_orders", "reordered", score
    )
