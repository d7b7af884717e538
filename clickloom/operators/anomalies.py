"""Detect daily conversion and hourly traffic anomalies against trailing baselines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import HOUR, time_bucket_index, slot_start, week_start
from clickloom.functions.stages import ADD_TO_CART, PURCHASE, is_event_type
from clickloom.operators.funnel import SEGMENT

BASELINE_ROWS = 7
THRESHOLD = 0.3

# Floating-point tolerances, so that rounding error does not flag a rate that is exactly on the threshold.
_RATE_EPSILON = 1e-9
_EFFECT_EPSILON = 1e-12


def _snap_to_zero(value: Column, epsilon: float) -> Column:
    return F.when(F.abs(value) < epsilon, 0.0).otherwise(value)


def _direction(change: Column) -> Column:
    return F.when(change < 0, "drop").otherwise("rise")


def score_anomalies(
    funnel: DataFrame,
    baseline_rows: int = BASELINE_ROWS,
    threshold: float = THRESHOLD,
    segment: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Add ``avg_7d``, ``delta`` and ``anomaly`` to every row of a daily funnel.

    The baseline ``avg_7d`` is the mean add-to-purchase rate over the segment's previous ``baseline_rows`` rows,
    regardless of date gaps. Null rates count toward the window size but are excluded from the mean. A row is an
    anomaly if its absolute deviation from the baseline exceeds ``threshold`` times the baseline. The window holds
    one row per day.
    """
    if baseline_rows < 1:
        raise ValueError(f"the baseline needs at least one row, got {baseline_rows}")
    rate = F.col("add_to_purchase_rate")
    baseline = F.col("avg_7d")
    baseline_window = (
        Window.partitionBy(*segment)
        .orderBy("event_date")
        .rowsBetween(-baseline_rows, -1)
    )
    excess = F.abs(rate - baseline) - threshold * baseline
    return funnel.select(
        "*", F.avg(rate).over(baseline_window).alias("avg_7d")
    ).withColumns(
        {
            "delta": _snap_to_zero(rate - baseline, _RATE_EPSILON),
            "anomaly": excess > _RATE_EPSILON,
        }
    )


def flag_anomalies(
    funnel: DataFrame,
    baseline_rows: int = BASELINE_ROWS,
    threshold: float = THRESHOLD,
    segment: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Return only the rows that ``score_anomalies`` flags as anomalies."""
    return score_anomalies(funnel, baseline_rows, threshold, segment).filter("anomaly")


def anomaly_episodes(
    funnel: DataFrame, baseline_rows: int = BASELINE_ROWS, threshold: float = THRESHOLD
) -> DataFrame:
    """Merge a segment's consecutive anomalies in the same direction into episodes, giving one alert per incident."""
    scored = score_anomalies(
        funnel.filter(F.col("event_date").isNotNull()), baseline_rows, threshold
    )
    segment_window = Window.partitionBy(*SEGMENT).orderBy("event_date")
    return (
        scored.withColumn(
            "direction", F.when(F.col("anomaly"), _direction(F.col("delta")))
        )
        .withColumn(
            "turned",
            ~F.col("direction").eqNullSafe(F.lag("direction").over(segment_window)),
        )
        .withColumn(
            "start_date",
            F.max(F.when(F.col("turned"), F.col("event_date"))).over(segment_window),
        )
        .filter("anomaly")
        .groupBy(*SEGMENT, "start_date")
        .agg(
            F.max("event_date").alias("end_date"),
            _direction(F.max("delta")).alias("direction"),
            F.count("*").alias("flagged_days"),
            F.max(F.abs("delta")).alias("peak_delta"),
        )
    )


def drop_alerts(
    funnel: DataFrame,
    baseline_days: int = 7,
    min_adds: int = 5,
    min_base_adds: int = 20,
    below_percent: int = 70,
) -> DataFrame:
    """Return days on which a category, device or referrer converts at under ``below_percent`` of its baseline rate.

    The baseline is pooled over the previous ``baseline_days`` calendar days. Both the baseline and the day must
    meet a minimum sample size of cart adds. ``lost_purchases`` is the shortfall against the baseline rate.
    """
    segments = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), F.col(name).alias("segment"))
            for name in SEGMENT
        ]
    )
    daily_counts = (
        funnel.filter(F.col("event_date").isNotNull())
        .select(F.inline(segments), "event_date", "adds", "purchases")
        .groupBy("dimension", "segment", "event_date")
        .agg(F.sum("adds").alias("adds"), F.sum("purchases").alias("purchases"))
    )
    window = Window.partitionBy("dimension", "segment").orderBy(
        F.unix_date("event_date")
    )
    window = window.rangeBetween(-baseline_days, -1)
    baselines = daily_counts.withColumns(
        {f"base_{name}": F.sum(name).over(window) for name in ("adds", "purchases")}
    )

    # Cross-multiply as decimals so the comparison is exact at the boundary and cannot overflow.
    actual = F.col("purchases").cast("decimal(38,0)") * F.col("base_adds") * 100
    cutoff = (
        F.col("base_purchases").cast("decimal(38,0)") * F.col("adds") * below_percent
    )
    alerts = baselines.filter(
        (F.col("adds") >= min_adds)
        & (F.col("base_adds") >= min_base_adds)
        & (actual < cutoff)
    )
    expected_purchases = F.col("adds") * F.try_divide("base_purchases", "base_adds")
    return alerts.withColumn("lost_purchases", expected_purchases - F.col("purchases"))


def traffic_anomalies(
    events: DataFrame, mad_threshold: int = 5, min_change_percent: int = 30
) -> DataFrame:
    """Return hours whose event count is an outlier against the same hour's median over the previous seven days.

    An hour is flagged if it differs by more than ``mad_threshold`` times the median absolute deviation (MAD,
    floored at 1) and by more than ``min_change_percent`` of the median. Hours with no events are also evaluated,
    to detect outages.
    """
    history_days = 7
    counts = (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy(time_bucket_index("event_ts", HOUR).alias("hour"))
        .count()
    )

    # Explode each count to its own hour and to the hours whose baseline includes it. Hours missing from the result
    # have no events on any of the eight days and cannot be anomalies.
    exploded = counts.select(
        F.explode(F.sequence(F.lit(0), F.lit(history_days))).alias("age"),
        "hour",
        "count",
    )
    lag_counts = [
        F.sum(F.when(F.col("age") == lag, F.col("count")).otherwise(0))
        for lag in range(history_days + 1)
    ]
    hourly = exploded.groupBy((F.col("hour") + 24 * F.col("age")).alias("hour")).agg(
        lag_counts[0].alias("events"), F.array(*lag_counts[1:]).alias("history")
    )
    hour_bounds = counts.agg(
        F.struct(F.min("hour").alias("first"), F.max("hour").alias("last"))
    ).scalar()

    def median(values: Column) -> Column:
        return F.sort_array(values)[history_days // 2]

    change = F.col("events") - F.col("baseline")
    return (
        hourly.filter(
            F.col("hour").between(
                hour_bounds["first"] + 24 * history_days, hour_bounds["last"]
            )
        )
        .withColumn("baseline", median(F.col("history")))
        .withColumn(
            "deviation",
            median(
                F.transform("history", lambda count: F.abs(count - F.col("baseline")))
            ),
        )
        .filter(F.abs(change) > mad_threshold * F.greatest("deviation", F.lit(1)))
        .filter(F.abs(change) * 100 > min_change_percent * F.col("baseline"))
        .select(
            slot_start("hour", HOUR).alias("hour_start"),
            "events",
            "baseline",
            "deviation",
            _direction(change).alias("direction"),
        )
    )


def conversion_change_drivers(
    events: DataFrame, segment: Sequence[str] = ("device", "referrer")
) -> DataFrame:
    """Decompose the week-over-week change in the overall add-to-purchase rate into rate and mix effects by segment.

    ``contribution`` is the segment's part of the change from the previous calendar week. ``rate_effect`` is the
    change in its own rate, weighted by its share of the previous week's cart adds. ``mix_effect`` is the remainder.
    """
    weekly_counts = (
        events.filter(
            is_event_type(ADD_TO_CART, PURCHASE) & F.col("event_ts").isNotNull()
        )
        .groupBy(week_start("event_ts").alias("week"), *segment)
        .agg(
            F.count_if(is_event_type(ADD_TO_CART)).alias("adds"),
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )

    def sum_at_lag(column: str, lag_days: int) -> Column:
        return F.sum(F.when(F.col("age") == lag_days, F.col(column)).otherwise(0))

    week_over_week = (
        weekly_counts.withColumn("age", F.explode(F.lit([0, 7])))
        .groupBy(F.date_add("week", F.col("age")).alias("week_start"), *segment)
        .agg(
            sum_at_lag("adds", 0).alias("adds"),
            sum_at_lag("purchases", 0).alias("purchases"),
            sum_at_lag("adds", 7).alias("old_adds"),
            sum_at_lag("purchases", 7).alias("old_purchases"),
        )
    )
    weekly_totals = (
        week_over_week.groupBy("week_start")
        .agg(F.sum("adds").alias("week_adds"), F.sum("old_adds").alias("old_week_adds"))
        .filter((F.col("week_adds") > 0) & (F.col("old_week_adds") > 0))
    )

    contribution = F.try_divide("purchases", "week_adds") - F.try_divide(
        "old_purchases", "old_week_adds"
    )
    rate_change = F.try_divide("purchases", "adds") - F.try_divide(
        "old_purchases", "old_adds"
    )
    rate_effect = F.coalesce(
        F.try_divide("old_adds", "old_week_adds") * rate_change, F.lit(0.0)
    )
    effects = {
        "contribution": contribution,
        "rate_effect": rate_effect,
        "mix_effect": contribution - rate_effect,
    }
    return week_over_week.join(weekly_totals, "week_start").select(
        "week_start",
        *segment,
        "adds",
        "purchases",
        *[
            _snap_to_zero(effect, _EFFECT_EPSILON).alias(name)
            for name, effect in effects.items()
        ],
    )
