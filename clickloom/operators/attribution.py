"""Single-touch attribution: credit an order to one of the events that led up to it.

An order's touches are its user's eligible events in the lookback window, inclusive of both bounds. By default every
event is eligible unless its type is null or ``direct``; a ``direct`` or null referrer can still receive credit.
Timestamp ties are broken by referrer (descending, nulls last), so results do not depend on row order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import HOUR, interval_since_origin, time_bucket_index
from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import Measure, Measures, greatest, total
from clickloom.functions.money import money_sum_or_zero
from clickloom.operators.ranges import estimate_max_pairs, join_ranges, aggregate_ranges
from clickloom.operators.skew import repeat_rows, split_by_hot_keys, with_preceding
from clickloom.scratch import materialize
from clickloom.settings import SPLIT_SORT_ABOVE

LOOKBACK = timedelta(hours=24)
DIRECT = "direct"
ORDER_COLUMNS = ("order_id", "user_id", "order_ts", "total_amount")

# Orders with the same user and timestamp share the same touches.
CHECKOUT_KEY = ("user_id", "order_ts")

_RANK_BLOCK = timedelta(minutes=15)


def is_touch() -> Column:
    """Return the default predicate for events that are eligible for attribution."""
    return F.col("event_type") != DIRECT


def latest_touch() -> Measure:
    """Return a measure that selects the latest touch as a struct of ``touch_ts`` and ``referrer``."""
    return greatest(F.struct(F.col("event_ts").alias("touch_ts"), "referrer"))


def summarize_lookback(
    orders: DataFrame,
    touches: DataFrame,
    lookback: timedelta,
    measures: Measures,
    by: Sequence[str] = (),
    keep_empty: bool = False,
    partial: bool = False,
) -> DataFrame:
    """Aggregate the touches in each order's lookback window using ``aggregate_ranges``."""
    return aggregate_ranges(
        orders,
        touches,
        keys=["user_id"],
        start=F.col("order_ts") - F.lit(lookback),
        length=lookback,
        time=F.col("event_ts"),
        measures=measures,
        by=by,
        keep_empty=keep_empty,
        partial=partial,
    )


def checkouts(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate orders to a row count (``orders``) and ``revenue`` per user and order timestamp.

    The result is materialized because downstream steps read it more than once and group by its aggregates.
    """
    totals = [
        F.count("*").alias("orders"),
        money_sum_or_zero("total_amount").alias("revenue"),
    ]
    return materialize(
        orders.groupBy(*CHECKOUT_KEY, *extra_keys).agg(*totals), "checkouts"
    )


def deduplicate_credits(credits: DataFrame) -> DataFrame:
    """Keep the latest touch per order id, breaking ties by the greatest referrer, user and amount."""
    latest_credit = F.max(
        F.struct("touch_ts", "referrer", "user_id", "total_amount")
    ).alias("best")
    deduplicated = credits.groupBy("order_id").agg(latest_credit)
    return deduplicated.select(
        "order_id",
        "best.user_id",
        "best.referrer",
        "best.total_amount",
        "best.touch_ts",
    )


def last_touch_credits(
    touches: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Compute ``last_touch`` on pre-filtered touches, keeping the attributed touch's timestamp as ``touch_ts``."""
    measures = {"touch": latest_touch()}
    attributed = summarize_lookback(
        orders.select(*ORDER_COLUMNS), touches, lookback, measures, partial=True
    )
    return deduplicate_credits(attributed.select(*ORDER_COLUMNS, "touch.*"))


def last_touch(
    events: DataFrame,
    orders: DataFrame,
    lookback: timedelta = LOOKBACK,
    eligible: Column | None = None,
) -> DataFrame:
    """Attribute each order id to the referrer of its latest touch. Orders without a touch are dropped.

    Rows are deduplicated by order id, with null ids treated as equal. ``eligible`` overrides the default touch
    predicate.
    """
    touches = events.filter(is_touch() if eligible is None else eligible)
    return last_touch_credits(touches, orders, lookback).drop("touch_ts")


def _join_attributed_touch(
    orders: DataFrame,
    touches: DataFrame,
    lookback: timedelta,
    measure: Measure,
    how: str,
) -> DataFrame:
    attributed_touches = summarize_lookback(
        orders.select(*CHECKOUT_KEY), touches, lookback, {"touch": measure}
    )
    return join_null_safe(
        orders.select(*ORDER_COLUMNS), attributed_touches, CHECKOUT_KEY, how
    )


def first_touch(
    events: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each order row that has a touch, with the referrer, device and timestamp of its earliest touch."""
    earliest = greatest(
        F.struct(
            -interval_since_origin("event_ts"),
            "referrer",
            "device",
            F.col("event_ts").alias("touch_ts"),
        )
    )
    attributed = _join_attributed_touch(
        orders, events.filter(is_touch()), lookback, earliest, "inner"
    )
    return attributed.select(
        *ORDER_COLUMNS, "touch.referrer", "touch.device", "touch.touch_ts"
    )


def last_non_direct(
    events: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute every order row to its latest non-direct referrer, defaulting to ``direct`` and a null ``touch_ts``."""
    attributed = _join_attributed_touch(
        orders,
        events.filter(F.col("referrer") != DIRECT),
        lookback,
        latest_touch(),
        "left",
    )
    referrer = F.coalesce("touch.referrer", F.lit(DIRECT)).alias("referrer")
    return attributed.select(*ORDER_COLUMNS, referrer, "touch.touch_ts")


def ranked_touches(
    events: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return one row per order row and touch, with ``touch_rank`` numbering each order id's rows, latest first.

    Skewed order ids that may have too many rows for one task are detected before the range join and ranked in
    time buckets.
    """
    orders = orders.select(*ORDER_COLUMNS)
    touches = events.filter(is_touch()).select("user_id", "event_ts", "referrer")
    range_args = {
        "keys": ["user_id"],
        "start": F.col("order_ts") - lookback,
        "length": lookback,
        "time": F.col("event_ts"),
    }
    estimates = (
        estimate_max_pairs(orders, touches, **range_args)
        .groupBy("order_id")
        .agg(F.sum("pairs").alias("pairs"))
    )
    hot_keys = estimates.filter(
        F.col("pairs") > SPLIT_SORT_ABOVE.of(orders.sparkSession)
    ).drop("pairs")
    regular, skewed = split_by_hot_keys(orders, hot_keys)

    sort_order = [
        F.desc_nulls_last(name)
        for name in ("event_ts", "referrer", "user_id", "total_amount", "order_ts")
    ]
    pairs = join_ranges(regular, touches, **range_args)
    rank = F.row_number().over(Window.partitionBy("order_id").orderBy(*sort_order))
    ranked = pairs.withColumn("touch_rank", rank.cast("long"))
    if skewed is not None:
        counts = (
            join_ranges(skewed, touches, **range_args)
            .groupBy(*pairs.columns)
            .agg(F.count("*").alias("copies"))
        )
        time_bucket = -time_bucket_index("event_ts", _RANK_BLOCK)
        with_offsets = with_preceding(
            counts,
            ["order_id"],
            time_bucket,
            sort_order,
            {"ahead": total(F.col("copies"))},
        )
        copies = repeat_rows(with_offsets.fillna({"ahead": 0}), F.col("copies"), "copy")
        ranked = ranked.unionByName(
            copies.select(
                *pairs.columns, (F.col("ahead") + F.col("copy")).alias("touch_rank")
            )
        )
    return ranked.select(
        "order_id",
        "touch_rank",
        "user_id",
        "order_ts",
        "total_amount",
        "event_ts",
        "referrer",
    )


def referrer_revenue_daily(
    events: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Aggregate orders, customers and revenue per day and last-touch referrer.

    Order rows without a touch are kept with ``attributed`` false, so the report reconciles with total orders.
    """
    attributed = summarize_lookback(
        checkouts(orders),
        events.filter(is_touch()),
        lookback,
        {"touch": latest_touch()},
        keep_empty=True,
    )
    report = attributed.groupBy(
        F.to_date("order_ts").alias("order_date"),
        F.col("touch").isNotNull().alias("attributed"),
        F.col("touch.referrer").alias("referrer"),
    ).agg(
        F.sum("orders").alias("orders"),
        F.count_distinct("user_id").alias("customers"),
        money_sum_or_zero("revenue").alias("revenue"),
    )
    return report.withColumn("average_order_value", F.col("revenue") / F.col("orders"))


def lookback_sweep(
    events: DataFrame, orders: DataFrame, hours: Sequence[int] = (1, 6, 24, 72, 168)
) -> DataFrame:
    """Compute last-touch orders and revenue per referrer for several lookback windows.

    A shorter window can exclude the latest touch but never select a different one, so the range aggregation runs
    only once, for the longest window.
    """
    attributed = summarize_lookback(
        checkouts(orders),
        events.filter(is_touch()),
        max(hours) * HOUR,
        {"touch": latest_touch()},
    )
    return (
        attributed.select(
            "*", "touch.*", F.explode(F.lit(sorted(set(hours)))).alias("lookback_hours")
        )
        .filter(
            F.col("touch_ts")
            >= F.col("order_ts") - F.lit(HOUR) * F.col("lookback_hours")
        )
        .groupBy("lookback_hours", "referrer")
        .agg(
            F.sum("orders").alias("orders"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )


def restatements(
    events: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Measure how late-arriving events changed last-touch attribution, per order ``load_date``.

    ``gained`` counts order rows that had no touch as of their load date but have one now; ``moved`` counts
    those whose referrer changed.
    """
    touches = events.filter(is_touch()).withColumnRenamed(
        "load_date", "touch_load_date"
    )
    order_totals = checkouts(orders, "load_date")
    per_load = summarize_lookback(
        order_totals,
        touches,
        lookback,
        {"touch": latest_touch()},
        by=["touch_load_date"],
    )
    attributed = per_load.groupBy(*order_totals.columns).agg(
        F.max(
            F.when(F.col("touch_load_date") <= F.col("load_date"), F.col("touch"))
        ).alias("early"),
        F.max("touch").alias("final"),
    )

    is_newly_attributed = F.col("early").isNull()
    is_reattributed = ~is_newly_attributed & ~F.col("early.referrer").eqNullSafe(
        F.col("final.referrer")
    )
    changes = attributed.groupBy("load_date").agg(
        F.sum(F.when(is_newly_attributed, F.col("orders"))).alias("gained"),
        F.sum(F.when(is_reattributed, F.col("orders"))).alias("moved"),
        money_sum_or_zero(
            F.when(is_newly_attributed | is_reattributed, F.col("revenue"))
        ).alias("restated_revenue"),
    )
    order_counts = orders.groupBy("load_date").agg(F.count("*").alias("orders"))
    return order_counts.join(changes, "load_date", "left").fillna(0)
