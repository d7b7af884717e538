"""Multi-touch attribution over all of an order's touches.

All operators start from one row per order and referrer, never one row per order and touch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import (
    interval_since_origin,
    floor_time,
    seconds_between,
    time_bucket_index,
)
from clickloom.functions.measures import Measures, greatest, least, count_measure, total
from clickloom.functions.money import money_sum_or_zero
from clickloom.operators.attribution import (
    CHECKOUT_KEY,
    LOOKBACK,
    checkouts,
    is_touch,
    summarize_lookback,
)
from clickloom.operators.paths import SEPARATOR

ATTRIBUTION_RULES = ("first_touch", "last_touch", "linear", "decay", "position")

# Decay weights grow as 2 ** half-lives, so a larger exponent would risk overflowing a double.
_MAX_HALF_LIVES = 500


def _aggregate_touches_by_referrer(
    touches: DataFrame, orders: DataFrame, lookback: timedelta, measures: Measures
) -> DataFrame:
    return summarize_lookback(
        checkouts(orders),
        touches.filter(is_touch()),
        lookback,
        measures,
        by=["referrer"],
    )


def attribute_revenue_by_rule(
    events: DataFrame,
    orders: DataFrame,
    rules: Sequence[str] = ATTRIBUTION_RULES,
    lookback: timedelta = LOOKBACK,
    half_life: timedelta = timedelta(hours=6),
    end_share: float = 0.4,
) -> DataFrame:
    """Split each order row's revenue across its touches and return ``touches`` and ``<rule>_revenue`` per referrer.

    ``first_touch`` and ``last_touch`` give full credit to that touch. ``linear`` splits credit equally. ``decay``
    halves a touch's weight for every ``half_life`` of age. ``position`` gives ``end_share`` each to the first and
    last touch and splits the rest among the middle touches; with one or two touches it is linear. Touches are
    ordered by time, then by referrer (nulls first), except that ``first_touch`` ties go to the greatest referrer,
    as with other attribution ties.
    """
    if lookback / half_life > _MAX_HALF_LIVES:
        raise ValueError(f"the lookback may span at most {_MAX_HALF_LIVES} half-lives")

    # Only the ratios between an order's decay weights matter, so each touch is weighted relative to the start of its
    # time bucket rather than to each order. A lookback window spans two buckets, distinguished by index parity.
    event_ts = F.col("event_ts")
    weight = F.pow(
        F.lit(2.0),
        seconds_between(floor_time(event_ts, lookback), event_ts)
        / half_life.total_seconds(),
    )
    in_even_bucket = time_bucket_index(event_ts, lookback) % 2 == 0
    measures = {
        "touches": count_measure(),
        "first_ts": least(event_ts),
        "last_ts": greatest(event_ts),
        "even": total(F.when(in_even_bucket, weight).otherwise(0.0)),
        "odd": total(F.when(~in_even_bucket, weight).otherwise(0.0)),
    }
    even = F.col("even")
    odd = F.col("odd")
    bucket_decay = 0.5 ** (lookback / half_life)
    decay_weight = F.when(
        time_bucket_index("order_ts", lookback) % 2 == 0, even + odd * bucket_decay
    ).otherwise(odd + even * bucket_decay)

    order_window = Window.partitionBy(*CHECKOUT_KEY)
    first_position_key = F.struct("first_ts", "referrer")
    last_touch_key = F.struct("last_ts", "referrer")
    first_touch_key = F.struct(-interval_since_origin("first_ts"), "referrer")
    shares = _aggregate_touches_by_referrer(
        events, orders, lookback, measures
    ).withColumns(
        {
            "all_touches": F.sum("touches").over(order_window),
            "opens": (
                first_position_key == F.min(first_position_key).over(order_window)
            ).cast("int"),
            "first_touch": (
                first_touch_key == F.max(first_touch_key).over(order_window)
            ).cast("int"),
            "last_touch": (
                last_touch_key == F.max(last_touch_key).over(order_window)
            ).cast("int"),
            "decay": decay_weight / F.sum(decay_weight).over(order_window),
        }
    )

    touches = F.col("touches")
    all_touches = F.col("all_touches")
    end_touches = F.col("opens") + F.col("last_touch")
    linear = touches / all_touches
    middle_share = F.try_divide(touches - end_touches, all_touches - 2)
    position = F.when(all_touches <= 2, linear).otherwise(
        end_share * end_touches + (1 - 2 * end_share) * middle_share
    )
    shares = shares.withColumns({"linear": linear, "position": position})
    return shares.groupBy("referrer").agg(
        F.sum(touches * F.col("orders")).alias("touches"),
        *[
            F.sum(F.col(rule) * F.col("revenue")).alias(f"{rule}_revenue")
            for rule in rules
        ],
    )


def assisted_conversions(
    events: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Aggregate each referrer's closed (last-touch) orders and assisted orders (closed by another referrer).

    ``cross_device_orders`` counts the closed orders whose touches came from more than one device.
    """
    measures = {
        "last_ts": greatest(F.col("event_ts")),
        "least_device": least(F.col("device")),
        "greatest_device": greatest(F.col("device")),
    }
    order_window = Window.partitionBy(*CHECKOUT_KEY)
    last_touch_key = F.struct("last_ts", "referrer")
    order_referrers = _aggregate_touches_by_referrer(
        events, orders, lookback, measures
    ).withColumns(
        {
            "closed": last_touch_key == F.max(last_touch_key).over(order_window),
            "cross_device": F.min("least_device").over(order_window)
            != F.max("greatest_device").over(order_window),
        }
    )
    is_last_touch = F.col("closed")
    return order_referrers.groupBy("referrer").agg(
        F.sum(F.when(is_last_touch, F.col("orders")).otherwise(0)).alias(
            "closed_orders"
        ),
        money_sum_or_zero(F.when(is_last_touch, F.col("revenue"))).alias(
            "closed_revenue"
        ),
        F.sum(F.when(~is_last_touch, F.col("orders")).otherwise(0)).alias(
            "assisted_orders"
        ),
        money_sum_or_zero(F.when(~is_last_touch, F.col("revenue"))).alias(
            "assisted_revenue"
        ),
        F.sum(
            F.when(is_last_touch & F.col("cross_device"), F.col("orders")).otherwise(0)
        ).alias("cross_device_orders"),
    )


def conversion_paths(
    events: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the sequences of distinct referrers that lead to orders, with their revenue and mean lead time."""
    touches = events.filter(F.col("referrer").isNotNull())
    sorted_touches = F.sort_array(F.collect_list(F.struct("first_ts", "referrer")))
    paths = (
        _aggregate_touches_by_referrer(
            touches, orders, lookback, {"first_ts": least(F.col("event_ts"))}
        )
        .groupBy(*CHECKOUT_KEY, "orders", "revenue")
        .agg(
            F.array_join(sorted_touches["referrer"], SEPARATOR).alias("path"),
            F.min("first_ts").alias("first_ts"),
        )
    )
    lead_seconds = seconds_between("first_ts", "order_ts")
    return paths.groupBy("path").agg(
        F.sum("orders").alias("orders"),
        money_sum_or_zero("revenue").alias("revenue"),
        (F.sum(lead_seconds * F.col("orders")) / F.sum("orders")).alias(
            "avg_lead_seconds"
        ),
    )
