"""Data-driven attribution that compares converting and non-converting user journeys.

A journey consists of a user's touches with a non-null referrer. A converting journey runs up to and including the
time of the user's first order. For a user with no orders, it includes all such touches and does not convert.
"""

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe, union_by_name
from clickloom.operators.attribution import is_touch
from clickloom.operators.markov import solve_absorbing_chain
from clickloom.operators.sequences import with_previous_step
from clickloom.operators.sessions import filter_identified_events
from clickloom.scratch import materialize


def journey_touches(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each journey touch's ``user_id``, ``event_ts`` and ``referrer``, and whether its journey ``converts``."""
    first_orders = orders.groupBy("user_id").agg(
        F.min("order_ts").alias("first_order_ts")
    )
    touches = filter_identified_events(events).filter(
        is_touch() & F.col("referrer").isNotNull()
    )
    converts = F.col("first_order_ts").isNotNull()
    return (
        join_null_safe(touches, first_orders, ["user_id"], "left")
        .filter(~converts | (F.col("event_ts") <= F.col("first_order_ts")))
        .select("user_id", "event_ts", "referrer", converts.alias("converts"))
    )


def shapley_attribution(
    events: DataFrame, orders: DataFrame, channels: int = 7
) -> DataFrame:
    """Attribute the journey conversion rate to traffic channels by Shapley value.

    The top ``channels`` referrers by journey count each form a channel; the rest are grouped into a null channel.
    A coalition's value is the conversion rate of the journeys that use only its channels. Coalitions are encoded as
    bitmasks, so once journeys are counted per mask, the remaining cost depends only on the number of channels.
    """
    if not 1 <= channels <= 12:
        raise ValueError(
            f"the work grows fourfold with each channel; choose 1 to 12, not {channels}"
        )
    journey_referrers = materialize(
        journey_touches(events, orders).drop("event_ts").distinct(), "journey-referrers"
    )
    top_referrers = (
        journey_referrers.groupBy("referrer")
        .count()
        .orderBy(F.desc("count"), "referrer")
        .take(channels)
    )
    channel_names = F.lit([None, *(row.referrer for row in top_referrers)]).cast(
        "array<string>"
    )
    num_players = len(top_referrers) + 1

    def to_bitmask(player_index: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), player_index.cast("int"))

    player_index = F.greatest(
        F.array_position(channel_names, F.col("referrer")) - 1, F.lit(0)
    )
    coalitions = (
        journey_referrers.groupBy("user_id", "converts")
        .agg(F.bit_or(to_bitmask(player_index)).alias("mask"))
        .groupBy("mask")
        .agg(
            F.count("*").alias("journeys"), F.count_if("converts").alias("conversions")
        )
        .withColumn(
            "coalition", F.explode(F.sequence(F.lit(1), F.lit(2**num_players - 1)))
        )
        .filter(F.col("mask").bitwiseAND(F.col("coalition")) == F.col("mask"))
        .groupBy("coalition")
        .agg(
            (F.sum("conversions") / F.sum("journeys")).alias("worth"),
            F.sum(F.when(F.col("mask") == F.col("coalition"), F.col("journeys"))).alias(
                "journeys"
            ),
        )
    )

    is_member = F.bit_get("coalition", "player") == 1
    others_mask = (
        F.col("coalition")
        .bitwiseAND(F.bitwise_not(to_bitmask(F.col("player"))))
        .alias("others")
    )
    marginal_contributions = (
        coalitions.select("*", F.posexplode(channel_names).alias("player", "channel"))
        .groupBy("channel", others_mask)
        .agg(
            F.sum(F.when(is_member, F.col("worth")).otherwise(-F.col("worth"))).alias(
                "gain"
            ),
            F.sum(F.when(is_member, F.col("journeys"))).alias("journeys"),
        )
    )
    # Shapley weight: the fraction of permutations in which exactly a given coalition of size k precedes the channel.
    weight = F.lit(
        [1 / (num_players * comb(num_players - 1, k)) for k in range(num_players)]
    )[F.bit_count("others")]
    shapley_values = marginal_contributions.groupBy("channel").agg(
        F.sum("journeys").alias("journeys"),
        F.sum(weight * F.col("gain")).alias("shapley_value"),
    )
    return shapley_values.filter(F.col("journeys") > 0)


def markov_attribution(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute conversions to referrers by their removal effect in a first-order Markov chain of journeys.

    ``removal_effect`` is the share of conversions lost without the referrer:
    ``P(reach referrer) * P(convert from referrer) / P(convert from start)``. The chain therefore only needs to be
    solved once for all referrers. Self-transitions do not affect these probabilities and are excluded.
    """
    transition_counts = (
        with_previous_step(
            journey_touches(events, orders), ["user_id", "converts"], "referrer"
        )
        .filter(~F.col("referrer").eqNullSafe(F.col("previous_value")))
        .groupBy(F.col("previous_value").alias("src"), F.col("referrer").alias("dst"))
        .agg(F.count("*").alias("moves"), F.count_if("converts").alias("converting"))
    )
    transition_counts = materialize(transition_counts, "moves")
    outgoing = transition_counts.filter(F.col("src").isNotNull())

    # ``wins`` counts the converting journeys that end at a referrer: converting inflow minus converting outflow.
    flows = [
        transition_counts.select("dst", "moves", "converting"),
        outgoing.select("src", F.lit(0), -F.col("converting")),
    ]
    states = (
        union_by_name(flow.toDF("referrer", "traffic", "wins") for flow in flows)
        .groupBy("referrer")
        .agg(F.sum("traffic").alias("traffic"), F.sum("wins").alias("wins"))
    )
    states = materialize(
        states.withColumn("state", F.monotonically_increasing_id()), "states"
    )
    transitions = (
        outgoing.select("src", "dst", "moves")
        .union(states.select("referrer", F.lit(None), "wins"))
        .join(
            states.select("referrer", "state", "traffic").toDF(
                "src", "from_state", "traffic"
            ),
            "src",
        )
        .join(states.select("referrer", "state").toDF("dst", "to_state"), "dst", "left")
        .select("from_state", "to_state", F.col("moves") / F.col("traffic"))
        .toDF("src", "dst", "value")
    )

    lost_conversions = F.col("traffic") / F.col("visits") * F.col("success")
    losses = materialize(
        states.join(solve_absorbing_chain(states, transitions), "state").withColumn(
            "lost", lost_conversions
        ),
        "losses",
    )
    return losses.select(
        "referrer",
        F.try_divide("lost", losses.agg(F.sum("wins")).scalar()).alias(
            "removal_effect"
        ),
        F.try_divide("lost", losses.agg(F.sum("lost")).scalar()).alias("credit_share"),
    )
