"""Data-driven multi-touch attribution based on each referrer's estimated effect on conversion probability.

A journey is a sequence of one user's touches and orders with no gap longer than the lookback. It converts if it
contains an order. Purchase events and touches after its last order are excluded, since they cannot have caused one.
"""

from dataclasses import dataclass, replace
from datetime import timedelta
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.functions.money import money_sum_or_zero
from clickloom.functions.stages import PURCHASE, is_event_type
from clickloom.models.linear import fit_logistic, sigmoid
from clickloom.operators.attribution import LOOKBACK, is_touch
from clickloom.operators.sessions import (
    SESSION_KEY,
    filter_identified_events,
    sessionize,
)
from clickloom.scratch import IterationCheckpointer, materialize


def journey_exposures(
    events: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count ``touches`` per journey and referrer, and attach the journey-level ``orders`` and ``revenue``."""
    touches = events.filter(is_touch() & ~is_event_type(PURCHASE)).select(
        "user_id", "event_ts", "referrer"
    )
    order_events = orders.select(
        "user_id", F.col("order_ts").alias("event_ts"), "order_ts", "total_amount"
    )
    journey_events = filter_identified_events(
        touches.unionByName(order_events, allowMissingColumns=True)
    )
    journey_events = materialize(sessionize(journey_events, lookback), "journeys")

    is_order = F.col("order_ts").isNotNull()
    conversions = (
        journey_events.filter(is_order)
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("order_ts").alias("until"),
            F.count("*").alias("orders"),
            money_sum_or_zero("total_amount").alias("revenue"),
        )
    )
    return (
        join_null_safe(
            journey_events.filter(~is_order), conversions, SESSION_KEY, "left"
        )
        .filter(F.col("until").isNull() | (F.col("event_ts") <= F.col("until")))
        .groupBy(*SESSION_KEY, "orders", "revenue", "referrer")
        .agg(F.count("*").alias("touches"))
        .fillna(0, ["orders", "revenue"])
    )


def _log_touches() -> Column:
    return F.log1p("touches")


def _journey_total(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy(*SESSION_KEY))


@dataclass(frozen=True)
class TouchModel:
    """A logistic model of journey conversion: log-odds are ``base`` plus each referrer's ``effect * log1p(touches)``.

    A referrer's effect is the ``shared`` coefficient plus a per-referrer one, the ``own`` column of ``referrers``.
    """

    base: float
    shared: float
    referrers: DataFrame

    @classmethod
    def fit(cls, exposures: DataFrame) -> "TouchModel":
        """Fit the model on the output of ``journey_exposures``.

        Per-referrer effects have a standard normal prior, which shrinks those of rare referrers towards zero. They
        are fitted first, then rescaled in a joint fit with the intercept and shared effect, and then refined again.
        """
        converted = F.col("orders") > 0
        checkpointer = IterationCheckpointer("own-effects")
        positives, negatives = (
            exposures.dropDuplicates(list(SESSION_KEY))
            .agg(F.count_if(converted), F.count_if(~converted))
            .first()
        )
        model = cls(
            log((positives + 1) / (negatives + 1)),
            0.0,
            exposures.select("referrer", F.lit(0.0).alias("own")).limit(0),
        )
        model = model._improved(exposures, checkpointer)

        features = {
            "shared": F.sum(_log_touches()),
            "own": F.sum(_log_touches() * F.col("own")),
        }
        journeys = model.score(exposures).groupBy(*SESSION_KEY, "orders")
        journeys = materialize(
            journeys.agg(*[feature.alias(name) for name, feature in features.items()]),
            "doses",
        )
        pooled = fit_logistic(
            journeys, converted, {name: F.col(name) for name in features}
        )
        rescaled = model.referrers.withColumn(
            "own", F.col("own") * pooled.coefficients.get("own", 1.0)
        )
        return cls(
            pooled.intercept, pooled.coefficients.get("shared", 0.0), rescaled
        )._improved(exposures, checkpointer)

    def _improved(
        self,
        exposures: DataFrame,
        checkpointer: IterationCheckpointer,
        iterations: int = 3,
    ) -> "TouchModel":
        """Return the model after applying damped Newton steps to all per-referrer effects simultaneously.

        Each journey's Hessian term is scaled by its total log touches, so that co-occurring referrers do not overshoot.
        """
        model = self
        referrer_effect = F.col("own")
        prob = F.col("chance")
        gradient = (
            F.sum(_log_touches() * ((F.col("orders") > 0).cast("double") - prob))
            - referrer_effect
        )
        step = gradient / (
            F.sum(_log_touches() * F.col("doses") * prob * (1 - prob)) + 1
        )
        damped_step = step / F.greatest(F.abs(step), F.lit(1.0))
        for _ in range(iterations):
            scored = model.score(exposures).withColumn(
                "doses", _journey_total(_log_touches())
            )
            updated = scored.groupBy("referrer", "own").agg(
                (referrer_effect + damped_step).alias("moved")
            )
            model = replace(
                model,
                referrers=checkpointer.advance(
                    updated.drop("own").toDF("referrer", "own")
                ),
            )
        return model

    def score(self, exposures: DataFrame) -> DataFrame:
        """Add the journey's conversion probability (``chance``) and the referrer's ``effect`` and ``uplift``."""
        contribution = F.col("effect") * _log_touches()
        log_odds = self.base + _journey_total(contribution)
        return (
            join_null_safe(exposures, self.referrers, ["referrer"], "left")
            .fillna({"own": 0.0})
            .withColumn("effect", self.shared + F.col("own"))
            .withColumn("chance", sigmoid(log_odds))
            .withColumn("uplift", F.col("chance") - sigmoid(log_odds - contribution))
        )


def learned_attribution(
    events: DataFrame, orders: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Report each referrer's fitted effect and its attributed orders and revenue.

    A converting journey's revenue is split among its referrers in proportion to their positive uplift, or by touch
    count if none has any. An extra row with ``attributed`` set to false holds the orders from journeys with no
    eligible touch, so the report totals reconcile with all order rows.
    """
    exposures = materialize(journey_exposures(events, orders, lookback), "exposures")

    def journey_share(value: Column) -> Column:
        return F.try_divide(value, _journey_total(value))

    share = F.coalesce(
        journey_share(F.greatest("uplift", F.lit(0.0))), journey_share(F.col("touches"))
    )
    attributed = TouchModel.fit(exposures).score(exposures).withColumn("share", share)
    report = attributed.groupBy("referrer", F.lit(True).alias("attributed")).agg(
        F.count("*").alias("journeys"),
        F.count_if(F.col("orders") > 0).alias("converting_journeys"),
        F.sum("touches").alias("touches"),
        F.max("effect").alias("effect"),
        F.avg("uplift").alias("avg_uplift"),
        F.sum(F.col("share") * F.col("orders")).alias("credited_orders"),
        F.sum(F.col("share") * F.col("revenue")).alias("credited_revenue"),
    )
    deductions = (
        exposures.select(*SESSION_KEY, "orders", "revenue")
        .distinct()
        .select(-F.col("orders"), -F.col("revenue"))
    )
    balance = orders.select(
        F.lit(1).alias("orders"), F.col("total_amount").alias("revenue")
    ).union(deductions)
    unattributed = balance.agg(
        F.lit(False).alias("attributed"),
        F.sum("orders").cast("double").alias("credited_orders"),
        money_sum_or_zero("revenue").alias("credited_revenue"),
    )
    return report.unionByName(
        unattributed.filter(F.col("credited_orders") > 0), allowMissingColumns=True
    )
