"""Streaming abandoned-cart reminders."""

from datetime import date, datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import (
    DAY,
    HOUR,
    date_literal,
    expand_dates,
    floor_time,
    timestamp_literal,
)
from clickloom.functions.measures import (
    Measure,
    aggregate_measures,
    greatest,
    least,
    merge_measures,
)
from clickloom.functions.stages import (
    ADD_TO_CART,
    PURCHASE,
    is_event_type,
    event_time_if_type,
)
from clickloom.scratch import materialize
from clickloom.sinks.partitioned import AppendTable, MergeTable
from clickloom.streaming.job import StreamJob

_ACTIVITY_SCHEMA = """
    user_id bigint, product_id bigint, slot timestamp_ntz,
    first_action timestamp_ntz, last_add timestamp_ntz, last_purchase timestamp_ntz, day date
"""
_REMINDER_SCHEMA = "user_id bigint, product_id bigint, added_ts timestamp_ntz, due_ts timestamp_ntz, day date"
_SLOT_KEY = ("user_id", "product_id", "slot", "day")


def _slot_measures() -> dict[str, Measure]:
    return {
        "first_action": least(F.col("event_ts")),
        "last_add": greatest(event_time_if_type(ADD_TO_CART)),
        "last_purchase": greatest(event_time_if_type(PURCHASE)),
    }


class CartReminders(StreamJob):
    """Maintain ``reminders`` for cart adds with no purchase or further add of the product within ``delay``.

    A reminder is emitted once the maximum event time seen (``clock``) passes its due time, and is retracted if
    a cancelling event arrives late. Cart ``activity`` is aggregated into time slots of length ``delay``: only the
    last add in a slot can trigger a reminder, and only events in the same slot or the next can cancel it.
    """

    def __init__(self, spark: SparkSession, location: str, delay: timedelta = HOUR):
        if delay > DAY:
            raise ValueError(f"the wait may be a day at most, got {delay}")
        super().__init__(spark, location)
        self.wait = delay
        self.activity = AppendTable(
            spark, self.path("activity"), _ACTIVITY_SCHEMA, "day"
        )
        self.clock = AppendTable(
            spark, self.path("clock"), "latest_ts timestamp_ntz, day date", "day"
        )
        self.reminders = MergeTable(
            spark, self.path("reminders"), _REMINDER_SCHEMA, "day"
        )

    def transform(self, events: DataFrame) -> DataFrame:
        required_columns = ["user_id", "product_id", "event_ts"]
        return events.dropna(subset=required_columns).select(
            *required_columns, "event_type"
        )

    def _advance_clock(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[datetime | None, datetime | None]:
        """Update ``clock`` and return the maximum event time before and after this micro-batch."""
        batch_max = batch.agg(F.max("event_ts").alias("latest_ts")).dropna()
        self.clock.append(batch_id, batch_max.withColumn("day", F.to_date("latest_ts")))
        previous_ts = F.when(F.col("batch_id") != str(batch_id), F.col("latest_ts"))
        return tuple(
            self.clock.read(self.clock.stored_days()[-2:])
            .agg(F.max(previous_ts), F.max("latest_ts"))
            .first()
        )

    def _due(self, days: set[date], max_event_ts: datetime) -> DataFrame:
        slot_window = Window.partitionBy("user_id", "product_id").orderBy("slot")
        is_cancelled = (F.col("last_purchase") >= F.col("added_ts")) | (
            F.col("next_action") <= F.col("due_ts")
        )
        return (
            self.activity.read(expand_dates(days, after=1))
            .groupBy(*_SLOT_KEY)
            .agg(*merge_measures(_slot_measures()))
            .withColumn("next_action", F.lead("first_action").over(slot_window))
            .withColumns(
                {
                    "added_ts": F.col("last_add"),
                    "due_ts": F.col("last_add") + F.lit(self.wait),
                }
            )
            .filter(F.col("day").isin([date_literal(day) for day in days]))
            .filter(
                (F.col("due_ts") < timestamp_literal(max_event_ts))
                & ~is_cancelled.eqNullSafe(True)
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        slot = floor_time("event_ts", self.wait)
        activity = batch.filter(is_event_type(ADD_TO_CART, PURCHASE)).withColumns(
            {"slot": slot, "day": F.to_date(slot)}
        )
        activity = materialize(
            activity.groupBy(*_SLOT_KEY).agg(*aggregate_measures(_slot_measures())),
            "cart-activity",
        )
        self.activity.append(batch_id, activity)
        previous_max_ts, max_event_ts = self._advance_clock(batch, batch_id)
        if max_event_ts is None:
            return

        def recompute_partitions() -> tuple[set[date], DataFrame]:
            affected_days = expand_dates(
                self.activity.partitions_of(activity), before=1
            )
            if previous_max_ts is not None:
                # Adds that were still pending fall in the last two slots before the previous maximum event time.
                affected_days |= expand_dates(
                    [previous_max_ts.date()], before=ceil(2 * self.wait / DAY)
                )
            return affected_days, self._due(affected_days, max_event_ts)

        self.reminders.replace(batch_id, recompute_partitions)

    def read(self) -> DataFrame:
        return self.reminders.read().drop("day")
