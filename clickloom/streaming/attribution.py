"""Streaming last-touch attribution."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import DAY, expand_dates
from clickloom.incremental.orders import IDS_PER_BUCKET, order_bucket
from clickloom.operators.attribution import (
    LOOKBACK,
    ORDER_COLUMNS,
    deduplicate_credits,
    is_touch,
    last_touch_credits,
)
from clickloom.sinks.partitioned import AppendTable, MergeTable
from clickloom.sources.layouts import ORDERS
from clickloom.streaming.job import StreamJob

_HISTORY_SCHEMA = f"{ORDERS.ddl}, event_ts timestamp_ntz, referrer string, day date"
_CREDIT_SCHEMA = """
    order_id bigint, user_id bigint, referrer string, total_amount double, touch_ts timestamp_ntz, bucket int
"""


class StreamingAttribution(StreamJob):
    """Maintain the last touch per order id in ``credits``, whether the order or the touch arrives first.

    A credit is an order's top-ranked touch, so a new row can only replace it with a higher-ranked one. Each
    micro-batch therefore only joins its own orders and touches to the surrounding days of ``history``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lookback: timedelta = LOOKBACK,
        ids_per_bucket: int = IDS_PER_BUCKET,
    ):
        super().__init__(spark, location)
        self.lookback = lookback
        self._bucket = order_bucket(ids_per_bucket)
        self.history = AppendTable(spark, self.path("history"), _HISTORY_SCHEMA, "day")
        self.credits = MergeTable(spark, self.path("credits"), _CREDIT_SCHEMA, "bucket")

    def transform(self, events: DataFrame, orders: DataFrame) -> DataFrame:
        """Union touches and orders into one stream in which each row has either ``event_ts`` or ``order_ts``."""
        touches = events.filter(is_touch()).select("user_id", "event_ts", "referrer")
        combined = touches.unionByName(
            orders.select(*ORDER_COLUMNS), allowMissingColumns=True
        )
        return combined.withColumn(
            "day", F.to_date(F.coalesce("event_ts", "order_ts"))
        ).dropna(subset=["user_id", "day"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.history.append(batch_id, batch)
        lookback_days = ceil(self.lookback / DAY)
        history = self.history.read(
            expand_dates(
                self.history.partitions_of(batch),
                before=lookback_days,
                after=lookback_days,
            )
        )
        prior_history = history.filter(F.col("batch_id") != str(batch_id))

        new_order_credits = last_touch_credits(
            touches=history, orders=batch, lookback=self.lookback
        )
        new_touch_credits = last_touch_credits(
            touches=batch, orders=prior_history, lookback=self.lookback
        )

        def merge_credits(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return deduplicate_credits(existing.unionByName(updates)).withColumn(
                "bucket", self._bucket
            )

        candidates = new_order_credits.union(new_touch_credits).withColumn(
            "bucket", self._bucket
        )
        self.credits.merge(batch_id, candidates, merge_credits)

    def read(self) -> DataFrame:
        return self.credits.read().drop("bucket")
