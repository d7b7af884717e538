"""Streaming funnels and the conversion alerts derived from them. Events with a null timestamp are ignored."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import month_start
from clickloom.functions.frames import join_null_safe
from clickloom.incremental.funnel import FunnelTable
from clickloom.operators.anomalies import BASELINE_ROWS, flag_anomalies
from clickloom.operators.funnel import SEGMENT, count_stages, event_date
from clickloom.scratch import materialize
from clickloom.sinks.partitioned import MergeTable
from clickloom.streaming.job import StreamJob

FUNNEL_INPUT = ("event_ts", "event_type", "product_id", "device", "referrer")

_ALERT_COLUMNS = """
    category string, device string, referrer string, event_date date,
    add_to_purchase_rate double, avg_7d double, delta double, month date
"""


def _select_timestamped_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_ts").isNotNull()).select(*FUNNEL_INPUT)


class HourlyFunnel(StreamJob):
    """Maintain the funnel per hour, category, device and referrer in ``funnel``."""

    def __init__(self, spark: SparkSession, location: str, catalog: DataFrame):
        super().__init__(spark, location)
        self.catalog = catalog
        self.funnel = FunnelTable(spark, self.path("funnel"), hourly=True)

    def transform(self, events: DataFrame) -> DataFrame:
        return _select_timestamped_events(events)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.funnel.apply(batch_id, batch, self.catalog)

    def read(self) -> DataFrame:
        return self.funnel.read().drop("event_date")


def _recompute_anomalies(funnel: DataFrame, affected_segments: DataFrame) -> DataFrame:
    """Recompute each affected segment's anomalies from its ``since`` date, limiting older rows to the baseline."""
    rows = join_null_safe(funnel, affected_segments, SEGMENT)
    is_historical = F.col("event_date") < F.col("since")
    recency_rank = F.row_number().over(
        Window.partitionBy(*SEGMENT).orderBy(F.desc("event_date"))
    )
    baseline = (
        rows.filter(is_historical)
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= BASELINE_ROWS)
        .drop("age")
    )
    return flag_anomalies(baseline.union(rows.filter(~is_historical))).filter(
        ~is_historical
    )


class ConversionAlerts(StreamJob):
    """Maintain the daily funnel in ``funnel`` and its current anomalies in ``alerts``.

    A late event changes its own day and the baseline of later days. After each micro-batch, the affected segments
    are therefore rescored from their earliest changed day, which also retracts alerts that no longer apply. Alerts
    are computed from the stored daily counts, never from past events.
    """

    def __init__(self, spark: SparkSession, location: str, catalog: DataFrame):
        super().__init__(spark, location)
        self.catalog = catalog
        self.funnel = FunnelTable(spark, self.path("funnel"))
        self.alerts = MergeTable(spark, self.path("alerts"), _ALERT_COLUMNS, "month")

    def transform(self, events: DataFrame) -> DataFrame:
        return _select_timestamped_events(events)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.funnel.apply(batch_id, batch, self.catalog)

        def recompute_partitions() -> tuple[set[date], DataFrame]:
            batch_counts = count_stages(batch, self.catalog, [*SEGMENT, event_date()])
            affected_segments = materialize(
                batch_counts.groupBy(*SEGMENT).agg(F.min("event_date").alias("since")),
                "touched",
            )
            first_month = (
                affected_segments.agg(month_start(F.min("since"))).first()[0]
                or date.max
            )
            months = {
                day.replace(day=1)
                for day in self.funnel.table.stored_days()
                if day >= first_month
            }
            existing = join_null_safe(
                self.alerts.read(months), affected_segments, SEGMENT, "left"
            )
            unchanged = existing.filter(
                F.col("since").isNull() | (F.col("event_date") < F.col("since"))
            )
            alerts = _recompute_anomalies(
                self.funnel.read(), affected_segments
            ).withColumn("month", month_start("event_date"))
            return months, unchanged.unionByName(alerts.select(*unchanged.columns))

        self.alerts.replace(batch_id, recompute_partitions)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("month")
