"""A funnel table that is updated incrementally from batches of events."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.clock import HOUR, floor_time
from clickloom.functions.measures import merge_measures
from clickloom.functions.stages import stage_counts, conversion_rates
from clickloom.operators.funnel import SEGMENT, count_stages, event_date
from clickloom.sinks.partitioned import BatchId, MergeTable

_COLUMNS = """
    category string, device string, referrer string, event_date date, views bigint, adds bigint, purchases bigint,
    view_to_add_rate double, add_to_purchase_rate double
"""


class FunnelTable:
    """Daily or hourly funnel metrics per segment, partitioned by ``event_date``.

    Counts are additive, so a late event is added to the existing counts for its date without reprocessing history.
    """

    def __init__(self, spark: SparkSession, location: str, hourly: bool = False):
        self._hour = {"hour_start": floor_time("event_ts", HOUR)} if hourly else {}
        schema = f"hour_start timestamp_ntz, {_COLUMNS}" if hourly else _COLUMNS
        self.table = MergeTable(spark, location, schema, "event_date")

    def apply(self, batch_id: BatchId, events: DataFrame, catalog: DataFrame) -> None:
        """Merge a batch, rewriting only the affected partitions. Reapplying a batch id is a no-op."""
        grain = [*self._hour, *SEGMENT, "event_date"]
        dated_events = events.withColumns({**self._hour, "event_date": event_date()})

        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.unionByName(updates, allowMissingColumns=True)
            return (
                combined.groupBy(*grain)
                .agg(*merge_measures(stage_counts()))
                .withColumns(conversion_rates())
            )

        self.table.merge(
            batch_id, count_stages(dated_events, catalog, grain), merge_counts
        )

    def read(self) -> DataFrame:
        return self.table.read()
