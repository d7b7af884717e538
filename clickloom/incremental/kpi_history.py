"""A history table of point-in-time KPI snapshots as of each month end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.kpis import KPI_SCHEMA, compute_month_end_snapshots
from clickloom.sinks.partitioned import PartitionedTable


class KpiHistory:
    """One row per month-end snapshot, each in its own partition, so rerunning a month overwrites only that row."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = PartitionedTable(
            spark, location, f"as_of_date date, {KPI_SCHEMA}", "as_of_date"
        )

    def close(self, events: DataFrame, orders: DataFrame, month: date) -> None:
        """Write the snapshot for the month containing the given date, if any data was loaded in that month."""
        month_end = F.last_day(F.lit(month))
        loaded_by_month_end = F.col("load_date") <= month_end
        snapshots = compute_month_end_snapshots(
            events.filter(loaded_by_month_end), orders.filter(loaded_by_month_end)
        )
        self.table.overwrite_partitions(
            snapshots.filter(F.col("as_of_date") == month_end)
        )

    def close_all(self, events: DataFrame, orders: DataFrame) -> None:
        """Write a snapshot for every month in which data was loaded, in a single pass over the tables."""
        self.table.overwrite_partitions(compute_month_end_snapshots(events, orders))

    def read(self) -> DataFrame:
        return self.table.read()
