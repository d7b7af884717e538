"""Erase the identifiers of accounts that have been inactive for longer than a retention period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import join_path
from clickloom.functions.clock import date_literal
from clickloom.functions.frames import union_by_name
from clickloom.scratch import materialize, scratch_scope
from clickloom.session import run_concurrently
from clickloom.sinks.partitioned import MergeTable, Partition
from clickloom.sources.layouts import EVENTS, ORDERS

# Columns containing personally identifiable information (PII).
IDENTIFIERS = ("user_id", "session_id")


def _erase_expired_identifiers(table: MergeTable, expired_users: DataFrame) -> None:
    def build_replacement() -> tuple[set[Partition], DataFrame]:
        partitions = table.partitions_of(
            table.read().join(expired_users, "user_id", "semi")
        )
        df = table.read(partitions).join(
            expired_users.withColumn("expired", F.lit(True)), "user_id", "left"
        )
        masked_cols = {
            name: F.when(F.col("expired").isNull(), F.col(name))
            for name in IDENTIFIERS
            if name in df.columns
        }
        return partitions, df.withColumns(masked_cols)

    table.replace(f"erasure-{len(table.applied_batches())}", build_replacement)
    table.clear_staging()


class RetainedActivity:
    """The ``events`` and ``orders`` tables under one location, partitioned by ``load_date``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.events, self.orders = (
            MergeTable(
                spark,
                join_path(location, layout.name),
                f"{layout.ddl}, load_date date",
                "load_date",
            )
            for layout in (EVENTS, ORDERS)
        )

    def backfill(self, events: DataFrame, orders: DataFrame) -> None:
        """Backfill both tables. This is applied only once, so a rerun never restores erased identifiers."""
        sources = {self.events: events, self.orders: orders}

        def backfill_table(table: MergeTable) -> None:
            table.replace(
                "backfill",
                lambda: (table.partitions_of(sources[table]), sources[table]),
            )

        run_concurrently(self.spark, backfill_table, sources)

    def expired_accounts(self, active_since: date) -> DataFrame:
        """Return accounts with no event or order on or after ``active_since``. Null timestamps use ``load_date``."""
        activity = union_by_name(
            table.read().select(
                "user_id",
                F.coalesce(F.to_date(timestamp_col), "load_date").alias("day"),
            )
            for table, timestamp_col in (
                (self.events, "event_ts"),
                (self.orders, "order_ts"),
            )
        )
        last_activity = (
            activity.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max("day").alias("day"))
        )
        return last_activity.filter(F.col("day") < date_literal(active_since)).select(
            "user_id"
        )

    def erase_inactive(self, run_date: date, retention: timedelta) -> None:
        """Null the identifiers on all rows of accounts last active more than ``retention`` before ``run_date``.

        No rows are dropped, so funnels and KPIs are unchanged. Only affected partitions are rewritten, and their old
        files are removed. If interrupted, rerun it: a partially erased account still counts as expired.
        """
        tables = (self.events, self.orders)
        for table in tables:
            table.recover()
        with scratch_scope(self.spark):
            expired_users = materialize(
                self.expired_accounts(run_date - retention), "expired"
            )
            run_concurrently(
                self.spark,
                lambda table: _erase_expired_identifiers(table, expired_users),
                tables,
            )
