"""Streaming event ingestion: load files as they arrive and deduplicate tracker retries."""

from collections.abc import Callable, Collection
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import date_literal
from clickloom.functions.frames import join_null_safe
from clickloom.functions.parsing import percent_decode
from clickloom.operators.funnel import event_date
from clickloom.operators.skew import split_skewed_rows
from clickloom.scratch import materialize
from clickloom.sinks.partitioned import AppendTable, Partition, PartitionedTable
from clickloom.sources.layouts import EVENTS
from clickloom.sources.tsv import find_headers, parse_lines, with_file_name
from clickloom.streaming.job import StreamJob

# Target number of micro-batch events for each task to deduplicate, sort and write.
_EVENTS_PER_TASK = 250_000


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of all files that appear under a directory. Files must be complete when they appear."""
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(str(folder))


class EventIngest(StreamJob):
    """Parse lines from ``read_file_stream`` into ``events``, partitioned by day. Rejected lines go to ``quarantine``.

    Both tables record each row's source file in ``file_name``. This is the full path unless ``rename`` rewrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rename: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        super().__init__(spark, location)
        self._rename = rename
        events_schema = f"file_name string, {EVENTS.ddl}, event_date date"
        self.events = AppendTable(
            spark, self.path("events"), events_schema, "event_date"
        )
        quarantine_schema = (
            "file_name string, reason string, line_text string, batch_id bigint"
        )
        self.quarantine = PartitionedTable(
            spark, self.path("quarantine"), quarantine_schema, "batch_id"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return with_file_name(lines)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        files = find_headers(batch)
        reason = F.col("reason")
        parsed = parse_lines(files, EVENTS).withColumns(
            {
                "file_name": percent_decode(F.col("file_name")),
                "line_text": F.when(reason.isNotNull(), F.col("line_text")),
            }
        )
        records = files.without_headers(
            materialize(self._rename(parsed), "parsed-lines")
        )
        self.events.append(
            batch_id, records.filter(reason.isNull()).select("*", event_date())
        )

        rejection_reason = F.when(F.col("is_header"), "repeated_header").otherwise(
            reason
        )
        rejected = records.filter(reason.isNotNull()).withColumn(
            "reason", rejection_reason
        )
        self.quarantine.overwrite_partitions(
            rejected.withColumn("batch_id", F.lit(batch_id))
        )

    def read(self) -> DataFrame:
        return self.events.read().drop("batch_id")


class _SortedEvents(AppendTable):
    """Append table for rows already partitioned by day. Sorts by user and time so a visit's events compress well."""

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(
            self.partition_column, "batch_id", "user_id", "event_ts"
        )


def _drop_skewed_duplicates(events: DataFrame, tasks: int) -> DataFrame:
    """Deduplicate events with too many duplicates for one task, detected by counting rows per hash bucket."""
    if tasks == 1:
        return events
    bucketed = events.withColumn(
        "_bucket", F.pmod(F.hash(*events.columns), F.lit(16 * tasks))
    )
    non_skewed, skewed = split_skewed_rows(bucketed, ["_bucket"], _EVENTS_PER_TASK)
    return (
        events
        if skewed is None
        else non_skewed.unionByName(skewed.distinct()).drop("_bucket")
    )


class EventDeduplication(StreamJob):
    """Append the first occurrence of each event to ``events`` and drop duplicates, however late they arrive.

    Duplicates share a timestamp, so a micro-batch is only compared with the date partitions it has events for.
    Rows are shuffled once, range-partitioned by day, user and time, and each task writes the range it deduplicated.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.events = _SortedEvents(
            spark, self.path("events"), f"{EVENTS.ddl}, event_date date", "event_date"
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select(*EVENTS.columns, event_date())

    def _suspects(
        self, batch: DataFrame, batch_id: int, days: Collection[Partition]
    ) -> DataFrame:
        """Return duplicate candidates: events from earlier batches that match this batch on user and timestamp."""
        existing = self.events.read(days).filter(F.col("batch_id") != str(batch_id))
        stored_days = [
            date_literal(day) for day in self.events.stored_days() if day in days
        ]
        late_events = batch.filter(
            F.col("event_date").isNull() | F.col("event_date").isin(stored_days)
        )
        # When there are few late events they are broadcast, so the stored partitions are scanned without a shuffle.
        join_keys = ["user_id", "event_ts"]
        return join_null_safe(
            existing,
            materialize(late_events.select(*join_keys).distinct(), "late-events"),
            join_keys,
            "semi",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        counts_by_day = dict(batch.groupBy("event_date").count().collect())
        if not counts_by_day:
            return
        num_tasks = ceil(sum(counts_by_day.values()) / _EVENTS_PER_TASK)
        combined = (
            self._suspects(batch, batch_id, counts_by_day)
            .unionByName(
                _drop_skewed_duplicates(batch, num_tasks), allowMissingColumns=True
            )
            .repartitionByRange(num_tasks, "event_date", *EVENTS.columns)
        )
        events = combined.groupBy(*batch.columns).agg(
            F.count("batch_id").alias("stored")
        )
        self.events.append(batch_id, events.filter(F.col("stored") == 0))

    def read(self) -> DataFrame:
        return self.events.read().select(*EVENTS.columns)
