"""Incremental sessionization, where late-arriving events can extend or merge existing sessions."""

from datetime import date, timedelta
from itertools import groupby
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import DAY, SECOND, date_literal, expand_dates
from clickloom.functions.frames import union_by_name
from clickloom.functions.stages import stage_counts
from clickloom.operators.sessions import (
    SESSION_TIMEOUT,
    build_activity_spans,
    filter_identified_events,
    merge_spans,
    assign_span_session_ids,
)
from clickloom.scratch import materialize
from clickloom.sinks.partitioned import BatchId, MergeTable

_COLUMNS = """
    user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
    events bigint, views bigint, adds bigint, purchases bigint, start_date date, end_date date
"""


class SessionTable:
    """One row per session, partitioned by ``end_date``.

    Each row summarizes its events, so earlier batches are never reread. Sequential session ids are not stored,
    because one late event could renumber all of a user's later sessions; ``read_numbered`` derives them on read.
    """

    def __init__(
        self, spark: SparkSession, location: str, timeout: timedelta = SESSION_TIMEOUT
    ):
        self.timeout = timeout
        self.table = MergeTable(spark, location, _COLUMNS, "end_date")

    def _running_through(self, dates: set[date]) -> list[DataFrame]:
        """Return stored sessions that overlap ``dates`` but end on another date, one DataFrame per partition range.

        Each range has its own ``start_date`` upper bound, so Parquet statistics can prune nearly all of its rows.
        """

        def latest_date_before(end_date: date) -> date | None:
            return max((day for day in dates if day < end_date), default=None)

        other_dates = [day for day in self.table.stored_days() if day not in dates]
        return [
            self.table.read(partition_range).filter(
                F.col("start_date") <= date_literal(max_start_date)
            )
            for max_start_date, partition_range in groupby(
                other_dates, latest_date_before
            )
            if max_start_date is not None
        ]

    def _days_in_reach(self, spans: DataFrame) -> set[date]:
        """Return the new spans' dates padded by the timeout, plus the end dates of stored sessions overlapping them."""
        padding_days = ceil((self.timeout + SECOND) / DAY)
        bounds = spans.select(
            F.explode(
                F.array(F.to_date("session_start"), F.to_date("session_end"))
            ).alias("end_date")
        )
        dates = expand_dates(
            self.table.partitions_of(bounds), before=padding_days, after=padding_days
        )
        overlapping_sessions = self._running_through(dates)
        return (
            dates | self.table.partitions_of(union_by_name(overlapping_sessions))
            if overlapping_sessions
            else dates
        )

    def apply(self, batch_id: BatchId, events: DataFrame) -> None:
        """Merge a batch of events into the stored sessions. Reapplying a batch id is a no-op."""

        def build_replacement() -> tuple[set[date], DataFrame]:
            spans = materialize(
                build_activity_spans(
                    filter_identified_events(events), self.timeout, stage_counts()
                ).drop("slot"),
                "spans",
            )
            partitions = self._days_in_reach(spans)
            combined_spans = (
                self.table.read(partitions)
                .drop("start_date", "end_date")
                .unionByName(spans)
            )
            sessions = merge_spans(combined_spans, self.timeout, stage_counts())
            date_cols = {
                "start_date": F.to_date("session_start"),
                "end_date": F.to_date("session_end"),
            }
            return partitions, sessions.withColumns(date_cols)

        self.table.replace(batch_id, build_replacement)

    def read(self) -> DataFrame:
        return self.table.read().drop("start_date", "end_date")

    def read_numbered(self) -> DataFrame:
        """Return the sessions with ``derived_session_id``, numbered from 1 for each user."""
        return assign_span_session_ids(self.read(), self.timeout)
