"""Event history storage, with compaction of the small files created by daily loads and late-arriving data."""

import json
from collections.abc import Mapping
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import exists, read_text, write_text
from clickloom.operators.funnel import event_date
from clickloom.sinks.partitioned import MergeTable
from clickloom.sources.layouts import EVENTS

TARGET_FILE_BYTES = 128 << 20
_ROWS_PER_WRITER = 2_000_000


def _repartition_by_day(
    df: DataFrame, date_col: Column, task_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition so that each day has dedicated tasks. ``task_counts`` is keyed by ISO date, or ``""`` for null."""
    offsets = accumulate(task_counts.values(), initial=0)
    id_ranges = F.lit(
        json.dumps(
            {
                day: [offset, count]
                for (day, count), offset in zip(task_counts.items(), offsets)
            }
        )
    )
    id_range = F.from_json(id_ranges, "map<string, array<int>>")[
        F.coalesce(date_col.cast("string"), F.lit(""))
    ]
    return df.repartitionById(
        max(1, sum(task_counts.values())),
        id_range[0] + F.pmod(F.hash(*df.columns), id_range[1]),
    )


def _format_day(day: date | None) -> str:
    return day.isoformat() if day else ""


class EventStore(MergeTable):
    """All events with their ``load_date``, partitioned by ``event_date``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{EVENTS.ddl}, load_date date, event_date date", "event_date"
        )

    def backfill(self, events: DataFrame) -> None:
        """Backfill a new store with separate files per ``load_date``, mimicking daily loads. No-op once backfilled."""
        if exists(self.spark, self._work_path("filled")):
            return
        row_counts = events.groupBy("load_date").count().collect()
        task_counts = {
            _format_day(day): ceil(row_count / _ROWS_PER_WRITER)
            for day, row_count in row_counts
        }
        df = _repartition_by_day(
            events.select(*EVENTS.columns, "load_date", event_date()),
            F.col("load_date"),
            task_counts,
        )
        self._write(df)
        write_text(self.spark, self._work_path("filled"), "")

    def file_sizes(self) -> DataFrame:
        """Return the number of data ``files`` and total ``bytes`` per partition, using only the file listing."""
        if not self._folder_names():
            return self.spark.createDataFrame(
                [], "event_date date, files bigint, bytes bigint"
            )
        listing = self.spark.read.format("binaryFile").load(self.path)
        date_col = F.col("event_date").cast("date").alias("event_date")
        return listing.groupBy(date_col).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions with more files than their size requires. An interrupted compaction is completed first."""
        batch_id = f"compaction-{len(self.applied_batches())}"
        file_counts = {
            day: (count, ceil(size / target_bytes))
            for day, count, size in self.file_sizes().collect()
        }
        to_compact = {
            day: target
            for day, (current, target) in file_counts.items()
            if current > target
        }
        if to_compact:
            files_per_day = {
                _format_day(day): count for day, count in to_compact.items()
            }
            write_text(
                self.spark, self._work_path("files-per-day"), json.dumps(files_per_day)
            )
            self.replace(batch_id, lambda: (set(to_compact), self.read(to_compact)))
        self.clear_staging()

    def _arrange(self, df: DataFrame) -> DataFrame:
        files_per_day = json.loads(
            read_text(self.spark, self._work_path("files-per-day"))
        )
        return _repartition_by_day(df, F.col("event_date"), files_per_day)
