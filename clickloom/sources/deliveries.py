"""Replay historical data as batches ordered by load date, to backfill incremental and streaming jobs."""

import json
from collections.abc import Collection, Iterator
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.folders import join_path, list_directory, read_text, write_text
from clickloom.functions.clock import date_literal
from clickloom.functions.frames import union_by_name

NUM_BATCHES = 3


def _delivered_on(load_dates: Collection[str]) -> Column:
    return F.col("load_date").isin(
        [date_literal(date.fromisoformat(day)) for day in load_dates]
    )


class LandingZone:
    """A directory into which source tables are copied in batches, each row exactly once.

    Every batch records its row counts per load date. On later runs, new dates are landed in full, even if they
    arrive out of order, and dates whose counts have changed contribute only the rows not yet landed.
    Only the per-date counts are collected to the driver.
    """

    def __init__(self, folder: str, *tables: DataFrame):
        self.spark = tables[0].sparkSession
        self.folder = str(folder)
        self.inputs = {
            join_path(self.folder, f"input{index}"): df
            for index, df in enumerate(tables)
        }

    def batch_ids(self) -> list[str]:
        """Return the IDs of the fully landed batches, in order."""
        return list_directory(self.spark, join_path(self.folder, "complete"))

    def read(self, *batch_ids: str) -> list[DataFrame]:
        """Read one or more landed batches, returning one DataFrame per source table."""
        return [
            self.spark.read.schema(df.schema).parquet(
                *[join_path(input_dir, batch_id) for batch_id in batch_ids]
            )
            for input_dir, df in self.inputs.items()
        ]

    def land(self, num_batches: int = NUM_BATCHES) -> Iterator[str]:
        """Write new rows in up to ``num_batches`` batches by ascending load date, yielding each ID once committed."""
        landed_ids = self.batch_ids()
        counts = self._row_counts()
        landed_counts = {}
        for batch_id in landed_ids:
            landed_counts |= json.loads(
                read_text(self.spark, join_path(self.folder, "counts", batch_id))
            )
        pending_days = sorted(
            day for day in counts if counts[day] != landed_counts.get(day)
        )
        boundaries = sorted(
            {len(pending_days) * i // num_batches for i in range(num_batches + 1)}
        )
        for batch_index, (start, end) in enumerate(
            pairwise(boundaries), len(landed_ids)
        ):
            batch_id, batch_counts = f"{batch_index:08d}", {
                day: counts[day] for day in pending_days[start:end]
            }
            batch_dfs = [
                df.filter(_delivered_on(batch_counts)) for df in self.inputs.values()
            ]
            if changed_days := batch_counts.keys() & landed_counts.keys():
                landed_dfs = [
                    df.filter(_delivered_on(changed_days))
                    for df in self.read(*landed_ids)
                ]
                batch_dfs = [
                    df.exceptAll(landed_df)
                    for df, landed_df in zip(batch_dfs, landed_dfs, strict=True)
                ]
            for input_dir, df in zip(self.inputs, batch_dfs, strict=True):
                df.write.parquet(join_path(input_dir, batch_id), mode="overwrite")
            write_text(
                self.spark,
                join_path(self.folder, "counts", batch_id),
                json.dumps(batch_counts),
            )
            write_text(self.spark, join_path(self.folder, "complete", batch_id), "")
            yield batch_id

    def unapplied(
        self, applied_ids: Collection[str], num_batches: int = NUM_BATCHES
    ) -> Iterator[str]:
        """Yield the IDs of landed batches not yet applied (e.g. after a failure), then land and yield new ones."""
        yield from (
            batch_id for batch_id in self.batch_ids() if batch_id not in applied_ids
        )
        yield from self.land(num_batches)

    def _row_counts(self) -> dict[str, list[int]]:
        indexed_dfs = list(enumerate(self.inputs.values()))
        union_df = union_by_name(
            df.select("load_date", F.lit(index).alias("input"))
            for index, df in indexed_dfs
        )
        input_counts = F.array(
            *[F.count_if(F.col("input") == index) for index, _ in indexed_dfs]
        )
        return {
            day.isoformat(): counts
            for day, counts in union_df.groupBy("load_date").agg(input_counts).collect()
        }
