"""Partitioned Parquet tables with exactly-once batch writes, even if a job fails mid-batch.

Both append and merge tables can be read by any Parquet reader. Each assumes a single writer at a time.
"""

import json
from collections.abc import Callable, Iterable
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.folders import exists, join_path, list_directory, read_text, write_text
from clickloom.scratch import materialize, scratch_scope

BatchId = int | str
Partition = date | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A Parquet table partitioned by date or bucket number, which keeps the partition count small enough to list."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema)
        self.partition_column = partition_column

    def _folder_name(self, partition: Partition) -> str:
        return f"{self.partition_column}={_NULL_PARTITION if partition is None else partition}"

    def _folder_names(self) -> set[str]:
        return {
            name
            for name in list_directory(self.spark, self.path)
            if name.startswith(f"{self.partition_column}=")
        }

    def stored_days(self) -> list[date]:
        """Return the sorted non-null partition values of a date-partitioned table."""
        dir_names = self._folder_names() - {self._folder_name(None)}
        return sorted(date.fromisoformat(name.partition("=")[2]) for name in dir_names)

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``rows``."""
        return {
            row[0] for row in rows.select(self.partition_column).distinct().collect()
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current table, optionally pruned to ``partitions``. Files in pruned partitions are not listed."""
        dir_names = self._folder_names()
        if partitions is not None:
            dir_names &= {self._folder_name(partition) for partition in partitions}
        if not dir_names:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *[join_path(self.path, name) for name in sorted(dir_names)]
        ).select(*self.schema.names)

    def overwrite_partitions(self, rows: DataFrame, *subpartitions: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(self._arrange(rows.select(*self.schema.names)), *subpartitions)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
        return rows.hint("rebalance", self.partition_column)

    def _write(self, rows: DataFrame, *subpartitions: str) -> None:
        writer = rows.write.partitionBy(self.partition_column, *subpartitions).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")


class AppendTable(PartitionedTable):
    """An append-only table. Each batch has its own subpartitions, so a retry overwrites only that batch's rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        super().__init__(spark, path, f"{schema}, batch_id string", partition_column)

    def append(self, batch_id: BatchId, rows: DataFrame) -> None:
        self.overwrite_partitions(
            rows.withColumn("batch_id", F.lit(str(batch_id))), "batch_id"
        )


class MergeTable(PartitionedTable):
    """A mutable table in which each batch rewrites only the affected partitions.

    New partition contents are staged in ``_merge`` under the table directory, then copied into place. A failure
    before the copy leaves the table unchanged; after a failure during the copy, the next call retries it.
    """

    def _work_path(self, *names: str) -> str:
        return join_path(self.path, "_merge", *names)

    def _applied_marker(self, batch_id: BatchId) -> str:
        return self._work_path("applied", quote(str(batch_id), safe=""))

    def applied_batches(self) -> list[str]:
        """Return the IDs of the batches that have modified the table."""
        self.recover()
        return [
            unquote(name)
            for name in list_directory(self.spark, self._work_path("applied"))
        ]

    def merge(
        self,
        batch_id: BatchId,
        delta: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``delta`` with ``merge_fn(existing_rows, delta)``."""

        def compute_update() -> tuple[set[Partition], DataFrame]:
            delta_df = materialize(delta, "delta")
            affected_partitions = self.partitions_of(delta_df)
            return affected_partitions, merge_fn(
                self.read(affected_partitions), delta_df
            )

        self.replace(batch_id, compute_update)

    def replace(
        self,
        batch_id: BatchId,
        compute_update: Callable[[], tuple[set[Partition], DataFrame]],
    ) -> None:
        """Apply a batch unless already applied. ``compute_update`` returns the target partitions and their new rows."""
        self.recover()
        if exists(self.spark, self._applied_marker(batch_id)):
            return
        with scratch_scope(self.spark):
            partitions, updated_df = compute_update()
            if not partitions:
                return
            updated_df.to(self.schema).write.parquet(
                self._work_path("staged"), mode="overwrite"
            )
        emptied_dirs = [
            self._folder_name(partition)
            for partition in partitions - self.partitions_of(self._staged())
        ]
        write_text(
            self.spark,
            self._work_path("pending"),
            json.dumps({"batch_id": batch_id, "emptied": emptied_dirs}),
        )
        self.recover()

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._work_path("staged"))

    def clear_staging(self) -> None:
        """Clear the last batch's staged data, which otherwise remains until the next batch overwrites it."""
        self.recover()
        if exists(self.spark, self._work_path("staged")):
            self.read([]).write.parquet(self._work_path("staged"), mode="overwrite")

    def recover(self) -> None:
        """Commit any pending or interrupted batch by copying its staged partitions into the table."""
        if not exists(self.spark, self._work_path("pending")):
            return
        try:
            manifest = json.loads(read_text(self.spark, self._work_path("pending")))
        except json.JSONDecodeError:
            # The job failed while writing the manifest, so it had not modified the table yet.
            return
        marker_path = self._applied_marker(manifest["batch_id"])
        if exists(self.spark, marker_path):
            return
        staged_df = self._staged()
        self.overwrite_partitions(staged_df)
        for name in manifest["emptied"]:
            partition_path = join_path(self.path, name)
            if exists(self.spark, partition_path):
                staged_df.drop(self.partition_column).limit(0).write.parquet(
                    partition_path, mode="overwrite"
                )
        write_text(self.spark, marker_path, "")
