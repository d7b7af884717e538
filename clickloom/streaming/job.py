"""Base classes for streaming jobs: output location, checkpointing and replay of historical data."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.folders import join_path
from clickloom.scratch import new_scratch_path, scratch_scope
from clickloom.session import temporary_setting
from clickloom.sources.deliveries import NUM_BATCHES, LandingZone


class StreamJob(ABC):
    """A streaming job that writes to tables under ``location``.

    The checkpoint is stored there too, so a job created with the same location resumes where the last one stopped.
    Spark then retries the unfinished micro-batch with the same id, and table writes are idempotent per batch id.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def path(self, *parts: str) -> str:
        return join_path(self.location, *parts)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch, batch_id)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running with a trigger ``interval`` such as ``"1 minute"``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.path("checkpoint")).start()

    def replay(self, *tables: DataFrame, batches: int = NUM_BATCHES) -> DataFrame:
        """Replay stored tables through the job in ``load_date`` order and return the result.

        Each batch is written to ``landing``, and the job is started from its checkpoint to process it. A replay
        can be rerun after an interruption or when the tables have grown: it only writes rows not yet in ``landing``.
        """
        landing = LandingZone(self.path("landing"), *tables)

        def process_available() -> None:
            streams = [
                self.spark.readStream.schema(table.schema).parquet(
                    input_path, recursiveFileLookup=True
                )
                for input_path, table in landing.inputs.items()
            ]
            self.start(*streams).awaitTermination()

        existing_batch_ids = landing.batch_ids()
        for _ in landing.land(batches):
            process_available()
        if existing_batch_ids and existing_batch_ids == landing.batch_ids():
            process_available()
        return self.read()


class AggregatingJob(StreamJob):
    """A job whose ``transform`` is a stateful aggregation. ``store`` receives only the aggregates that changed.

    Every state partition writes a checkpoint in every micro-batch and state partitions are never coalesced, so
    the session's shuffle partition count is usually far too high. The default is one partition per core. The
    count is fixed when the job first starts.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, state_partitions: int | None = None
    ):
        super().__init__(spark, location)
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark only commits state for a fully computed batch, so materialize it even if the tables already have it.
        with scratch_scope(self.spark):
            updates_path = new_scratch_path(self.spark, "updates")
            batch.write.parquet(updates_path)
            self.store(
                self.spark.read.schema(batch.schema).parquet(updates_path), batch_id
            )

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", str(self.state_partitions)
        ):
            return super().start(*streams, interval=interval)
