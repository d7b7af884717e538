"""Streaming sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickloom.incremental.sessions import SessionTable
from clickloom.operators.sessions import SESSION_TIMEOUT, filter_identified_events
from clickloom.streaming.job import StreamJob


class StreamingSessions(StreamJob):
    """Maintain one row per session in ``sessions``, including open ones, merging them as out-of-order events arrive.

    Spark's ``session_window`` is unsuitable: without a watermark it has to rewrite all sessions in every
    micro-batch, and it processes all of a user's sessions in a single task.
    """

    def __init__(
        self, spark: SparkSession, location: str, timeout: timedelta = SESSION_TIMEOUT
    ):
        super().__init__(spark, location)
        self.sessions = SessionTable(spark, self.path("sessions"), timeout)

    def transform(self, events: DataFrame) -> DataFrame:
        return filter_identified_events(events).select(
            "user_id", "event_ts", "event_type"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.sessions.apply(batch_id, batch)

    def read(self) -> DataFrame:
        return self.sessions.read()
