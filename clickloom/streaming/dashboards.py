"""Streaming dashboard metrics computed as running aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import HOUR, floor_time, year_month
from clickloom.operators.kpis import KPI_SCHEMA, kpi_ratios, kpi_aggregates, ledger
from clickloom.operators.products import filter_product_purchases, sales_rank
from clickloom.sinks.partitioned import MergeTable
from clickloom.streaming.job import AggregatingJob


class HourlyKpis(AggregatingJob):
    """Maintain the five KPIs per clock hour in ``kpis``. Rows with a null timestamp are ignored."""

    def __init__(self, spark: SparkSession, location: str, state_partitions: int = 4):
        super().__init__(spark, location, state_partitions)
        self.kpis = MergeTable(
            spark,
            self.path("kpis"),
            f"hour_start timestamp_ntz, {KPI_SCHEMA}, month int",
            "month",
        )

    def transform(self, events: DataFrame, orders: DataFrame) -> DataFrame:
        return (
            ledger(events, orders)
            .filter(F.col("time").isNotNull())
            .groupBy(floor_time("time", HOUR).alias("hour_start"))
            .agg(*kpi_aggregates())
            .withColumns({**kpi_ratios(), "month": year_month("hour_start")})
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, "hour_start", "anti").unionByName(updates)

        self.kpis.merge(batch_id, batch, upsert)

    def read(self) -> DataFrame:
        return self.kpis.read().drop("month")


class TrendingProducts(AggregatingJob):
    """Maintain the top N best-selling products per sliding window in ``ranking``.

    Counts only increase, so a window's new top N comes from its previous top N and the products whose count changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        top_n: int = 10,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        state_partitions: int | None = None,
    ):
        super().__init__(spark, location, state_partitions)
        self.places = top_n
        self._window = F.window("event_ts", window_duration, slide_duration)
        schema = "window_start timestamp_ntz, sales_rank int, product_id bigint, sold_count bigint, month int"
        self.ranking = MergeTable(spark, self.path("ranking"), schema, "month")

    def transform(self, events: DataFrame) -> DataFrame:
        counts = (
            filter_product_purchases(events)
            .groupBy(self._window, "product_id")
            .agg(F.count("*").alias("sold_count"))
        )
        window_start = F.col("window.start")
        return counts.withColumns(
            {"window_start": window_start, "month": year_month(window_start)}
        ).drop("window")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def rerank(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates, allowMissingColumns=True)
                .groupBy("month", "window_start", "product_id")
                .agg(F.max("sold_count").alias("sold_count"))
                .withColumn("sales_rank", sales_rank("window_start"))
                .filter(F.col("sales_rank") <= self.places)
            )

        self.ranking.merge(batch_id, batch, rerank)

    def read(self) -> DataFrame:
        return self.ranking.read().drop("month")
