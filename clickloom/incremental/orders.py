"""An incrementally updated table with the latest version of every order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import join_path
from clickloom.functions.clock import month_start
from clickloom.operators.customers import latest_order_version
from clickloom.sinks.partitioned import AppendTable, BatchId, MergeTable

IDS_PER_BUCKET = 10_000_000
_BUCKETS = 4096

_ORDER_COLUMNS = "order_id bigint, user_id bigint, order_ts timestamp_ntz, total_amount double, load_date date"


def order_bucket(ids_per_bucket: int) -> Column:
    """Return the partition bucket for an order id.

    Ranges of consecutive ids share a bucket, so a batch touches few partitions when ids are increasing. The
    ranges wrap around a fixed number of buckets, which bounds the partition count when ids are sparse.
    """
    return F.pmod(
        F.call_function("div", F.col("order_id"), F.lit(ids_per_bucket)),
        F.lit(_BUCKETS),
    ).cast("int")


class OrderTable:
    """One row per order id under ``<location>/current``; rows without an id go to ``<location>/quarantine``.

    ``ids_per_bucket`` determines the partitioning, so it must stay the same for the life of the table.
    """

    def __init__(
        self, spark: SparkSession, location: str, ids_per_bucket: int = IDS_PER_BUCKET
    ):
        self._bucket = order_bucket(ids_per_bucket)
        current_schema = f"{_ORDER_COLUMNS}, first_load_date date, bucket int"
        self.table = MergeTable(
            spark, join_path(location, "current"), current_schema, "bucket"
        )
        quarantine_schema = f"{_ORDER_COLUMNS}, load_month date"
        self.quarantine = AppendTable(
            spark, join_path(location, "quarantine"), quarantine_schema, "load_month"
        )

    def apply(self, batch_id: BatchId, orders: DataFrame) -> None:
        """Upsert a batch of orders. Batches can arrive out of order and are safe to replay."""
        has_id = F.col("order_id").isNotNull()
        self.quarantine.append(
            batch_id,
            orders.filter(~has_id).withColumn("load_month", month_start("load_date")),
        )

        def upsert_orders(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates)
                .groupBy("bucket", "order_id")
                .agg(
                    latest_order_version().alias("newest"),
                    F.min("first_load_date").alias("first_load_date"),
                )
                .select("bucket", "order_id", "newest.*", "first_load_date")
            )

        updates = orders.filter(has_id).withColumns(
            {"first_load_date": F.col("load_date"), "bucket": self._bucket}
        )
        self.table.merge(
            batch_id, updates.select(*self.table.schema.names), upsert_orders
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")
