"""Table maintenance jobs. Each runs on a copy of the data at ``location`` (a new scratch directory by default)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe, union_by_name
from clickloom.incremental.event_store import TARGET_FILE_BYTES, EventStore
from clickloom.incremental.retention import RetainedActivity
from clickloom.plans.shared_sql import LEDGER_CTE
from clickloom.scratch import materialize, new_scratch_path
from clickloom.sources.tables import read_events, read_orders


def event_store_compaction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files in the event store and return daily statistics with file counts before and after."""
    store = EventStore(spark, location or new_scratch_path(spark, "event-store"))
    store.backfill(read_events(spark, data_dir))
    store.recover()
    files_before = materialize(
        store.file_sizes().toDF("event_date", "files_before", "bytes_before"),
        "file-sizes",
    )
    store.compact(target_bytes)
    files_after = store.file_sizes().select(
        "event_date", F.col("files").alias("files_after")
    )
    agg_exprs = {
        "events": F.count("*"),
        "users": F.count_distinct("user_id"),
        "deliveries": F.count_distinct("load_date"),
        "first_ts": F.min("event_ts"),
        "last_ts": F.max("event_ts"),
    }
    daily_stats = (
        store.read()
        .groupBy("event_date")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return join_null_safe(
        join_null_safe(daily_stats, files_before, ["event_date"]),
        files_after,
        ["event_date"],
    )


def inactive_user_erasure(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_date: date = date(2024, 4, 8),
    retention: timedelta = timedelta(days=60),
) -> DataFrame:
    """Erase identifiers of users inactive for longer than ``retention`` and return all stored events and orders."""
    activity = RetainedActivity(spark, location or new_scratch_path(spark, "retained"))
    activity.backfill(read_events(spark, data_dir), read_orders(spark, data_dir))
    activity.erase_inactive(run_date, retention)
    timestamp_renames = {"event_ts": "row_ts", "order_ts": "row_ts"}
    tables = [
        table.read()
        .withColumnsRenamed(timestamp_renames)
        .select(F.lit(source).alias("source"), "*")
        for source, table in {
            "events": activity.events,
            "orders": activity.orders,
        }.items()
    ]
    combined = union_by_name(tables, fill=True)
    return combined.select(*combined.drop("load_date").columns, "load_date")


INACTIVE_USER_ERASURE_SQL = f"""
WITH {LEDGER_CTE},
expired AS (
    SELECT user_id AS expired_id FROM ledger GROUP BY user_id
    HAVING DATE '2024-04-08' - max(coalesce(CAST(ts AS DATE), load_date)) > 60
)
SELECT 'events' AS source, nullif(user_id, expired_id) AS user_id, event_ts AS row_ts, event_type, product_id,
       CASE WHEN expired_id IS NULL THEN session_id END AS session_id, device, referrer,
       NULL::BIGINT AS order_id, NULL::DOUBLE AS total_amount, load_date
FROM shop_events LEFT JOIN expired ON user_id = expired_id
UNION ALL
SELECT 'orders', nullif(user_id, expired_id), order_ts, NULL, NULL, NULL, NULL, NULL, order_id, total_amount, load_date
FROM shop_orders LEFT JOIN expired ON user_id = expired_id
"""
