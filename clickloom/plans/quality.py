"""Data quality, bot detection and identity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import funnel, identity, quality
from clickloom.plans.funnels import DAILY_FUNNEL_SQL
from clickloom.plans.shared_sql import EVENT_COLUMNS, LEDGER_CTE
from clickloom.sources.tables import read_catalog, read_events, read_orders


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, unknown products and late-arriving rows in the three input tables."""
    events = read_events(spark, data_dir)
    orders = read_orders(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return quality.build_input_quality_report(events, orders, catalog)


_FAILED_ROW_COUNT_EXPRS = {
    ("events", "null_user"): "count(*) - count(user_id)",
    ("events", "null_time"): "count(*) - count(event_ts)",
    ("events", "late_row"): "count(*) FILTER (load_date > CAST(event_ts AS DATE))",
    (
        "events",
        "unknown_product",
    ): "count(product_id) - count(*) FILTER (product_id IN (FROM listed))",
    (
        "events",
        "repeated_row",
    ): f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {EVENT_COLUMNS} FROM shop_events))",
    ("orders", "null_user"): "count(*) - count(user_id)",
    ("orders", "null_time"): "count(*) - count(order_ts)",
    ("orders", "late_row"): "count(*) FILTER (load_date > CAST(order_ts AS DATE))",
    ("orders", "null_id"): "count(*) - count(order_id)",
    ("orders", "repeated_id"): "count(order_id) - count(DISTINCT order_id)",
    ("orders", "null_amount"): "count(*) - count(total_amount)",
    ("orders", "negative_amount"): "count(*) FILTER (total_amount < 0)",
    ("catalog", "null_id"): "count(*) - count(product_id)",
    ("catalog", "repeated_id"): "count(product_id) - count(DISTINCT product_id)",
    ("catalog", "null_category"): "count(*) - count(category)",
}

INPUT_QUALITY_REPORT_SQL = "WITH listed AS (SELECT product_id FROM shop_catalog)" + " UNION ALL ".join(
    f"""
SELECT '{source}' AS source, '{check}' AS check_name, {count_expr} AS failed_rows, count(*) AS total_rows
FROM shop_{source}""" for (source, check), count_expr in _FAILED_ROW_COUNT_EXPRS.items()
)


def purchase_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchase events with orders per day to find tracking gaps and missing orders."""
    return quality.reconcile_purchases(
        read_events(spark, data_dir), read_orders(spark, data_dir)
    )


PURCHASE_ORDER_RECONCILIATION_SQL = """
WITH sides AS (
    SELECT TRUE AS is_order, user_id, order_ts AS ts, total_amount FROM shop_orders
    UNION ALL SELECT FALSE, user_id, event_ts, NULL FROM shop_events WHERE event_type = 'purchase'
),
checked AS (
    SELECT *, NOT EXISTS (
        FROM sides o WHERE o.is_order <> s.is_order AND o.user_id = s.user_id
                       AND o.ts BETWEEN s.ts - INTERVAL 300 SECOND AND s.ts + INTERVAL 300 SECOND) AS alone
    FROM sides s WHERE ts IS NOT NULL
)
SELECT CAST(ts AS DATE) AS report_date, count(*) FILTER (is_order) AS orders,
       count(*) FILTER (is_order AND alone) AS untracked_orders,
       coalesce(sum(total_amount) FILTER (alone), 0) AS untracked_revenue,
       count(*) FILTER (NOT is_order) AS purchases, count(*) FILTER (NOT is_order AND alone) AS unbooked_purchases
FROM checked GROUP BY report_date
"""


def robot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bot users by their peak event counts per minute and per day."""
    return quality.detect_bot_users(read_events(spark, data_dir))


ROBOT_USERS_SQL = """
WITH counted AS (
    SELECT user_id, count(*) OVER () AS all_events,
           count(*) OVER (PARTITION BY user_id, CAST(event_ts AS DATE)) AS day_events,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS minute_events
    FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT user_id, count(*) AS events, max(day_events) AS peak_day_events, max(minute_events) AS peak_minute_events,
       count(*) / max(all_events) AS event_share
FROM counted GROUP BY user_id HAVING peak_minute_events >= 30 OR peak_day_events >= 300
"""


def clean_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel after removing bots and deduplicating tracker retries and catalog entries."""
    product_categories = funnel.main_categories(read_catalog(spark, data_dir))
    return funnel.daily_funnel(
        quality.clean_events(read_events(spark, data_dir)), product_categories
    )


CLEAN_DAILY_FUNNEL_SQL = f"""
WITH kept AS (SELECT DISTINCT {EVENT_COLUMNS} FROM shop_events ANTI JOIN ({ROBOT_USERS_SQL}) USING (user_id)),
     listings AS (
         SELECT product_id, category FROM shop_catalog GROUP BY product_id, category
         QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(category) DESC, category DESC) = 1)
SELECT * FROM (WITH shop_events AS (FROM kept), shop_catalog AS (FROM listings) FROM ({DAILY_FUNNEL_SQL}))
"""


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of events and orders received by delivery lag in days."""
    return quality.profile_delivery_lag(
        read_events(spark, data_dir), read_orders(spark, data_dir)
    )


DELIVERY_LAG_PROFILE_SQL = f"""
WITH {LEDGER_CTE}
SELECT DISTINCT CASE WHEN is_order THEN 'orders' ELSE 'events' END AS source,
       CAST(load_date - CAST(ts AS DATE) AS INTEGER) AS lag_days,
       count(*) OVER (PARTITION BY is_order, lag_days) AS delivered_rows,
       cume_dist() OVER (PARTITION BY is_order ORDER BY lag_days) AS complete_share
FROM ledger WHERE ts IS NOT NULL
"""


def anonymous_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, resolving anonymous ones to the user with the same tracker session ID, if unambiguous."""
    return identity.backfill_anonymous(read_events(spark, data_dir).drop("load_date"))


ANONYMOUS_EVENT_BACKFILL_SQL = f"""
WITH owners AS (
    SELECT session_id, min(user_id) AS owner FROM shop_events WHERE session_id <> ''
    GROUP BY session_id HAVING count(DISTINCT user_id) = 1
)
SELECT {EVENT_COLUMNS}, coalesce(user_id, owner) AS resolved_user_id
FROM shop_events LEFT JOIN owners USING (session_id)
"""


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components linked by shared tracker session IDs."""
    return identity.stitch_identities(read_events(spark, data_dir))


IDENTITY_STITCHING_SQL = """
WITH RECURSIVE seen AS (SELECT DISTINCT user_id, session_id FROM shop_events WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.user_id AS member, b.user_id AS neighbour
    FROM seen a JOIN seen b USING (session_id) WHERE session_id <> ''
),
reachable AS (
    SELECT user_id, user_id AS member FROM seen
    UNION SELECT user_id, neighbour FROM reachable JOIN links USING (member)
)
SELECT user_id, min(member) AS identity_id, count(*) AS identity_users FROM reachable GROUP BY user_id
"""
