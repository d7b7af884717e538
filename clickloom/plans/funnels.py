"""Conversion funnel queries over view, add-to-cart and purchase events."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import funnel, ordered_funnels
from clickloom.plans.sessions import SESSIONIZE_SQL
from clickloom.plans.shared_sql import (
    EVENT_COLUMNS,
    SESSIONS_CTE,
    STAGE_COUNT_EXPRS,
    STEP_RATE_EXPRS,
    funnel_cte,
    session_events,
)
from clickloom.sources.tables import read_catalog, read_events


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join events to the product catalog, adding product attributes and the event date."""
    return funnel.enrich_events(
        read_events(spark, data_dir).drop("load_date"), read_catalog(spark, data_dir)
    )


ENRICH_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS}, category, brand, price, CAST(event_ts AS DATE) AS event_date
FROM shop_events JOIN shop_catalog USING (product_id)
"""


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, cart adds, purchases and both step conversion rates per category, device, referrer and day."""
    return funnel.daily_funnel(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


DAILY_FUNNEL_SQL = f"WITH {funnel_cte()} SELECT * FROM funnel"


def session_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funnel events per segment, day and session number to distinguish first visits from return visits."""
    return funnel.session_stage_counts(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


SESSION_STAGE_COUNTS_SQL = f"""
SELECT category, device, referrer, CAST(event_ts AS DATE) AS event_date, derived_session_id, {STAGE_COUNT_EXPRS}
FROM ({SESSIONIZE_SQL}) JOIN shop_catalog USING (product_id)
GROUP BY ALL
"""


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel with subtotals for every combination of category, device, referrer and week."""
    return funnel.funnel_cube(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


FUNNEL_CUBE_SQL = f"""
SELECT CAST(grouping(category, device, referrer, week_start) AS INTEGER) AS rolled_up,
       category, device, referrer, week_start, {STAGE_COUNT_EXPRS}, {STEP_RATE_EXPRS}, count(DISTINCT user_id) AS users
FROM (SELECT *, CAST(date_trunc('week', event_ts) AS DATE) AS week_start FROM shop_events)
JOIN shop_catalog USING (product_id)
GROUP BY CUBE (category, device, referrer, week_start) HAVING count(*) > 0
"""


def price_band_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel conversion by price quintile within each category."""
    return funnel.price_band_funnel(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


PRICE_BAND_FUNNEL_SQL = f"""
WITH banded AS (
    SELECT product_id, category, rank() OVER (PARTITION BY category ORDER BY price NULLS LAST) - 1 AS cheaper,
           count(price) OVER (PARTITION BY category) AS priced,
           CASE WHEN price IS NOT NULL THEN CAST(1 + 5 * cheaper // priced AS INTEGER) END AS price_band
    FROM shop_catalog
)
SELECT category, price_band, {STAGE_COUNT_EXPRS}, {STEP_RATE_EXPRS}
FROM shop_events JOIN banded USING (product_id)
GROUP BY category, price_band
"""


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach view, add-to-cart and purchase in order, per day and entry device and referrer."""
    return ordered_funnels.build_session_funnel(read_events(spark, data_dir))


ORDERED_SESSION_FUNNEL_SQL = f"""
WITH {session_events()},
viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'view') OVER (PARTITION BY user_id, sid) AS view_ts FROM session_events
),
added AS (
    SELECT *, min(event_ts) FILTER (event_type = 'add_to_cart' AND event_ts >= view_ts)
                  OVER (PARTITION BY user_id, sid) AS add_ts
    FROM viewed
),
entries AS (
    SELECT *, min(event_ts) FILTER (event_type = 'purchase' AND event_ts >= add_ts)
                  OVER (PARTITION BY user_id, sid) AS purchase_ts
    FROM added
    QUALIFY row_number() OVER (
        PARTITION BY user_id, sid ORDER BY event_ts, referrer DESC NULLS LAST, device DESC NULLS LAST) = 1
)
SELECT CAST(event_ts AS DATE) AS session_date, device, referrer, count(*) AS sessions,
       count(view_ts) AS viewed, count(add_ts) AS added, count(purchase_ts) AS purchased
FROM entries GROUP BY ALL
"""


def cross_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first product views that lead to a cart add and a purchase within seven days, per category."""
    return ordered_funnels.cross_session_funnel(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def _next_step_sql(stage: str, previous_ts_column: str) -> str:
    return f"""(
        SELECT min(event_ts) FROM shop_events e
        WHERE e.user_id = j.user_id AND e.product_id = j.product_id AND event_type = '{stage}'
          AND event_ts BETWEEN j.{previous_ts_column} AND j.start_ts + INTERVAL 168 HOUR)"""


CROSS_SESSION_FUNNEL_SQL = f"""
WITH viewed AS (
    SELECT user_id, product_id, min(event_ts) AS start_ts FROM shop_events
    WHERE event_type = 'view' AND user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
),
added AS (SELECT *, {_next_step_sql("add_to_cart", "start_ts")} AS add_ts FROM viewed j),
purchased AS (SELECT *, {_next_step_sql("purchase", "add_ts")} AS purchase_ts FROM added j)
SELECT category, count(*) AS viewed, count(add_ts) AS added, count(purchase_ts) AS purchased,
       median(epoch(purchase_ts - start_ts)) AS median_seconds
FROM purchased JOIN (SELECT DISTINCT product_id, category FROM shop_catalog) USING (product_id)
GROUP BY category
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products left in the cart at the end of a session, and whether they were purchased within seven days."""
    return ordered_funnels.abandoned_carts(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


ABANDONED_CARTS_SQL = f"""
WITH {SESSIONS_CTE},
carts AS (
    SELECT user_id, sid, product_id, max(event_ts) AS added_ts FROM session_events
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL GROUP BY ALL
)
SELECT c.user_id, session_start, c.product_id, added_ts,
       (SELECT max(price) FROM shop_catalog l WHERE l.product_id = c.product_id) AS price,
       min(p.event_ts) FILTER (p.event_ts <= added_ts + INTERVAL 168 HOUR) AS recovered_ts
FROM carts c JOIN sessions USING (user_id, sid)
LEFT JOIN (SELECT * FROM session_events WHERE event_type = 'purchase') p
       ON p.user_id = c.user_id AND p.product_id = c.product_id AND p.event_ts >= added_ts
GROUP BY c.user_id, session_start, c.product_id, added_ts
HAVING count(*) FILTER (p.sid = c.sid) = 0
"""
