"""Common table expressions (CTEs) and SQL fragments shared across queries."""


def seconds(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to whole epoch seconds."""
    return f"CAST(epoch(date_trunc('second', {timestamp_expr})) AS BIGINT)"


def session_events(condition: str = "TRUE", timeout_seconds: int = 1800) -> str:
    """Build the ``session_events`` CTE: non-anonymous events matching ``condition``, with session number ``sid``."""
    return f"""
session_events AS (
    SELECT * EXCLUDE (pause),
           count(*) FILTER (pause IS NULL OR pause > {timeout_seconds})
               OVER (PARTITION BY user_id ORDER BY event_ts) AS sid
    FROM (
        SELECT *, {seconds("event_ts")} AS sec, sec - lag(sec) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
        FROM shop_events
        WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND {condition}
    )
)"""


STAGE_COUNT_EXPRS = """count(*) FILTER (event_type = 'view') AS views,
           count(*) FILTER (event_type = 'add_to_cart') AS adds,
           count(*) FILTER (event_type = 'purchase') AS purchases"""

STEP_RATE_EXPRS = """adds / nullif(views, 0) AS view_to_add_rate, purchases / nullif(adds, 0) AS add_to_purchase_rate"""

SESSIONS_CTE = f"""{session_events()},
sessions AS (
    SELECT user_id, sid, min(event_ts) AS session_start, max(event_ts) AS session_end,
           max(sec) - min(sec) AS duration_seconds, count(*) AS events, {STAGE_COUNT_EXPRS}
    FROM session_events
    GROUP BY user_id, sid
)"""


def funnel_cte(condition: str = "TRUE") -> str:
    """Build the ``funnel`` CTE: the daily funnel for events matching ``condition``."""
    return f"""
funnel AS (
    SELECT category, device, referrer, CAST(event_ts AS DATE) AS event_date, {STAGE_COUNT_EXPRS}, {STEP_RATE_EXPRS}
    FROM shop_events JOIN shop_catalog USING (product_id)
    WHERE {condition}
    GROUP BY category, device, referrer, event_date
)"""


def scored_funnel_cte(condition: str = "TRUE") -> str:
    """Build the ``scored`` CTE: the daily funnel with its trailing baseline, deviation and anomaly flag."""
    return f"""{funnel_cte(condition)},
scored AS (
    SELECT *, add_to_purchase_rate - avg_7d AS delta, abs(delta) - 0.3 * avg_7d > 1e-9 AS anomaly
    FROM (
        SELECT *, avg(add_to_purchase_rate) OVER (
            PARTITION BY category, device, referrer ORDER BY event_date NULLS FIRST
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS avg_7d
        FROM funnel
    )
)"""


def touches(
    lookback_hours: int = 24, eligible: str = "e.event_type <> 'direct'"
) -> str:
    """Build the CTEs ``order_rows`` (keyed by ``order_row``), ``touches`` and ``winners`` (last touch per order)."""
    return f"""
order_rows AS MATERIALIZED (SELECT row_number() OVER () AS order_row, * FROM shop_orders),
touches AS (
    SELECT o.*, e.event_ts, e.referrer, e.device, e.load_date AS touch_load_date
    FROM order_rows o JOIN shop_events e
      ON e.user_id = o.user_id AND e.event_ts BETWEEN o.order_ts - INTERVAL {lookback_hours} HOUR AND o.order_ts
    WHERE {eligible}
),
winners AS (
    SELECT * FROM touches
    QUALIFY row_number() OVER (PARTITION BY order_row ORDER BY event_ts DESC, referrer DESC NULLS LAST) = 1
)"""


LEDGER_CTE = """
ledger AS (
    SELECT user_id, event_ts AS ts, load_date, FALSE AS is_order, NULL AS total_amount FROM shop_events
    UNION ALL
    SELECT user_id, order_ts, load_date, TRUE, total_amount FROM shop_orders
)"""

KPI_EXPRS = """count(*) FILTER (NOT is_order) AS total_events, count(*) FILTER (is_order) AS total_orders,
       sum(total_amount) AS total_revenue, total_revenue / nullif(total_orders, 0) AS average_order_value,
       total_orders / nullif(total_events, 0) AS conversion_rate"""

EVENT_COLUMNS = (
    "user_id, event_ts, event_type, product_id, session_id, device, referrer"
)
