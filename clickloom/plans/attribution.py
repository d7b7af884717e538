"""Queries that attribute orders to traffic sources."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import attribution, journeys, multi_touch
from clickloom.plans.shared_sql import touches
from clickloom.sources.tables import read_events, read_orders


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_events(spark, data_dir), read_orders(spark, data_dir)


def attribution_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eligible events in the 24 hours before each order, ranked by recency."""
    return attribution.ranked_touches(*_read_inputs(spark, data_dir))


ATTRIBUTION_TOUCHES_SQL = f"""
WITH {touches()}
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY
           event_ts DESC, referrer DESC NULLS LAST, user_id DESC, total_amount DESC NULLS LAST, order_ts DESC
       ) AS touch_rank,
       user_id, order_ts, total_amount, event_ts, referrer
FROM touches
"""


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order ID to the referrer of the user's latest eligible event in the 24-hour lookback window."""
    return attribution.last_touch(*_read_inputs(spark, data_dir))


LAST_TOUCH_ATTRIBUTION_SQL = f"""
SELECT order_id, user_id, referrer, total_amount FROM ({ATTRIBUTION_TOUCHES_SQL}) WHERE touch_rank = 1
"""


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order row to the referrer and device of the first touch in its 24-hour lookback window."""
    return attribution.first_touch(*_read_inputs(spark, data_dir))


FIRST_TOUCH_ATTRIBUTION_SQL = f"""
WITH {touches()}
SELECT order_id, user_id, order_ts, total_amount, referrer, device, event_ts AS touch_ts
FROM touches
QUALIFY row_number() OVER (
    PARTITION BY order_row ORDER BY event_ts, referrer DESC NULLS LAST, device DESC NULLS LAST) = 1
"""


def last_non_direct_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order row to its latest non-direct referrer, falling back to direct if there is none."""
    return attribution.last_non_direct(*_read_inputs(spark, data_dir))


LAST_NON_DIRECT_ATTRIBUTION_SQL = f"""
WITH {touches(eligible="e.referrer <> 'direct'")}
SELECT o.order_id, o.user_id, o.order_ts, o.total_amount, coalesce(referrer, 'direct') AS referrer, event_ts AS touch_ts
FROM order_rows o LEFT JOIN winners USING (order_row)
"""


def referrer_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day and last-touch referrer, including unattributed orders."""
    return attribution.referrer_revenue_daily(*_read_inputs(spark, data_dir))


REFERRER_REVENUE_DAILY_SQL = f"""
WITH {touches()}
SELECT CAST(o.order_ts AS DATE) AS order_date, event_ts IS NOT NULL AS attributed, referrer, count(*) AS orders,
       count(DISTINCT o.user_id) AS customers, coalesce(sum(o.total_amount), 0) AS revenue,
       revenue / orders AS average_order_value
FROM order_rows o LEFT JOIN winners USING (order_row)
GROUP BY order_date, attributed, referrer
"""


def attribution_lookback_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each referrer's last-touch attribution across lookback windows from one hour to one week."""
    return attribution.lookback_sweep(*_read_inputs(spark, data_dir))


ATTRIBUTION_LOOKBACK_SWEEP_SQL = " UNION ALL ".join(
    f"""
SELECT {hours} AS lookback_hours, referrer, count(*) AS orders, coalesce(sum(total_amount), 0) AS revenue
FROM (WITH {touches(hours)} FROM winners) GROUP BY referrer"""
    for hours in (1, 6, 24, 72, 168)
)


def attribution_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late-arriving events changed last-touch attribution for each order load date."""
    return attribution.restatements(*_read_inputs(spark, data_dir))


ATTRIBUTION_RESTATEMENTS_SQL = f"""
WITH {touches()},
early AS (
    SELECT * FROM touches WHERE touch_load_date <= load_date
    QUALIFY row_number() OVER (PARTITION BY order_row ORDER BY event_ts DESC, referrer DESC NULLS LAST) = 1
),
changes AS (
    SELECT o.load_date, o.total_amount, w.event_ts IS NOT NULL AND e.event_ts IS NULL AS has_gained,
           e.event_ts IS NOT NULL AND e.referrer IS DISTINCT FROM w.referrer AS has_moved
    FROM order_rows o LEFT JOIN winners w USING (order_row) LEFT JOIN early e USING (order_row)
)
SELECT load_date, count(*) AS orders, count(*) FILTER (has_gained) AS gained, count(*) FILTER (has_moved) AS moved,
       coalesce(sum(total_amount) FILTER (has_gained OR has_moved), 0) AS restated_revenue
FROM changes GROUP BY load_date
"""


def attribution_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each referrer's revenue under five attribution rules to show its sensitivity to the rule chosen."""
    return multi_touch.attribute_revenue_by_rule(*_read_inputs(spark, data_dir))


ATTRIBUTION_RULE_COMPARISON_SQL = f"""
WITH {touches()},
shares AS (
    SELECT referrer, coalesce(total_amount, 0) AS amount, count(*) OVER (PARTITION BY order_row) AS n,
           row_number() OVER (PARTITION BY order_row ORDER BY event_ts, referrer NULLS FIRST) AS place,
           row_number() OVER (PARTITION BY order_row ORDER BY event_ts, referrer DESC NULLS LAST) = 1 AS is_first,
           pow(0.5, epoch(order_ts - event_ts) / 21600) AS weight, sum(weight) OVER (PARTITION BY order_row) AS weights
    FROM touches
)
SELECT referrer, count(*) AS touches, sum(if(is_first, amount, 0)) AS first_touch_revenue,
       sum(if(place = n, amount, 0)) AS last_touch_revenue, sum(amount / n) AS linear_revenue,
       sum(amount * weight / weights) AS decay_revenue,
       sum(amount * CASE WHEN n <= 2 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END)
           AS position_revenue
FROM shares GROUP BY referrer
"""


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per referrer using linear, time-decay and position-based multi-touch attribution."""
    return multi_touch.attribute_revenue_by_rule(
        *_read_inputs(spark, data_dir), rules=("linear", "decay", "position")
    )


MULTI_TOUCH_ATTRIBUTION_SQL = f"""
SELECT * EXCLUDE (first_touch_revenue, last_touch_revenue) FROM ({ATTRIBUTION_RULE_COMPARISON_SQL})
"""


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate last-touch, assisted and cross-device conversions per referrer."""
    return multi_touch.assisted_conversions(*_read_inputs(spark, data_dir))


ASSISTED_CONVERSIONS_SQL = f"""
WITH {touches()},
roles AS (
    SELECT DISTINCT order_row, t.referrer, t.total_amount, t.referrer IS NOT DISTINCT FROM w.referrer AS closed,
           count(DISTINCT t.device) OVER (PARTITION BY order_row) AS devices
    FROM touches t JOIN winners w USING (order_row)
)
SELECT referrer, count(*) FILTER (closed) AS closed_orders,
       coalesce(sum(total_amount) FILTER (closed), 0) AS closed_revenue,
       count(*) FILTER (NOT closed) AS assisted_orders,
       coalesce(sum(total_amount) FILTER (NOT closed), 0) AS assisted_revenue,
       count(*) FILTER (closed AND devices > 1) AS cross_device_orders
FROM roles GROUP BY referrer
"""


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrer sequences that lead to orders, with their revenue and lead time."""
    return multi_touch.conversion_paths(*_read_inputs(spark, data_dir))


CONVERSION_PATHS_SQL = f"""
WITH {touches()},
sources AS (
    SELECT order_row, order_ts, total_amount, referrer, min(event_ts) AS first_ts
    FROM touches WHERE referrer IS NOT NULL GROUP BY ALL
),
paths AS (
    SELECT total_amount, string_agg(referrer, '>' ORDER BY first_ts, referrer) AS path,
           epoch(order_ts - min(first_ts)) AS lead_seconds
    FROM sources GROUP BY order_row, order_ts, total_amount
)
SELECT path, count(*) AS orders, coalesce(sum(total_amount), 0) AS revenue, avg(lead_seconds) AS avg_lead_seconds
FROM paths GROUP BY path
"""


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the user conversion rate by Shapley value to the top seven referrers and a group of all others."""
    return journeys.shapley_attribution(*_read_inputs(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referrer's removal effect on conversions from a Markov chain of user journeys."""
    return journeys.markov_attribution(*_read_inputs(spark, data_dir))
