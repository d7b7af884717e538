"""Business KPI and customer value queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import customers, kpis, profiles
from clickloom.plans.incremental import ORDERS_UPSERT_SQL
from clickloom.plans.shared_sql import KPI_EXPRS, LEDGER_CTE, session_events
from clickloom.sources.tables import read_catalog, read_events, read_orders

# Default snapshot timestamp, fixed to keep query results deterministic.
RUN_TIME = datetime(2024, 4, 8)


def kpi_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return a single row with the five KPIs and the run timestamp."""
    return kpis.kpi_snapshot(
        read_events(spark, data_dir), read_orders(spark, data_dir), run_time
    )


KPI_SNAPSHOT_SQL = f"""
WITH {LEDGER_CTE}
SELECT '2024-04-08T00:00:00Z' AS run_id, TIMESTAMP '2024-04-08' AS run_timestamp, {KPI_EXPRS} FROM ledger
"""


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all event rows."""
    return kpis.total_events(read_events(spark, data_dir))


TOTAL_EVENTS_SQL = "SELECT count(*) AS total_events FROM shop_events"


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all order rows."""
    return kpis.total_orders(read_orders(spark, data_dir))


TOTAL_ORDERS_SQL = "SELECT count(*) AS total_orders FROM shop_orders"


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all order amounts, including refunds."""
    return kpis.total_revenue(read_orders(spark, data_dir))


TOTAL_REVENUE_SQL = "SELECT sum(total_amount) AS total_revenue FROM shop_orders"


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average revenue per order row."""
    return kpis.average_order_value(read_orders(spark, data_dir))


AVERAGE_ORDER_VALUE_SQL = (
    "SELECT sum(total_amount) / count(*) AS average_order_value FROM shop_orders"
)


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of order rows to event rows."""
    return kpis.conversion_rate(
        read_events(spark, data_dir), read_orders(spark, data_dir)
    )


CONVERSION_RATE_SQL = f"SELECT conversion_rate FROM ({KPI_SNAPSHOT_SQL})"


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type."""
    return kpis.events_by_type(read_events(spark, data_dir))


EVENTS_BY_TYPE_SQL = (
    "SELECT event_type, count(*) AS count FROM shop_events GROUP BY event_type"
)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs per day, with rolling 7-day and cumulative revenue."""
    return kpis.compute_daily_kpis(
        read_events(spark, data_dir), read_orders(spark, data_dir)
    )


DAILY_KPIS_SQL = f"""
WITH {LEDGER_CTE},
daily AS (SELECT CAST(ts AS DATE) AS report_date, {KPI_EXPRS} FROM ledger GROUP BY report_date)
SELECT *,
       (SELECT sum(coalesce(total_revenue, 0)) FROM daily p
        WHERE p.report_date BETWEEN d.report_date - 6 AND d.report_date) AS revenue_7d,
       (SELECT sum(coalesce(total_revenue, 0)) FROM daily p WHERE p.report_date <= d.report_date) AS revenue_to_date
FROM daily d
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU, WAU, MAU, new users and stickiness (DAU/MAU) for each day."""
    return customers.rolling_active_users(read_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = """
WITH visits AS (
    SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT report_date, count(*) FILTER (day = report_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > report_date - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
       count(*) FILTER (first_day = report_date) AS new_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS report_date FROM visits) JOIN visits ON day BETWEEN report_date - 29 AND report_date
GROUP BY report_date
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, buyer counts and cumulative revenue per user for weekly cohorts of new users."""
    return customers.cohort_retention(
        read_events(spark, data_dir), read_orders(spark, data_dir)
    )


COHORT_RETENTION_SQL = f"""
WITH {LEDGER_CTE},
activity AS (
    SELECT *, CAST(date_trunc('week', ts) AS DATE) AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM ledger WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (is_order) AS buyers,
       active_users / cohort_users AS retention, coalesce(sum(total_amount), 0) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week) / cohort_users AS revenue_per_user
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(read_orders(spark, data_dir))


def _quintile_score_sql(order_by: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER () AS INTEGER)"


CUSTOMER_RFM_SQL = f"""
WITH kept AS (
    SELECT *, CAST(order_ts AS DATE) AS day FROM shop_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY load_date DESC, order_ts DESC, total_amount DESC NULLS LAST, user_id DESC) = 1
),
customers AS (
    SELECT user_id, CAST((SELECT max(day) FROM kept) - max(day) AS INTEGER) AS recency_days, count(*) AS frequency,
           CAST(coalesce(sum(CAST(round(total_amount * 100) AS BIGINT)), 0) AS BIGINT) AS spent_cents
    FROM kept GROUP BY user_id
)
SELECT *, {_quintile_score_sql("recency_days DESC")} AS r_score, {_quintile_score_sql("frequency")} AS f_score,
       {_quintile_score_sql("spent_cents")} AS m_score
FROM customers
"""


def repeat_order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve of time to first repeat order, accounting for right-censored customers."""
    return customers.repeat_order_curve(read_orders(spark, data_dir))


REPEAT_ORDER_CURVE_SQL = """
WITH customers AS (
    SELECT list_sort(list(DISTINCT CAST(order_ts AS DATE))) AS order_days
    FROM shop_orders WHERE user_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY user_id
),
waits AS (
    SELECT len(order_days) > 1 AS came_back,
           coalesce(order_days[2], max(order_days[-1]) OVER ()) - order_days[1] AS wait
    FROM customers
),
steps AS (
    SELECT days, count(*) AS at_risk, count(*) FILTER (came_back AND wait = days) AS returned
    FROM (SELECT DISTINCT CAST(wait AS INTEGER) AS days FROM waits WHERE came_back) JOIN waits ON wait >= days
    GROUP BY days
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share FROM steps
"""


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user with session count, first referrer, primary device, top category and spend."""
    events = read_events(spark, data_dir)
    orders = read_orders(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return profiles.customer_profiles(events, orders, catalog)


CUSTOMER_PROFILES_SQL = f"""
WITH {session_events()},
bought AS (FROM ({ORDERS_UPSERT_SQL}) WHERE user_id IS NOT NULL AND order_ts IS NOT NULL),
viewed AS (
    FROM session_events JOIN (SELECT DISTINCT product_id, category FROM shop_catalog) USING (product_id)
    WHERE event_type = 'view' AND category IS NOT NULL
),
accounts AS (
    SELECT user_id AS account, min(event_ts) AS first_seen, max(event_ts) AS last_seen, max(sid) AS sessions
    FROM (SELECT user_id, event_ts, sid FROM session_events UNION ALL SELECT user_id, order_ts, 0 FROM bought)
    GROUP BY user_id
)
SELECT account AS user_id, first_seen, last_seen, sessions,
       (SELECT referrer FROM session_events e WHERE e.user_id = account AND referrer IS NOT NULL
        ORDER BY event_ts, referrer DESC LIMIT 1) AS first_referrer,
       (SELECT device FROM session_events e WHERE e.user_id = account AND device IS NOT NULL
        GROUP BY device ORDER BY count(*) DESC, device DESC LIMIT 1) AS main_device,
       (SELECT category FROM viewed e WHERE e.user_id = account
        GROUP BY category ORDER BY count(*) DESC, category DESC LIMIT 1) AS top_category,
       (SELECT count(*) FROM bought o WHERE o.user_id = account) AS orders,
       (SELECT coalesce(sum(round(total_amount * 100)::BIGINT), 0)::BIGINT FROM bought o WHERE o.user_id = account)
           AS spent_cents
FROM accounts
"""
