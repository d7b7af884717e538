"""Anomaly detection queries for conversion rates and traffic."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import anomalies
from clickloom.plans.funnels import daily_funnel
from clickloom.plans.shared_sql import STAGE_COUNT_EXPRS, scored_funnel_cte
from clickloom.sources.tables import read_events


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a trailing baseline, deviation and anomaly flag to each funnel row, for charts and threshold tuning."""
    return anomalies.score_anomalies(daily_funnel(spark, data_dir))


ANOMALY_SCORES_SQL = f"""
WITH {scored_funnel_cte()}
SELECT * REPLACE (CASE WHEN abs(delta) < 1e-9 THEN 0 ELSE delta END AS delta) FROM scored
"""


def conversion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment days whose add-to-purchase rate is over 30% off the mean of the segment's previous seven rows."""
    return anomalies.flag_anomalies(daily_funnel(spark, data_dir))


CONVERSION_ANOMALIES_SQL = (
    f"WITH {scored_funnel_cte()} SELECT * FROM scored WHERE anomaly"
)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each segment's consecutive anomalies into episodes."""
    return anomalies.anomaly_episodes(daily_funnel(spark, data_dir))


ANOMALY_EPISODES_SQL = f"""
WITH {scored_funnel_cte("event_ts IS NOT NULL")},
runs AS (
    SELECT *, CASE WHEN anomaly AND delta < 0 THEN 'drop' WHEN anomaly THEN 'rise' END AS direction,
           row_number() OVER (PARTITION BY category, device, referrer ORDER BY event_date)
           - row_number() OVER (PARTITION BY category, device, referrer, direction ORDER BY event_date) AS run
    FROM scored
)
SELECT category, device, referrer, min(event_date) AS start_date, max(event_date) AS end_date, direction,
       count(*) AS flagged_days, max(abs(delta)) AS peak_delta
FROM runs WHERE anomaly GROUP BY category, device, referrer, direction, run
"""


def conversion_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect substantial conversion drops per category, device or referrer relative to the previous seven days."""
    return anomalies.drop_alerts(daily_funnel(spark, data_dir))


CONVERSION_DROP_ALERTS_SQL = f"""
WITH sliced AS (
    SELECT unnest(['category', 'device', 'referrer']) AS dimension, unnest([category, device, referrer]) AS segment,
           CAST(event_ts AS DATE) AS event_date, event_type
    FROM shop_events JOIN shop_catalog USING (product_id)
),
daily AS (SELECT dimension, segment, event_date, {STAGE_COUNT_EXPRS} FROM sliced GROUP BY ALL),
judged AS (
    SELECT d.dimension, d.segment, d.event_date, d.adds, d.purchases,
           CAST(sum(b.adds) AS BIGINT) AS base_adds, CAST(sum(b.purchases) AS BIGINT) AS base_purchases
    FROM daily d JOIN daily b ON b.dimension = d.dimension AND b.segment IS NOT DISTINCT FROM d.segment
                             AND b.event_date BETWEEN d.event_date - 7 AND d.event_date - 1
    GROUP BY ALL
)
SELECT *, adds * base_purchases / base_adds - purchases AS lost_purchases
FROM judged WHERE adds >= 5 AND base_adds >= 20 AND 10 * purchases * base_adds < 7 * base_purchases * adds
"""


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours whose event count is an outlier for the time of day, including outages."""
    return anomalies.traffic_anomalies(read_events(spark, data_dir))


HOURLY_TRAFFIC_ANOMALIES_SQL = """
WITH counts AS (SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS events FROM shop_events GROUP BY ALL),
hours AS (
    SELECT hour_start, coalesce(events, 0) AS events
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts)
    LEFT JOIN counts USING (hour_start)
),
judged AS (
    SELECT *, CAST(median(events) OVER week AS BIGINT) AS baseline, CAST(mad(events) OVER week AS BIGINT) AS deviation
    FROM hours
    WINDOW week AS (PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week = 7
)
SELECT *, CASE WHEN events < baseline THEN 'drop' ELSE 'rise' END AS direction
FROM judged WHERE abs(events - baseline) > 5 * greatest(deviation, 1) AND 10 * abs(events - baseline) > 3 * baseline
"""


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the weekly change in add-to-purchase rate into rate and mix effects by device and referrer."""
    return anomalies.conversion_change_drivers(read_events(spark, data_dir))


def _effect_sql(alias: str, expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-12 THEN 0 ELSE {expr} END AS {alias}"


CONVERSION_CHANGE_DRIVERS_SQL = f"""
WITH dated AS (
    SELECT *, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM shop_events
    WHERE event_type IN ('add_to_cart', 'purchase')
),
weeks AS (SELECT week, count(*) AS adds FROM dated WHERE event_type = 'add_to_cart' GROUP BY week),
segments AS (
    SELECT w.week AS week_start, device, referrer, w.adds AS all_adds, p.adds AS all_old_adds,
           count(*) FILTER (e.week = w.week AND event_type = 'add_to_cart') AS adds,
           count(*) FILTER (e.week = w.week AND event_type = 'purchase') AS purchases,
           count(*) FILTER (e.week = p.week AND event_type = 'add_to_cart') AS old_adds,
           count(*) FILTER (e.week = p.week AND event_type = 'purchase') AS old_purchases
    FROM weeks w JOIN weeks p ON p.week = w.week - 7 JOIN dated e ON e.week IN (w.week, p.week)
    GROUP BY ALL
),
effects AS (
    SELECT *, purchases / all_adds - old_purchases / all_old_adds AS whole,
           CASE WHEN adds > 0 AND old_adds > 0
                THEN old_adds / all_old_adds * (purchases / adds - old_purchases / old_adds) ELSE 0 END AS by_rate
    FROM segments
)
SELECT week_start, device, referrer, adds, purchases, {_effect_sql("contribution", "whole")},
       {_effect_sql("rate_effect", "by_rate")}, {_effect_sql("mix_effect", "whole - by_rate")}
FROM effects
"""
