"""Plans that run the batch job and summarize its output with control totals."""

import uuid
from datetime import date, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.jobs.batch import (
    CONTROL_COLUMNS,
    compute_results,
    control_totals,
    run_batch,
)
from clickloom.jobs.publishing import RESULT_KEYS, profile_columns, write_changes
from clickloom.plans.anomalies import CONVERSION_ANOMALIES_SQL
from clickloom.plans.attribution import LAST_TOUCH_ATTRIBUTION_SQL
from clickloom.plans.files import LOAD_CATALOG_SQL, LOAD_EVENTS_SQL, LOAD_ORDERS_SQL
from clickloom.plans.funnels import DAILY_FUNNEL_SQL
from clickloom.plans.kpis import EVENTS_BY_TYPE_SQL, KPI_SNAPSHOT_SQL, RUN_TIME
from clickloom.plans.products import TOP_PRODUCTS_SQL
from clickloom.scratch import materialize, new_scratch_path
from clickloom.session import run_concurrently
from clickloom.sinks.results import CatalogStore, ResultStore
from clickloom.sources.layouts import Layout
from clickloom.sources.line_archive import archived_files
from clickloom.sources.tables import (
    read_catalog,
    read_events,
    read_line_archive,
    read_orders,
)
from clickloom.sources.tsv import RawFiles

_CONTROL_TOTALS_SQL = f"""
SELECT 'kpi_snapshot' AS result_name, count(*) AS row_count, coalesce(sum(total_revenue), 0) AS control_total
FROM ({KPI_SNAPSHOT_SQL})
UNION ALL SELECT 'events_by_type', count(*), coalesce(sum(count), 0) FROM ({EVENTS_BY_TYPE_SQL})
UNION ALL SELECT 'top_products', count(*), coalesce(sum(sold_count), 0) FROM ({TOP_PRODUCTS_SQL})
UNION ALL SELECT 'funnel', count(*), coalesce(sum(views), 0) FROM ({DAILY_FUNNEL_SQL})
UNION ALL SELECT 'attribution', count(*), coalesce(sum(total_amount), 0) FROM ({LAST_TOUCH_ATTRIBUTION_SQL})
UNION ALL SELECT 'anomalies', count(*), coalesce(sum(purchases), 0) FROM ({CONVERSION_ANOMALIES_SQL})
"""


def analytics_batch_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str = "shop",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the full batch job on the archived input files and return control totals for the six output tables."""

    def read_input_files(layout: Layout) -> RawFiles:
        return archived_files(read_line_archive(spark, data_dir, layout))

    store = run_batch(
        spark,
        read_input_files,
        location or new_scratch_path(spark, "batch-results"),
        prefix,
        run_time,
    )
    return control_totals(spark, store)


ANALYTICS_BATCH_RUN_SQL = f"""
WITH shop_events AS MATERIALIZED (SELECT *, NULL AS load_date FROM ({LOAD_EVENTS_SQL})),
     shop_orders AS MATERIALIZED (SELECT *, NULL AS load_date FROM ({LOAD_ORDERS_SQL})),
     shop_catalog AS MATERIALIZED ({LOAD_CATALOG_SQL})
{_CONTROL_TOTALS_SQL}
"""


def export_results_restart(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff_date: date = date(2024, 3, 1),
) -> DataFrame:
    """Simulate failure recovery with three exports to one location; return control totals for the first and last.

    The first export covers data loaded before ``cutoff_date``. The second covers all data but stops after three
    tables, leaving a mix of old and new results. The third is a full rerun that restores consistency.
    """
    events = read_events(spark, data_dir)
    orders = read_orders(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    store = ResultStore(location or new_scratch_path(spark, "exports"))

    def get_export_totals(export_no: int) -> DataFrame:
        return control_totals(spark, store).select(
            F.lit(export_no).alias("export_no"), "*"
        )

    before_cutoff = F.col("load_date") < cutoff_date
    store.export(
        spark,
        compute_results(
            events.filter(before_cutoff),
            orders.filter(before_cutoff),
            catalog,
            RUN_TIME,
        ),
    )
    first_totals = materialize(get_export_totals(1), "control-totals")

    results = compute_results(events, orders, catalog, RUN_TIME)
    store.export(spark, dict(islice(results.items(), 3)))
    store.export(spark, results)
    return first_totals.union(get_export_totals(3))


EXPORT_RESULTS_RESTART_SQL = f"""
WITH earlier_events AS (SELECT * FROM shop_events WHERE load_date < DATE '2024-03-01'),
     earlier_orders AS (SELECT * FROM shop_orders WHERE load_date < DATE '2024-03-01')
SELECT 1 AS export_no, * FROM (
    WITH shop_events AS (FROM earlier_events), shop_orders AS (FROM earlier_orders) {_CONTROL_TOTALS_SQL})
UNION ALL
SELECT 3, * FROM ({_CONTROL_TOTALS_SQL})
"""


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    prefix: str = "shop",
) -> DataFrame:
    """Publish the six results as Spark catalog tables, then read them back and profile each column.

    If ``database`` is omitted, a new one is created in the scratch directory for the lifetime of the application.
    """
    events = read_events(spark, data_dir)
    orders = read_orders(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    store = CatalogStore(database or f"results_{uuid.uuid4().hex}", prefix)
    store.create_database(
        spark, None if database else new_scratch_path(spark, "database")
    )
    store.export(spark, compute_results(events, orders, catalog, RUN_TIME))
    return profile_columns(spark, store)


def result_changes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff_date: date = date(2024, 3, 1),
) -> DataFrame:
    """Write and count the result rows added, removed or changed by data loaded on or after ``cutoff_date``."""
    events = read_events(spark, data_dir)
    orders = read_orders(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    old_results, new_results = run_concurrently(
        spark,
        lambda load_filter: compute_results(
            events.filter(load_filter), orders.filter(load_filter), catalog, RUN_TIME
        ),
        [F.col("load_date") < cutoff_date, F.lit(True)],
    )
    return write_changes(
        spark,
        old_results,
        new_results,
        ResultStore(location or new_scratch_path(spark, "changes")),
    )


def _changes_sql(
    name: str, result_sql: str, strings: str = "", numbers: str = ""
) -> str:
    join_condition = " AND ".join(
        f"o.{column} IS NOT DISTINCT FROM n.{column}" for column in RESULT_KEYS[name]
    )
    change_conditions = [
        f"o.{column} IS DISTINCT FROM n.{column}" for column in strings.split()
    ] + [
        f"coalesce(abs(o.{column} - n.{column}) > 1e-9, o.{column} IS DISTINCT FROM n.{column})"
        for column in numbers.split()
    ]
    return f"""
SELECT '{name}' AS result_name, change_type, count(found) AS row_count,
       coalesce(sum(old_amount), 0)::DOUBLE AS old_total, coalesce(sum(new_amount), 0)::DOUBLE AS new_total
FROM (SELECT unnest(['added', 'removed', 'changed', 'unchanged']) AS change_type) LEFT JOIN (
    SELECT CASE WHEN o.found IS NULL THEN 'added' WHEN n.found IS NULL THEN 'removed'
                WHEN {" OR ".join(change_conditions)} THEN 'changed' ELSE 'unchanged' END AS change_type,
           1 AS found, o.{CONTROL_COLUMNS[name]} AS old_amount, n.{CONTROL_COLUMNS[name]} AS new_amount
    FROM (WITH shop_events AS (FROM earlier_events), shop_orders AS (FROM earlier_orders)
          SELECT DISTINCT *, 1 AS found FROM ({result_sql})) o
    FULL JOIN (SELECT DISTINCT *, 1 AS found FROM ({result_sql})) n ON {join_condition}
) USING (change_type) GROUP BY change_type"""


_FUNNEL_METRIC_COLUMNS = "views adds purchases view_to_add_rate add_to_purchase_rate"
_KPI_METRIC_COLUMNS = (
    "total_events total_orders total_revenue average_order_value conversion_rate"
)

RESULT_CHANGES_SQL = f"""
WITH earlier_events AS (SELECT * FROM shop_events WHERE load_date < DATE '2024-03-01'),
     earlier_orders AS (SELECT * FROM shop_orders WHERE load_date < DATE '2024-03-01')
{_changes_sql("kpi_snapshot", KPI_SNAPSHOT_SQL, numbers=_KPI_METRIC_COLUMNS)}
UNION ALL {_changes_sql("events_by_type", EVENTS_BY_TYPE_SQL, numbers="count")}
UNION ALL {_changes_sql("top_products", TOP_PRODUCTS_SQL, numbers="sold_count")}
UNION ALL {_changes_sql("funnel", DAILY_FUNNEL_SQL, numbers=_FUNNEL_METRIC_COLUMNS)}
UNION ALL {_changes_sql("attribution", LAST_TOUCH_ATTRIBUTION_SQL, "user_id referrer", "total_amount")}
UNION ALL {_changes_sql("anomalies", CONVERSION_ANOMALIES_SQL, numbers=f"{_FUNNEL_METRIC_COLUMNS} avg_7d delta")}
"""
