"""Backfills of the incrementally maintained tables.

Each backfill applies the stored batches, oldest first, to a table at ``location`` (a new scratch directory by
default) and returns that table. Rerunning on the same location applies only rows that have not yet been loaded.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from clickloom.folders import join_path
from clickloom.incremental.funnel import FunnelTable
from clickloom.incremental.kpi_history import KpiHistory
from clickloom.incremental.orders import OrderTable
from clickloom.incremental.sessions import SessionTable
from clickloom.operators.sessions import SESSION_KEY
from clickloom.plans.funnels import DAILY_FUNNEL_SQL
from clickloom.plans.shared_sql import KPI_EXPRS, LEDGER_CTE, SESSIONS_CTE
from clickloom.scratch import new_scratch_path
from clickloom.sinks.partitioned import MergeTable
from clickloom.sources.deliveries import LandingZone
from clickloom.sources.tables import read_catalog, read_events, read_orders


def _iter_unapplied_batches(
    table: MergeTable, source_df: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    landing_zone = LandingZone(join_path(table.path, "_landing"), source_df)
    for batch_id in landing_zone.unapplied(table.applied_batches()):
        yield batch_id, *landing_zone.read(batch_id)


def orders_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each batch of new, duplicate and corrected orders, and return the latest version of every order."""
    orders = read_orders(spark, data_dir)
    order_table = OrderTable(spark, location or new_scratch_path(spark, "orders"))
    for batch_id, batch_df in _iter_unapplied_batches(order_table.table, orders):
        order_table.apply(batch_id, batch_df)
    return order_table.read()


ORDERS_UPSERT_SQL = """
SELECT *, min(load_date) OVER (PARTITION BY order_id) AS first_load_date
FROM shop_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
    load_date DESC, order_ts DESC NULLS LAST, total_amount DESC NULLS LAST, user_id DESC NULLS LAST) = 1
"""


def funnel_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the daily funnel incrementally, one batch at a time, without recomputing history."""
    events = read_events(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    funnel_table = FunnelTable(spark, location or new_scratch_path(spark, "funnel"))
    for batch_id, batch_df in _iter_unapplied_batches(
        funnel_table.table, events.drop("user_id", "session_id")
    ):
        funnel_table.apply(batch_id, batch_df, catalog)
    return funnel_table.read()


FUNNEL_INCREMENTAL_SQL = DAILY_FUNNEL_SQL


def sessions_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the session table incrementally, merging sessions when late-arriving events close the gap between them."""
    events = read_events(spark, data_dir).select(
        "user_id", "event_ts", "event_type", "load_date"
    )
    session_table = SessionTable(spark, location or new_scratch_path(spark, "sessions"))
    for batch_id, batch_df in _iter_unapplied_batches(session_table.table, events):
        session_table.apply(batch_id, batch_df)
    return session_table.read_numbered().select(
        *SESSION_KEY, "session_start", "session_end", "events"
    )


SESSIONS_INCREMENTAL_SQL = f"""
WITH {SESSIONS_CTE}
SELECT user_id, sid AS derived_session_id, session_start, session_end, events FROM sessions
"""


def kpi_snapshot_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build one KPI snapshot per month end from the data loaded as of that date."""
    history = KpiHistory(spark, location or new_scratch_path(spark, "kpi-history"))
    history.close_all(read_events(spark, data_dir), read_orders(spark, data_dir))
    return history.read()


KPI_SNAPSHOT_HISTORY_SQL = f"""
WITH {LEDGER_CTE}
SELECT as_of_date, {KPI_EXPRS}
FROM (SELECT DISTINCT last_day(load_date) AS as_of_date FROM ledger) JOIN ledger ON load_date <= as_of_date
GROUP BY as_of_date
"""
