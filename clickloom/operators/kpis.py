"""The five business KPIs: events, orders, revenue, average order value and conversion rate.

Rows are not deduplicated. Orders with a null amount count in the average's denominator, and conversion rate is
orders per event. A KPI is null when it has no values to sum or its denominator is zero.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import timestamp_literal
from clickloom.functions.money import money_sum

KPI_NAMES = (
    "total_events",
    "total_orders",
    "total_revenue",
    "average_order_value",
    "conversion_rate",
)
KPI_SCHEMA = """
    total_events bigint, total_orders bigint, total_revenue double, average_order_value double, conversion_rate double
"""


def ledger(events: DataFrame, orders: DataFrame, *shared_cols: str) -> DataFrame:
    """Union events and orders into one table of ``time``, ``is_order``, ``total_amount`` and ``shared_cols``."""
    return events.select(
        *shared_cols, F.col("event_ts").alias("time"), F.lit(False).alias("is_order")
    ).unionByName(
        orders.select(
            *shared_cols,
            F.col("order_ts").alias("time"),
            F.lit(True).alias("is_order"),
            "total_amount",
        ),
        allowMissingColumns=True,
    )


def kpi_aggregates() -> list[Column]:
    """Return aggregate expressions for the three additive KPIs over a ``ledger``."""
    return [
        F.count_if(~F.col("is_order")).alias("total_events"),
        F.count_if("is_order").alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
    ]


def kpi_ratios() -> dict[str, Column]:
    """Return expressions for the two ratio KPIs derived from ``kpi_aggregates``."""
    return {
        "average_order_value": F.try_divide("total_revenue", "total_orders"),
        "conversion_rate": F.try_divide("total_orders", "total_events"),
    }


def compute_overall_kpis(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute all five KPIs as one row, scanning each table once."""
    return ledger(events, orders).agg(*kpi_aggregates()).withColumns(kpi_ratios())


def total_events(events: DataFrame) -> DataFrame:
    """Return one row with the event count."""
    return events.agg(F.count("*").alias("total_events"))


def total_orders(orders: DataFrame) -> DataFrame:
    """Return one row with the order count."""
    return orders.agg(F.count("*").alias("total_orders"))


def total_revenue(orders: DataFrame) -> DataFrame:
    """Return one row with the sum of order amounts, including refunds."""
    return orders.agg(money_sum("total_amount").alias("total_revenue"))


def average_order_value(orders: DataFrame) -> DataFrame:
    """Return one row with the average revenue per order."""
    return orders.agg(
        F.try_divide(money_sum("total_amount"), F.count("*")).alias(
            "average_order_value"
        )
    )


def conversion_rate(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with the ratio of orders to events."""
    return compute_overall_kpis(events, orders).select("conversion_rate")


def kpi_snapshot(
    events: DataFrame, orders: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return the KPIs as one row with the UTC run time. ``run_time`` defaults to now; naive values are read as UTC."""
    run_time = run_time or datetime.now(UTC)
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(UTC).replace(tzinfo=None)
    run_cols = [
        F.lit(f"{run_time.isoformat()}Z").alias("run_id"),
        timestamp_literal(run_time).alias("run_timestamp"),
    ]
    return compute_overall_kpis(events, orders).select(*run_cols, *KPI_NAMES)


def events_by_type(events: DataFrame) -> DataFrame:
    """Count events by type, including the null type."""
    return events.groupBy("event_type").count()


def compute_daily_kpis(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily KPIs, with rolling revenue over seven calendar days and cumulative revenue.

    Rows with a null timestamp are grouped under a null date, which is excluded from both window sums. The windows
    run on data already aggregated to one row per day.
    """
    daily = (
        ledger(events, orders)
        .groupBy(F.to_date("time").alias("report_date"))
        .agg(*kpi_aggregates())
    )
    has_date = F.col("report_date").isNotNull()
    window = Window.partitionBy(has_date).orderBy(F.unix_date("report_date"))

    def revenue_since(offset: int) -> Column:
        return F.when(
            has_date,
            F.coalesce(
                F.sum("total_revenue").over(window.rangeBetween(offset, 0)), F.lit(0.0)
            ),
        )

    trends = {
        "revenue_7d": revenue_since(-6),
        "revenue_to_date": revenue_since(Window.unboundedPreceding),
    }
    return daily.withColumns({**kpi_ratios(), **trends})


def compute_month_end_snapshots(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute cumulative KPIs through the last day (``as_of_date``) of each month in which data was loaded.

    The window runs on data already aggregated to one row per month.
    """
    month_end = F.last_day("load_date").alias("as_of_date")
    monthly = (
        ledger(events, orders, "load_date").groupBy(month_end).agg(*kpi_aggregates())
    )
    cumulative_window = Window.orderBy("as_of_date")
    running_totals = {
        name: F.sum(name).over(cumulative_window)
        for name in monthly.drop("as_of_date").columns
    }
    return monthly.withColumns(running_totals).withColumns(kpi_ratios())
