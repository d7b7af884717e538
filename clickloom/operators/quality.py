"""Data quality checks for input issues that silently distort funnels, attribution and KPIs."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import MINUTE, time_bucket_index
from clickloom.functions.frames import join_null_safe, union_by_name
from clickloom.functions.measures import greatest
from clickloom.functions.money import money_sum_or_zero
from clickloom.functions.stages import PURCHASE, is_event_type
from clickloom.operators.attribution import checkouts
from clickloom.operators.kpis import ledger
from clickloom.operators.overlaps import compute_peak_overlap
from clickloom.operators.products import CHECKOUT_LAG
from clickloom.operators.ranges import aggregate_within_tolerance
from clickloom.operators.sessions import filter_identified_events
from clickloom.scratch import materialize

_MINUTES_PER_DAY = 24 * 60


def _build_check_report(
    source: str, df: DataFrame, total_rows: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Evaluate the aggregate expressions in ``checks`` over ``df`` and return one row per check."""
    metrics = {"total_rows": total_rows, **checks}
    counts = df.agg(
        *[F.coalesce(metric, F.lit(0)).alias(name) for name, metric in metrics.items()]
    )
    report = counts.unpivot("total_rows", list(checks), "check_name", "failed_rows")
    return report.select(
        F.lit(source).alias("source"), "check_name", "failed_rows", "total_rows"
    )


def _count_nulls(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _count_duplicates(column: str) -> Column:
    return F.count(column) - F.count_distinct(column)


def _count_late_rows(timestamp_col: str) -> Column:
    return F.count_if(F.col("load_date") > F.to_date(timestamp_col))


def _run_event_checks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    copies = F.col("copies")
    per_product = (
        events.groupBy(*events.drop("load_date").columns)
        .agg(
            F.count("*").alias("copies"), _count_late_rows("event_ts").alias("late_row")
        )
        .groupBy("product_id")
        .agg(
            F.sum(copies).alias("rows"),
            F.sum(F.when(F.col("user_id").isNull(), copies)).alias("null_user"),
            F.sum(F.when(F.col("event_ts").isNull(), copies)).alias("null_time"),
            F.sum("late_row").alias("late_row"),
            F.sum(copies - 1).alias("repeated_row"),
        )
    )
    catalog_ids = catalog.select("product_id", F.lit(True).alias("listed")).distinct()
    is_unknown_product = F.col("product_id").isNotNull() & F.col("listed").isNull()
    checks = {
        name: F.sum(name)
        for name in ("null_user", "null_time", "late_row", "repeated_row")
    }
    checks["unknown_product"] = F.sum(F.when(is_unknown_product, F.col("rows")))
    return _build_check_report(
        "events",
        per_product.join(catalog_ids, "product_id", "left"),
        F.sum("rows"),
        checks,
    )


def build_input_quality_report(
    events: DataFrame, orders: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report failed and total row counts per source and check. A row can fail multiple checks."""
    order_checks = {
        "null_user": _count_nulls("user_id"),
        "null_time": _count_nulls("order_ts"),
        "late_row": _count_late_rows("order_ts"),
        "null_id": _count_nulls("order_id"),
        "repeated_id": _count_duplicates("order_id"),
        "null_amount": _count_nulls("total_amount"),
        "negative_amount": F.count_if(F.col("total_amount") < 0),
    }
    catalog_checks = {
        "null_id": _count_nulls("product_id"),
        "repeated_id": _count_duplicates("product_id"),
        "null_category": _count_nulls("category"),
    }
    return union_by_name(
        [
            _run_event_checks(events, catalog),
            _build_check_report("orders", orders, F.count("*"), order_checks),
            _build_check_report("catalog", catalog, F.count("*"), catalog_checks),
        ]
    )


def reconcile_purchases(
    events: DataFrame, orders: DataFrame, tolerance: timedelta = CHECKOUT_LAG
) -> DataFrame:
    """Report daily counts of orders without a purchase event and purchase events without an order.

    An order and a purchase match if they have the same user and are at most ``tolerance`` apart. Rows with a null
    timestamp are excluded.
    """
    order_totals = checkouts(
        orders.filter(F.col("order_ts").isNotNull())
    ).withColumnRenamed("order_ts", "time")
    purchases = (
        events.filter(is_event_type(PURCHASE) & F.col("event_ts").isNotNull())
        .groupBy("user_id", F.col("event_ts").alias("time"))
        .agg(F.count("*").alias("purchases"))
    )
    purchases = materialize(purchases, "purchases")

    def flag_matches(df: DataFrame, other_df: DataFrame) -> DataFrame:
        return aggregate_within_tolerance(
            df, other_df, tolerance, {"matched": greatest(F.lit(True))}
        )

    def value_if_unmatched(column: str) -> Column:
        return F.when(F.col("matched").isNull(), F.col(column))

    combined = flag_matches(order_totals, purchases).unionByName(
        flag_matches(purchases, order_totals), allowMissingColumns=True
    )
    report = combined.groupBy(F.to_date("time").alias("report_date")).agg(
        F.sum("orders").alias("orders"),
        F.sum(value_if_unmatched("orders")).alias("untracked_orders"),
        money_sum_or_zero(value_if_unmatched("revenue")).alias("untracked_revenue"),
        F.sum("purchases").alias("purchases"),
        F.sum(value_if_unmatched("purchases")).alias("unbooked_purchases"),
    )
    return report.fillna(0)


def detect_bot_users(
    events: DataFrame, minute_threshold: int = 30, daily_threshold: int = 300
) -> DataFrame:
    """Find users with at least ``minute_threshold`` events in any 60 seconds or ``daily_threshold`` in a calendar day.

    A 60-second window spans at most two clock minutes, one of which holds at least half of its events. Per-minute
    counts therefore filter out nearly all users, and the sliding-window count is computed only for the rest.
    """
    events = filter_identified_events(events).select("user_id", "event_ts")
    user_stats = (
        events.groupBy("user_id", time_bucket_index("event_ts", MINUTE).alias("minute"))
        .count()
        .groupBy("user_id", F.floor(F.col("minute") / _MINUTES_PER_DAY))
        .agg(
            F.sum("count").alias("day_events"),
            F.max("count").alias("clock_minute_events"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("day_events").alias("events"),
            F.max("day_events").alias("peak_day_events"),
            F.max("clock_minute_events").alias("clock_minute_events"),
        )
    )
    meets_daily_threshold = F.col("peak_day_events") >= daily_threshold
    candidates = materialize(
        user_stats.filter(
            meets_daily_threshold
            | (2 * F.col("clock_minute_events") >= minute_threshold)
        ),
        "suspects",
    )

    event_ts = F.col("event_ts")
    candidate_events = join_null_safe(events, candidates, ["user_id"], "semi")
    peaks = compute_peak_overlap(
        candidate_events, ["user_id"], event_ts, event_ts + F.lit(MINUTE), 15 * MINUTE
    )
    share = F.col("events") / events.agg(F.count("*")).scalar()
    return (
        candidates.join(
            peaks.groupBy("user_id").agg(F.max("peak").alias("peak_minute_events")),
            "user_id",
        )
        .filter(
            meets_daily_threshold | (F.col("peak_minute_events") >= minute_threshold)
        )
        .select(
            "user_id",
            "events",
            "peak_day_events",
            "peak_minute_events",
            share.alias("event_share"),
        )
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Exclude users flagged by ``detect_bot_users``, drop ``load_date`` and deduplicate tracker retries."""
    bot_users = materialize(detect_bot_users(events).select("user_id"), "robots")
    return (
        join_null_safe(events, bot_users, ["user_id"], "anti")
        .drop("load_date")
        .distinct()
    )


def profile_delivery_lag(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute row counts and cumulative share delivered per source and ``lag_days`` from row date to load date.

    Shows how long to wait for late-arriving data before trusting a day's metrics. Rows with a null timestamp are
    excluded.
    """
    lag_counts = (
        ledger(events, orders, "load_date")
        .filter(F.col("time").isNotNull())
        .groupBy(
            F.when(F.col("is_order"), "orders").otherwise("events").alias("source"),
            F.datediff("load_date", F.to_date("time")).alias("lag_days"),
        )
        .agg(F.count("*").alias("delivered_rows"))
    )
    source_window = Window.partitionBy("source")
    row_count = F.sum("delivered_rows")
    return lag_counts.withColumn(
        "complete_share",
        row_count.over(source_window.orderBy("lag_days"))
        / row_count.over(source_window),
    )
