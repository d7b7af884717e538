"""User activity, retention and customer value metrics.

Activity is aggregated to one row per user and day or week before any window function is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import week_start
from clickloom.functions.money import to_cents, money_sum_or_zero
from clickloom.operators.kpis import ledger
from clickloom.operators.order_statistics import compute_band_edges, assign_band
from clickloom.operators.sessions import filter_identified_events
from clickloom.scratch import materialize

_ACTIVE_WINDOW_DAYS = {"weekly_users": 7, "monthly_users": 30}


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users, new users and stickiness for each day with an event.

    Each user is counted once per rolling window, on their last active day in it. This only requires the gap to
    the user's next active day, which avoids a distinct count per window.
    """
    max_window_days = max(_ACTIVE_WINDOW_DAYS.values())
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity_counts = (
        filter_identified_events(events)
        .select("user_id", F.to_date("event_ts").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(
                F.datediff(F.lead("day").over(user_window), "day"),
                F.lit(max_window_days),
            ).alias("days_to_next"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days_to_next")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("first_timers"))
    )

    def rolling_sum(days: int, column: str = "users") -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(column)))

    return (
        activity_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_to_next") - 1))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("report_date"))
        .agg(
            rolling_sum(1).alias("daily_users"),
            *[
                rolling_sum(days).alias(name)
                for name, days in _ACTIVE_WINDOW_DAYS.items()
            ],
            rolling_sum(1, "first_timers").alias("new_users"),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def cohort_retention(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute weekly retention, buyers and cumulative revenue per user, cohorted by week of first event or order."""
    user_weeks = (
        ledger(events, orders, "user_id")
        .dropna(subset=["user_id", "time"])
        .groupBy("user_id", week_start("time").alias("week"))
        .agg(
            F.max("is_order").alias("bought"),
            money_sum_or_zero("total_amount").alias("revenue"),
        )
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_weeks = user_weeks.groupBy("cohort_week", week_no).agg(
        F.count("*").alias("active_users"),
        F.count_if("bought").alias("buyers"),
        money_sum_or_zero("revenue").alias("revenue"),
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_no")
    cohort_users = F.first("active_users").over(cohort_window)
    return cohort_weeks.select(
        "cohort_week",
        "week_no",
        cohort_users.alias("cohort_users"),
        "active_users",
        "buyers",
        (F.col("active_users") / cohort_users).alias("retention"),
        "revenue",
        (F.sum("revenue").over(cohort_window) / cohort_users).alias("revenue_per_user"),
    )


def latest_order_version() -> Column:
    """Return an aggregate that selects an order's latest version by ``load_date``.

    Ties are broken by the greatest timestamp, amount and user.
    """
    return F.max(F.struct("load_date", "order_ts", "total_amount", "user_id"))


def current_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders to the latest version of each order id. Rows with a null id are dropped."""
    versions = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id")
    return versions.agg(latest_order_version().alias("current")).select(
        "order_id", "current.*"
    )


def customer_rfm(orders: DataFrame, num_bands: int = 5) -> DataFrame:
    """Score each customer from 1 (worst) to ``num_bands`` on recency, frequency and monetary value (RFM).

    Only the latest version of each order is used. Recency is measured from the latest order across all customers,
    and tied values get the same score.
    """
    customers = (
        orders.dropna(subset=["order_id", "user_id", "order_ts"])
        .groupBy("order_id")
        .agg(latest_order_version().alias("current"))
        .select("current.*")
        .groupBy("user_id")
        .agg(
            F.unix_date(F.to_date(F.max("order_ts"))).alias("last_day"),
            F.count("*").alias("frequency"),
            F.sum(to_cents("total_amount")).alias("spent_cents"),
        )
    )
    customers = materialize(customers, "customers")

    score_metrics = {
        "r_score": "last_day",
        "f_score": "frequency",
        "m_score": "spent_cents",
    }
    metric_values = customers.unpivot(
        [], list(score_metrics.values()), "metric", "amount"
    )
    band_edges = dict(
        compute_band_edges(
            metric_values, ["metric"], F.col("amount"), num_bands
        ).collect()
    )
    return customers.select(
        "user_id",
        (customers.agg(F.max("last_day")).scalar() - F.col("last_day")).alias(
            "recency_days"
        ),
        "frequency",
        "spent_cents",
        *[
            assign_band(
                F.col(metric), F.lit(band_edges.get(metric, [])).cast("array<bigint>")
            ).alias(score)
            for score, metric in score_metrics.items()
        ],
    )


def repeat_order_curve(orders: DataFrame) -> DataFrame:
    """Estimate the share of customers who order again on a later date within ``days`` days of their first order.

    Recent customers are right-censored, so a raw share would be biased low. This uses the Kaplan-Meier estimator,
    in which a customer is ``at_risk`` until they reorder or the observation period ends. The unpartitioned
    windows process only one row per value of ``days``.
    """
    window = Window.partitionBy("user_id").orderBy("day")
    order_days = orders.select("user_id", F.to_date("order_ts").alias("day")).dropna()
    end_day = F.coalesce("next_day", order_days.agg(F.max("day")).scalar())
    duration_counts = (
        order_days.distinct()
        .withColumns(
            {
                "next_day": F.lead("day").over(window),
                "is_first": F.lag("day").over(window).isNull(),
            }
        )
        .filter("is_first")
        .withColumn("days", F.datediff(end_day, "day"))
        .groupBy("days")
        .agg(F.count("*").alias("customers"), F.count("next_day").alias("returned"))
    )
    survival_probability = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        Window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("customers").over(Window.orderBy(F.desc("days")))
        )
        .filter(F.col("returned") > 0)
        .select(
            "days",
            "at_risk",
            "returned",
            (1 - survival_probability).alias("returned_share"),
        )
    )
