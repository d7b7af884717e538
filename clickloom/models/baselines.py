"""Baseline models for daily sales per category and conversion rate per segment."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.models.effects import fit_additive
from clickloom.operators.funnel import SEGMENT, product_categories
from clickloom.operators.products import filter_product_purchases
from clickloom.scratch import materialize

_BASELINE_DAYS = 28


def category_demand_forecast(
    events: DataFrame,
    catalog: DataFrame,
    start: date,
    horizon_days: int = 14,
    decay_days: float = 56.0,
) -> DataFrame:
    """Forecast daily sales per category from ``start`` onwards, alongside actual sales and a flat 28-day baseline.

    Total sales are forecast as the weighted median for the same weekday, which is robust to a single promotion or
    outage. The total is then allocated by weighted category share, because most categories are too small to estimate
    their own weekly seasonality. All history is used, with weights that decay to one half after ``decay_days``.
    """
    daily_sales = (
        filter_product_purchases(events)
        .filter(F.col("event_ts").isNotNull())
        .join(product_categories(catalog), "product_id")
        .groupBy(
            "category", F.datediff(F.to_date("event_ts"), F.lit(start)).alias("day")
        )
        .agg(F.count("*").alias("actual"))
    )
    daily_sales = materialize(daily_sales, "daily-sales")
    day = F.col("day")
    history = daily_sales.filter(F.col("day") < 0)
    weight = 1 / (1 + (day / decay_days) ** 2)

    first_day = F.least(F.min("day"), F.lit(-7))
    calendar = history.agg(first_day.alias("since")).select(
        F.explode(F.sequence("since", F.lit(-1))).alias("day")
    )
    by_weekday = Window.partitionBy("weekday")
    weekday_medians = (
        calendar.join(
            history.groupBy("day").agg(F.sum("actual").alias("sold")), "day", "left"
        )
        .fillna({"sold": 0})
        .withColumn("weekday", F.pmod(day, F.lit(7)))
        .withColumn(
            "reached",
            F.sum(weight).over(by_weekday.orderBy("sold"))
            / F.sum(weight).over(by_weekday),
        )
        .filter(F.col("reached") >= 0.5)
        .groupBy("weekday")
        .agg(F.min("sold").alias("shop_forecast"))
    )
    category_stats = history.groupBy("category").agg(
        (
            F.sum(F.when(day >= -_BASELINE_DAYS, F.col("actual")).otherwise(0))
            / _BASELINE_DAYS
        ).alias("baseline"),
        F.sum(weight * F.col("actual")).alias("weighted"),
    )
    share = F.col("weighted") / category_stats.agg(F.sum("weighted")).scalar()
    forecasts = (
        category_stats.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .withColumn("weekday", day % 7)
        .join(weekday_medians, "weekday")
    )
    return join_null_safe(forecasts, daily_sales, ["category", "day"], "left").select(
        "category",
        F.date_add(F.lit(start), day).alias("forecast_date"),
        F.coalesce("actual", F.lit(0)).alias("actual"),
        "baseline",
        (share * F.col("shop_forecast")).alias("forecast"),
    )


def expected_conversion(
    funnel: DataFrame, cutoff: date, prior_adds: float = 100.0
) -> DataFrame:
    """Estimate the add-to-purchase rate for each daily funnel row with cart adds on or after ``cutoff``.

    The rate is the overall rate plus category, device and referrer effects fitted before the cutoff. Effects of
    values with far fewer than ``prior_adds`` adds are shrunk towards zero and unseen values have no effect, so sparse
    segments also get a baseline.
    """
    funnel = materialize(
        funnel.filter(F.col("adds") > 0).select(
            *SEGMENT, "event_date", "adds", "purchases"
        ),
        "funnel",
    )
    history = funnel.filter(F.col("event_date") < cutoff)
    effects = fit_additive(
        history, SEGMENT, F.col("purchases") / F.col("adds"), F.col("adds"), prior_adds
    )
    expected_rate = F.greatest(effects.total, F.lit(0.0)).alias("expected_rate")
    return effects.attach(funnel.filter(F.col("event_date") >= cutoff)).select(
        *funnel.columns, expected_rate
    )
