"""Machine learning queries. Predictive models are backtested: trained before a cutoff and evaluated after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.models import (
    baselines,
    propensity,
    recommendations,
    segments,
    touch_effects,
)
from clickloom.plans.funnels import daily_funnel
from clickloom.sources.tables import read_catalog, read_events, read_orders


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 11)
) -> DataFrame:
    """Predict each session's purchase probability at session start."""
    return propensity.session_purchase_propensity(read_events(spark, data_dir), cutoff)


def repeat_order_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 4)
) -> DataFrame:
    """Predict each customer's probability of reordering within four weeks, to identify churn risk."""
    return propensity.repeat_order_prediction(
        read_events(spark, data_dir), read_orders(spark, data_dir), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 11)
) -> DataFrame:
    """Recommend ten unseen products per user, based on all users' views, cart adds and purchases."""
    return recommendations.recommend_products(read_events(spark, data_dir), cutoff)


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by visit, browse, add-to-cart and purchase activity."""
    return segments.shopper_segments(read_events(spark, data_dir))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 18)
) -> DataFrame:
    """Forecast daily sales per category for the next two weeks."""
    return baselines.category_demand_forecast(
        read_events(spark, data_dir), read_catalog(spark, data_dir), start
    )


def expected_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 11)
) -> DataFrame:
    """Predict the add-to-purchase rate per segment and day, as a baseline that also handles sparse segments."""
    return baselines.expected_conversion(daily_funnel(spark, data_dir), cutoff)


def learned_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to referrers by the estimated lift in order probability from their touchpoints."""
    return touch_effects.learned_attribution(
        read_events(spark, data_dir), read_orders(spark, data_dir)
    )
