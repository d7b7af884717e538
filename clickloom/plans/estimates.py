"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import sketches
from clickloom.scratch import new_scratch_path
from clickloom.sinks.results import ResultStore
from clickloom.sources.tables import read_catalog, read_events, read_orders


def approx_funnel_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write daily user sketches per funnel stage and use them to estimate weekly and overall distinct users."""
    store = ResultStore(location or new_scratch_path(spark, "sketches"))
    daily_sketches = sketches.build_daily_user_sketches(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )
    store.write("daily_users", daily_sketches)
    return sketches.estimate_funnel_users(store.read(spark, "daily_users"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of order value per week and overall, since the mean can mislead."""
    return sketches.estimate_order_value_quantiles(read_orders(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products with about 0.2% or more of all views, cart adds or purchases."""
    return sketches.find_heavy_hitter_products(read_events(spark, data_dir))


def approx_referrer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap as the number of users shared by each pair of referrers."""
    return sketches.estimate_referrer_overlap(read_events(spark, data_dir))
