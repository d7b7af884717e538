"""Product-to-product view transitions and PageRank over the resulting graph."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.stages import VIEW, is_event_type
from clickloom.operators.graphs import pagerank
from clickloom.operators.sequences import with_previous_step
from clickloom.operators.sessions import (
    SESSION_KEY,
    SESSION_TIMEOUT,
    assign_sessions,
    filter_identified_events,
)
from clickloom.scratch import materialize


def product_view_transitions(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Count consecutive views within a session from product ``src`` to a different product ``dst``, as ``weight``."""
    events = filter_identified_events(events)
    views = events.filter(is_event_type(VIEW) & F.col("product_id").isNotNull()).select(
        "user_id", "event_ts", "product_id"
    )
    views = materialize(assign_sessions(views, events, timeout), "views")
    return (
        with_previous_step(views, SESSION_KEY, "product_id")
        .filter(F.col("previous_value") != F.col("product_id"))
        .groupBy(F.col("previous_value").alias("src"), F.col("product_id").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )


def product_pagerank(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Compute each product's PageRank in the view transition graph."""
    edges = materialize(product_view_transitions(events, timeout), "links")
    return pagerank(edges).withColumnRenamed("node", "product_id")
