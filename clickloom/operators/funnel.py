"""Event-count funnels: views, cart adds and purchases of catalog products.

These funnels count events, not sessions or users, and do not require the stages to happen in order, so a rate
can exceed 1. Events for products missing from the catalog are dropped, and a product listed twice is counted twice.
"""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import week_start
from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import aggregate_measures, merge_measures
from clickloom.functions.stages import STAGES, stage_counts, conversion_rates
from clickloom.operators.order_statistics import compute_band_edges, assign_band
from clickloom.operators.sessions import SESSION_TIMEOUT, sessionize_slots, session_slot
from clickloom.scratch import materialize

SEGMENT = ("category", "device", "referrer")

# Target number of (user, cube cell) rows per task. Each row expands to up to 16 entries in the task's hash tables.
_CUBE_ROWS_PER_TASK = 50_000


def event_date() -> Column:
    """Return the calendar date of ``event_ts``."""
    return F.to_date("event_ts").alias("event_date")


def enrich_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalog attributes and the event date to events, returning one row per event and matching listing."""
    return events.join(catalog, "product_id").select(
        *events.columns, "category", "brand", "price", event_date()
    )


def product_categories(catalog: DataFrame) -> DataFrame:
    """Return the distinct product and category pairs in the catalog."""
    return catalog.select("product_id", "category").distinct()


def main_categories(catalog: DataFrame) -> DataFrame:
    """Return each product's most frequent category, breaking ties by the greatest value.

    The category is null only if the product has no non-null category.
    """
    counts = catalog.groupBy("product_id", "category").agg(
        F.count("category").alias("listings")
    )
    return counts.groupBy("product_id").agg(
        F.max(F.struct("listings", "category"))["category"].alias("category")
    )


def count_stages(
    events: DataFrame,
    catalog: DataFrame,
    grain: Sequence[Column | str],
    attributes: Sequence[str] = ("category",),
) -> DataFrame:
    """Compute stage counts at the given ``grain``, which can use event columns and the catalog's ``attributes``.

    Duplicate listings are pre-aggregated into a weight to avoid join fan-out.
    Spark broadcasts the listings if they are small, and otherwise splits the skewed partitions of hot products.
    """
    listings = catalog.groupBy("product_id", *attributes).agg(
        F.count("*").alias("listings")
    )
    return (
        events.join(listings, "product_id")
        .groupBy(*grain)
        .agg(*aggregate_measures(stage_counts(F.col("listings"))))
    )


def daily_funnel(
    events: DataFrame, catalog: DataFrame, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Compute stage counts and conversion rates per segment and day.

    Groups with only non-funnel events have zero counts.
    """
    attributes = [name for name in segment if name not in events.columns]
    return count_stages(
        events, catalog, [*segment, event_date()], attributes
    ).withColumns(conversion_rates())


def session_stage_counts(
    events: DataFrame, catalog: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Compute stage counts per segment, day and session number, to distinguish first visits from return visits."""
    slot_key = ["user_id", session_slot("event_ts", timeout).alias("slot")]
    counts = count_stages(events, catalog, [*slot_key, *SEGMENT, event_date()])
    session_ids = sessionize_slots(events, timeout).select(
        "user_id", "slot", "derived_session_id"
    )
    grain = [*SEGMENT, "event_date", "derived_session_id"]
    return (
        join_null_safe(counts, session_ids, ["user_id", "slot"])
        .groupBy(*grain)
        .agg(*merge_measures(stage_counts()))
    )


def funnel_cube(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the funnel and exact distinct users for every grouping set of category, device, referrer and week.

    ``rolled_up`` is a bitmask that distinguishes subtotals from real nulls: 8, 4, 2 and 1 mark the rolled-up
    dimensions, in that order. Events are pre-aggregated to one row per user and cell, partitioned by user and
    rolled up within each partition. Unlike ``cube`` with a distinct count, this never shuffles the 16x expanded
    rows, and no user contributes more rows to a task than the result has. Rows with a null ``user_id`` do not
    affect the user count, so they are salted across all partitions.

    The partition count is derived from the row count. Spark would size partitions by compressed bytes before the
    expansion, causing the hash aggregation to spill.
    """
    dimensions = [*SEGMENT, "week_start"]
    per_user = count_stages(
        events,
        catalog,
        [*SEGMENT, week_start("event_ts").alias("week_start"), "user_id"],
    )
    per_user = materialize(per_user, "user-cells")
    num_partitions = max(
        ceil(per_user.count() / _CUBE_ROWS_PER_TASK),
        events.sparkSession.sparkContext.defaultParallelism,
    )
    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    cells = (
        per_user.withColumn(
            "lot", F.when(F.col("user_id").isNull(), F.hash(*dimensions))
        )
        .repartition(num_partitions, "user_id", "lot")
        .withColumn("rolled_up", F.explode(F.lit(list(range(2 ** len(dimensions))))))
        .withColumns(masked_dimensions)
        .groupBy("user_id", "lot", "rolled_up", *dimensions)
        .agg(*merge_measures(stage_counts()))
        .groupBy("rolled_up", *dimensions)
        .agg(*merge_measures(stage_counts()), F.count("user_id").alias("users"))
    )
    return cells.withColumns(conversion_rates()).select(
        "rolled_up", *dimensions, *STAGES, *conversion_rates(), "users"
    )


def price_band_funnel(
    events: DataFrame, catalog: DataFrame, num_bands: int = 5
) -> DataFrame:
    """Compute the funnel per category and price band. Band 1 is a category's cheapest; null prices get a null band."""
    price = F.col("price")
    banded = join_null_safe(
        catalog,
        compute_band_edges(catalog, ["category"], price, num_bands),
        ["category"],
        "left",
    )
    banded = banded.select(
        "product_id", "category", assign_band(price, F.col("edges")).alias("price_band")
    )
    grain = ["category", "price_band"]
    return count_stages(
        events, materialize(banded, "price-bands"), grain, grain
    ).withColumns(conversion_rates())
