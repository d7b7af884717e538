"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every user or product."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import week_start
from clickloom.functions.stages import STAGES, is_event_type
from clickloom.operators.funnel import event_date, product_categories
from clickloom.operators.sessions import filter_identified_events
from clickloom.scratch import materialize

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Pre-merge sketches in this many buckets. With few groups, they would otherwise all shuffle to the same few tasks.
_MERGE_BUCKETS = 64

# Approximate number of sketches per hash block when shuffling for pairwise comparison.
_SKETCHES_PER_BLOCK = 64


def _users_sketch() -> Column:
    return F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch")


def _merge_bucket() -> Column:
    return F.spark_partition_id() % _MERGE_BUCKETS


def build_daily_user_sketches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct users per day, category and funnel stage, intended to be stored."""
    return (
        filter_identified_events(events)
        .filter(is_event_type(*STAGES.values()))
        .join(product_categories(catalog), "product_id")
        .groupBy(event_date(), "category", F.col("event_type").alias("stage"))
        .agg(_users_sketch())
    )


def estimate_funnel_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category and stage, both weekly and overall (null ``week_start``)."""
    group_cols = ["category", "stage", "week_start"]
    return (
        daily_sketches.withColumn("week_start", week_start("event_date"))
        .groupingSets([group_cols, group_cols[:-1]], *group_cols)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
    )


def estimate_order_value_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate order value percentiles, both weekly and overall (null ``week_start``). Each is an observed amount."""
    amounts = F.percentile_approx(
        "total_amount",
        [percentile / 100 for percentile in percentiles],
        ceil(1 / rank_error),
    )
    return (
        orders.dropna(subset=["order_ts", "total_amount"])
        .withColumn("week_start", week_start("order_ts"))
        .rollup("week_start")
        .agg(
            F.count("*").alias("orders"),
            amounts.alias("approx_amount"),
            F.lit(list(percentiles)).alias("pct"),
        )
        .select("week_start", "orders", F.inline(F.arrays_zip("pct", "approx_amount")))
        .select("week_start", "pct", "orders", "approx_amount")
    )


def find_heavy_hitter_products(
    events: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent products in each funnel stage using a fixed-size frequent-items sketch.

    Returns every product with at least ``min_share`` of a stage's events, and none with less than half that share.
    The count error is at most ``min_share / 4`` of the stage's events.
    """
    max_items_tracked = ceil(24 / min_share)
    top_k = ceil(2 / min_share)
    stage_sketches = (
        events.filter(is_event_type(*STAGES.values()) & F.col("product_id").isNotNull())
        .select(
            F.col("event_type").alias("stage"),
            "product_id",
            _merge_bucket().alias("lot"),
        )
        .groupBy("stage", "lot")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("stage")
        .agg(
            F.sum("rows").alias("stage_events"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    return (
        stage_sketches.select(
            "stage",
            "stage_events",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("stage_events"))
        .select(
            "stage",
            F.col("item").alias("product_id"),
            "stage_events",
            F.col("count").alias("approx_count"),
        )
    )


def estimate_referrer_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of referrers.

    Only blocks of per-referrer sketches are joined; individual sketch pairs are formed within a task.
    """
    referrer_sketches = (
        events.dropna(subset=["user_id", "referrer"])
        .select("referrer", "user_id", _merge_bucket().alias("lot"))
        .groupBy("referrer", "lot")
        .agg(_users_sketch())
        .groupBy("referrer")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    referrer_sketches = materialize(referrer_sketches, "audiences")
    num_blocks = max(1, ceil(referrer_sketches.count() / _SKETCHES_PER_BLOCK))
    members = F.collect_list(
        F.struct("referrer", "sketch", F.hll_sketch_estimate("sketch").alias("users"))
    )
    blocks = referrer_sketches.groupBy(
        F.pmod(F.hash("referrer"), F.lit(num_blocks)).alias("block")
    ).agg(members.alias("members"))
    replicated_blocks = blocks.select(
        F.explode(F.sequence(F.lit(0), "block")).alias("partner"), "block", "members"
    )
    block_pairs = replicated_blocks.join(blocks.toDF("partner", "partners"), "partner")

    def build_pair_stats(left: Column, right: Column) -> Column:
        return F.struct(
            F.least(left["referrer"], right["referrer"]).alias("referrer_a"),
            F.greatest(left["referrer"], right["referrer"]).alias("referrer_b"),
            F.hll_sketch_estimate(F.hll_union(left["sketch"], right["sketch"])).alias(
                "approx_union"
            ),
            F.least(left["users"], right["users"]).alias("fewer_users"),
            (left["users"] + right["users"]).alias("summed_users"),
        )

    def compare_with_partner_block(left: Column) -> Column:
        is_cross_block = F.col("block") != F.col("partner")
        partners = F.filter(
            "partners",
            lambda right: is_cross_block | (left["referrer"] < right["referrer"]),
        )
        return F.transform(partners, lambda right: build_pair_stats(left, right))

    union_size = F.col("approx_union")
    intersection_size = F.greatest(
        F.least(F.col("summed_users") - union_size, "fewer_users", union_size), F.lit(0)
    )
    pairs = block_pairs.select(
        F.inline(F.flatten(F.transform("members", compare_with_partner_block)))
    )
    return pairs.select(
        "referrer_a", "referrer_b", union_size, intersection_size.alias("approx_shared")
    )
