"""Product recommendations based on collaborative filtering and product clustering.

Implicit-feedback ALS learns item factors from user interactions, and k-means clusters them by cosine similarity. A
product's score is its share of its cluster's interactions times the number of products the user has interacted with
in that cluster, plus a small global popularity term. The order within a cluster is the same for all users, so each
user's exact top-k can be computed without cross-joining users with the catalog.
"""

import json
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import timestamp_literal
from clickloom.functions.frames import join_null_safe, union_by_name
from clickloom.functions.measures import count_measure
from clickloom.functions.stages import STAGES, is_event_type
from clickloom.operators.sessions import filter_identified_events
from clickloom.operators.skew import repeat_rows, with_preceding
from clickloom.scratch import materialize

_USER_PRODUCT_KEY = ["user_id", "product_id"]
# Many rows can share the same count, so ties are ranked in this many hash buckets to limit skew.
_TIE_BUCKETS = 64
_INTERACTIONS_PER_BLOCK = 2_000_000


def _rank_by_count(
    counts: DataFrame, key: str, partition_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the 1-based row number by descending ``count``."""
    block = F.pmod(F.hash(key), F.lit(_TIE_BUCKETS)) - F.col("count") * _TIE_BUCKETS
    preceding_counts = with_preceding(
        counts, partition_cols, block, [key], {rank_col: count_measure()}
    )
    return preceding_counts.withColumn(rank_col, F.coalesce(rank_col, F.lit(0)) + 1)


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid with the highest cosine similarity to the row's ``direction``."""
    unit_vectors = [
        np.round(np.divide(centroid, np.linalg.norm(centroid) or 1), 6).tolist()
        for centroid in centroids
    ]
    centroid_array = F.from_json(
        F.lit(json.dumps(unit_vectors)), "array<array<double>>"
    )
    similarities = F.transform(
        centroid_array, lambda centroid: _dot(centroid, "direction")
    )
    return F.transform(
        F.array(similarities),
        lambda scores: F.array_position(scores, F.array_max(scores)),
    )[0]


def _spherical_kmeans(
    vectors: DataFrame, num_clusters: int, iterations: int = 4
) -> DataFrame:
    """Run spherical k-means, initialized from the most popular products so results do not depend on partitioning."""
    norm = F.greatest(F.sqrt(_dot("features", "features")), F.lit(1e-30))
    unit_vector = F.transform("features", lambda x: x / F.col("length")).alias(
        "direction"
    )
    normalized = materialize(
        vectors.withColumn("length", norm).select("place", unit_vector), "directions"
    )
    centroids = [
        row.direction for row in normalized.orderBy("place").take(num_clusters)
    ]
    vector_sum = F.array(
        *[F.sum(F.col("direction")[dim]) for dim in range(len(centroids[0]))]
    )
    for _ in range(iterations):
        assignments = normalized.withColumn("group", _nearest_centroid(centroids))
        centroids = [
            centroid
            for _, centroid in sorted(
                assignments.groupBy("group").agg(vector_sum).collect()
            )
        ]
    return materialize(
        normalized.select("place", _nearest_centroid(centroids).alias("group")),
        "taste-groups",
    )


def _cluster_products(
    interactions: DataFrame,
    users: DataFrame,
    products: DataFrame,
    num_clusters: int,
    num_factors: int,
) -> DataFrame:
    """Return each product's cluster (``group``) by rank (``place``), down-weighting interactions of heavy users."""
    ratings = materialize(
        join_null_safe(interactions, users, ["user_id"])
        .join(products.select("product_id", "place"), "product_id")
        .select("user_place", "place", (1 / F.sqrt("count")).alias("rating")),
        "ratings",
    )
    num_blocks = 4 + ratings.count() // _INTERACTIONS_PER_BLOCK
    als = ALS(
        rank=num_factors,
        maxIter=6,
        implicitPrefs=True,
        alpha=40.0,
        regParam=0.1,
        seed=0,
        checkpointInterval=-1,
    )
    item_factors = (
        als.setUserCol("user_place")
        .setItemCol("place")
        .setNumBlocks(num_blocks)
        .fit(ratings)
        .itemFactors
    )
    return _spherical_kmeans(
        item_factors.select(F.col("id").cast("long").alias("place"), "features"),
        num_clusters,
    )


def _rank_products_by_cluster(
    interactions: DataFrame, users: DataFrame, num_clusters: int, num_factors: int
) -> DataFrame:
    """Compute each product's rank and share of interactions, both globally and within its cluster (``group``).

    The global values are ``place`` and ``popularity``; the per-cluster values are ``group_place`` and ``share``.
    """
    products = materialize(
        _rank_by_count(
            interactions.groupBy("product_id").count(), "product_id", [], "place"
        ),
        "products",
    )
    if products.isEmpty():
        products = products.withColumn("group", F.lit(0))
    else:
        products = products.join(
            _cluster_products(interactions, users, products, num_clusters, num_factors),
            "place",
        )
    totals = products.groupBy("group").agg(F.sum("count").alias("group_count"))
    shares = {
        "share": F.col("count") / F.col("group_count"),
        "popularity": F.col("count") / interactions.agg(F.count("*")).scalar(),
    }
    ranked = _rank_by_count(products, "product_id", ["group"], "group_place")
    return materialize(
        join_null_safe(ranked, totals, ["group"]).withColumns(shares).drop("count"),
        "grouped-products",
    )


def recommend_products(
    events: DataFrame,
    cutoff: date,
    top_k: int = 10,
    num_clusters: int = 32,
    num_factors: int = 16,
    popularity_weight: float = 2.0,
) -> DataFrame:
    """Recommend the ``top_k`` products per user among those that only other users interacted with before ``cutoff``.

    Views, cart adds and purchases all count as interactions. ``popularity_weight`` is the weight of global
    popularity, expressed as an equivalent number of products in the user's history, so it matters most for new users.
    """
    is_interaction = (
        is_event_type(*STAGES.values())
        & F.col("product_id").isNotNull()
        & (F.col("event_ts") < timestamp_literal(cutoff))
    )
    interactions = materialize(
        filter_identified_events(events)
        .filter(is_interaction)
        .select(*_USER_PRODUCT_KEY)
        .distinct(),
        "seen",
    )
    users = materialize(
        _rank_by_count(
            interactions.groupBy("user_id").count(), "user_id", [], "user_place"
        ),
        "users",
    )
    products = _rank_products_by_cluster(interactions, users, num_clusters, num_factors)
    affinities = (
        interactions.join(products, "product_id")
        .groupBy("user_id", "group")
        .agg(F.count("*").alias("met"))
    )
    affinities = materialize(affinities, "tastes")

    # Over-fetch candidates so that enough remain even if the user has already seen the most popular products.
    global_top = repeat_rows(users, F.col("count") + top_k, "place").join(
        products, "place"
    )
    cluster_top = repeat_rows(affinities, F.col("met") + top_k, "group_place").join(
        products, ["group", "group_place"]
    )
    candidates = (
        union_by_name(df.select(*_USER_PRODUCT_KEY) for df in (global_top, cluster_top))
        .subtract(interactions)
        .join(products, "product_id")
    )
    score = F.coalesce("met", F.lit(0)) * F.col("share") + popularity_weight * F.col(
        "popularity"
    )
    return (
        candidates.join(affinities, ["user_id", "group"], "left")
        .withColumn("score", score)
        .withColumn(
            "rec_rank",
            F.row_number().over(
                Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
            ),
        )
        .filter(F.col("rec_rank") <= top_k)
        .select("user_id", "rec_rank", "product_id", "score")
    )
