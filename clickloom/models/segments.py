"""Behavioural user segmentation."""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.measures import merge_measures
from clickloom.functions.stages import STAGES, stage_counts
from clickloom.operators.sessions import SESSION_TIMEOUT, build_sessions
from clickloom.scratch import materialize


def shopper_segments(
    events: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    timeout: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Cluster users by their session, view, cart add and purchase counts. Segment 0 is the least active.

    The four counts are log-transformed and standardised before k-means, so that a few very active accounts do not
    dominate the clustering.
    """
    users = (
        build_sessions(events, timeout, stage_counts())
        .groupBy("user_id")
        .agg(F.count("*").alias("sessions"), *merge_measures(stage_counts()))
    )
    users = materialize(users, "user-activity")
    log_counts = [F.log1p(name) for name in ("sessions", *STAGES)]
    stats = users.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in log_counts]
    ).first()
    z_scores = [
        (x - mean) / stddev
        for x, (mean, stddev, varies) in zip(log_counts, stats, strict=True)
        if varies
    ]
    if not z_scores:
        return users.withColumn("segment", F.lit(0))

    user_features = users.withColumn("features", array_to_vector(F.array(*z_scores)))
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=0.005, solver="row").fit(
        user_features
    )
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    return model.transform(user_features).select(
        *users.columns, segment.cast("int").alias("segment")
    )
