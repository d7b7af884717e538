"""Iterative graph algorithms on edge lists with ``src`` and ``dst`` columns.

Both algorithms run until convergence and checkpoint their state to the shared checkpoint directory, so only the
current step is recomputed if an executor is lost. Each checkpoint replaces the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.scratch import IterationCheckpointer, materialize

_STEPS_PER_CHECK = 4


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller node, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    return oriented.filter(F.col("src") != F.col("dst")).distinct()


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(F.col("src").alias(node_column)).agg(
        F.min("dst").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_null_safe(edges, _min_neighbours(edges, "dst"), ["dst"], "left")
    return joined.select("src", F.coalesce("least", "dst").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_null_safe(edges, _min_neighbours(edges, "src"), ["src"])
    new_src = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(
        F.col("dst")
    )
    return joined.select(new_src.alias("src"), F.col("least").alias("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.count_if(F.col("end") == 0).alias("outgoing")
    )
    return degrees.filter((F.col("outgoing") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with the minimum node of its ``component``, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Neither step increases the edge count, and long paths shrink geometrically with each iteration.
    """
    checkpointer = IterationCheckpointer("links")
    edges = checkpointer.advance(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpointer.advance(
            _small_star(checkpointer.advance(_large_star(edges)))
        )
    return edges.union(edges.select("dst", "dst").distinct()).toDF("node", "component")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges with a ``weight``. Scores sum to 1.

    Dangling nodes teleport to any node. Since teleportation is uniform, the scores are proportional to the solution
    of ``score = teleport + damping * inflow`` for any constant ``teleport``, so iterations need no global sum. If an
    iteration changes every score by between ``min_delta`` and ``max_delta`` times ``teleport``, each score is between
    ``1 - max_delta`` and ``1 - min_delta`` times its converged value. Iteration stops once these bounds put the
    relative error of every normalised score within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    share = damping * F.col("weight") / F.col("outflow")
    edges = materialize(
        join_null_safe(edges, outflow, ["src"]).select(
            "src", "dst", share.alias("share")
        ),
        "links",
    )
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    nodes = materialize(
        endpoints.groupBy("node").agg((F.min("end") == 0).alias("links_out")), "nodes"
    )

    def update_scores(scores: DataFrame, teleport: float) -> DataFrame:
        scored_edges = join_null_safe(
            edges, scores.withColumnRenamed("node", "src"), ["src"]
        )
        inflow = scored_edges.select(
            F.col("dst").alias("node"), (F.col("score") * F.col("share")).alias("score")
        )
        contributions = nodes.withColumn("score", F.lit(teleport)).unionByName(
            inflow, allowMissingColumns=True
        )
        return contributions.groupBy("node").agg(
            F.sum("score").alias("score"), F.max("links_out").alias("links_out")
        )

    # Choosing the teleport value that preserves the total score removes the slowest-converging error component.
    teleport_expr = F.avg(
        F.when(F.col("links_out"), 1 - damping).otherwise(1.0) * F.col("score")
    )
    scores, checkpointer = nodes.withColumn("score", F.lit(1.0)), IterationCheckpointer(
        "scores"
    )
    teleport = scores.agg(teleport_expr).first()[0]
    while teleport is not None:
        for _ in range(_STEPS_PER_CHECK):
            previous_scores, scores = scores, update_scores(scores, teleport)
        previous_scores = previous_scores.select(
            "node", F.col("score").alias("previous")
        )
        scores = checkpointer.advance(scores.join(previous_scores, "node"))
        delta = (F.col("score") - F.col("previous")) / teleport
        min_delta, max_delta, teleport = scores.agg(
            F.min(delta), F.max(delta), teleport_expr
        ).first()
        if 1 - min(min_delta, 0) <= (1 + tolerance) * (1 - max(max_delta, 0)):
            break
    return scores.select(
        "node", (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("score")
    )
