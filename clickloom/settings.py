"""Tuning thresholds, read from the Spark session so that they can be set with ``--conf``.

Each threshold controls when an operator switches from its default plan to one that distributes a key across tasks.
Both plans return the same rows, so the thresholds affect performance and memory usage but never results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ThresholdSetting:
    """A positive integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


# Maximum number of rows per key to sort in a single task.
SPLIT_SORT_ABOVE = ThresholdSetting("spark.clickloom.splitSortAbove", 50_000)

# Maximum number of time ranges per key and period to join pairwise with their events.
RANGE_SWEEP_THRESHOLD = ThresholdSetting("spark.clickloom.sweepRangesAbove", 100)

# Maximum number of time ranges to broadcast. Above this, a shuffled hash join is used.
RANGE_HASH_JOIN_THRESHOLD = ThresholdSetting("spark.clickloom.hashRangesAbove", 50_000)

# Maximum number of products per basket for which combinations are enumerated directly.
BASKET_INTERSECTION_THRESHOLD = ThresholdSetting(
    "spark.clickloom.intersectBasketsAbove", 200
)

# Maximum number of Markov chain states to solve as a single dense matrix.
SPARSE_STATES_THRESHOLD = ThresholdSetting("spark.clickloom.sparseStatesAbove", 100)
