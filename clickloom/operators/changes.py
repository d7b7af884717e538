"""Row-level diffs between two versions of a table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.frames import union_by_name
from clickloom.functions.money import money_sum_or_zero

CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def compare_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Return one row per ``key`` with its ``change_type`` and its non-key columns as ``old`` and ``new`` structs.

    Key matching is null-safe, and identical rows are deduplicated. Doubles within ``tolerance`` are treated as equal.
    """
    value_types = {name: dtype for name, dtype in new.dtypes if name not in key}

    def has_changed(name: str) -> Column:
        old_value = F.col("old")[name]
        new_value = F.col("new")[name]
        within_tolerance = (
            F.abs(old_value - new_value) <= tolerance
            if value_types[name] == "double"
            else F.lit(False)
        )
        return ~(old_value.eqNullSafe(new_value) | within_tolerance.eqNullSafe(True))

    versions = [
        df.select(*key, F.struct(*value_types).alias(side))
        for side, df in {"old": old, "new": new}.items()
    ]
    paired = (
        union_by_name(versions, fill=True)
        .groupBy(*key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(reduce(or_, map(has_changed, value_types), F.lit(False)), "changed")
        .otherwise("unchanged")
    )
    return paired.select(*key, change_type.alias("change_type"), "old", "new")


def summarize_changes(diff: DataFrame, column: str) -> DataFrame:
    """Return ``row_count`` and the old and new totals of ``column`` per change type, including types with no rows."""
    change_types = diff.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CHANGE_TYPES)))
    )
    padded = union_by_name(
        [diff.withColumn("_counted", F.lit(True)), change_types.toDF("change_type")],
        fill=True,
    )
    totals = [
        money_sum_or_zero(F.col(side)[column].cast("double")).alias(f"{side}_total")
        for side in ("old", "new")
    ]
    return padded.groupBy("change_type").agg(
        F.count("_counted").alias("row_count"), *totals
    )
