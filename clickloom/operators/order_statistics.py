"""Exact medians and quantile bands for groups of any size.

To handle skew, values are pre-aggregated into counts and then ranked in buckets of similar magnitude, so no single
task has to sort or hold a large group or a very frequent value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import total
from clickloom.operators.skew import with_preceding

_BUCKETS_PER_LOG_UNIT = 256


def log_bucket(value: Column) -> Column:
    """Return a non-decreasing, log-scale bucket index. Each bucket spans about 0.4% of its values' magnitude."""
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Per group and distinct non-null ``value``, count its ``rows``, the rows ``below`` it and all ``group_rows``."""
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    ranked = with_preceding(
        counts,
        keys,
        log_bucket(F.col("value")),
        ["value"],
        {"below": total(F.col("rows"))},
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("rows").alias("group_rows"))
    return join_null_safe(ranked.fillna({"below": 0}), group_sizes, keys)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute the median of each group with a non-null value, averaging the two middle values for an even count."""

    def value_at(rank: Column) -> Column:
        contains_rank = (F.col("below") < rank) & (
            rank <= F.col("below") + F.col("rows")
        )
        return F.max(F.when(contains_rank, F.col("value")))

    median_rank = (F.col("group_rows") + 1) / 2
    median = (value_at(F.floor(median_rank)) + value_at(F.ceil(median_rank))) / 2
    return (
        _rank_distinct_values(df, keys, value)
        .groupBy(*keys)
        .agg(median.alias(output_col))
    )


def compute_band_edges(
    df: DataFrame, keys: Sequence[str], value: Column, bands: int
) -> DataFrame:
    """Compute each group's ``edges``: the minimum value in or above each band from 2 on, or null if there is none.

    A value's band is ``1 + floor(bands * rows strictly below it / rows)``, so equal values share a band.
    """
    if bands < 2:
        raise ValueError(f"at least two bands are needed, got {bands}")
    edges = [
        F.min(
            F.when(
                F.col("below") * bands >= F.col("group_rows") * edge_index,
                F.col("value"),
            )
        )
        for edge_index in range(1, bands)
    ]
    return (
        _rank_distinct_values(df, keys, value)
        .groupBy(*keys)
        .agg(F.array(*edges).alias("edges"))
    )


def assign_band(value: Column, edges: Column) -> Column:
    """Return a value's 1-based band given its group's edges from ``compute_band_edges``, or null for a null value."""
    return F.when(
        value.isNotNull(), F.array_size(F.filter(edges, lambda edge: value >= edge)) + 1
    )
