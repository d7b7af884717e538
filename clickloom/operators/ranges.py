"""Range joins and aggregations over timestamped points, such as a user's events in the day before each order.

Joining on the key alone produces a Cartesian product of each key's ranges and points. Instead, time is split into
bins of the same length as a range, so each range covers the tail of one bin and the head of the next:

* If few of a key's ranges start in a bin, they are joined to the points in their two bins. Each point then matches
  a bounded number of ranges, and adaptive query execution can split bins with many points. Each task holds its
  ranges and their partial aggregates in memory and streams the points, without sorting points or joined pairs.
* If many ranges start in a bin, a sweep-line pass computes running aggregates over ranges and points in time
  order, without generating any pairs.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import interval_since_origin, time_bucket_index
from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import (
    Measure,
    Measures,
    combine_partials,
    merge_measures,
    row_values,
)
from clickloom.operators.skew import split_skewed_rows, with_preceding
from clickloom.scratch import materialize
from clickloom.settings import (
    RANGE_HASH_JOIN_THRESHOLD,
    SPLIT_SORT_ABOVE,
    RANGE_SWEEP_THRESHOLD,
)

_SWEEP_BLOCK = timedelta(minutes=5)

# A join's hash table cannot spill, so let Spark choose the join strategy above this many ranges per shuffle partition.
_MAX_HASHED_RANGES = 500_000


def _bin_ranges(
    ranges: DataFrame, keys: Sequence[str], start: Column, length: timedelta
) -> DataFrame:
    valid_ranges = ranges.withColumn("_start", start).dropna(subset=[*keys, "_start"])
    return valid_ranges.withColumn("_period", time_bucket_index("_start", length))


def _bin_points(points: DataFrame, time: Column, length: timedelta) -> DataFrame:
    return points.filter(time.isNotNull()).withColumns(
        {"_time": time, "_period": time_bucket_index(time, length)}
    )


def _explode_range_bins(ranges: DataFrame) -> DataFrame:
    return ranges.withColumn(
        "_period", F.explode(F.array("_period", F.col("_period") + 1))
    )


def _should_use_hash_join(ranges: DataFrame) -> bool:
    """Check whether ``ranges`` is too large to rely on a broadcast join but small enough for a shuffle hash join."""
    spark = ranges.sparkSession
    max_ranges = _MAX_HASHED_RANGES * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return RANGE_HASH_JOIN_THRESHOLD.of(spark) < ranges.count() <= max_ranges


def _join_binned_ranges(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    length: timedelta,
    use_hash_join: bool,
) -> DataFrame:
    in_range = F.col("_time").between(F.col("_start"), F.col("_start") + F.lit(length))
    range_bins = _explode_range_bins(ranges)
    return points.join(
        range_bins.hint("shuffle_hash") if use_hash_join else range_bins,
        [*keys, "_period"],
    ).filter(in_range)


def _sweep_ranges(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    length: timedelta,
    measures: Measures,
    by: Sequence[str],
) -> DataFrame:
    """Compute partial aggregates for each range by sweeping its first bin backward and its second bin forward."""
    tail = F.struct(
        "_period", F.lit(-1).alias("_direction"), F.col("_start").alias("_time")
    )
    head = F.struct(
        (F.col("_period") + 1).alias("_period"),
        F.lit(1).alias("_direction"),
        (F.col("_start") + F.lit(length)).alias("_time"),
    )
    endpoints = ranges.select(
        *ranges.drop("_period").columns, F.inline(F.array(tail, head))
    )

    sweep_keys = [*keys, "_period", "_direction"]
    candidate_points = join_null_safe(
        points.dropna(subset=list(keys)),
        endpoints.select(*sweep_keys).distinct(),
        [*keys, "_period"],
    )
    point_aggs = materialize(
        candidate_points.groupBy(*sweep_keys, *by, "_time").agg(
            *merge_measures(measures)
        ),
        "swept-points",
    )
    endpoints = join_null_safe(
        endpoints, point_aggs.select(*sweep_keys, *by).distinct(), sweep_keys
    )

    running_measures = {
        name: Measure(F.col("_point")[name], measure.combine)
        for name, measure in measures.items()
    }
    running_measures["_has_points"] = Measure(F.col("_point").isNotNull(), F.max)
    point_aggs = point_aggs.select(
        *sweep_keys, *by, "_time", F.struct(*measures).alias("_point")
    )
    return with_preceding(
        point_aggs.unionByName(endpoints, allowMissingColumns=True),
        [*sweep_keys, *by],
        block=time_bucket_index("_time", _SWEEP_BLOCK) * F.col("_direction"),
        order=[
            interval_since_origin("_time") * F.col("_direction"),
            F.col("_point").isNull(),
        ],
        measures=running_measures,
    ).filter(F.col("_point").isNull() & F.col("_has_points"))


def join_ranges(
    ranges: DataFrame,
    points: DataFrame,
    *,
    keys: Sequence[str],
    start: Column,
    length: timedelta,
    time: Column,
) -> DataFrame:
    """Join ranges to points on ``keys`` where ``time`` is between ``start`` and ``start + length``, inclusive.

    Use this only when the individual pairs are needed; ``aggregate_ranges`` aggregates without generating them all.
    """
    binned_ranges = _bin_ranges(ranges, keys, start, length)
    skew_threshold = SPLIT_SORT_ABOVE.of(ranges.sparkSession)
    use_hash_join = (
        _should_use_hash_join(ranges)
        and split_skewed_rows(binned_ranges, [*keys, "_period"], skew_threshold).crowded
        is None
    )
    pairs = _join_binned_ranges(
        binned_ranges, _bin_points(points, time, length), keys, length, use_hash_join
    )
    return pairs.drop("_start", "_period", "_time")


def estimate_max_pairs(
    ranges: DataFrame,
    points: DataFrame,
    *,
    keys: Sequence[str],
    start: Column,
    length: timedelta,
    time: Column,
) -> DataFrame:
    """Return rows of ``ranges`` with ``pairs`` counts that sum to an upper bound on each range's ``join_ranges`` rows.

    Counts all points in each range's two bins, so no pairs are generated.
    """
    bin_counts = (
        _bin_points(points, time, length)
        .groupBy(*keys, "_period")
        .agg(F.count("*").alias("pairs"))
    )
    range_bins = _explode_range_bins(_bin_ranges(ranges, keys, start, length))
    return join_null_safe(range_bins, bin_counts, [*keys, "_period"]).select(
        *ranges.columns, "pairs"
    )


def aggregate_ranges(
    ranges: DataFrame,
    points: DataFrame,
    *,
    keys: Sequence[str],
    start: Column,
    length: timedelta,
    time: Column,
    measures: Measures,
    by: Sequence[str] = (),
    keep_empty: bool = False,
    partial: bool = False,
) -> DataFrame:
    """Aggregate points with matching ``keys`` and ``time`` between ``start`` and ``start + length``, inclusive.

    Returns the columns of ``ranges``, the point columns in ``by`` and the measures, with one row per distinct range
    and ``by`` value among its points. Null keys and timestamps never match. With ``keep_empty``, ranges without
    points are kept with null measures. Duplicate rows in ``ranges`` are merged, but each contributes its points
    to a sum, so deduplicate first if any measure is a sum. With ``partial``, a range may have several rows of
    partial aggregates, which saves a shuffle when the caller aggregates them further.
    """
    if keep_empty and by:
        raise ValueError("an empty range has no value to group by")
    points = _bin_points(points, time, length).select(
        *keys, *by, "_time", "_period", *row_values(measures)
    )
    non_skewed, skewed = split_skewed_rows(
        _bin_ranges(ranges, keys, start, length),
        [*keys, "_period"],
        RANGE_SWEEP_THRESHOLD.of(ranges.sparkSession),
    )

    group_cols = [*ranges.columns, *by]
    pairs = _join_binned_ranges(
        non_skewed, points, keys, length, _should_use_hash_join(ranges)
    )
    partial_aggs = combine_partials(
        pairs.select(*group_cols, *measures), group_cols, measures
    )
    if skewed is not None:
        partial_aggs = partial_aggs.unionByName(
            _sweep_ranges(skewed, points, keys, length, measures, by).select(
                *group_cols, *measures
            )
        )
    if keep_empty:
        partial_aggs = partial_aggs.unionByName(ranges, allowMissingColumns=True)
    return (
        partial_aggs
        if partial
        else partial_aggs.groupBy(*group_cols).agg(*merge_measures(measures))
    )


def aggregate_within_tolerance(
    rows: DataFrame, points: DataFrame, tolerance: timedelta, measures: Measures
) -> DataFrame:
    """Add to each row the measures of ``points`` with the same ``user_id`` and a ``time`` within ``tolerance``.

    ``rows`` must not contain duplicates.
    """
    return aggregate_ranges(
        rows,
        points,
        keys=["user_id"],
        start=F.col("time") - F.lit(tolerance),
        length=2 * tolerance,
        time=F.col("time"),
        measures=measures,
        keep_empty=True,
    )
