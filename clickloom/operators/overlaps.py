"""Peak concurrency of overlapping time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import MICROSECOND, time_bucket_index, slot_start


def compute_peak_overlap(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    width: timedelta,
) -> DataFrame:
    """Compute the peak concurrency of half-open ``[start, end)`` intervals per key and time slot of ``width``.

    Returns the keys, ``slot_start``, ``intervals`` (number active at any time in the slot), ``peak`` (maximum
    concurrency) and ``peak_ts`` (when the peak is first reached). Intervals are clipped to the slots they span, so
    each slot is computed independently and no running total covers the whole timeline.
    """
    slots = F.sequence(
        time_bucket_index(start, width),
        time_bucket_index(end - F.lit(MICROSECOND), width),
    )
    clipped = intervals.select(
        *keys, start.alias("start"), end.alias("end"), F.explode(slots).alias("slot")
    )
    clipped = clipped.withColumn("slot_start", slot_start("slot", width))

    start_event = F.struct(
        F.greatest("start", "slot_start").alias("at"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        F.least("end", F.col("slot_start") + F.lit(width)).alias("at"),
        F.lit(-1).alias("change"),
    )
    deltas = (
        clipped.select(*keys, "slot_start", F.inline(F.array(start_event, end_event)))
        .groupBy(*keys, "slot_start", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
    )
    concurrency = deltas.withColumn(
        "open",
        F.sum("change").over(Window.partitionBy(*keys, "slot_start").orderBy("at")),
    )
    return concurrency.groupBy(*keys, "slot_start").agg(
        F.sum("opened").alias("intervals"),
        F.max("open").alias("peak"),
        F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_ts"),
    )
