"""Skew-aware lag over event sequences that avoids sorting all of a high-volume user's events in a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import time_bucket_index
from clickloom.functions.measures import greatest
from clickloom.operators.skew import split_skewed_rows, with_preceding
from clickloom.settings import SPLIT_SORT_ABOVE

_BUCKET_WIDTH = timedelta(minutes=15)


def with_previous_step(
    events: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous_ts`` and ``previous_value``, partitioning by ``keys`` and ordering by ``event_ts``, ``value_col``.

    Returns the keys, ``event_ts``, ``value_col``, the two new columns and ``copies``. Each row represents ``copies``
    consecutive identical events, and its previous step is the event before the first of them.
    """
    step = F.struct("event_ts", value_col)
    non_skewed, skewed = split_skewed_rows(
        events.select(*keys, "event_ts", value_col),
        keys,
        SPLIT_SORT_ABOVE.of(events.sparkSession),
    )
    key_window = Window.partitionBy(*keys).orderBy("event_ts", value_col)
    steps = non_skewed.withColumns(
        {"copies": F.lit(1).cast("long"), "previous": F.lag(step).over(key_window)}
    )
    if skewed is not None:
        deduplicated = skewed.groupBy(*skewed.columns).agg(F.count("*").alias("copies"))
        steps = steps.unionByName(
            with_preceding(
                deduplicated,
                keys,
                time_bucket_index("event_ts", _BUCKET_WIDTH),
                ["event_ts", value_col],
                {"previous": greatest(step)},
            )
        )
    previous = F.col("previous")
    return steps.withColumns(
        {"previous_ts": previous["event_ts"], "previous_value": previous[value_col]}
    ).drop("previous")
