"""Utilities for handling data skew, so that a hot key's rows are not all processed by a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import Measures, merge_measures, row_values
from clickloom.scratch import materialize

_COPIES_PER_ROW = 10_000


class SkewSplit(NamedTuple):
    ordinary: DataFrame
    crowded: DataFrame | None


def split_skewed_rows(rows: DataFrame, keys: Sequence[str], above: int) -> SkewSplit:
    """Split off the rows of hot keys (keys with more than ``above`` rows); ``crowded`` is None if there are none.

    Triggers one job to count rows per key. The caller can then use the cheapest plan for non-skewed keys and
    apply the more expensive skew handling only to hot keys.
    """
    return split_by_hot_keys(
        rows, rows.groupBy(*keys).count().filter(F.col("count") > above).select(*keys)
    )


def split_by_hot_keys(rows: DataFrame, hot_keys: DataFrame) -> SkewSplit:
    """Split rows like ``split_skewed_rows``, using a precomputed DataFrame of hot keys."""
    keys = hot_keys.columns
    hot_keys = materialize(hot_keys, "crowded-keys")
    if hot_keys.isEmpty():
        return SkewSplit(rows, None)
    return SkewSplit(
        join_null_safe(rows, hot_keys, keys, "anti"),
        join_null_safe(rows, hot_keys, keys, "semi"),
    )


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    measures: Measures,
) -> DataFrame:
    """Add ``measures`` aggregated over all preceding rows with the same key; null for the key's first row.

    Equivalent to a cumulative window, but no task sorts all rows of a key. Rows are ordered by ``block``
    ascending, then by ``order``. Each block is sorted independently and prefixed with an offset row holding the
    merged totals of the preceding blocks. Only the block totals, one row per block, are shuffled by key alone.
    """
    values = rows.select("*", block.alias("_block"), *row_values(measures))

    def build_cumulative_exprs(window: Window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: measure.combine(name).over(preceding_window)
            for name, measure in measures.items()
        }

    block_offsets = (
        values.groupBy(*keys, "_block")
        .agg(*merge_measures(measures))
        .withColumns(
            build_cumulative_exprs(Window.partitionBy(*keys).orderBy("_block"))
        )
    )
    return (
        values.withColumn("_is_input", F.lit(True))
        .unionByName(
            block_offsets.withColumn("_is_input", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumns(
            build_cumulative_exprs(
                Window.partitionBy(*keys, "_block").orderBy("_is_input", *order)
            )
        )
        .filter("_is_input")
        .drop("_block", "_is_input")
    )


def repeat_rows(rows: DataFrame, num_copies: Column, index_column: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, indexed from 1. Large expansions are chunked across tasks."""
    chunk_starts = F.sequence(
        F.lit(1).cast("long"), F.col("_times"), F.lit(_COPIES_PER_ROW)
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + (_COPIES_PER_ROW - 1), F.col("_times"))
    )
    return (
        rows.withColumn("_times", num_copies)
        .filter(F.col("_times") > 0)
        .withColumn("_first", F.explode(chunk_starts))
        .repartition(*rows.columns, "_first")
        .select(*rows.columns, F.explode(copy_indices).alias(index_column))
    )
