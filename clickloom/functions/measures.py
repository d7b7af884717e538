"""Mergeable aggregates, which allow a hot key to be split and partially aggregated."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


class Measure(NamedTuple):
    """A per-row expression and an aggregate function that applies to both raw values and partial aggregates."""

    value: Column
    combine: Callable[[Column | str], Column]


Measures = Mapping[str, Measure]


def total(value: Column) -> Measure:
    return Measure(value, F.sum)


def count_measure(condition: Column | None = None) -> Measure:
    """Build a measure that counts all rows, or only those matching ``condition``."""
    return total(F.lit(1) if condition is None else F.when(condition, 1).otherwise(0))


def least(value: Column) -> Measure:
    return Measure(value, F.min)


def greatest(value: Column) -> Measure:
    """Build a max measure. Structs compare field by field, and a null field sorts below any value."""
    return Measure(value, F.max)


def row_values(measures: Measures) -> list[Column]:
    """Return each measure's per-row expression, aliased to the measure name."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def aggregate_measures(measures: Measures) -> list[Column]:
    """Return expressions that aggregate the measures over raw rows."""
    return [
        measure.combine(measure.value).alias(name) for name, measure in measures.items()
    ]


def merge_measures(measures: Measures) -> list[Column]:
    """Return expressions that merge partial aggregates from columns named after the measures."""
    return [measure.combine(name).alias(name) for name, measure in measures.items()]


def combine_partials(
    partials: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Pre-aggregate partial results to fewer rows per key without changing the result of ``merge_measures``.

    To compute the min or max of a string or struct, Spark sorts every row of a task. Grouping by the string, or by
    all but the first field of the struct, instead needs only one hash table entry per distinct value.
    Input without such measures is returned unchanged, since ``merge_measures`` needs no sort for it.
    """
    dtypes = {name: partials.schema[name].dataType for name in measures}
    first_fields = {
        name: dtype.names[0]
        for name, dtype in dtypes.items()
        if isinstance(dtype, StructType)
    }
    group_cols = {
        name: F.col(name)
        for name, dtype in dtypes.items()
        if isinstance(dtype, StringType)
    }
    group_cols |= {
        name: F.col(name).withField(field, F.lit(0))
        for name, field in first_fields.items()
    }
    if not group_cols:
        return partials
    aggs = merge_measures(
        {name: measure for name, measure in measures.items() if name not in group_cols}
    )
    aggs += [
        measures[name].combine(F.col(name)[field]).alias(f"_lead_{name}")
        for name, field in first_fields.items()
    ]
    if not aggs:
        return partials.select(*keys, *measures).distinct()
    aggregated = partials.groupBy(
        *keys, *[col.alias(name) for name, col in group_cols.items()]
    ).agg(*aggs)
    struct_cols = {
        name: F.col(name).withField(field, F.col(f"_lead_{name}"))
        for name, field in first_fields.items()
    }
    return aggregated.withColumns(struct_cols).select(*keys, *measures)
