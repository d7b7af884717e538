"""Target encoding for categorical columns of any cardinality.

Each value gets its own effect on the outcome, with stronger shrinkage towards zero for rarer values. Effects are
stored in DataFrames and joined to the input, so the distinct values are never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.scratch import materialize


@dataclass(frozen=True)
class ValueEffects:
    """An intercept (``base``) and one lookup table per column that maps each value to its ``effect``."""

    base: float
    tables: Mapping[str, DataFrame]

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the effect tables to ``df`` so that ``features`` and ``total`` can be evaluated on it."""
        for column, table in self.tables.items():
            df = join_null_safe(
                df,
                table.withColumnRenamed("effect", f"{column}_effect"),
                [column],
                "left",
            )
        return df

    @property
    def features(self) -> dict[str, Column]:
        """The effect expression for each column, defaulting to zero for unseen values."""
        return {
            column: F.coalesce(f"{column}_effect", F.lit(0.0)) for column in self.tables
        }

    @property
    def total(self) -> Column:
        return sum(self.features.values(), F.lit(self.base))


def fit_additive(
    df: DataFrame,
    columns: Sequence[str],
    target: Column,
    weight: Column,
    prior_weight: float,
    iterations: int = 2,
) -> ValueEffects:
    """Fit a weighted ridge regression by backfitting. A value's effect is halved at a weight of ``prior_weight``."""
    cells = df.groupBy(*columns).agg(
        F.sum(weight).alias("weight"), F.sum(weight * target).alias("amount")
    )
    cells = materialize(cells, "cells")
    intercept = (
        cells.agg(F.try_divide(F.sum("amount"), F.sum("weight"))).first()[0] or 0.0
    )
    tables: dict[str, DataFrame] = {}
    for column in [*columns] * iterations:
        other_effects = ValueEffects(
            intercept, {name: table for name, table in tables.items() if name != column}
        )
        effect = F.sum(F.col("amount") - F.col("weight") * other_effects.total) / (
            F.sum("weight") + prior_weight
        )
        tables[column] = materialize(
            other_effects.attach(cells).groupBy(column).agg(effect.alias("effect")),
            "effects",
        )
    return ValueEffects(intercept, tables)


def fit_log_odds(
    df: DataFrame, columns: Sequence[str], outcome: Column, prior_rows: float = 20.0
) -> ValueEffects:
    """Estimate each value's marginal effect on the log-odds, smoothed with ``prior_rows`` rows at the overall rate."""
    positives, total = df.agg(F.count_if(outcome), F.count("*")).first()
    rate = (positives + 1) / (total + 2)
    intercept = log(rate / (1 - rate))
    is_positive = F.col("_outcome")
    odds = (F.count_if(is_positive) + prior_rows * rate) / (
        F.count_if(~is_positive) + prior_rows * (1 - rate)
    )
    unpivoted = df.withColumn("_outcome", outcome).unpivot(
        ["_outcome"], list(columns), "name", "value"
    )
    effects = materialize(
        unpivoted.groupBy("name", "value").agg(
            (F.log(odds) - intercept).alias("effect")
        ),
        "effects",
    )
    tables = {
        name: effects.filter(F.col("name") == name).drop("name").toDF(name, "effect")
        for name in columns
    }
    return ValueEffects(intercept, tables)
