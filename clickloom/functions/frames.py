"""DataFrame union and join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With ``fill``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames on ``keys`` using null-safe equality.

    Use this wherever a join key can be skewed. Adaptive execution will not split a join that shares its partitioning
    with an upstream or downstream aggregate or window, and the null-safe comparison prevents that sharing.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())
