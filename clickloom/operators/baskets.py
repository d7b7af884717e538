"""Market basket analysis: frequent itemsets and products that are bought together.

A basket is the set of products purchased in one session. Itemsets are mined level by level, as in Apriori: two
frequent k-itemsets in a basket that differ only in their last product form a candidate (k+1)-itemset. Infrequent
products and itemsets are pruned before candidate generation, and no product list is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import islice, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe, union_by_name
from clickloom.operators.products import filter_product_purchases
from clickloom.operators.sessions import (
    SESSION_KEY,
    SESSION_TIMEOUT,
    assign_sessions,
    filter_identified_events,
)
from clickloom.operators.skew import SkewSplit, split_skewed_rows
from clickloom.scratch import materialize
from clickloom.settings import BASKET_INTERSECTION_THRESHOLD

_OVERLAP_LOTS = 64


def basket_items(events: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Return one row per distinct ``basket`` and ``product_id``."""
    events = filter_identified_events(events)
    purchases = assign_sessions(filter_product_purchases(events), events, timeout)
    return purchases.select(
        F.struct(*SESSION_KEY).alias("basket"), "product_id"
    ).distinct()


def _combine(members: DataFrame, group: Sequence[str], lots: int = 1) -> DataFrame:
    """Self-join on ``group``, pairing each ``last`` product with every greater one as ``next``.

    ``lots`` is the number of salt buckets used to spread each group across tasks.
    """
    next_items = members.select(*group, F.col("last").alias("next"))
    if lots > 1:
        group = [*group, "lot"]
        num_partitions = max(lots, members.sparkSession.sparkContext.defaultParallelism)
        members = members.withColumn(
            "lot", F.pmod(F.hash("last"), F.lit(lots))
        ).repartition(num_partitions, *group)
        next_items = next_items.withColumn(
            "lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1)))
        )
    return members.join(next_items, list(group)).filter(F.col("last") < F.col("next"))


def _generate_candidates(split: SkewSplit) -> DataFrame:
    """Generate occurrences of candidate (k+1)-itemsets as ``basket``, ``prefix``, ``last`` and ``next``.

    Very large baskets skip the full self-join. A frequent itemset occurs in at least two baskets, so it either
    appears in a regular basket or consists of products shared by several large ones. Each large basket is
    self-joined once on those shared products, then checked for the remaining candidates from regular baskets.
    """
    candidates = _combine(split.ordinary, ["basket", "prefix"])
    if split.crowded is None:
        return candidates
    shared_flags = split.crowded.groupBy("prefix", "last").agg(
        (F.count("*") > 1).alias("shared")
    )
    large_baskets = materialize(
        join_null_safe(split.crowded, shared_flags, ["prefix", "last"]), "large-baskets"
    )
    shared_candidates = _combine(
        large_baskets.filter("shared"), ["basket", "prefix"], lots=_OVERLAP_LOTS
    )
    partial_matches = (
        candidates.select("prefix", "last", "next")
        .distinct()
        .join(large_baskets, ["prefix", "last"])
    )
    next_items = large_baskets.withColumnsRenamed(
        {"last": "next", "shared": "next_shared"}
    )
    matches = partial_matches.join(next_items, ["basket", "prefix", "next"]).filter(
        ~(F.col("shared") & F.col("next_shared"))
    )
    return union_by_name(
        df.select(*candidates.columns)
        for df in (candidates, shared_candidates, matches)
    )


def _frequent_occurrences(items: DataFrame, min_baskets: int) -> Iterator[DataFrame]:
    """Yield a DataFrame of frequent itemset occurrences for each itemset size, starting at 1.

    Each row has a ``basket``, an itemset as ``prefix`` and ``last`` product, and its support count as ``baskets``.
    At least two DataFrames are yielded, and the last is empty.
    """
    if min_baskets < 2:
        raise ValueError(
            f"a set must be asked to occur in at least two baskets, got {min_baskets}"
        )

    def filter_frequent(df: DataFrame) -> DataFrame:
        counts = df.groupBy("prefix", "last").agg(F.count("*").alias("baskets"))
        return materialize(
            join_null_safe(
                df, counts.filter(F.col("baskets") >= min_baskets), ["prefix", "last"]
            ),
            "sets",
        )

    empty_prefix = F.array().cast("array<bigint>").alias("prefix")
    level = filter_frequent(
        items.select("basket", empty_prefix, F.col("product_id").alias("last"))
    )
    yield level
    threshold = BASKET_INTERSECTION_THRESHOLD.of(items.sparkSession)
    has_skew = True
    while True:
        itemsets = level.drop("baskets")
        split = (
            split_skewed_rows(itemsets, ["basket", "prefix"], threshold)
            if has_skew
            else SkewSplit(itemsets, None)
        )
        has_skew = split.crowded is not None
        next_level_columns = [
            F.array_append("prefix", F.col("last")).alias("prefix"),
            F.col("next").alias("last"),
        ]
        level = filter_frequent(
            _generate_candidates(split).select("basket", *next_level_columns)
        )
        yield level
        if level.isEmpty():
            return


def frequent_itemsets(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return every itemset of two or more products that occurs in at least ``min_baskets`` baskets, with its support."""
    items = materialize(items, "basket-items")
    itemsets = (
        union_by_name(islice(_frequent_occurrences(items, min_baskets), 1, None))
        .drop("basket")
        .distinct()
    )
    products = F.array_append("prefix", F.col("last"))
    return itemsets.select(
        F.array_join(products.cast("array<string>"), ",").alias("product_ids"),
        F.size(products).alias("set_size"),
        "baskets",
        (F.col("baskets") / items.agg(F.count_distinct("basket")).scalar()).alias(
            "support"
        ),
    )


def bought_together(items: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute confidence and lift, in both directions, for product pairs in at least ``min_baskets`` baskets."""
    items = materialize(items, "basket-items")
    singles, pairs = (
        level.drop("basket").distinct()
        for level in islice(_frequent_occurrences(items, min_baskets), 2)
    )

    ordered_pairs = permutations([F.col("prefix")[0], F.col("last")])
    rules = [
        F.struct(lhs.alias("product_id"), rhs.alias("other_product_id"))
        for lhs, rhs in ordered_pairs
    ]
    confidence = F.col("baskets") / F.col("own")
    lift = confidence / (
        F.col("other") / items.agg(F.count_distinct("basket")).scalar()
    )
    return (
        pairs.select(F.inline(F.array(*rules)), "baskets")
        .join(singles.select("last", "baskets").toDF("product_id", "own"), "product_id")
        .join(
            singles.select("last", "baskets").toDF("other_product_id", "other"),
            "other_product_id",
        )
        .select(
            "product_id",
            "other_product_id",
            "baskets",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )
