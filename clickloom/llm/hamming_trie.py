"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

The trie is traversed in node pairs, and a pair is pruned as soon as the Hamming distance between its prefixes
exceeds the distance budget. Spark expands the top levels until both nodes of a pair are small, which also splits
skewed prefixes. A task then traverses each such pair down to the leaves.

The search runs in two passes, each with a tighter prefix budget. Matching fingerprints have either at most half of
their differing bits in the upper 32 bits, or fewer than half in the lower 32 bits. One trie therefore starts with the
upper bits and the other with the lower, and each allows only that share of the budget in its first 32 levels, which
contain nearly all node pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe, union_by_name
from clickloom.llm.workers import ship_library
from clickloom.scratch import materialize

_STRIDE = 4
_FRONTIER_PAIRS = 1 << 16
_UPPER_HALF_MASK = np.uint64(0xFFFFFFFF00000000)


def _max_prefix_distance(budget: int, swapped: bool) -> int:
    """Return the distance allowed in the first 32 trie levels: the upper bits, or the lower bits if ``swapped``."""
    return (budget - swapped) // 2


class _Trie:
    """A path-compressed binary trie. For ``n`` sorted keys, node ids below ``n`` are the leaves, in key order."""

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.prefixes = np.resize(keys, 2 * size - 1)
        self.masks = np.full(2 * size - 1, ~np.uint64(0))
        self.children = np.zeros((2, 2 * size - 1), np.int64)
        first = np.array([0])
        last = np.array([size - 1])
        nodes = np.arange(size, min(size + 1, 2 * size - 1))
        while len(nodes):
            suffix_mask = keys[first] ^ keys[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            self.prefixes[nodes], self.masks[nodes] = (
                keys[first] & ~suffix_mask,
                ~suffix_mask,
            )
            middle = np.searchsorted(keys, keys[last] & ~(suffix_mask >> np.uint64(1)))
            first = np.concatenate([first, middle])
            last = np.concatenate([middle - 1, last])
            is_internal = first < last
            children = np.where(is_internal, nodes[-1] + np.cumsum(is_internal), first)
            self.children[:, nodes] = children.reshape(2, -1)
            first = first[is_internal]
            last = last[is_internal]
            nodes = children[is_internal]

    def close_leaves(
        self, parents: np.ndarray, budget: int, prefix_budget: int
    ) -> Iterator[np.ndarray]:
        """Yield two-row arrays of leaf pairs within both budgets whose lowest common ancestor is in ``parents``."""
        frontiers = [self.children[:, parents]]
        while frontiers:
            pairs = frontiers.pop()
            if pairs.shape[1] > _FRONTIER_PAIRS:
                frontiers += np.array_split(pairs, 2, axis=1)
                continue
            masks = self.masks[pairs]
            common_mask = masks[0] & masks[1]
            diff = (self.prefixes[pairs[0]] ^ self.prefixes[pairs[1]]) & common_mask
            in_budget = (np.bitwise_count(diff) <= budget) & (
                np.bitwise_count(diff & _UPPER_HALF_MASK) <= prefix_budget
            )
            is_leaf_pair = common_mask == ~np.uint64(0)
            yield pairs[:, in_budget & is_leaf_pair]
            shallower, deeper = np.where(masks[0] <= masks[1], pairs, pairs[::-1])[
                :, in_budget & ~is_leaf_pair
            ]
            if len(shallower):
                frontiers.append(
                    np.stack([self.children[:, shallower].ravel(), np.tile(deeper, 2)])
                )


def _union_components(roots: np.ndarray, links: np.ndarray) -> None:
    """Merge linked components in place. Before and after, ``roots`` maps each node to its component's smallest node."""
    while (links := np.sort(roots[links], axis=0)).size:
        links = links[:, links[0] != links[1]]
        np.minimum.at(roots, links[1], links[0])
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _spanning_forest(
    link_batches: Iterable[np.ndarray], num_nodes: int
) -> Iterator[np.ndarray]:
    """Yield fewer than ``num_nodes`` links that preserve the input's connected components."""
    roots = np.arange(num_nodes)
    for links in link_batches:
        _union_components(roots, links)
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    yield np.stack([non_roots, roots[non_roots]])


def _traverse_tries(
    batches: Iterable[pa.RecordBatch], budget: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for swapped, left, right in zip(
            batch["swapped"].to_pylist(), batch["left_keys"], batch["right_keys"]
        ):
            key_arrays = [
                side.values.to_numpy() for side in (left, right) if side.is_valid
            ]
            keys = np.sort(np.concatenate(key_arrays).view(np.uint64))
            # Key pairs from two distinct nodes diverge at the root. A self-pair must check every internal node.
            parents = np.arange(len(keys), 2 * len(keys) - 1)[
                : 1 if right.is_valid else None
            ]
            matches = _Trie(keys).close_leaves(
                parents, budget, _max_prefix_distance(budget, swapped)
            )
            if swapped:
                keys = keys << np.uint64(32) | keys >> np.uint64(32)
                matches = map(partial(_exclude_first_pass_edges, keys, budget), matches)
            for links in _spanning_forest(matches, len(keys)) if spanning else matches:
                if links.size:
                    yield pa.record_batch(
                        list(np.sort(keys[links].view(np.int64), axis=0).copy()),
                        ["src", "dst"],
                    )


def _exclude_first_pass_edges(
    fingerprints: np.ndarray, budget: int, links: np.ndarray
) -> np.ndarray:
    diff = fingerprints[links[0]] ^ fingerprints[links[1]]
    return links[
        :,
        np.bitwise_count(diff & _UPPER_HALF_MASK) > _max_prefix_distance(budget, False),
    ]


def _keys(fingerprints: DataFrame, budget: int) -> DataFrame:
    """Return each fingerprint's trie key for each pass."""
    value = F.col("fingerprint")
    passes = F.explode(
        F.lit(
            [
                swapped
                for swapped in (False, True)
                if _max_prefix_distance(budget, swapped) >= 0
            ]
        )
    )
    halves_swapped = F.shiftleft(value, 32).bitwiseOR(F.shiftrightunsigned(value, 32))
    return fingerprints.select(value, passes.alias("swapped")).select(
        "swapped",
        F.when(F.col("swapped"), halves_swapped).otherwise(value).alias("key"),
    )


def _within_distance(depth: int, budget: int) -> Column:
    diff = F.col("left").bitwiseXOR(F.col("right"))
    prefix_budget = F.when(
        F.col("swapped"), _max_prefix_distance(budget, True)
    ).otherwise(_max_prefix_distance(budget, False))
    prefix_diff = F.shiftrightunsigned(diff, max(depth - 32, 0))
    return (F.bit_count(diff) <= budget) & (F.bit_count(prefix_diff) <= prefix_budget)


def _expand_node_pairs(
    pairs_df: DataFrame, nodes_df: DataFrame, depth: int, budget: int
) -> DataFrame:
    """Expand node pairs to their descendants at ``depth``, returning the pairs within budget and their key counts."""
    pairs_df = pairs_df.select(
        "swapped",
        F.col("left").alias("left_parent"),
        F.col("right").alias("right_parent"),
    )
    for side in ("left", "right"):
        children_df = nodes_df.select(
            "swapped", F.shiftrightunsigned("node", _STRIDE), "node", "count"
        )
        join_keys = ["swapped", f"{side}_parent"]
        pairs_df = pairs_df.join(
            children_df.toDF(*join_keys, side, f"{side}_size"), join_keys
        )
    is_canonical_pair = (F.col("left_parent") != F.col("right_parent")) | (
        F.col("left") <= F.col("right")
    )
    return pairs_df.filter(is_canonical_pair & _within_distance(depth, budget))


def _filter_keys_by_nodes(keys: DataFrame, pairs_df: DataFrame) -> DataFrame:
    nodes_df = pairs_df.select(
        "swapped", F.explode(F.array("left", "right")).alias("node")
    )
    return join_null_safe(keys, nodes_df, ["swapped", "node"], "semi")


def _attach_keys(pairs_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Collect the keys under both nodes of each small pair. ``right_keys`` is null for self-pairs."""
    grouped_df = (
        _filter_keys_by_nodes(keys, pairs_df)
        .groupBy("swapped", "node")
        .agg(F.collect_list("key").alias("keys"))
    )
    nodes_df = pairs_df.select(
        "swapped",
        "left",
        "right",
        F.explode(F.array_distinct(F.array("left", "right"))).alias("node"),
    )
    is_left = F.col("node") == F.col("left")
    return (
        nodes_df.join(grouped_df, ["swapped", "node"])
        .groupBy("swapped", "left", "right")
        .agg(
            F.any_value(F.when(is_left, F.col("keys")), True).alias("left_keys"),
            F.any_value(F.when(~is_left, F.col("keys")), True).alias("right_keys"),
        )
        .drop("left", "right")
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    node_keys: int = 1 << 15,
) -> DataFrame:
    """Return all pairs (``src`` < ``dst``) of distinct, non-null ``fingerprint`` values within ``max_distance`` bits.

    With ``spanning``, each task reduces its pairs to a forest with the same connected components, which is sufficient
    for clustering. Each task holds at most twice ``node_keys`` fingerprints; this limit does not affect the result.
    """
    if max_distance < 0 or node_keys < 1:
        raise ValueError(
            "max_distance must not be negative, and node_keys must be at least 1"
        )
    spark = fingerprints.sparkSession
    ship_library(spark)
    keys_df = _keys(
        materialize(
            fingerprints.select("fingerprint").dropna().distinct(), "trie-keys"
        ),
        max_distance,
    )
    pairs_df = spark.sql(
        "VALUES (false, 0L, 0L), (true, 0L, 0L) AS roots (swapped, `left`, `right`)"
    )
    fits_in_task = F.greatest("left_size", "right_size") <= node_keys
    task_dfs = []
    for depth in range(_STRIDE, 65, _STRIDE):
        keys_df = keys_df.withColumn("node", F.shiftrightunsigned("key", 64 - depth))
        nodes_df = materialize(keys_df.groupBy("swapped", "node").count(), "trie-nodes")
        pairs_df = materialize(
            _expand_node_pairs(pairs_df, nodes_df, depth, max_distance), "node-pairs"
        )
        task_dfs.append(_attach_keys(pairs_df.filter(fits_in_task), keys_df))
        pairs_df = pairs_df.filter(~fits_in_task)
        if pairs_df.isEmpty():
            break
        keys_df = _filter_keys_by_nodes(keys_df, pairs_df)
    return union_by_name(task_dfs).mapInArrow(
        partial(_traverse_tries, budget=max_distance, spanning=spanning),
        "src long, dst long",
    )
