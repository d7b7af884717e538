import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from clickloom.folders import list_directory
from clickloom.operators import baskets as basket_module
from clickloom.operators import markov
from clickloom.operators.baskets import bought_together, frequent_itemsets
from clickloom.operators.browsing import product_pagerank
from clickloom.operators.graphs import connected_components, pagerank
from clickloom.scratch import get_application_dir
from tests.compare import assert_rows_equal
from tests.shops import make_dataframe


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(2000, leaf) for leaf in range(1000, 1050)],
        (-1, -2),
        (-2, -1),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 1000) for node in [2000, *range(1000, 1050)]
    ]
    components = connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    )
    assert_rows_equal(components, [*expected, (-1, -2), (-2, -2)])


def compute_exact_pagerank(weights: Counter) -> dict[int, float]:
    nodes = sorted({node for edge in weights for node in edge})
    transition_matrix = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], float
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.identity(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def test_pagerank_converges_on_chain_ending_in_rank_sink(spark):
    weights = Counter(
        [
            *pairwise(range(12)),
            (11, 10),
            (0, 50),
            (0, 50),
            *[(leaf, 0) for leaf in range(20, 30)],
        ]
    )
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(rows, "src long, dst long, weight long")
    assert dict(pagerank(edges).collect()) == pytest.approx(
        compute_exact_pagerank(weights), rel=0.009
    )


def test_product_pagerank_uses_view_transitions_within_sessions(either_spark, awkward):
    events_by_user = defaultdict(list)
    for event in awkward.shop_events:
        if event.user_id is not None and event.event_ts is not None:
            events_by_user[event.user_id].append(event)
    weights = Counter()
    for user_events in events_by_user.values():
        prev_ts = prev_product_id = None
        for event in sorted(
            user_events, key=lambda event: (event.event_ts, event.product_id or 0)
        ):
            ts = event.event_ts.replace(microsecond=0)
            if prev_ts is not None and (ts - prev_ts).total_seconds() > 1800:
                prev_product_id = None
            prev_ts = ts
            if event.event_type == "view" and event.product_id is not None:
                if prev_product_id not in (None, event.product_id):
                    weights[prev_product_id, event.product_id] += 1
                prev_product_id = event.product_id

    scores = dict(
        product_pagerank(make_dataframe(either_spark, awkward.shop_events)).collect()
    )
    assert scores == pytest.approx(compute_exact_pagerank(weights), rel=0.009)
    assert sum(scores.values()) == pytest.approx(1)


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, product_id)
        for basket_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return spark.createDataFrame(rows, "basket long, product_id long")


def test_frequent_itemsets_match_brute_force_counts(either_spark):
    rng = random.Random(2)
    baskets = [
        sorted(rng.sample(range(-3, 12), rng.choice([1, 2, 2, 3, 6])))
        for _ in range(40)
    ] + [[2, 9, 10, 11]] * 2
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 7)
        for subset in combinations(basket, size)
    )
    expected = [
        (",".join(map(str, ids)), len(ids), n, n / len(baskets))
        for ids, n in counts.items()
        if n >= 2
    ]
    assert_rows_equal(
        frequent_itemsets(make_basket_items_df(either_spark, baskets), min_baskets=2),
        expected,
    )


def test_oversized_basket_is_counted_without_self_join(spark):
    """Every product in the basket is frequent, but enumerating its 5 billion pairs would be infeasible."""
    products = spark.range(100_000).withColumnRenamed("id", "product_id")
    oversized_basket = products.selectExpr("-1L", "product_id")
    single_item_baskets = products.selectExpr("product_id + 10", "product_id")
    pairs = bought_together(
        make_basket_items_df(spark, [[5, 70_000]])
        .union(oversized_basket)
        .union(single_item_baskets)
    )
    assert_rows_equal(
        pairs.select("product_id", "other_product_id", "baskets"),
        [(5, 70_000, 2), (70_000, 5, 2)],
    )


def test_identical_large_baskets_each_generate_pairs_once(spark, monkeypatch):
    original_combine = basket_module._combine
    pair_counts = []

    def spy_combine(*args, **kwargs):
        pairs = original_combine(*args, **kwargs)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(basket_module, "_combine", spy_combine)
    pairs = bought_together(
        make_basket_items_df(spark, [range(210)] * 20 + [[0, 1], [0, 500]])
    )
    assert_rows_equal(pairs.groupBy("baskets").count(), [(20, 210 * 209 - 2), (21, 2)])
    assert sum(pair_counts) == 20 * 210 * 209 // 2 + 1


def test_iterative_algorithms_keep_only_latest_checkpoint(spark):
    initial_entries = set(list_directory(spark, get_application_dir(spark)))
    assert (
        connected_components(
            spark.createDataFrame(list(pairwise(range(20))), "src long, dst long")
        ).count()
        == 20
    )
    assert (
        len(set(list_directory(spark, get_application_dir(spark))) - initial_entries)
        == 1
    )


def test_large_sparse_markov_chain_is_solved_without_all_pairs_expansion(
    spark, monkeypatch
):
    """Solve a strongly connected chain: a ring of states, each with transitions to and from a hub."""
    ring_size, hub = 2000, -1
    transitions = [(hub, None, 0.1)]
    for state in range(ring_size):
        transitions += [
            (state, (state + 1) % ring_size, 0.4),
            (state, (state - 1) % ring_size, 0.3),
            (state, hub, 0.1),
        ]
        transitions += [
            (state, None, 0.1 * state / ring_size),
            (hub, state, 0.5 / ring_size),
        ]
    transition_matrix = np.zeros((ring_size + 2, ring_size + 2))
    for src, dst, probability in transitions:
        transition_matrix[src, ring_size if dst is None else dst] = probability
    orthogonal, triangular = np.linalg.qr(
        np.identity(ring_size + 2) - transition_matrix
    )
    visits = orthogonal.T.copy()
    for row in reversed(range(ring_size + 2)):
        visits[row] = (
            visits[row] - triangular[row, row + 1 :] @ visits[row + 1 :]
        ) / triangular[row, row]

    original_sum_of_powers = markov._sum_of_powers
    matrix_sizes = []

    def spy_sum_of_powers(identity, matrix):
        matrix_sizes.append(identity.count())
        return original_sum_of_powers(identity, matrix)

    monkeypatch.setattr(markov, "_sum_of_powers", spy_sum_of_powers)
    states = spark.range(hub, ring_size).selectExpr("id AS state", "-id AS traffic")
    result = markov.solve_absorbing_chain(
        states, spark.createDataFrame(transitions, "src long, dst long, value double")
    )
    expected = [
        (state, float(visits[state, ring_size]), float(visits[state, state]))
        for state in range(hub, ring_size)
    ]
    assert_rows_equal(result, expected)
    assert max(matrix_sizes) <= 100
