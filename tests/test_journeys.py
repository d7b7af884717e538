"""Test journey attribution against brute-force reference implementations."""

from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, permutations
from math import factorial

import numpy as np
import pytest

from clickloom.operators.journeys import markov_attribution, shapley_attribution
from tests.compare import assert_rows_equal
from tests.shops import Event, Order, at, make_dataframe


@pytest.fixture(scope="module")
def activity(awkward):
    """Return the edge-case events and orders with a separate user ID per user and day, to produce many journeys."""

    def make_daily_user_id(user_id, ts):
        return (
            None
            if user_id is None
            else user_id * 1000 + (ts.timetuple().tm_yday if ts else 0)
        )

    events = [
        event._replace(user_id=make_daily_user_id(event.user_id, event.event_ts))
        for event in awkward.shop_events
    ]
    orders = [
        order._replace(user_id=make_daily_user_id(order.user_id, order.order_ts))
        for order in awkward.shop_orders
    ]
    return events, orders


def journeys(events, orders) -> list[tuple[list[str], bool]]:
    order_ts_by_user = defaultdict(list)
    touches_by_user = defaultdict(list)
    for order in orders:
        if order.order_ts is not None:
            order_ts_by_user[order.user_id].append(order.order_ts)
    for event in events:
        if None in (
            event.user_id,
            event.event_ts,
            event.referrer,
        ) or event.event_type in (None, "direct"):
            continue
        if all(
            event.event_ts <= order_ts for order_ts in order_ts_by_user[event.user_id]
        ):
            touches_by_user[event.user_id].append((event.event_ts, event.referrer))
    return [
        ([referrer for _, referrer in sorted(touches)], bool(order_ts_by_user[user_id]))
        for user_id, touches in touches_by_user.items()
    ]


def test_shapley_values_equal_mean_marginal_contribution_over_all_permutations(
    spark, activity
):
    all_journeys = journeys(*activity)
    journey_counts = Counter(
        referrer for path, _ in all_journeys for referrer in set(path)
    )
    top_channels = sorted(
        journey_counts, key=lambda referrer: (-journey_counts[referrer], referrer)
    )[:7]
    coalitions = [
        ({name if name in top_channels else None for name in path}, converted)
        for path, converted in all_journeys
    ]

    @cache
    def compute_coalition_value(channels: frozenset) -> float:
        outcomes = [
            converted for coalition, converted in coalitions if coalition <= channels
        ]
        return sum(outcomes) / len(outcomes) if outcomes else 0.0

    contributions = Counter()
    for ordering in permutations([*top_channels, None]):
        for i, channel in enumerate(ordering):
            contributions[channel] += compute_coalition_value(
                frozenset(ordering[: i + 1])
            ) - compute_coalition_value(frozenset(ordering[:i]))
    expected = [
        (
            name,
            sum(name in coalition for coalition, _ in coalitions),
            total / factorial(8),
        )
        for name, total in contributions.items()
    ]
    assert_rows_equal(
        shapley_attribution(*[make_dataframe(spark, rows) for rows in activity]),
        expected,
    )


def test_shapley_returns_only_observed_channels(spark):
    events = make_dataframe(
        spark, [Event(1, referrer="mail"), Event(2, referrer="ads")]
    )
    assert_rows_equal(
        shapley_attribution(events, make_dataframe(spark, [Order()])),
        [("mail", 1, 0.75), ("ads", 1, -0.25)],
    )


def compute_conversion_probability(
    transition_counts: Counter, referrers: list[str], removed_referrer: str | None
) -> float:
    state_index = {
        state: i for i, state in enumerate(["<start>", *referrers, True, False])
    }
    transition_matrix = np.zeros((len(state_index), len(state_index)))
    for (source, target), count in transition_counts.items():
        transition_matrix[
            state_index[source],
            state_index[False if target == removed_referrer else target],
        ] += count
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    return np.linalg.inv(np.identity(len(state_index)) - transition_matrix)[
        0, state_index[True]
    ]


def test_removal_effects_match_reference_implementation(either_spark, activity):
    all_journeys = journeys(*activity)
    transition_counts = Counter(
        transition
        for path, converted in all_journeys
        for transition in pairwise(["<start>", *path, converted])
    )
    referrers = sorted({referrer for path, _ in all_journeys for referrer in path})
    baseline = compute_conversion_probability(transition_counts, referrers, None)
    effects = {
        name: float(
            1
            - compute_conversion_probability(transition_counts, referrers, name)
            / baseline
        )
        for name in referrers
    }
    expected = [
        (name, effect, effect / sum(effects.values()))
        for name, effect in effects.items()
    ]
    assert_rows_equal(
        markov_attribution(*[make_dataframe(either_spark, rows) for rows in activity]),
        expected,
    )


def test_markov_attribution_handles_referrer_count_above_dense_solver_limit(spark):
    """Each of 150 referrers transitions to "search", where half of all journeys convert."""
    events = [Event(user_id, at(), referrer=f"link{user_id}") for user_id in range(150)]
    events += [Event(user_id, at(hours=1), referrer="search") for user_id in range(150)]
    orders = [Order(user_id, user_id, at(hours=2)) for user_id in range(75)]
    effects = markov_attribution(
        make_dataframe(spark, events), make_dataframe(spark, orders)
    ).drop("credit_share")
    assert_rows_equal(
        effects,
        [("search", 1.0), *[(f"link{user_id}", 1 / 150) for user_id in range(150)]],
    )


def test_removal_effects_are_null_without_conversions(spark):
    events = make_dataframe(
        spark, [Event(referrer="mail"), Event(event_ts=at(hours=1), referrer="ads")]
    )
    assert_rows_equal(
        markov_attribution(events, make_dataframe(spark, [], Order)),
        [("mail", None, None), ("ads", None, None)],
    )
