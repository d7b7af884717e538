from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.operators.paths import event_transitions, top_session_paths
from clickloom.operators.session_reports import (
    compute_peak_concurrent_sessions,
    compare_session_timeouts,
)
from clickloom.operators.sessions import session_summary, build_sessions, sessionize
from tests.compare import assert_rows_equal
from tests.shops import Event, at, make_dataframe


def numbered(spark, user_timestamps, **options):
    events = make_dataframe(
        spark, [Event(user, timestamp) for user, timestamp in user_timestamps], Event
    )
    return sessionize(events, **options).select(
        "user_id", "event_ts", "derived_session_id"
    )


def test_session_boundaries(either_spark):
    expected = [
        (1, at(hours=10), 1),
        (1, at(hours=10, minutes=30), 1),
        (1, at(hours=11, seconds=1), 2),
        (1, at(hours=11, seconds=1), 2),
        (1, at(hours=11, minutes=30, seconds=1.9), 2),
        (2, at(hours=23, minutes=50), 1),
        (2, at(days=1, minutes=10), 1),
        (3, None, 2),
        (3, None, 2),
        (3, at(hours=9), 3),
        (None, at(hours=1), 1),
        (None, at(hours=2), 2),
    ]
    assert_rows_equal(numbered(either_spark, [row[:2] for row in expected]), expected)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(st.integers(1, 2), st.integers(0, 400)), min_size=15, max_size=60
    ),
    timeout=st.sampled_from([0, 1, 3, 7]),
    first_day=st.sampled_from([0, -30_000]),
)
def test_sessionize_matches_reference_implementation(spark, rows, timeout, first_day):
    expected, last_second, session_ids = [], {}, {}
    for user, quarter_seconds in sorted(rows):
        second = quarter_seconds // 4
        if user not in last_second or second - last_second[user] > timeout:
            session_ids[user] = session_ids.get(user, 0) + 1
        last_second[user] = second
        expected.append(
            (user, at(days=first_day, seconds=quarter_seconds / 4), session_ids[user])
        )
    assert_rows_equal(
        numbered(
            spark, [row[:2] for row in expected], timeout=timedelta(seconds=timeout)
        ),
        expected,
    )


def test_negative_timeout_raises(spark):
    with pytest.raises(ValueError):
        sessionize(make_dataframe(spark, [Event()]), timedelta(seconds=-1))


def test_entry_event_ties_break_on_max_referrer_then_device(spark):
    events = [
        Event(referrer=None, device="z"),
        Event(referrer="mail", device=None, product_id=None),
        Event(referrer="mail", device="desktop"),
        Event(
            event_ts=at(seconds=1.5),
            event_type="purchase",
            referrer="zzz",
            product_id=2,
        ),
    ]
    expected = [(1, 1, at(), at(seconds=1.5), 1, "mail", "desktop", 4, 3, 0, 1, 2)]
    assert_rows_equal(session_summary(make_dataframe(spark, events)), expected)


def test_timeout_sweep_matches_sessionizing_with_each_timeout(spark, awkward):
    events = make_dataframe(spark, awkward.shop_events)
    expected = [
        (minutes, build_sessions(events, timedelta(minutes=minutes)).count())
        for minutes in (1, 7, 600)
    ]
    assert_rows_equal(
        compare_session_timeouts(events, [600, 1, 7]).select(
            "timeout_minutes", "sessions"
        ),
        expected,
    )


def test_session_is_active_in_its_last_second_and_across_hour_boundary(spark):
    events = [
        Event(1, at(minutes=50)),
        Event(1, at(minutes=70, seconds=0.1)),
        Event(2, at(minutes=70, seconds=0.9)),
    ]
    expected = [(at(), 1, 1, at(minutes=50)), (at(hours=1), 2, 2, at(minutes=70))]
    assert_rows_equal(
        compute_peak_concurrent_sessions(make_dataframe(spark, events)), expected
    )


def test_duplicate_events_count_as_self_transitions(either_spark):
    events = [Event()] * 20 + [Event(event_ts=at(minutes=20), event_type="purchase")]
    expected = [
        (None, "view", 1, 1.0),
        ("view", "view", 19, 0.95),
        ("view", "purchase", 1, 0.05),
        ("purchase", None, 1, 1.0),
    ]
    assert_rows_equal(event_transitions(make_dataframe(either_spark, events)), expected)


def test_frequent_long_path_is_not_truncated(splitting_spark):
    def make_session_events(user, event_types):
        return [
            Event(user, at(minutes=step), event_type)
            for step, event_type in enumerate(event_types)
        ]

    long_path = ["view", "search"] * 40
    paths = [
        long_path,
        long_path,
        long_path,
        ["view"],
        ["view"],
        ["search"],
        long_path[::-1],
        long_path[:50],
    ]
    events = [
        event
        for user, event_types in enumerate(paths)
        for event in make_session_events(user, event_types)
    ]
    expected = [(1, ">".join(long_path), 3, 3, 3 / 8), (2, "view", 2, 2, 2 / 8)]
    assert_rows_equal(
        top_session_paths(make_dataframe(splitting_spark, events), limit=2), expected
    )
