from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickloom.operators.attribution import last_touch
from clickloom.operators.multi_touch import attribute_revenue_by_rule
from tests.compare import assert_rows_equal
from tests.shops import Event, Order, at, make_dataframe

UNATTRIBUTED = object()

# Each case pairs a list of touches (offset from the order in seconds, event type, referrer) with the expected referrer.
CASES = [
    ([(-7200, "view", "search"), (-3600, "view", "mail")], "mail"),
    ([(-86400, "view", "search")], "search"),
    ([(-86400.000001, "view", "search")], UNATTRIBUTED),
    ([(0, "purchase", "ads"), (0.000001, "view", "mail")], "ads"),
    ([(-7200, "view", "search"), (-60, "direct", "mail")], "search"),
    ([(-7200, "view", "search"), (-60, "view", "direct")], "direct"),
    ([(-60, None, "mail")], UNATTRIBUTED),
    ([(-7200, "view", "search"), (-60, "view", None)], None),
    ([(-60, "view", "mail"), (-60, "view", "search"), (-60, "view", None)], "search"),
]


@pytest.mark.parametrize(
    "placed",
    [at(days=2), at(days=2, hours=13, seconds=0.25)],
    ids=["midnight", "midday"],
)
def test_last_touch_rules(either_spark, placed):
    events = [
        Event(
            user_id, placed + timedelta(seconds=offset), event_type, referrer=referrer
        )
        for user_id, (touches, _) in enumerate(CASES)
        for offset, event_type, referrer in touches
    ]
    orders = [Order(user_id, user_id, placed) for user_id in range(len(CASES))] * 2
    expected = [
        (user_id, user_id, referrer, 10.0)
        for user_id, (_, referrer) in enumerate(CASES)
        if referrer is not UNATTRIBUTED
    ]
    assert_rows_equal(
        last_touch(
            make_dataframe(either_spark, events), make_dataframe(either_spark, orders)
        ),
        expected,
    )


def test_null_user_ids_and_timestamps_never_match(either_spark):
    events = make_dataframe(either_spark, [Event(user_id=None), Event(event_ts=None)])
    orders = make_dataframe(
        either_spark, [Order(user_id=None), Order(order_ts=None), Order()] * 2
    )
    assert last_touch(events, orders).isEmpty()


def test_duplicate_order_ids_are_attributed_once(spark):
    events = make_dataframe(
        spark,
        [Event(1, at(hours=1), referrer="mail"), Event(2, at(hours=2), referrer="ads")],
    )
    orders = [
        Order(order_id, user_id, at(hours=3), 10.0 * user_id)
        for order_id in (5, None)
        for user_id in (1, 2)
    ]
    assert_rows_equal(
        last_touch(events, make_dataframe(spark, orders)),
        [(5, 2, "ads", 20.0), (None, 2, "ads", 20.0)],
    )


def test_lookback_and_eligibility_are_configurable(spark):
    events = make_dataframe(
        spark,
        [
            Event(event_ts=at(), referrer="mail"),
            Event(event_ts=at(days=2), referrer="direct"),
        ],
    )
    orders = make_dataframe(spark, [Order(order_ts=at(days=3))])
    attributed_df = last_touch(
        events, orders, timedelta(days=3), eligible=F.col("referrer") != "direct"
    )
    assert_rows_equal(attributed_df, [(1, 1, "mail", 10.0)])


def test_multi_touch_rules_across_midnight(either_spark):
    touches = [(12, "a"), (18, "b"), (24, "b"), (30, None)]
    events = [
        Event(event_ts=at(hours=hours), referrer=referrer)
        for hours, referrer in touches
    ]
    orders = [Order(order_ts=at(hours=hours), total_amount=75.0) for hours in (30, 31)]
    expected = [
        ("a", 2, 37.5, 10.0, 60.0),
        ("b", 4, 75.0, 60.0, 30.0),
        (None, 2, 37.5, 80.0, 60.0),
    ]
    rules = ["linear", "decay", "position"]
    assert_rows_equal(
        attribute_revenue_by_rule(
            make_dataframe(either_spark, events),
            make_dataframe(either_spark, orders),
            rules,
        ),
        expected,
    )
