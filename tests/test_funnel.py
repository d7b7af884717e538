import pytest

from clickloom.operators.anomalies import drop_alerts, flag_anomalies, traffic_anomalies
from clickloom.operators.funnel import daily_funnel
from clickloom.operators.ordered_funnels import abandoned_carts, build_session_funnel
from tests.compare import assert_rows_equal
from tests.shops import Event, CatalogEntry, at, day, make_dataframe


def test_funnel_counts_events_and_returns_null_rates_for_zero_denominators(spark):
    event_types_by_segment = {
        (1, "search"): ["view"] * 4 + ["add_to_cart"] * 2 + ["purchase"],
        (1, "mail"): ["add_to_cart", "purchase", "purchase"],
        (2, "search"): ["view"],
        (2, "mail"): ["search"],
        (2, None): ["view", "add_to_cart"],
        (99, "search"): ["view"],
    }
    events = [
        Event(event_type=event_type, product_id=product_id, referrer=referrer)
        for (product_id, referrer), event_types in event_types_by_segment.items()
        for event_type in event_types
    ]
    funnel = daily_funnel(
        make_dataframe(spark, events),
        make_dataframe(spark, [CatalogEntry(1, "books"), CatalogEntry(2, "toys")]),
    )
    assert_rows_equal(
        funnel.drop("device", "event_date"),
        [
            ("books", "search", 4, 2, 1, 0.5, 0.5),
            ("books", "mail", 0, 1, 2, None, 2.0),
            ("toys", "search", 1, 0, 0, 0.0, None),
            ("toys", "mail", 0, 0, 0, None, None),
            ("toys", None, 1, 1, 0, 1.0, 0.0),
        ],
    )


def test_funnel_supports_custom_segments_and_counts_each_catalog_match(spark):
    catalog = make_dataframe(
        spark,
        [
            CatalogEntry(brand="acme"),
            CatalogEntry(brand="acme"),
            CatalogEntry(brand="zeta"),
        ],
    )
    funnel = daily_funnel(
        make_dataframe(spark, [Event()]), catalog, segment=["brand", "device"]
    )
    assert_rows_equal(
        funnel.select("brand", "device", "views"),
        [("acme", "mobile", 2), ("zeta", "mobile", 1)],
    )


def test_session_funnel_requires_stages_in_order(spark):
    expected_by_path = {
        "VAP": (1, 1, 1),
        "VPA": (1, 1, 0),
        "AVP": (1, 0, 0),
        "AP": (0, 0, 0),
        "AVAPA": (1, 1, 1),
        "AVPA": (1, 1, 0),
    }
    event_types = {"V": "view", "A": "add_to_cart", "P": "purchase"}
    events = [
        Event(user_id, at(minutes=25 * step), event_types[code], referrer=path)
        for user_id, path in enumerate(expected_by_path)
        for step, code in enumerate(path)
    ]
    funnel = build_session_funnel(make_dataframe(spark, events)).select(
        "referrer", "viewed", "added", "purchased"
    )
    assert_rows_equal(
        funnel, [(path, *counts) for path, counts in expected_by_path.items()]
    )


def test_abandoned_carts_excludes_products_purchased_late_in_long_session(spark):
    events = [Event(1, at(minutes=30 * step)) for step in range(400)]
    events += [
        Event(1, at(), "add_to_cart"),
        Event(1, at(days=8), "purchase"),
        Event(1, at(), "add_to_cart", 2),
    ]
    assert_rows_equal(
        abandoned_carts(
            make_dataframe(spark, events), make_dataframe(spark, [CatalogEntry()])
        ),
        [(1, at(), 2, at(), None, None)],
    )


def test_anomaly_baseline_uses_previous_seven_rows_regardless_of_date_gaps(spark):
    cases = {
        "drop": ([0.5, 0.5, 0.1], [2]),
        "small move": ([0.5, 0.6], []),
        "exactly 30%": ([10.0, 13.0], []),
        "30% but for rounding": ([1.0, 1.3], []),
        "zero baseline": ([0.0, 0.0, 0.25], [2]),
        "nulls are not averaged": ([None, 0.5, None, 1.0], [3]),
        "nulls use up the frame": ([0.5, *[None] * 7, 1.0], []),
        "spike leaves the frame": ([8.0, *[1.0] * 8], range(1, 8)),
    }
    rows = [
        (name, day(n * n), rate)
        for name, (rates, _) in cases.items()
        for n, rate in enumerate(rates)
    ]
    funnel = spark.createDataFrame(
        rows, "name string, event_date date, add_to_purchase_rate double"
    )
    anomalies = flag_anomalies(funnel, segment=["name"]).select("name", "event_date")
    assert_rows_equal(
        anomalies,
        [
            (name, day(n * n))
            for name, (_, anomaly_indices) in cases.items()
            for n in anomaly_indices
        ],
    )

    high_threshold_anomalies = flag_anomalies(
        funnel, baseline_rows=1, threshold=0.85, segment=["name"]
    ).select("name")
    assert_rows_equal(
        high_threshold_anomalies, [("zero baseline",), ("spike leaves the frame",)]
    )


@pytest.mark.parametrize(("shortfall", "alerts"), [(0, 0), (1, 1)])
def test_drop_alert_threshold_is_exact_for_large_counts(spark, shortfall, alerts):
    counts = [(day(0), 10**12, 10**12), (day(7), 10**12, 7 * 10**11 - shortfall)]
    schema = "category string, device string, referrer string, event_date date, adds long, purchases long"
    funnel = spark.createDataFrame(
        [("books", "mobile", None, *row) for row in counts], schema
    )
    assert drop_alerts(funnel).count() == 3 * alerts


def test_hour_without_events_is_flagged_as_traffic_drop(spark):
    events = [
        Event(event_ts=at(days=n, hours=12))
        for n in (0, 1, 2, 3, 4, 5, 6, 8)
        for _ in range(10)
    ]
    assert_rows_equal(
        traffic_anomalies(make_dataframe(spark, events)),
        [(at(days=7, hours=12), 0, 10, 0, "drop")],
    )
