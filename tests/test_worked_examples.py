"""Small test cases with hand-computed results, covering ties, nulls and boundary conditions."""

import pytest
from pyspark.sql import functions as F

from clickloom.operators import paths
from clickloom.plans import available_plans
from tests.compare import assert_rows_equal
from tests.shops import Event, CatalogEntry, Order, ShopDataset, at, day, make_dataframe


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(plan_name, events=(), orders=(), catalog=(CatalogEntry(),)):
        dataset = ShopDataset(list(events), list(orders), list(catalog))
        return available_plans()[plan_name](
            spark, dataset.write(tmp_path_factory.mktemp("shop"))
        )

    return run_query


# Touchpoints for an order at hour 30: one just before the lookback window, three tied at the window start, one with
# an excluded event type, one at the order timestamp and one just after it.
JOURNEY = [
    Event(1, at(hours=6, microseconds=-1), referrer="early"),
    Event(1, at(hours=6), referrer=None),
    Event(1, at(hours=6), referrer="ads"),
    Event(1, at(hours=6), referrer="mail", device="tablet"),
    Event(1, at(hours=20), "direct", referrer="typed"),
    Event(1, at(hours=30), referrer="direct"),
    Event(1, at(hours=30, microseconds=1), referrer="late"),
]
ORDERS = [Order(1, 1, at(hours=30)), Order(2, 2, at(hours=30)), Order(3, None, None)]


def test_first_touch_breaks_ties_at_lookback_boundary_by_max_referrer(run):
    attributed_df = run("first_touch_attribution", JOURNEY, ORDERS)
    assert_rows_equal(
        attributed_df.select("order_id", "referrer", "device", "touch_ts"),
        [(1, "mail", "tablet", at(hours=6))],
    )
    comparison_df = run("attribution_rule_comparison", JOURNEY, ORDERS)
    expected = [
        (None, 0.0, 4.0),
        ("ads", 0.0, 1.0),
        ("mail", 10.0, 1.0),
        ("direct", 0.0, 4.0),
    ]
    assert_rows_equal(
        comparison_df.select("referrer", "first_touch_revenue", "position_revenue"),
        expected,
    )


def test_rule_comparison_matches_first_touch_attribution(spark, awkward_dir):
    plans = available_plans()
    attributed_df = (
        plans["first_touch_attribution"](spark, awkward_dir)
        .groupBy("referrer")
        .agg(F.sum("total_amount"))
    )
    comparison_df = plans["attribution_rule_comparison"](spark, awkward_dir).select(
        "referrer", "first_touch_revenue"
    )
    assert_rows_equal(
        *[
            [row for row in report_df.collect() if row[1]]
            for report_df in (comparison_df, attributed_df)
        ]
    )


def test_last_non_direct_attribution_uses_direct_only_as_fallback(run):
    attributed_df = run("last_non_direct_attribution", JOURNEY, ORDERS).select(
        "order_id", "referrer", "touch_ts"
    )
    assert_rows_equal(
        attributed_df,
        [(1, "typed", at(hours=20)), (2, "direct", None), (3, "direct", None)],
    )


def test_touches_are_ranked_by_time_then_referrer(run):
    touches_df = run("attribution_touches", JOURNEY, ORDERS).select(
        "order_id", "touch_rank", "referrer"
    )
    assert_rows_equal(
        touches_df, [(1, 1, "direct"), (1, 2, "mail"), (1, 3, "ads"), (1, 4, None)]
    )


def test_event_without_catalog_match_extends_session_but_is_not_counted(run):
    events = [
        Event(1, at()),
        Event(1, at(minutes=30), product_id=99),
        Event(1, at(minutes=60, seconds=0.9), "add_to_cart"),
        Event(1, at(minutes=90, seconds=1), "purchase"),
        Event(2, at()),
    ]
    counts_df = run(
        "session_stage_counts", events, catalog=[CatalogEntry(), CatalogEntry()]
    )
    assert_rows_equal(
        counts_df.select("derived_session_id", "views", "adds", "purchases"),
        [(1, 4, 2, 0), (2, 0, 0, 2)],
    )


def test_cube_distinguishes_subtotals_from_nulls_and_counts_distinct_users(run):
    cube_df = run(
        "funnel_cube",
        [Event(1), Event(1, device=None), Event(None, device=None), Event(None)],
    )
    by_device_df = cube_df.filter("rolled_up IN (11, 15)").select(
        "rolled_up", "device", "views", "users"
    )
    assert_rows_equal(
        by_device_df, [(11, "mobile", 2, 1), (11, None, 2, 1), (15, None, 4, 1)]
    )


def test_product_revenue_deduplicates_corrected_orders_and_reports_unallocated_revenue(
    run,
):
    events = [
        Event(1, at(), "purchase", 1),
        Event(1, at(minutes=5), "purchase", 2),
        Event(3, at(), "purchase", 2),
    ]
    orders = [
        Order(1),
        Order(1, total_amount=8.0, load_date=day(1)),
        Order(2, 2, total_amount=3.0),
        Order(None, 2),
    ]
    revenue_df = run(
        "product_revenue",
        events,
        orders,
        [CatalogEntry(1, price=1.0), CatalogEntry(2, price=3.0)],
    )
    assert_rows_equal(revenue_df, [(1, 1, 1, 2.0), (2, 2, 1, 6.0), (None, 0, 0, 13.0)])


def test_clean_funnel_counts_multi_category_product_once(run):
    funnel_df = run(
        "clean_daily_funnel",
        [Event(), Event()],
        catalog=[CatalogEntry(), CatalogEntry(1, "toys"), CatalogEntry(1, None)],
    )
    assert_rows_equal(funnel_df.select("category", "views"), [("toys", 1)])


def test_profiles_break_ties_by_max_value_and_reflect_reassigned_orders(run):
    events = [
        Event(1, at(), referrer=None, device="tablet"),
        Event(1, at(hours=1), "search", referrer="ads", device=None),
        Event(1, at(hours=1), referrer="mail"),
        Event(1, None, device="mobile"),
    ]
    orders = [
        Order(1, 1),
        Order(1, 2, at(days=2), 0.125, day(2)),
        Order(2, 1, at(days=1), None),
        Order(None, 1),
    ]
    profiles_df = run(
        "customer_profiles",
        events,
        orders,
        [CatalogEntry(), CatalogEntry(), CatalogEntry(1, "toys")],
    )
    expected = [
        (1, at(), at(days=1), 2, "mail", "tablet", "toys", 1, 0),
        (2, at(days=2), at(days=2), 0, None, None, None, 1, 13),
    ]
    assert_rows_equal(profiles_df, expected)


def test_cross_session_funnel_requires_ordered_steps_within_seven_days(run):
    steps_by_user = {
        1: [(0, "view"), (0, "add_to_cart"), (168, "purchase")],
        2: [(0, "view"), (100, "view"), (101, "add_to_cart"), (169, "purchase")],
        3: [(0, "add_to_cart"), (1, "view"), (2, "purchase")],
        4: [(0, "view"), (1, "add_to_cart"), (1, "purchase")],
        None: [(0, "view")],
    }
    events = [
        Event(user_id, at(hours=hours), event_type)
        for user_id, steps in steps_by_user.items()
        for hours, event_type in steps
    ]
    funnel_df = run(
        "cross_session_funnel",
        events * 2,
        catalog=[CatalogEntry(), CatalogEntry(), CatalogEntry(1, None)],
    )
    assert_rows_equal(
        funnel_df, [(category, 4, 3, 2, 169 * 3600 / 2) for category in ("books", None)]
    )


def test_anomaly_episode_spans_missing_days_but_ends_on_day_without_cart_adds(run):
    events = [Event(1, at(days=6))]
    for day_offset, purchase_count in {0: 4, 1: 2, 5: 1, 7: 0, 8: 4}.items():
        events += [Event(1, at(days=day_offset), "add_to_cart")] * 4 + [
            Event(1, at(days=day_offset), "purchase")
        ] * purchase_count
    episodes_df = run("anomaly_episodes", events).drop("category", "device", "referrer")
    expected_drops = [
        (day(1), day(5), "drop", 2, 0.5),
        (day(7), day(7), "drop", 1, 1.75 / 3),
    ]
    assert_rows_equal(
        episodes_df, [*expected_drops, (day(8), day(8), "rise", 1, 1 - 1.75 / 4)]
    )


def test_rfm_assigns_equal_scores_to_tied_customers(run):
    orders = [
        Order(1, 1, total_amount=99.0),
        Order(1, 1, total_amount=None, load_date=day(1)),
        Order(None, 1),
    ]
    orders += [
        Order(2, 2, at(hours=23), 0.125),
        Order(3, 3, at(days=2), -1.0),
        Order(4, 3, at(), 0.5),
    ]
    expected = [(1, 2, 1, 0, 1, 1, 2), (2, 2, 1, 13, 1, 1, 4), (3, 0, 2, -50, 4, 4, 1)]
    assert_rows_equal(run("customer_rfm", orders=orders), expected)


def test_cohorts_follow_calendar_weeks(run):
    events = [
        Event(1, at(days=7, seconds=-1)),
        Event(1, at(days=7)),
        Event(3, at(days=7)),
        Event(None),
        Event(4, None),
    ]
    orders = [Order(1, 2), Order(1, 2), Order(2, 2, at(days=21), -4.0)]
    first_cohort_weeks = [
        (0, 2, 2, 1, 1.0, 20.0, 10.0),
        (1, 2, 1, 0, 0.5, 0.0, 10.0),
        (3, 2, 1, 1, 0.5, -4.0, 8.0),
    ]
    expected = [
        *[(day(0), *week) for week in first_cohort_weeks],
        (day(7), 0, 1, 1, 0, 1.0, 0.0, 0.0),
    ]
    assert_rows_equal(run("cohort_retention", events, orders), expected)


def test_repeat_order_curve_right_censors_recent_customers(run):
    order_days_by_user = {1: [0, 0, 2, 3], 2: [0, 10], 3: [0], 4: [8]}
    orders = [
        Order(None, user_id, at(days=offset))
        for user_id, day_offsets in order_days_by_user.items()
        for offset in day_offsets
    ]
    assert_rows_equal(
        run("repeat_order_curve", orders=orders), [(2, 4, 1, 0.25), (10, 2, 1, 0.625)]
    )


@pytest.mark.parametrize(
    ("opening", "is_built"), [("add_to_cart", True), ("view", False)]
)
def test_crawler_path_is_built_only_if_it_wins_tiebreak(
    splitting_spark, monkeypatch, opening, is_built
):
    original_count_paths = paths._count_paths
    step_counts = []

    def count_paths_spy(steps_df):
        step_counts.append(steps_df.count())
        return original_count_paths(steps_df)

    monkeypatch.setattr(paths, "_count_paths", count_paths_spy)
    crawler_events = [
        Event(2, at(seconds=step), event_type)
        for step, event_type in enumerate([opening, "search"] * 20)
    ]
    [top_row] = paths.top_session_paths(
        make_dataframe(splitting_spark, [Event(), *crawler_events]), limit=1
    ).collect()
    assert step_counts == [1, 40 * is_built] and (top_row.path != "view") == is_built
