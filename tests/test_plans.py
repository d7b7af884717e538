"""Run every built-in query on sample and edge-case tables, and compare it with its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clickloom.plans import available_plans, get_plan_sql
from tests.compare import assert_matches_sql

PLANS = available_plans()

# Queries that have both reference SQL and an alternative plan for skewed keys.
SPLITTING = [
    "abandoned_carts",
    "assisted_conversions",
    "attribution_lookback_sweep",
    "attribution_restatements",
    "attribution_rule_comparison",
    "attribution_touches",
    "conversion_paths",
    "event_transitions",
    "first_touch_attribution",
    "frequent_baskets",
    "last_non_direct_attribution",
    "last_touch_attribution",
    "multi_touch_attribution",
    "product_revenue",
    "products_bought_together",
    "purchase_order_reconciliation",
    "referrer_revenue_daily",
    "top_session_paths",
]

CASES = [
    (name, scenario) for scenario in ("sample", "awkward", "empty") for name in PLANS
]
CASES += [(name, "splitting") for name in SPLITTING]

# The hourly traffic SQL generates a row per hour from the first event to the last, too many for a 10,000-year range.
CASES += [(name, "placeholder") for name in PLANS if name != "hourly_traffic_anomalies"]


def check(name, session, data_dir) -> int:
    plan = PLANS[name]
    result = plan(session, data_dir)
    sql = get_plan_sql(plan)
    return (
        len(result.collect())
        if sql is None
        else assert_matches_sql(result, sql, data_dir)
    )


@pytest.fixture(scope="module")
def checks(
    request, spark, splitting_spark, sample_dir, awkward_dir, placeholder_dir, empty_dir
):
    """Yield a future per selected case. Cases run concurrently, as one query this small cannot saturate the cores."""
    non_utc_spark = spark.newSession()
    non_utc_spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    scenarios = {
        "sample": (spark, sample_dir),
        "awkward": (non_utc_spark, awkward_dir),
        "placeholder": (non_utc_spark, placeholder_dir),
        "empty": (spark, empty_dir),
        "splitting": (splitting_spark, awkward_dir),
    }
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, scenario): pool.submit(check, name, *scenarios[scenario])
        for name, scenario in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    row_count = checks[case].result()
    assert row_count > 0 or case[1] in ("placeholder", "empty")


def test_every_query_has_docstring_and_readme_entry():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [
        name
        for name, plan in PLANS.items()
        if not plan.__doc__ or f"- `{name}`: " not in readme
    ] == []
