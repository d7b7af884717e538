"""Compare sketch-based estimates with exact results."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickloom.operators.sketches import find_heavy_hitter_products
from clickloom.operators.sketches import estimate_referrer_overlap
from clickloom.plans import estimates
from tests.compare import connect_duckdb


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql) -> dict:
    """Run a query in DuckDB and return its last column, keyed by a tuple of the other columns."""
    with connect_duckdb(data_dir) as conn:
        return {row[:-1]: row[-1] for row in conn.sql(sql).fetchall()}


def test_funnel_users(spark, data_dir):
    user_counts = query_exact_values(
        data_dir,
        """SELECT category, event_type, CAST(date_trunc('week', event_ts) AS DATE) AS week, count(DISTINCT user_id)
           FROM shop_events JOIN shop_catalog USING (product_id)
           WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'purchase')
           GROUP BY category, event_type, ROLLUP (week)""",
    )
    rows = estimates.approx_funnel_users(spark, data_dir).collect()
    assert len(rows) == len(user_counts)
    assert {row[:-1]: row[-1] for row in rows} == pytest.approx(
        user_counts, rel=0.05, abs=2
    )


def test_order_value_quantiles(spark, data_dir):
    amounts = query_exact_values(
        data_dir,
        """SELECT CAST(date_trunc('week', order_ts) AS DATE) AS week, list(total_amount) FROM shop_orders
           WHERE order_ts IS NOT NULL AND total_amount IS NOT NULL GROUP BY ROLLUP (week)""",
    )
    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(amounts)
    for week, percentile, order_count, estimate in rows:
        values = amounts[week,]
        assert order_count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= order_count * (percentile + 0.5) / 100
        )
        assert (
            sum(value <= estimate for value in values)
            >= order_count * (percentile - 0.5) / 100
        )


def assert_heavy_hitter_products(rows, counts):
    totals = Counter()
    for (stage, _), count in counts.items():
        totals[stage] += count
    reported_keys = {(row.stage, row.product_id) for row in rows}
    assert len(reported_keys) == len(rows)
    assert reported_keys >= {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    }
    for stage, product, stage_events, estimate in rows:
        assert stage_events == totals[stage]
        assert counts[stage, product] >= 0.001 * stage_events
        assert abs(estimate - counts[stage, product]) <= 0.0005 * stage_events


def test_heavy_hitter_products(spark, data_dir):
    counts = query_exact_values(
        data_dir,
        """SELECT event_type, product_id, count(*) FROM shop_events
           WHERE event_type IN ('view', 'add_to_cart', 'purchase') AND product_id IS NOT NULL GROUP BY ALL""",
    )
    assert_heavy_hitter_products(
        estimates.approx_heavy_products(spark, data_dir).collect(), counts
    )


def test_heavy_hitter_products_when_cardinality_exceeds_sketch_capacity(spark):
    product = F.floor(F.pow(F.lit(1e9), F.rand(seed=1))).alias("product_id")
    events = spark.range(0, 300_000, numPartitions=3).select(
        F.lit("view").alias("event_type"), product
    )
    counts = {
        row[:2]: row[2]
        for row in events.groupBy("event_type", "product_id").count().collect()
    }
    assert len(counts) > 100_000
    assert_heavy_hitter_products(find_heavy_hitter_products(events).collect(), counts)


def test_referrer_overlap(spark, data_dir):
    audiences = query_exact_values(
        data_dir,
        """SELECT referrer, list(DISTINCT user_id) FROM shop_events
           WHERE user_id IS NOT NULL AND referrer IS NOT NULL GROUP BY referrer""",
    )
    audiences = {referrer: set(users) for (referrer,), users in audiences.items()}
    rows = estimates.approx_referrer_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for referrer_a, referrer_b, union, intersection in rows:
        exact_union = len(audiences[referrer_a] | audiences[referrer_b])
        tolerance = max(0.05 * exact_union, 2)
        assert abs(union - exact_union) <= tolerance
        assert (
            abs(intersection - len(audiences[referrer_a] & audiences[referrer_b]))
            <= tolerance
        )
        assert 0 <= intersection <= union


def test_referrers_in_different_blocks_are_paired_once(spark):
    events = spark.range(300).selectExpr(
        "id % 2 AS user_id", "CAST(id DIV 2 AS STRING) AS referrer"
    )
    expected = [(*pair, 2, 2) for pair in combinations(sorted(map(str, range(150))), 2)]
    assert sorted(map(tuple, estimate_referrer_overlap(events).collect())) == expected
