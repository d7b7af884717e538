from datetime import UTC, datetime, timedelta, timezone

import pytest

from clickloom.operators import kpis
from clickloom.operators.products import (
    orders_as_sales,
    filter_product_purchases,
    top_products,
)
from tests.compare import assert_rows_equal
from tests.shops import Event, CatalogEntry, Order, make_dataframe


def test_average_order_value_counts_orders_with_null_amount(spark):
    orders = make_dataframe(
        spark, [Order(total_amount=amount) for amount in (10.0, 20.0, None, 30.0)]
    )
    assert_rows_equal(
        kpis.compute_overall_kpis(make_dataframe(spark, [Event()] * 8), orders),
        [(8, 4, 60.0, 15.0, 0.5)],
    )


def test_kpis_handle_empty_input(spark):
    assert_rows_equal(
        kpis.compute_overall_kpis(
            make_dataframe(spark, [], Event), make_dataframe(spark, [], Order)
        ),
        [(0, 0, None, None, None)],
    )


@pytest.mark.parametrize(
    ("amounts", "revenue"),
    [
        ([0.1] * 10, 1.0),
        ([0.1, 0.2, -0.3], 0.0),
        ([1e300, 1e300], 2e300),
        ([1e-9, 1e-9], 2e-9),
    ],
)
def test_revenue_is_exact_for_cents_and_preserves_extreme_amounts(
    spark, amounts, revenue
):
    orders = make_dataframe(spark, [Order(total_amount=amount) for amount in amounts])
    assert kpis.total_revenue(orders).first().total_revenue == revenue


def test_snapshot_timestamp_is_utc(spark):
    tables = make_dataframe(spark, [Event()]), make_dataframe(spark, [Order()])
    snapshot = kpis.kpi_snapshot(
        *tables, datetime(2024, 4, 8, 2, tzinfo=timezone(timedelta(hours=2)))
    ).first()
    assert (snapshot.run_id, snapshot.run_timestamp) == (
        "2024-04-08T00:00:00Z",
        datetime(2024, 4, 8),
    )
    default_run_ts = (
        kpis.kpi_snapshot(*tables).first().run_timestamp.replace(tzinfo=UTC)
    )
    assert abs(datetime.now(UTC) - default_run_ts) < timedelta(minutes=5)


def test_top_products_ranks_by_sales_and_keeps_products_missing_from_catalog(spark):
    events = make_dataframe(
        spark,
        [
            Event(event_type="purchase", product_id=product_id)
            for product_id in (99, 2, 2, 1, None)
        ],
    )
    ranking = top_products(
        filter_product_purchases(events),
        make_dataframe(
            spark, [CatalogEntry(1), CatalogEntry(2, "toys"), CatalogEntry(3)]
        ),
    )
    assert ranking.collect() == [
        (2, "acme", "toys", 5.0, 2),
        (1, "acme", "books", 5.0, 1),
        (99, None, None, None, 1),
    ]


def test_orders_as_sales_assigns_all_orders_to_one_product(spark):
    ranking = top_products(
        orders_as_sales(make_dataframe(spark, [Order()] * 4), 2),
        make_dataframe(spark, [CatalogEntry(1), CatalogEntry(2)]),
    )
    assert_rows_equal(ranking, [(2, "acme", "books", 5.0, 4)])
