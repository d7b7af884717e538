"""Tests for model output rows, accuracy on held-out data, and the absence of data leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickloom.models import baselines, propensity
from clickloom.models.effects import fit_additive, fit_log_odds
from clickloom.models.recommendations import recommend_products
from clickloom.models.segments import shopper_segments
from clickloom.models.touch_effects import (
    TouchModel,
    journey_exposures,
    learned_attribution,
)
from clickloom.operators.funnel import daily_funnel
from clickloom.plans import models
from clickloom.plans.shared_sql import SESSIONS_CTE, funnel_cte
from clickloom.sources.tables import read_events, read_orders
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.shops import Event, CatalogEntry, Order, at, day, make_dataframe

CUTOFF = date(2024, 3, 11)


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_learnable(data_dir, large_sample_dir):
    """Return whether the dataset has learnable signal. Only the sample does; the edge-case tables are random."""
    return data_dir == large_sample_dir


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_session_purchase_propensity(spark, data_dir, is_learnable):
    result = models.session_purchase_propensity(spark, data_dir)
    sql = f"""WITH {SESSIONS_CTE} SELECT user_id, session_start, purchases > 0 AS purchased
              FROM sessions WHERE session_start >= '2024-03-11'"""
    assert_matches_sql(result.drop("score"), sql, data_dir)
    pdf = result.toPandas()
    assert pdf.score.between(0, 1).all()
    if is_learnable:
        assert compute_roc_auc(pdf.purchased, pdf.score) >= 0.70
        assert pdf.score.mean() == pytest.approx(pdf.purchased.mean(), abs=0.05)


def test_repeat_order_prediction(spark, data_dir, is_learnable):
    result = models.repeat_order_prediction(spark, data_dir)
    sql = """SELECT user_id, count(*) FILTER (order_ts < '2024-03-04') AS prior_orders,
                    bool_or(order_ts >= '2024-03-04' AND order_ts < '2024-04-01') AS reordered
             FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id HAVING prior_orders > 0"""
    assert_matches_sql(result.drop("score"), sql, data_dir)
    pdf = result.toPandas()
    assert pdf.score.between(0, 1).all()
    if is_learnable:
        assert compute_roc_auc(pdf.reordered, pdf.score) >= 0.70


def test_recommendations(spark, data_dir, is_learnable):
    with connect_duckdb(data_dir) as conn:
        interactions = conn.sql(
            """SELECT DISTINCT user_id, product_id, event_ts < '2024-03-11' AS earlier FROM shop_events
               WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
                 AND event_type IN ('view', 'add_to_cart', 'purchase')"""
        ).df()
    seen, held_out = (
        pdf.groupby("user_id").product_id.agg(set)
        for pdf in (
            interactions[interactions.earlier],
            interactions[~interactions.earlier],
        )
    )
    user_counts = interactions[interactions.earlier].product_id.value_counts().to_dict()
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))

    pdf = models.product_recommendations(spark, data_dir).toPandas()
    recs_by_user = pdf.sort_values("rec_rank").groupby("user_id").agg(list)
    assert set(recs_by_user.index) == {
        user for user, products in seen.items() if len(products) < len(popular)
    }
    hits = baseline_hits = 0
    for user, ranks, products, scores in recs_by_user.itertuples():
        baseline = [
            product
            for product in popular[: len(seen[user]) + 10]
            if product not in seen[user]
        ][:10]
        assert ranks == list(range(1, len(baseline) + 1)) and len(set(products)) == len(
            baseline
        )
        assert all(
            product in user_counts and product not in seen[user] for product in products
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += not held_out.get(user, set()).isdisjoint(products)
        baseline_hits += not held_out.get(user, set()).isdisjoint(baseline)
    if is_learnable:
        assert hits > 1.25 * baseline_hits


def test_shopper_segments(spark, data_dir, is_learnable):
    result = models.shopper_segments(spark, data_dir)
    sql = f"""WITH {SESSIONS_CTE}
              SELECT user_id, count(*) AS sessions, CAST(sum(COLUMNS('views|adds|purchases')) AS BIGINT)
              FROM sessions GROUP BY user_id"""
    assert_matches_sql(result.drop("segment"), sql, data_dir)
    pdf = result.toPandas()
    features = np.log1p(pdf[["sessions", "views", "adds", "purchases"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    if is_learnable:
        assert (
            distances[pdf.index, pdf.segment].sum()
            <= 0.25 * (features.to_numpy() ** 2).sum()
        )


@pytest.mark.parametrize("kinds", [1, 2])
def test_segmentation_with_fewer_distinct_profiles_than_segments(spark, kinds):
    events = [Event(user) for user in range(6) for _ in range(1 + user % kinds)]
    segments = shopper_segments(make_dataframe(spark, events)).select(
        "user_id", "segment"
    )
    assert_rows_equal(segments, [(user, user % kinds) for user in range(6)])


def test_category_demand_forecast(spark, data_dir, is_learnable):
    result = models.category_demand_forecast(spark, data_dir)
    sql = """WITH sold AS (
                 SELECT category, CAST(event_ts AS DATE) AS day,
                        DATE '2024-03-18' + CAST(unnest(range(14)) AS INTEGER) AS forecast_date
                 FROM shop_events JOIN (SELECT DISTINCT product_id, category FROM shop_catalog) USING (product_id)
                 WHERE event_type = 'purchase')
             SELECT category, forecast_date, count(*) FILTER (day = forecast_date) AS actual,
                    count(*) FILTER (day BETWEEN '2024-02-19' AND '2024-03-17') / 28 AS baseline
             FROM sold GROUP BY category, forecast_date HAVING min(day) < '2024-03-18'"""
    assert_matches_sql(result.drop("forecast"), sql, data_dir)
    pdf = result.toPandas()
    assert (pdf.forecast >= 0).all() and np.isfinite(pdf.forecast).all()
    if is_learnable:
        assert (pdf.forecast - pdf.actual).abs().sum() < 0.95 * (
            pdf.baseline - pdf.actual
        ).abs().sum()


def test_forecast_covers_full_horizon_with_one_day_of_history(spark):
    events = make_dataframe(spark, [Event(event_type="purchase")])
    assert (
        baselines.category_demand_forecast(
            events, make_dataframe(spark, [CatalogEntry()]), day(1)
        ).count()
        == 14
    )


def test_expected_conversion(spark, data_dir, is_learnable):
    result = models.expected_conversion_model(spark, data_dir)
    sql = f"""WITH {funnel_cte()} SELECT category, device, referrer, event_date, adds, purchases
              FROM funnel WHERE event_date >= '2024-03-11' AND adds > 0"""
    assert_matches_sql(result.drop("expected_rate"), sql, data_dir)
    pdf = result.toPandas()
    assert (pdf.expected_rate >= 0).all() and np.isfinite(pdf.expected_rate).all()
    if is_learnable:
        train_cte = funnel_cte("event_ts < '2024-03-11'")
        with connect_duckdb(data_dir) as conn:
            [(base_rate,)] = conn.sql(
                f"WITH {train_cte} SELECT sum(purchases) / sum(adds) FROM funnel"
            ).fetchall()
        actual = pdf.purchases / pdf.adds
        errors = [
            (pdf.adds * (actual - rate) ** 2).sum()
            for rate in (pdf.expected_rate, base_rate)
        ]
        assert errors[0] <= 0.95 * errors[1]


def test_effect_shrinks_by_half_when_weight_equals_prior_weight(spark):
    df = spark.createDataFrame(
        [("a", 0.2, 5e5), ("a", 0.4, 5e5), ("b", 0.9, 50.0)],
        "x string, y double, w double",
    )
    model = fit_additive(df, ["x"], F.col("y"), F.col("w"), prior_weight=50)
    assert (model.base, dict(model.tables["x"].collect())["b"]) == pytest.approx(
        (0.3, 0.3), abs=0.001
    )


def make_high_cardinality_referrer_data():
    """Yield (user, referrer, bought) for 40 referrers with disjoint users. Only the rarest has high conversion."""
    for user in range(3960):
        referrer_index, user_index = divmod(user, 100)
        yield user, f"site{referrer_index}", user_index % 10 < (
            9 if referrer_index == 39 else 1
        )


def test_rarest_value_of_high_cardinality_feature_gets_own_effect(spark):
    df = spark.createDataFrame(
        list(make_high_cardinality_referrer_data()),
        "user long, referrer string, bought boolean",
    )
    additive = fit_additive(
        df, ["referrer"], F.col("bought").cast("double"), F.lit(1), prior_weight=10
    )
    for model in (additive, fit_log_odds(df, ["referrer"], F.col("bought"))):
        effects = dict(model.tables["referrer"].collect())
        assert effects.pop("site39") > 0.5 and max(effects.values()) < 0


def test_learned_attribution_distinguishes_high_cardinality_referrers(spark):
    events = make_dataframe(
        spark,
        [
            Event(user, referrer=referrer)
            for user, referrer, _ in make_high_cardinality_referrer_data()
        ],
    )
    orders = make_dataframe(
        spark,
        [
            Order(user, user)
            for user, _, bought in make_high_cardinality_referrer_data()
            if bought
        ],
    )
    effects = {
        row.referrer: row.effect
        for row in learned_attribution(events, orders).collect()
    }
    assert effects.pop("site39") > max(effects.values()) + 2


def test_recommendations_do_not_depend_on_tuning_settings(
    spark, splitting_spark, sample_dir
):
    assert_rows_equal(
        *[
            models.product_recommendations(session, sample_dir)
            for session in (spark, splitting_spark)
        ]
    )


def test_old_purchase_contributes_to_forecast(spark):
    events = [
        Event(1, at(), "purchase", 2),
        *[Event(1, at(days=days), "purchase") for days in range(200)],
    ]
    catalog = make_dataframe(spark, [CatalogEntry(1), CatalogEntry(2, "toys")])
    forecasts = baselines.category_demand_forecast(
        make_dataframe(spark, events), catalog, day(200)
    ).where("category = 'toys'")
    assert (
        all(0 < row.forecast < 0.01 for row in forecasts.collect())
        and forecasts.count() == 14
    )


def repeat_order_scores(events, orders, catalog):
    return propensity.repeat_order_prediction(
        events, orders, CUTOFF, horizon_days=4
    ).drop("reordered")


def recommendations(events, orders, catalog):
    return recommend_products(events, CUTOFF)


def demand_forecasts(events, orders, catalog):
    return baselines.category_demand_forecast(events, catalog, CUTOFF).drop("actual")


def expected_rates(events, orders, catalog):
    return baselines.expected_conversion(daily_funnel(events, catalog), CUTOFF).drop(
        "purchases"
    )


@pytest.mark.parametrize(
    "predict", [repeat_order_scores, recommendations, demand_forecasts, expected_rates]
)
def test_future_outcomes_do_not_leak_into_predictions(spark, awkward, predict):
    events = make_dataframe(spark, awkward.shop_events)
    orders = make_dataframe(spark, awkward.shop_orders)
    catalog = make_dataframe(spark, awkward.shop_catalog)
    is_future_purchase = (F.col("event_type") == "purchase") & (
        F.col("event_ts") >= CUTOFF
    )
    without_future = predict(
        events.where(~is_future_purchase.eqNullSafe(True)),
        orders.where(F.col("order_ts") < CUTOFF),
        catalog,
    )
    assert_rows_equal(without_future, predict(events, orders, catalog))


def test_later_session_events_do_not_leak_into_score(spark, awkward):
    pre_cutoff_start = Event(50, at(days=69, hours=23.9))
    post_cutoff_start = Event(51, at(days=75))
    purchases = [
        Event(50, at(days=70, minutes=1), "purchase"),
        Event(51, at(days=75, seconds=0.001), "purchase"),
    ]

    def score_session(extra_events):
        result = propensity.session_purchase_propensity(
            make_dataframe(spark, awkward.shop_events + extra_events), CUTOFF
        )
        return result.where("user_id = 51").first()

    unconverted = score_session([pre_cutoff_start, post_cutoff_start])
    converted = score_session([pre_cutoff_start, post_cutoff_start, *purchases])
    assert day(70) == CUTOFF and converted.purchased and not unconverted.purchased
    assert converted.score == pytest.approx(unconverted.score, rel=1e-6)


def test_learned_attribution_credits_predictive_referrer_over_last_touch(spark):
    rng = random.Random(5)
    events = [Event(None), Event(-1, None), Event(-2, referrer=None)]
    orders = [Order(user_id=-3)]
    for user in range(1500):
        has_mail_touch = rng.random() < 0.5
        events += [Event(user, at(hours=23), referrer="mail")] * has_mail_touch
        events += [Event(user, at(hours=25), referrer=rng.choice(["ads", "search"]))]
        if rng.random() < (0.7 if has_mail_touch else 0.05):
            orders.append(Order(user, user, at(hours=26)))
            events.append(Event(user, at(hours=27), referrer="receipt"))
    rows = learned_attribution(
        make_dataframe(spark, events), make_dataframe(spark, orders)
    ).collect()
    assert [
        (row.credited_orders, row.credited_revenue)
        for row in rows
        if not row.attributed
    ] == [(1, 10)]
    report = {row.referrer: row for row in rows if row.attributed}
    revenue = 10.0 * (len(orders) - 1)
    assert set(report) == {"mail", "ads", "search", None}
    assert sum(row.credited_revenue for row in report.values()) == pytest.approx(
        revenue
    )
    assert report["mail"].credited_revenue > 0.7 * revenue


def test_touch_model_generalizes_to_held_out_users(spark, large_sample_dir):
    exposures = journey_exposures(
        read_events(spark, large_sample_dir), read_orders(spark, large_sample_dir)
    )
    is_held_out = F.pmod(F.hash("user_id"), F.lit(4)) == 0
    scored = TouchModel.fit(exposures.where(~is_held_out)).score(
        exposures.where(is_held_out)
    )
    journeys = scored.dropDuplicates(["user_id", "derived_session_id"]).toPandas()
    assert compute_roc_auc(journeys.orders > 0, journeys.chance) >= 0.6
    assert journeys.chance.mean() == pytest.approx(
        (journeys.orders > 0).mean(), abs=0.03
    )
