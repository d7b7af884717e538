"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from clickloom import scratch
from clickloom.functions.clock import SECOND, timestamp_literal
from clickloom.functions.frames import join_null_safe
from clickloom.operators import funnel
from clickloom.operators.attribution import last_touch
from clickloom.operators.funnel import daily_funnel
from clickloom.operators.graphs import pagerank
from clickloom.operators.identity import backfill_anonymous
from clickloom.operators.journeys import journey_touches
from clickloom.operators.quality import clean_events, detect_bot_users
from clickloom.operators.sessions import sessionize
from clickloom.plans import available_plans
from tests.compare import assert_rows_equal
from tests.shops import Event, CatalogEntry, at, make_dataframe


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "shuffles", "unread"),
    [
        ("daily_funnel", 2, ["user_id", "session_id", "brand", "price"]),
        ("conversion_anomalies", 3, ["user_id", "session_id"]),
        ("last_touch_attribution", 2, ["product_id", "session_id", "device"]),
        ("kpi_snapshot", 1, ["user_id", "event_ts", "order_ts"]),
        ("enrich_events", 0, ["load_date"]),
        ("load_events", 0, []),
    ],
)
def test_core_queries_limit_shuffles_prune_columns_and_avoid_python_udfs(
    spark, sample_dir, name, shuffles, unread
):
    plan = get_executed_plan(available_plans()[name](spark, sample_dir))
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
    assert not [column for column in unread if f"{column}#" in plan]


def test_touches_are_ranked_without_materializing_pairs(spark, sample_dir):
    touches = available_plans()["attribution_touches"](spark, sample_dir)
    assert {path.rpartition("/")[2] for path in touches.inputFiles()} == {
        "shop_events.parquet",
        "shop_orders.parquet",
    }


def test_session_summary_assigns_session_ids_once(spark, sample_dir):
    plan = get_executed_plan(available_plans()["session_summary"](spark, sample_dir))
    assert (
        "Window" not in plan
        and len(re.findall(r"FileScan parquet \[[^\]]*event_ts", plan)) == 1
    )


def test_load_events_splits_each_line_once(spark, sample_dir):
    assert (
        get_executed_plan(available_plans()["load_events"](spark, sample_dir)).count(
            "split(line_text"
        )
        == 1
    )


@pytest.mark.parametrize("tasks_per_core", [2, 5])
def test_funnel_cube_partition_count_scales_with_users(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(funnel, "_CUBE_ROWS_PER_TASK", 10)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    num_users = 10 * num_tasks
    cube = funnel.funnel_cube(
        make_dataframe(spark, [Event(user) for user in range(num_users)] * 2),
        make_dataframe(spark, [CatalogEntry()]),
    )
    assert re.search(
        rf"lot#\d+, {num_tasks}\), REPARTITION_BY_NUM", get_executed_plan(cube)
    )
    assert_rows_equal(
        cube.select("rolled_up", "views", "users"),
        [(grouping_id, 2 * num_users, num_users) for grouping_id in range(16)],
    )


SKEWED_JOINS = {
    "sessionize": lambda events, orders, catalog: sessionize(events),
    "funnel": lambda events, orders, catalog: daily_funnel(events, catalog),
    "last touch": lambda events, orders, catalog: last_touch(events, orders),
    "journeys": lambda events, orders, catalog: journey_touches(events, orders),
    "robots": lambda events, orders, catalog: detect_bot_users(events),
    "cleaning": lambda events, orders, catalog: clean_events(events),
    "backfill": lambda events, orders, catalog: backfill_anonymous(
        events.union(events.withColumn("user_id", F.lit(None)))
    ),
}


@pytest.fixture(scope="module")
def scaled_down_spark(spark):
    """Return a session with default AQE skew join handling and partition size thresholds of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


def make_skewed_key():
    return F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_aqe_splits_skewed_join_partitions(scaled_down_spark, name):
    key = make_skewed_key()
    timestamp = timestamp_literal(at()) + F.lit(SECOND) * (F.abs(F.hash("id")) / 2**31)
    df = scaled_down_spark.range(0, 60_000, numPartitions=8)
    events = df.select(
        key.alias("user_id"),
        timestamp.alias("event_ts"),
        key.alias("product_id"),
        key.cast("string").alias("session_id"),
        *[
            F.lit("view").alias(column)
            for column in ("event_type", "device", "referrer")
        ],
    )
    orders = df.select("id", "id", timestamp, F.lit(1.0)).toDF(
        "order_id", "user_id", "order_ts", "total_amount"
    )
    catalog = df.select(
        F.col("id").alias("product_id"), F.lit("books").alias("category")
    )
    assert "skew=true" in get_executed_plan(SKEWED_JOINS[name](events, orders, catalog))


def test_join_null_safe_allows_skew_join_between_aggregations_on_join_key(
    scaled_down_spark,
):
    df = scaled_down_spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", make_skewed_key()
    )
    key_counts = df.groupBy("key").count()

    def uses_skew_join(joined):
        return "skew=true" in get_executed_plan(
            joined.groupBy("key", "id").sum("count")
        )

    assert not uses_skew_join(df.join(key_counts, "key"))
    assert uses_skew_join(join_null_safe(df, key_counts, ["key"]))


def test_every_pagerank_iteration_uses_skew_join_for_hub_edges(
    scaled_down_spark, monkeypatch
):
    original_store, plans = scratch._store, []

    def store_spy(df, directory):
        if "score" in df.columns:
            plans.append(get_executed_plan(df))
        return original_store(df, directory)

    monkeypatch.setattr(scratch, "_store", store_spy)
    df = scaled_down_spark.range(0, 60_000, numPartitions=8)
    edges = df.select(
        make_skewed_key().alias("src"),
        (F.col("id") + 1).alias("dst"),
        F.lit(1).alias("weight"),
    )
    pagerank(edges, damping=0.1)
    joins = re.findall(r"Join\S* \[coalesce\(src#", plans[0])
    assert joins and all("skew=true" in join for join in joins)
