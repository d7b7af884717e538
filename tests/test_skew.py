"""Compare the skew-handling primitives with brute-force results."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from clickloom.functions.clock import DAY, SECOND, timestamp_literal
from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import (
    combine_partials,
    greatest,
    least,
    merge_measures,
    count_measure,
    total,
)
from clickloom.operators.order_statistics import (
    compute_band_edges,
    assign_band,
    exact_median,
)
from clickloom.operators.ranges import aggregate_ranges
from clickloom.operators.skew import repeat_rows, split_skewed_rows, with_preceding
from tests.compare import assert_rows_equal
from tests.shops import at


def test_running_aggregates_span_blocks_and_group_null_keys(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "b", None]), position, rng.randrange(100))
        for position in rng.sample(range(1000), 120)
    ]
    measures = {"sum": total(F.col("value")), "max": greatest(F.col("value"))}
    df = spark.createDataFrame(rows, "key string, place long, value long")
    expected = []
    for key, position, value in rows:
        preceding = [row[2] for row in rows if row[0] == key and row[1] < position]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )
    assert_rows_equal(
        with_preceding(df, ["key"], F.floor(F.col("place") / 70), ["place"], measures),
        expected,
    )


def test_split_skewed_rows_preserves_all_rows(spark):
    df = spark.createDataFrame([(None,)] * 3 + [(1,)] * 2 + [(2,)] * 4, "key long")
    non_skewed_df, skewed_df = split_skewed_rows(df, ["key"], above=2)
    assert_rows_equal(non_skewed_df, [(1,)] * 2)
    assert_rows_equal(skewed_df, [(None,)] * 3 + [(2,)] * 4)
    assert split_skewed_rows(df, ["key"], above=4).crowded is None


def test_repeated_rows_are_numbered_without_gaps(spark):
    sizes = [1, 10_000, 25_001]
    copies = repeat_rows(
        spark.createDataFrame([(size,) for size in [0, *sizes]], "size long"),
        F.col("size"),
        "copy",
    )
    summary = copies.groupBy("size").agg(
        F.count("*"), F.count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert_rows_equal(summary, [(size, size, size, 1, size) for size in sizes])


@pytest.mark.parametrize("minutes", [7, 60])
def test_aggregate_ranges_matches_brute_force(either_spark, minutes):
    rng = random.Random(minutes)
    length = timedelta(minutes=minutes)

    def random_key_and_timestamp():
        return rng.choice([1, 1, 2, None]), rng.choice(
            [at(minutes=rng.randrange(200))] * 9 + [None]
        )

    ranges = list({random_key_and_timestamp() for _ in range(60)})
    points = [
        (*random_key_and_timestamp(), rng.choice(["a", "b", None]), rng.randrange(9))
        for _ in range(200)
    ]
    values_by_group = defaultdict(list)
    for key, start in ranges:
        for point_key, time, colour, value in points:
            if (
                None not in (key, start, time)
                and key == point_key
                and start <= time <= start + length
            ):
                values_by_group[key, start, colour].append(value)

    summary = aggregate_ranges(
        either_spark.createDataFrame(ranges, "key long, start timestamp_ntz"),
        either_spark.createDataFrame(
            points, "key long, time timestamp_ntz, colour string, value long"
        ),
        keys=["key"],
        start=F.col("start"),
        length=length,
        time=F.col("time"),
        measures={"sum": total(F.col("value")), "max": greatest(F.col("value"))},
        by=["colour"],
    )
    assert_rows_equal(
        summary,
        [
            (*group, sum(values), max(values))
            for group, values in values_by_group.items()
        ],
    )


@pytest.mark.parametrize(
    "names", [["last"], ["text"], ["first", "last", "text", "sum"]]
)
def test_combine_partials_preserves_merged_measures(spark, names):
    rng = random.Random(5)

    def random_struct():
        return rng.choice(
            [None, (rng.choice([None, 1, 2]), rng.choice([None, "a", "b"]))]
        )

    rows = [
        (
            rng.choice([None, *range(40)]),
            random_struct(),
            random_struct(),
            rng.choice([None, "", "a"]),
            1,
        )
        for _ in range(100)
    ]
    struct_type = "struct<time: int, name: string>"
    partials = spark.createDataFrame(
        rows * 2,
        f"key int, first {struct_type}, last {struct_type}, text string, sum long",
    )
    measure_factories = {"first": least, "last": greatest, "text": least, "sum": total}
    measures = {name: measure_factories[name](F.col(name)) for name in names}
    combined = combine_partials(partials, ["key"], measures)
    assert combined.count() <= len(rows)
    assert_rows_equal(
        combined.groupBy("key").agg(*merge_measures(measures)),
        partials.groupBy("key").agg(*merge_measures(measures)),
    )


def test_aggregate_ranges_avoids_join_explosion_on_skewed_key(spark):
    seconds = 150_000
    df = (
        spark.range(seconds)
        .select(F.lit(1), timestamp_literal(at()) + F.lit(SECOND) * F.col("id"))
        .toDF("key", "time")
    )
    time = F.col("time")
    summary = aggregate_ranges(
        df,
        df,
        keys=["key"],
        start=time,
        length=DAY,
        time=time,
        measures={"n": count_measure()},
    )
    assert summary.agg(F.sum("n")).first()[0] == sum(
        min(86_401, seconds - start) for start in range(seconds)
    )


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    candidates = [-1e300, -2.5, -0.0, 0.0, 1e-12, 7.0, 7.0, 7.0001, 7.0002, 1e9]
    return {
        name: rng.choices(candidates, k=size)
        for name, size in [("odd", 41), ("even", 40), ("one", 1), (None, 2)]
    }


def make_grouped_values_df(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return spark.createDataFrame(rows, "name string, x double")


def test_exact_median(spark, groups):
    medians = exact_median(
        make_grouped_values_df(spark, groups), ["name"], F.col("x"), "median"
    )
    assert_rows_equal(
        medians, [(name, median(values)) for name, values in groups.items()]
    )


def test_tied_values_get_same_quantile_band(spark, groups):
    df = make_grouped_values_df(spark, groups)
    with_edges = join_null_safe(
        df, compute_band_edges(df, ["name"], F.col("x"), 5), ["name"]
    )
    expected = [(name, None, None) for name in groups]
    for name, values in groups.items():
        expected += [
            (name, x, 1 + 5 * sum(other < x for other in values) // len(values))
            for x in values
        ]
    assert_rows_equal(
        with_edges.select("name", "x", assign_band(F.col("x"), F.col("edges"))),
        expected,
    )
