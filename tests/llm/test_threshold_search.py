import random

import pytest

from clickloom.llm import queries
from clickloom.llm.threshold_search import quantize, top_inner_products
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(
    ("lists", "spread"), [(1, 100), (2, 1), (3, 50_000), (8, 400_000_000)]
)
def test_matches_brute_force_across_list_counts_and_score_magnitudes(
    spark, lists, spread
):
    rng = random.Random(lists)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(6)])
        for vec_id in rng.sample(range(9999), 9000)
    ]
    rows[::3] = [(vec_id, [spread] * 6) for vec_id, _ in rows[::3]]
    result_df = top_inner_products(
        table(spark, rows[:20]), table(spark, rows).coalesce(2), 5, lists
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[:20], rows, 5))


def test_handles_edge_case_rows_across_query_blocks(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-1, -2]),
        (3, [0, 0]),
        (4, []),
        (5, [3]),
        (6, [1, 1, 7]),
        (6, [1, 1, 7]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None]), (9, [2**62, 0])]
    vectors_df = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows), "score", "rank", "query", "block"
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 10, block_bytes=500),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 5).collect() == []


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    rows = [([-0.001, 0.999, 1.0],), ([float("nan"), float("-inf"), None],), (None,)]
    quantized_df = spark.createDataFrame(rows, "embedding array<float>").select(
        quantize("embedding", 256)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [-1, 255, 256],
        [None] * 3,
        None,
    ]


def test_matches_reference_sql_on_sample_data(spark, large_sample_dir):
    result_df = queries.nearest_embeddings(spark, large_sample_dir)
    assert (
        assert_matches_sql(result_df, queries.NEAREST_EMBEDDINGS_SQL, large_sample_dir)
        > 0
    )
