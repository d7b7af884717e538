"""Test that results can be recomputed from shared storage after all executor state is lost."""

import pytest

from clickloom.plans import available_plans
from tests.compare import assert_rows_equal


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "identity_stitching",
        "product_pagerank",
        "frequent_baskets",
        "sessions_incremental",
    ],
)
def test_result_is_recomputed_after_losing_shuffle_output_and_cached_blocks(
    spark, awkward_dir, name
):
    result = available_plans()[name](spark, awkward_dir)
    expected = result.collect()
    simulate_executor_loss(spark)
    assert expected
    assert_rows_equal(result, expected)
