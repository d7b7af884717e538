"""Tests for the scalability and fault tolerance that the corpus operators need on a large cluster."""

import re

import pytest

from clickloom import scratch
from clickloom.llm import queries
from clickloom.llm.chat_threads import reconstruct_conversations
from clickloom.llm.supervision import SHUFFLE_LABELS_ABOVE
from clickloom.llm.tables import read_table
from tests.compare import assert_rows_equal
from tests.test_executor_loss import simulate_executor_loss


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every intermediate DataFrame materialized during a test."""
    original_store, plans = scratch._store, []

    def spy_store(df, directory):
        plans.append(formatted_plan(df))
        return original_store(df, directory)

    monkeypatch.setattr(scratch, "_store", spy_store)
    return plans


def test_conversation_reconstruction_avoids_python_udfs_and_cross_joins(
    spark, sample_dir, stored_plans
):
    turns_df = read_table(spark, sample_dir, "conversations")
    conversations_df = reconstruct_conversations(turns_df)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*stored_plans, formatted_plan(conversations_df)]),
    )
    messages_df = conversations_df.selectExpr("conv_id", "inline(messages)").select(
        "conv_id", "turn", "role", "content"
    )
    assert_rows_equal(messages_df, turns_df)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.nearest_embeddings,
        queries.quality_scores,
        queries.packed_pieces,
    ],
)
def test_large_columns_are_not_shuffled_and_results_survive_executor_loss(
    spark, sample_dir, stored_plans, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SHUFFLE_LABELS_ABOVE.key, "1")
    result_df = query(session, sample_dir)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", "".join([*stored_plans, formatted_plan(result_df)])
    )
    assert shuffle_inputs and not re.search(
        r"\b(text|vector|ids)#", "".join(shuffle_inputs)
    )

    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_rows_equal(result_df, expected)
