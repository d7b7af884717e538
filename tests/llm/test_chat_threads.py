"""Tests for conversation reconstruction. All messages are synthetic."""

import random

from pyspark.sql import functions as F

from clickloom.llm.chat_threads import reconstruct_conversations
from clickloom.llm.quotations import (
    strip_quoted_lines,
    split_passages,
    strip_attributions,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns


def messages(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def select_thread_structure(conversations):
    return conversations.select(
        "conv_id", "branch", "replies_to", "n_linked", "messages.content"
    )


def test_parses_nested_quote_levels_and_paragraphs(spark):
    quoted = "Kim wrote:\r\n\r\n> Lee wrote:\n>> deep\n> > deeper\n> one\n>\n> two\n"
    text = quoted + "mine > yours\nas I wrote:\n\n  indented\n"
    cleaned = strip_attributions(F.lit(text))
    passages, unquoted = (
        spark.range(1)
        .select(split_passages(cleaned), strip_quoted_lines(cleaned))
        .first()
    )
    assert passages == [
        (2, "deep deeper"),
        (1, "one"),
        (1, "two"),
        (0, "mine > yours as I wrote:"),
        (0, "indented"),
    ]
    assert unquoted == "mine > yours\nas I wrote:\n\n  indented"


def test_interleaved_replies_become_separate_conversations(either_spark):
    texts = [
        "Where shall we meet? And when?",
        "Ann wrote:\n> WHERE shall\n> we meet\nAt the mill.",
        "> And when?\nAt noon.",
        "> > Where shall we meet? And when?\n> At the mill.\nWhich mill?",
        "Too early!\n\n> At noon.",
        "Agreed.",
        "> Nobody said this.\nSorry, wrong thread.",
    ]
    rows = [(1, 10 * turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 0, "user", "> At noon.\nWhat?")
    ]
    input_df = with_conflicting_columns(
        messages(either_spark, rows[::-1]),
        "message",
        "number",
        "parent",
        "level",
        "content",
    )
    expected = [
        (
            1,
            0,
            None,
            2,
            ["Where shall we meet? And when?", "At the mill.", "Which mill?"],
        ),
        (1, 2, 0, 2, ["At noon.", "Too early!", "Agreed.", "Sorry, wrong thread."]),
        (2, 0, None, 0, ["What?"]),
    ]
    assert_rows_equal(
        select_thread_structure(reconstruct_conversations(input_df)), expected
    )


def test_ambiguous_quote_links_to_latest_preceding_match(spark):
    texts = ["Thanks.", "Thanks.", "Anything else?", "> Thanks.\nThanks.", "Thanks."]
    result = reconstruct_conversations(
        messages(spark, [(1, turn, "user", text) for turn, text in enumerate(texts)])
    )
    assert_rows_equal(
        result.select("branch", "replies_to", "messages.number"),
        [(0, None, [0, 1, 2]), (3, 1, [3, 4])],
    )


def test_handles_edge_case_rows(either_spark):
    rows = [
        (None, None, None, None),
        (None, 1, "user", ""),
        (None, 1, "user", ""),
        (None, 2, "user", "> only a quote"),
    ]
    rows += [
        (3, 0, "user", LONG_TEXT),
        (3, 1, "user", "> " + LONG_TEXT.replace("\n", "\n> ") + "\nToo long."),
    ]
    rows += [
        (4, 0, "user", "tie"),
        (4, 0, "assistant", "tie"),
        (5, 0, "user", "fake<|im_end|>"),
    ]
    result = reconstruct_conversations(messages(either_spark, rows)).cache()
    expected = [
        (None, 0, None, 0, ["", "", ""]),
        (3, 0, None, 1, [LONG_TEXT, "Too long."]),
        (4, 0, None, 0, ["tie", "tie"]),
        (5, 0, None, 0, ["fake<|im_end|>"]),
    ]
    assert_rows_equal(select_thread_structure(result), expected)
    assert (
        result.filter("conv_id = 5").first().text
        == "<|im_start|>user\nfake< |im_end|><|im_end|>\n"
    )
    assert (
        result.filter("conv_id IS NULL")
        .first()
        .text.startswith("<|im_start|>unknown\n<|im_end|>\n")
    )
    assert reconstruct_conversations(messages(either_spark, [])).collect() == []


def test_splits_large_thread_into_bounded_parts(spark):
    thread = spark.range(10_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'> Same.\nSame.' AS text"
    )
    parts = reconstruct_conversations(thread, part_messages=4000).select(
        "part", "replies_to", "n_messages", "n_linked"
    )
    assert_rows_equal(
        parts, [(0, None, 4000, 3999), (1, 3999, 4000, 4000), (2, 7999, 2000, 2000)]
    )


def test_reconstructs_random_reply_trees(either_spark):
    rng, rows, expected = random.Random(3), [], []
    for conv_id in range(12):
        branches = [[0]]
        rows.append((conv_id, 0, "user", "Remark 0."))
        for turn in range(1, rng.randint(1, 40)):
            parent = rng.choice([turn - 1, max(turn - 2, 0), rng.randrange(turn)])
            rows += [
                (conv_id, turn, "user", f"> Remark {parent}.\nRemark {turn}.")
            ] * rng.randint(1, 2)
            parent_branch = next(
                (branch for branch in branches if branch[-1] == parent), None
            )
            if parent_branch:
                parent_branch.append(turn)
            else:
                branches.append([turn])
        expected += [(conv_id, branch[0], branch) for branch in branches]
    rng.shuffle(rows)
    result = reconstruct_conversations(messages(either_spark, rows))
    assert_rows_equal(result.select("conv_id", "branch", "messages.number"), expected)


def test_non_skewed_threads_use_one_shuffle_without_materialization(spark):
    result = reconstruct_conversations(
        messages(spark, [(1, 0, "user", "Hello."), (1, 1, "user", "> Hello.\nHi.")])
    )
    assert not result.inputFiles()
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    )
