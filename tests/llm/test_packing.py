import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import packing, queries
from clickloom.llm.pack_plan import plan_packing
from clickloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)


def count_best_fit_sequences(lengths, capacity) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_assigns_each_piece_once_and_is_no_worse_than_best_fit(counts):
    patterns = plan_packing(counts, 30)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.filled <= 30 and pattern.sequences > 0
        for length, num_pieces in pattern.runs:
            packed_counts[length] += num_pieces * pattern.sequences
    assert packed_counts == counts
    assert sum(pattern.sequences for pattern in patterns) <= count_best_fit_sequences(
        packed_counts.elements(), 30
    )


@pytest.mark.parametrize("lengths", [(51, 26, 23), (52, 20, 17, 11)])
def test_filling_gaps_with_pairs_and_triples_outperforms_best_fit(lengths):
    adversarial_lengths = (27, 27, 23, 23) if len(lengths) == 3 else (40, 30, 30)
    counts = Counter(lengths * 6 + adversarial_lengths * 3)
    assert sum(pattern.sequences for pattern in plan_packing(counts, 100)) == 9
    assert count_best_fit_sequences(counts.elements(), 100) > 9


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packing({length: 10**10 // length for length in range(1, 1025)}, 1024))
        < 4 * 1024
    )


def assert_contiguous(packed_rows, capacity) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(text for _, text in rows), strict=True
    ):
        ids = np.array([*ids, 2], "<u4")
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def test_splits_packs_and_assembles_edge_case_rows(either_spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, LONG_TEXT),
        *[(50, "copy")] * 300,
        (51, " a" * 63),
        (52, " a" * 64),
    ]
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(either_spark, rows), "ids"),
        queries.BYTE_TOKENIZER,
        2,
        64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "rank", "lot", "row", "pieces", "offset"),
        64,
    ).cache()
    assert_rows_equal(packed_df.select(*pieces_df.columns), expected_pieces(rows, 64))
    assert packed_df.first()["rank"] == "clash"
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assert_contiguous(packed_df.collect(), 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_skewed_pieces_are_ranked_in_blocks_and_packed_independently_of_partitioning(
    spark, monkeypatch
):
    original_with_preceding = packing.with_preceding
    max_block_sizes = []

    def spy_with_preceding(df, keys, block, *args):
        max_block_sizes.append(
            max(row["count"] for row in df.groupBy(*keys, block).count().collect())
        )
        return original_with_preceding(df, keys, block, *args)

    def run_packing(num_partitions):
        ids_df = spark.range(0, 6000, numPartitions=num_partitions).selectExpr(
            "if(id % 3 = 0, 0, id) AS doc_id"
        )
        return pack_pieces(
            ids_df.selectExpr("doc_id", "1 + doc_id % 7 AS length"), 16
        ).collect()

    monkeypatch.setattr(packing, "with_preceding", spy_with_preceding)
    packed_rows = run_packing(8)
    assert_contiguous(packed_rows, 16)
    assert len(packed_rows) == 6000 and sorted(packed_rows) == sorted(run_packing(5))
    assert max(max_block_sizes) <= 400


def test_handles_empty_input_and_invalid_lengths(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), queries.BYTE_TOKENIZER, 2)
        ).collect()
        == []
    )
    lengths_df = spark.createDataFrame([(None,), (0,), (4,)], "length long")
    assert_rows_equal(
        pack_pieces(lengths_df, 4), [(None, None, None), (0, None, None), (4, 0, 0)]
    )
    with pytest.raises(ValueError):
        pack_pieces(lengths_df, 3)


def test_sample_data_packs_within_half_percent_of_lower_bound(
    spark, sample_dir, sample_texts
):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in expected_pieces(sample_texts.items(), 1024)
    ]
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    assert (
        assert_contiguous(packed_rows, 1024)
        <= 1.005 * sum(row.length for row in packed_rows) / 1024
    )
