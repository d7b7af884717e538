import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clickloom.llm import queries
from clickloom.llm.piece_lattice import PieceSampler
from clickloom.llm.piece_sampling import decode_pieces, sample_pieces
from clickloom.llm.ragged import Ragged
from clickloom.llm.workers import read_tokenizer
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

MODEL = queries.PIECE_TOKENIZER


@pytest.fixture(scope="module")
def sampler():
    return PieceSampler(read_tokenizer(MODEL), alpha=0.1)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(MODEL))


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in enumerate_segmentations(processor, text[end:])
            )


def test_segmentations_are_sampled_in_proportion_to_weight(sampler, library):
    weights = {
        ids: math.exp(sampler.log_weights[list(ids)].sum())
        for ids in enumerate_segmentations(library, "▁to▁bed")
    }
    num_samples = 200_000
    samples = sampler.sample(
        Ragged.from_bytes([b"to bed"] * num_samples), np.arange(num_samples)
    )
    observed_counts = Counter(tuple(ids.tolist()) for ids in samples)
    assert observed_counts.keys() == weights.keys() and len(weights) > 20
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed_counts[ids] - expected) < 4.5 * math.sqrt(expected)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(st.sampled_from("the ▁\n") | st.characters(codec="utf-8"), max_size=30),
        max_size=4,
    )
)
def test_sampling_is_lossless_and_independent_of_batching(sampler, library, texts):
    batch = Ragged.from_bytes([text.encode() for text in texts])
    batch_ids = sampler.sample(batch, np.arange(len(texts)))
    assert [text.tobytes().decode() for text in sampler.decode(batch_ids)] == texts
    assert [library.decode(ids.tolist()) for ids in batch_ids] == texts
    for i, ids in enumerate(batch_ids):
        assert (
            sampler.sample(batch.slice(i, i + 1), np.array([i])).values.tolist()
            == ids.tolist()
        )


def test_edge_case_rows_round_trip_independently_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, LONG_TEXT),
        (7, "same key"),
        (7, "same key"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids")
    ids_col = sample_pieces("text", "doc_id", MODEL)
    single_partition_df, repartitioned_df = (
        df.withColumn("ids", ids_col)
        for df in (docs_df.coalesce(1), docs_df.repartition(3))
    )
    assert_rows_equal(single_partition_df, repartitioned_df)
    assert_rows_equal(
        single_partition_df.select("doc_id", decode_pieces("ids", MODEL)), rows
    )
    assert [row.ids for row in single_partition_df.take(2)] == [None, []]
    assert (
        documents(spark, [])
        .select(decode_pieces(sample_pieces("text", "doc_id", MODEL), MODEL))
        .collect()
        == []
    )


def test_samples_differ_by_key_and_seed(spark):
    docs_df = documents(spark, enumerate([LONG_TEXT[:500]] * 2)).coalesce(1)
    samples = docs_df.select(
        *[sample_pieces("text", "doc_id", MODEL, seed=seed) for seed in (0, 1)]
    ).collect()
    assert len({tuple(ids) for row in samples for ids in row}) == 4


def test_decodes_ids_from_sentencepiece(spark, library):
    rows = [
        ([1, *library.encode("plain words"), None, -4, 99_999, 2],),
        ([library.piece_to_id("<0xC3>")],),
    ]
    decoded_df = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(decode_pieces("ids", MODEL))
    )
    assert_rows_equal(decoded_df, [("plain words",), ("�",)])


def test_sample_data_round_trips(spark, sample_dir, sample_texts, library):
    rows = queries.sampled_pieces(spark, sample_dir).collect()
    assert {
        row.doc_id: library.decode(row.ids) for row in rows if row.lossless
    } == sample_texts
