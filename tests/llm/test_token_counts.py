import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm import queries, token_ids
from clickloom.llm.ragged import Ragged
from clickloom.llm.token_counts import TokenCounter, count_tokens
from clickloom.llm.token_ids import TokenEncoder
from clickloom.llm.workers import read_tokenizer, rebatch
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    ["'", "s", "re", "ll", " ", " ", "\n", " ", "aa", "1", "é", "!", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=12).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module")
def engines():
    tokenizer_bytes = read_tokenizer(queries.BYTE_TOKENIZER)
    return (
        Tokenizer.from_buffer(tokenizer_bytes),
        TokenCounter(tokenizer_bytes),
        TokenEncoder(tokenizer_bytes),
    )


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_counts_and_ids_match_reference_tokenizer(engines, texts):
    reference_tokenizer, counter, encoder = engines
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    batch = Ragged.from_bytes([text.encode() for text in texts])
    assert counter.count(batch).tolist() == [len(ids) for ids in expected]
    assert [ids.tolist() for ids in encoder.encode(batch, 7)] == [
        [*ids, 7] for ids in expected
    ]


@pytest.mark.parametrize(
    "letters",
    [
        string.ascii_letters,
        string.ascii_lowercase,
        string.digits,
        "ACGT",
        "的一是不了人",
    ],
)
def test_token_count_is_exact_for_long_word(engines, letters):
    reference_tokenizer, counter, _ = engines
    word = "".join(random.Random(5).choices(letters, k=150_000))
    assert counter.count(Ragged.from_bytes([word.encode()])).tolist() == [
        len(reference_tokenizer.encode(word).ids)
    ]


def test_long_word_is_split_into_short_segments_before_merging(engines, monkeypatch):
    _, counter, _ = engines
    original_merge = counter._surviving_symbols
    max_lengths = []

    def spy_merge(segments):
        max_lengths.append(segments.lengths.max())
        return original_merge(segments)

    monkeypatch.setattr(counter, "_surviving_symbols", spy_merge)
    counter.count(
        Ragged.from_bytes(
            [bytes(random.Random(5).choices(string.ascii_letters.encode(), k=150_000))]
        )
    )
    assert max(max_lengths) < 100


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_is_correct_with_small_cache(monkeypatch, name):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 40)
    encoder = TokenEncoder(read_tokenizer(name))
    texts = Ragged.from_binary(pa.array(EDGE_CASE_TEXTS))
    for _ in range(2):
        assert [
            ids[:-1].tolist() for ids in encoder.encode(texts, 0)
        ] == reference_token_ids(EDGE_CASE_TEXTS, name)


def expected_counts(rows):
    counts = map(len, reference_token_ids(text for _, text in rows))
    return [
        (doc_id, len((text or "").encode()), n, n > 1024)
        for (doc_id, text), n in zip(rows, counts, strict=True)
    ]


def test_counts_match_reference_on_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, LONG_TEXT),
        (3, "same id"),
        (20, " a" * 1024),
        (21, " a" * 1025),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens", "over_limit"),
        queries.BYTE_TOKENIZER,
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"),
        expected_counts(rows),
    )
    assert count_tokens(documents(spark, []), queries.BYTE_TOKENIZER).collect() == []


def test_invalid_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately truncated UTF-8 sequence.
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"caf\xc3").cast("string").alias("text")
    )
    assert count_tokens(
        invalid_utf8_df, queries.BYTE_TOKENIZER
    ).first().n_tokens == len(reference_token_ids(["caf�"])[0])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizers(spark, name):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), name)


def test_counts_match_reference_on_sample_data(spark, sample_dir, sample_texts):
    assert_rows_equal(
        queries.token_counts(spark, sample_dir), expected_counts(sample_texts.items())
    )


def test_rebatch_merges_and_splits_batches_by_weight():
    batches = [
        pa.record_batch({"weight": np.array(weights, int)})
        for weights in ([1, 1], [], [1, 9, 2, 2, 1])
    ]
    result = rebatch(batches, lambda batch: batch["weight"].to_numpy(), 3)
    assert [batch["weight"].to_pylist() for batch in result] == [
        [1, 1, 1],
        [9],
        [2, 2],
        [1],
    ]
