import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clickloom.llm import queries
from clickloom.llm.ragged import Ragged
from clickloom.llm.range_coder import (
    MAX_BLOCK_IDS,
    MAX_ID,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from clickloom.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_token_blocks(*blocks):
    return encode_blocks(
        Ragged.from_bytes([as_bytes(ids) for ids in blocks], np.dtype("<u4"))
    )


def test_varied_blocks_round_trip_independently():
    rng = np.random.default_rng(0)
    blocks = [
        [0],
        [MAX_ID],
        [5] * MAX_BLOCK_IDS,
        [9] * (MAX_BLOCK_IDS - 1) + [1],
        range(MAX_BLOCK_IDS),
        [255, 510, 0],
    ]
    for vocab_size in (2, 40, 50_000, MAX_ID):
        blocks += [
            rng.integers(0, vocab_size, size) for size in (3, 257, MAX_BLOCK_IDS)
        ]
        blocks += [
            np.resize(rng.integers(0, vocab_size, period), MAX_BLOCK_IDS)
            for period in (7, 900)
        ]
    encoded = encode_token_blocks(*blocks)
    assert [ids.tolist() for ids in decode_blocks(encoded[::-1])] == [
        list(ids) for ids in blocks[::-1]
    ]
    for i in (0, 5, 12):
        assert encode_token_blocks(blocks[i]) == [encoded[i]]
        assert decode_blocks([encoded[i]]).values.tolist() == list(blocks[i])


def test_each_context_order_compresses_the_pattern_it_models():
    rng = np.random.default_rng(1)
    skewed_ids = rng.integers(0, np.where(rng.random(MAX_BLOCK_IDS) < 0.9, 4, 256))
    cyclic_ids = np.resize(rng.permutation(64), MAX_BLOCK_IDS)
    fibonacci_ids = [0, 1]
    while len(fibonacci_ids) < MAX_BLOCK_IDS:
        fibonacci_ids.append((fibonacci_ids[-1] + fibonacci_ids[-2]) % 25)
    bits_per_token = [
        8 * len(block) / MAX_BLOCK_IDS
        for block in encode_token_blocks(skewed_ids, cyclic_ids, fibonacci_ids)
    ]
    assert bits_per_token[0] < 4.5 and bits_per_token[1] < 0.6 and bits_per_token[2] < 1


def test_detects_corruption_at_any_block_offset():
    [block] = encode_token_blocks([3, 1, 4, 1, 5, 900, 2, 6])
    for i in range(len(block)):
        for corrupted in (
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
            block[:i],
        ):
            with pytest.raises(CorruptBlockError):
                decode_blocks([corrupted])


@pytest.mark.parametrize("ids", [[], [MAX_ID + 1], [0] * (MAX_BLOCK_IDS + 1)])
def test_encoding_rejects_invalid_blocks(ids):
    with pytest.raises(ValueError):
        encode_token_blocks(ids)


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-5, LONG_TEXT),
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows[::-1]), "shard", "start", "blocks"
    )
    write_token_files(
        docs_df, str(tmp_path / "ids"), queries.BYTE_TOKENIZER, end_id=9, shards=4
    )
    token_ids = [[*ids, 9] for ids in reference_token_ids(text for _, text in rows)]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, _), ids, start in zip(rows, token_ids, offsets)
    ]
    assert_rows_equal(read_token_files(spark, str(tmp_path / "ids")), expected)

    truncated_blocks = F.transform("blocks", lambda block: F.substring(block, 1, 13))
    spark.read.parquet(str(tmp_path / "ids")).withColumn(
        "blocks", truncated_blocks
    ).write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_duplicate_rows_are_balanced_across_shards(spark, tmp_path):
    docs_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'copy' AS text"
    )
    write_token_files(
        docs_df, str(tmp_path / "ids"), queries.BYTE_TOKENIZER, end_id=0, shards=4
    )
    shard_sizes_df = (
        spark.read.parquet(str(tmp_path / "ids"))
        .groupBy("shard")
        .agg(F.sum(F.size("doc_ids")))
    )
    assert max(size for _, size in shard_sizes_df.collect()) <= 1500
    offsets_df = read_token_files(spark, str(tmp_path / "ids")).select("start")
    assert_rows_equal(offsets_df, [(start,) for start in range(0, 8000, 2)])


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "ids"), queries.BYTE_TOKENIZER, end_id=0
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []


def test_sample_data_round_trips_in_under_ten_bits_per_token(
    spark, sample_dir, sample_texts, tmp_path
):
    token_ids = [[*ids, 0] for ids in reference_token_ids(sample_texts.values())]
    offsets = list(accumulate(map(len, token_ids), initial=0))
    expected = zip(
        sample_texts,
        offsets,
        map(len, token_ids),
        map(zlib.crc32, map(as_bytes, token_ids)),
    )
    assert_rows_equal(
        queries.token_file_index(spark, sample_dir, str(tmp_path / "ids")), expected
    )
    assert (
        8 * sum(path.stat().st_size for path in (tmp_path / "ids").glob("*.parquet"))
        < 10 * offsets[-1]
    )
