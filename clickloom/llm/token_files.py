"""Read and write a corpus as compressed token ids, sorted by ``doc_id``.

Token ids are stored as range-coded blocks inside Parquet files, which Spark can commit safely to any file system.
Each row is an independently decodable segment of consecutive, complete documents:

==============  ===========================================================
``shard``       Zero-based index of the segment's ``doc_id`` range
``start``       Token offset of the segment within its shard
``doc_ids``     Ids of the documents in the segment
``lengths``     Token count of each document, including the end token
``blocks``      The token ids, in the ``range_coder`` block format
==============  ===========================================================
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.ragged import Ragged, lengths_to_offsets
from clickloom.llm.range_coder import MAX_BLOCK_IDS, decode_blocks, encode_blocks
from clickloom.llm.token_ids import shared_encoder
from clickloom.llm.workers import read_tokenizer, rebatch, ship_library

_SEGMENTS_SCHEMA = "shard int, start long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_SEGMENT_IDS = 32 * MAX_BLOCK_IDS
# Number of blocks range-coded in parallel, and the approximate text size needed to fill them.
_LANES = 2048
_BATCH_BYTES = 19 << 20


def _segment_bounds(documents: Ragged) -> np.ndarray:
    return lengths_to_offsets(
        [len(segment) for segment in documents.chunks(_SEGMENT_IDS)]
    )


def _compress(segments: Ragged) -> pa.Array:
    block_counts = -(-segments.lengths // MAX_BLOCK_IDS)
    block_starts = [
        np.arange(start, end, MAX_BLOCK_IDS)
        for start, end in zip(segments.offsets, segments.offsets[1:])
    ]
    blocks = Ragged(
        segments.values, np.concatenate([*block_starts, segments.offsets[-1:]])
    )
    encoded_blocks = [
        block
        for chunk in blocks.chunks(_LANES * MAX_BLOCK_IDS)
        for block in encode_blocks(chunk)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(block_counts), pa.array(encoded_blocks, pa.binary())
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch], tokenizer_file: bytes, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in rebatch(
        batches, lambda rows: Ragged.from_binary(rows["text"]).lengths + 1, _BATCH_BYTES
    ):
        documents = shared_encoder(tokenizer_file).encode(
            Ragged.from_binary(batch["text"]), end_id
        )
        segment_offsets = _segment_bounds(documents)
        segments = documents.joined(segment_offsets)
        yield pa.record_batch(
            {
                "shard": batch["shard"][: len(segments)],
                "start": tokens_written + segments.offsets[:-1],
                "doc_ids": pa.ListArray.from_arrays(segment_offsets, batch["doc_id"]),
                "lengths": Ragged(documents.lengths, segment_offsets).to_list(),
                "blocks": _compress(segments),
            }
        )
        tokens_written += len(documents.values)


def _read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(
        batches, lambda rows: rows["blocks"].value_lengths().to_numpy(), _LANES
    ):
        ids = decode_blocks(batch["blocks"].flatten().to_pylist())
        segments = ids.joined(
            lengths_to_offsets(batch["blocks"].value_lengths().to_numpy())
        )
        for row_idx, segment in enumerate(segments):
            documents = Ragged(
                segment, lengths_to_offsets(batch["lengths"][row_idx].values.to_numpy())
            )
            yield pa.record_batch(
                {
                    "shard": pa.repeat(batch["shard"][row_idx], len(documents)),
                    "doc_id": batch["doc_ids"][row_idx].values,
                    "start": batch["start"][row_idx].as_py() + documents.offsets[:-1],
                    "n_tokens": documents.lengths,
                    "ids": documents.to_binary().cast(pa.binary()),
                }
            )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | Path,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    Null texts are stored as empty. Every row is written as a document: null ids sort first, and rows with the same
    ``doc_id`` are ordered by a hash of their text. Other columns are ignored, and empty input produces empty files.
    If ``shards`` is omitted, Spark chooses the partition count as for any other shuffle.
    """
    ship_library(docs.sparkSession)
    df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    # The text hash spreads a skewed doc_id across shards; the input partition id does the same for duplicate rows.
    sort_keys = ["doc_id", F.xxhash64("text")]
    df = df.withColumn("origin", F.spark_partition_id())
    partition_keys = [*sort_keys, "origin"]
    sharded_df = (
        df.repartitionByRange(shards, *partition_keys)
        if shards
        else df.repartitionByRange(*partition_keys)
    )
    segments = (
        sharded_df.sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
        .mapInArrow(
            partial(
                _write_shard, tokenizer_file=read_tokenizer(tokenizer), end_id=end_id
            ),
            _SEGMENTS_SCHEMA,
        )
    )
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(32 << 20),
    }
    segments.write.options(**write_options).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    ship_library(spark)
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(path)
    # One row per shard, so the row count is bounded by the number of write tasks.
    sizes = segments.groupBy("shard").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), F.try_add)).alias("size")
    )
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    documents = segments.mapInArrow(
        _read_segments, "shard int, doc_id long, start long, n_tokens long, ids binary"
    )
    joined_df = documents.join(
        F.broadcast(sizes.select("shard", shard_offset.alias("before"))), "shard"
    )
    return joined_df.select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
