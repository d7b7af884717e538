"""Pack tokenized documents into few fixed-capacity training sequences, splitting only documents that do not fit.

The planner receives only a histogram of piece lengths. Its patterns are converted to a small slot lookup table, and
each piece is joined to its slot by its rank among pieces of the same length. The packing is therefore global and
independent of how the corpus is partitioned.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from math import isqrt
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import count_measure
from clickloom.llm.pack_plan import PackingPattern, plan_packing
from clickloom.llm.ragged import Ragged, lengths_to_offsets
from clickloom.llm.token_ids import shared_encoder
from clickloom.llm.workers import read_tokenizer, rebatch, ship_library
from clickloom.operators.skew import split_skewed_rows, with_preceding
from clickloom.scratch import materialize

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES = 8 << 20
_OUTPUT_ROWS = 1000
_LEAST_BLOCK_ROWS = 128
_COPIES_IN_A_BLOCK = 1000


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], tokenizer_file: bytes, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(
        batches, lambda rows: Ragged.from_binary(rows["text"]).lengths + 1, _BATCH_BYTES
    ):
        documents = shared_encoder(tokenizer_file).encode(
            Ragged.from_binary(batch["text"]), end_id
        )
        piece_counts = -(-documents.lengths // capacity)
        doc_idx = np.repeat(np.arange(len(documents)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
        starts = np.maximum(
            documents.lengths[doc_idx] - (piece_counts[doc_idx] - piece_idx) * capacity,
            0,
        )
        pieces = Ragged(
            documents.values,
            np.append(documents.offsets[doc_idx] + starts, len(documents.values)),
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": pieces.lengths,
            "ids": pieces.to_binary().cast(pa.binary()),
        }
        yield from pa.table(columns).to_batches(_OUTPUT_ROWS)


def split_into_pieces(
    docs_df: DataFrame, tokenizer: str | Path, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result only if it is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only the first piece of a split document can be shorter than ``capacity``. A null or
    empty text produces one piece containing just ``end_id``. Each row is treated as a separate document, even if
    its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
    ship_library(docs_df.sparkSession)
    text_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    split_fn = partial(
        _tokenize_and_split,
        tokenizer_file=read_tokenizer(tokenizer),
        end_id=end_id,
        capacity=capacity,
    )
    return text_df.mapInArrow(split_fn, _PIECES)


def _slots(spark: SparkSession, patterns: Iterable[PackingPattern]) -> DataFrame:
    """Build the slot lookup table: one row per pattern run, mapping a length and rank range to sequences and offsets.

    As with the patterns, the row count is bounded by the capacity alone, so the table can be broadcast.
    """
    rows, next_rank, next_sequence_id = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + num_pieces * pattern.sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    num_pieces,
                    next_sequence_id,
                    offset,
                )
            )
            offset += length * num_pieces
        next_sequence_id += pattern.sequences
    columns = [
        "length",
        "first_rank",
        "end_rank",
        "pieces",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )


def _block_count(length_counts: Mapping[int, int], capacity: int) -> Column:
    """Return the number of blocks used to rank the pieces of each row's length.

    One task holds a block's pieces and another holds a length's block totals, so both block size and block count
    scale with the square root of the number of pieces of that length.
    """
    piece_counts = [length_counts.get(length, 0) for length in range(capacity + 1)]
    block_counts = [
        1 + count // max(_LEAST_BLOCK_ROWS, isqrt(count) // 8) for count in piece_counts
    ]
    return F.get(
        F.from_json(F.lit(json.dumps(block_counts)), "array<long>"),
        F.col("length").try_cast("int"),
    )


def _assign_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Add the ``block`` in which each piece is ranked, based on its row hash (``lot``).

    Duplicate rows share a hash, so a heavily duplicated row gets one block per source partition. Those blocks sort
    next to each other, so the duplicates receive the same contiguous rank range regardless of input partitioning.
    """
    normal_df, skewed_df = split_skewed_rows(rows, ["lot"], _COPIES_IN_A_BLOCK)
    block_df = normal_df.withColumn(
        "block", F.struct(F.pmod("lot", blocks).alias("lot"), F.lit(-1).alias("origin"))
    )
    return (
        block_df
        if skewed_df is None
        else block_df.union(skewed_df.withColumn("block", F.struct("lot", "origin")))
    )


def pack_pieces(df: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, replacing columns of those names.

    Each row must have a ``length`` of at most ``capacity``. Rows whose length is null or below 1 use no space and
    get nulls in both columns. Duplicate rows each get their own position, and the packing is deterministic for the
    same input rows.
    """
    spark = df.sparkSession
    df = df.drop("sequence_id", "offset")
    row_hash = F.xxhash64(
        *[f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
    ).alias("lot")
    part_id = F.spark_partition_id().alias("origin")
    rows = materialize(
        df.select(
            F.col("length").cast("long"), F.struct("*").alias("row"), row_hash, part_id
        ),
        "pieces",
    )
    counts = dict(
        rows.filter(F.col("length") > 0)
        .groupBy(F.least("length", F.lit(capacity + 1)))
        .count()
        .collect()
    )
    slots_df = _slots(spark, plan_packing(counts, capacity)).withColumnRenamed(
        "length", "slot_length"
    )

    block_df = _assign_blocks(rows, _block_count(counts, capacity))
    ranked_df = with_preceding(
        block_df, ["length"], F.col("block"), ["lot"], {"rank": count_measure()}
    )
    rank = F.coalesce("rank", F.lit(0))
    join_cond = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    rank_in_slot = rank - F.col("first_rank")
    return ranked_df.join(F.broadcast(slots_df), join_cond, "left").select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("pieces"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + rank_in_slot % F.col("pieces") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
