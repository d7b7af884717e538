"""Reproducible SentencePiece sampling for subword regularisation, with lossless decoding."""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.piece_lattice import PieceSampler
from clickloom.llm.ragged import Ragged
from clickloom.llm.workers import read_tokenizer, ship_library

_CHUNK_SIZE = 1 << 20


@lru_cache(maxsize=4)
def _get_sampler(model_file: bytes, alpha: float) -> PieceSampler:
    return PieceSampler(model_file, alpha)


def sample_pieces(
    text: Column | str,
    key: Column | str,
    model: str | Path,
    alpha: float = 0.2,
    seed: int = 0,
) -> Column:
    """Sample a segmentation of the full text and return its piece ids, without BOS or EOS ids.

    Sampling depends only on the text, the row's ``key`` and ``seed``, so it is deterministic across retries and
    repartitioning. Use a different ``seed`` for each epoch. Duplicate rows get the same ids, and null is a valid key.
    An ``alpha`` of 0 samples segmentations uniformly; larger values favour the most likely ones. Empty text returns
    an empty array, and null text returns null.
    """
    if alpha < 0:
        raise ValueError(f"alpha must not be negative, got {alpha}")
    model_file = read_tokenizer(model)
    ship_library(SparkSession.active())

    @F.arrow_udf("array<int>")
    def sample_udf(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        sampler = _get_sampler(model_file, alpha)
        remaining_seeds = seeds.to_numpy()
        results = []
        for chunk in Ragged.from_binary(texts).chunks(_CHUNK_SIZE):
            chunk_seeds, remaining_seeds = np.split(remaining_seeds, [len(chunk)])
            results.append(sampler.sample(chunk, chunk_seeds))
        return Ragged.concatenate(results).to_list(nulls=texts.is_null())

    return sample_udf(
        F.make_valid_utf8(text), F.xxhash64(F.lit(seed).cast("long"), key)
    )


def decode_pieces(ids: Column | str, model: str | Path) -> Column:
    """Decode piece ids to text. A null array returns null; null elements and out-of-vocabulary ids are skipped.

    Invalid UTF-8 byte sequences, which ``sample_pieces`` never produces, become replacement characters.
    """
    model_file = read_tokenizer(model)
    ship_library(SparkSession.active())

    @F.arrow_udf("binary")
    def decode_udf(rows: pa.Array) -> pa.Array:
        sampler = _get_sampler(model_file, 1.0)
        texts = Ragged.concatenate(
            [
                sampler.decode(chunk)
                for chunk in Ragged.from_list(rows, -1).chunks(_CHUNK_SIZE)
            ]
        )
        masked_indices = pa.array(
            np.arange(len(rows)), mask=rows.is_null().to_numpy(zero_copy_only=False)
        )
        return texts.to_binary().take(masked_indices).cast(pa.binary())

    return F.make_valid_utf8(decode_udf(ids).cast("string"))
