"""Locality-sensitive document fingerprints, based on the TLSH quartile digest of Oliver, Cheng and Chen (2013).

Six byte triplets from each five-byte sliding window are hashed into 256 buckets. The digest stores the quartile of
each bucket's count in two bits, so a small edit changes only a few buckets, and only slightly.

A digest is 132 hex digits: a checksum (2), the log-scaled text length (2), and the buckets (128).
"""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.llm.ragged import Ragged
from clickloom.llm.workers import map_texts

_BUCKETS = 256
_CHUNK_BYTES = 1 << 20
_WINDOWS_PER_BATCH = 1 << 13
# A triplet is a window's first byte and two of the other four. Each has its own odd hash multiplier.
_TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
_HASH_MULTIPLIERS = np.array(
    [
        [0x9E3779B1],
        [0x85EBCA77],
        [0xC2B2AE3D],
        [0x27D4EB2F],
        [0x165667B1],
        [0xCC9E2D51],
    ],
    np.uint32,
)
_SECOND, _THIRD = map(list, zip(*_TRIPLETS))
_QUARTILES = [_BUCKETS * quartile // 4 - 1 for quartile in (1, 2, 3)]

_LENGTH_STEPS_PER_DOUBLING = 4
_OPPOSITE_COST = 6
_LENGTH_COST = 6
_MAX_LENGTH_STEPS = 16
_LOW_BITS_MASK = 0x55555555
MAX_DISTANCE = _BUCKETS * _OPPOSITE_COST + _MAX_LENGTH_STEPS * _LENGTH_COST + 1
# Expected distance between two digests with independent buckets and very different lengths.
UNRELATED_DISTANCE = (
    _BUCKETS * (6 * 1 + 4 * 2 + 2 * _OPPOSITE_COST) // 16
    + _MAX_LENGTH_STEPS * _LENGTH_COST
)


def _bucket_counts(text: np.ndarray) -> np.ndarray:
    """Count the triplet hashes per bucket. A window starts at every byte; trailing windows are zero-padded."""
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(text), _WINDOWS_PER_BATCH):
        num_windows = min(_WINDOWS_PER_BATCH, len(text) - start)
        chunk = text[start : start + _WINDOWS_PER_BATCH + 4]
        padded = np.zeros(num_windows + 4, np.uint32)
        padded[: len(chunk)] = chunk
        shifted = np.ndarray(
            (5, num_windows), np.uint32, padded, strides=padded.strides * 2
        )
        hashes = (
            shifted[0] << 16 | shifted[_SECOND] << 8 | shifted[_THIRD]
        ) * _HASH_MULTIPLIERS
        hashes ^= hashes >> 15
        hashes *= _HASH_MULTIPLIERS[::-1]
        counts += np.bincount((hashes >> 24).ravel(), minlength=_BUCKETS)
    return counts


def _compute_digest(text: np.ndarray) -> str:
    counts = _bucket_counts(text)
    quartiles = np.searchsorted(np.sort(counts)[_QUARTILES], counts).reshape(-1, 4)
    log_length = round(_LENGTH_STEPS_PER_DOUBLING * math.log2(len(text) + 1))
    body = (quartiles @ [64, 16, 4, 1]).astype(np.uint8)
    return f"{zlib.crc32(text) & 0xFF:02x}{log_length:02x}{body.tobytes().hex()}"


def _compute_digests(texts: Ragged) -> pa.Array:
    return pa.array(map(_compute_digest, texts), pa.string())


def quartile_digest(text: Column | str) -> Column:
    """Compute a deterministic digest of the full text, regardless of length. Null is treated as an empty string."""
    return map_texts(_compute_digests, text, "string", _CHUNK_BYTES)


def _parse_hex_field(digest: Column | str, position: int, num_digits: int) -> Column:
    return F.conv(F.substring(digest, position, num_digits), 16, 10).try_cast("long")


def _body_words(digest: Column | str) -> Column:
    return F.array(
        *[
            _parse_hex_field(digest, position, 8)
            for position in range(5, 5 + _BUCKETS // 2, 8)
        ]
    )


def _bucket_costs(word_pair: Column) -> Column:
    """Sum the costs of 16 bucket pairs, packed as two-bit fields in ``left`` and ``right``."""
    diff_bits = word_pair["left"].bitwiseXOR(word_pair["right"])
    low = diff_bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
    outer_quartile = F.bitwise_not(
        word_pair["left"].bitwiseXOR(F.shiftright(word_pair["left"], 1))
    )
    two_apart = high.bitwiseAND(F.bitwise_not(low))
    opposite = high.bitwiseAND(low).bitwiseAND(outer_quartile)
    return (
        F.bit_count(low)
        + 2 * F.bit_count(two_apart)
        + (_OPPOSITE_COST - 1) * F.bit_count(opposite)
    )


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 to ``MAX_DISTANCE``, or null if either is null.

    Each bucket adds the difference between its two quartiles, doubled for lowest versus highest. Each step of
    log-length difference beyond the first adds a penalty, up to a cap, and a checksum mismatch adds 1.
    """
    word_pairs = F.arrays_zip(
        _body_words(left).alias("left"), _body_words(right).alias("right")
    )
    bucket_cost = F.aggregate(
        word_pairs, F.lit(0), lambda acc, pair: acc + _bucket_costs(pair)
    )
    length_steps = F.greatest(
        F.abs(_parse_hex_field(left, 3, 2) - _parse_hex_field(right, 3, 2)) - 1,
        F.lit(0),
    )
    checksum_cost = (
        _parse_hex_field(left, 1, 2) != _parse_hex_field(right, 1, 2)
    ).cast("int")
    return (
        bucket_cost
        + _LENGTH_COST * F.least(length_steps, F.lit(_MAX_LENGTH_STEPS))
        + checksum_cost
    )


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity from 1 (identical) to 0 (``UNRELATED_DISTANCE`` or more), or null if either is null."""
    similarity = F.greatest(
        1 - digest_distance(left, right) / UNRELATED_DISTANCE, F.lit(0.0)
    )
    return F.when(F.isnotnull(left) & F.isnotnull(right), similarity)
