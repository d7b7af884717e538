"""Count byte-level BPE tokens using vectorized merges over ragged arrays.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each pass merges the lowest-ranked pair in
every pre-token and drops pre-tokens with no mergeable pairs left. No token objects are created.

A sequence needs one pass per distinct merge, which could mean thousands for a long unbroken word. To avoid this,
pre-tokens are first split at boundaries that no merge rule can cross, and the parts are processed in parallel.
"""

import json
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.pretokens import PreTokenizer, bytes_to_unicode, is_plain_byte_bpe
from clickloom.llm.ragged import Ragged, lengths_to_offsets
from clickloom.llm.workers import map_texts, read_tokenizer

_CHUNK_BYTES = 4 << 20
_MERGE_SYMBOLS = 1 << 17
_NO_RANK = np.iinfo(np.int32).max
_ANY_BYTE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _PairRanks:
    """An open-addressing hash table mapping symbol pairs to merge ranks, with vectorized lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._bits = (8 * len(left) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._address(left, right)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), slots.tolist())):
            while self._keys[slot] not in (-1, key):
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def _address(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._address(left, right)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._ranks[slots]


class _MergeBoundaries:
    """Finds boundaries that no merge can cross, using the two bytes on either side of each rule's merge point."""

    def __init__(self, merges: list[list[str]]):
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())} | {
            "": _ANY_BYTE
        }
        suffixes = [
            char_to_byte[left[-2:-1]] << 8 | char_to_byte[left[-1]]
            for left, _ in merges
        ]
        prefixes = [
            char_to_byte[right[1:2]] << 8 | char_to_byte[right[0]]
            for _, right in merges
        ]
        self._joints = _PairRanks(
            np.array(suffixes, np.int32), np.array(prefixes, np.int32)
        )

    def cut(self, pretokens: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return parts that can be tokenized independently, and the offsets that group them by pre-token."""
        byte_values = pretokens.values.astype(np.int32)
        suffixes = [
            outer << 8 | np.roll(byte_values, 1)
            for outer in (_ANY_BYTE, np.roll(byte_values, 2))
        ]
        prefixes = [
            outer << 8 | byte_values for outer in (_ANY_BYTE, np.roll(byte_values, -1))
        ]
        boundaries = np.arange(len(byte_values))
        for suffix, prefix in product(suffixes, prefixes):
            boundaries = boundaries[
                self._joints.of(suffix[boundaries], prefix[boundaries]) == _NO_RANK
            ]
        is_start = np.zeros(len(byte_values), bool)
        is_start[boundaries] = is_start[pretokens.offsets[:-1]] = True
        return pretokens.split(is_start)


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting from the left, so ``aaa`` merges to ``aa a``."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    if is_run_start.all():
        return positions
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
    ]


class TokenCounter:
    """Counts tokens in batches of texts using a given tokenizer file."""

    def __init__(self, tokenizer_file: bytes):
        config = json.loads(tokenizer_file)
        vocab = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        rules = np.array(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merges
            ],
            np.int32,
        )
        left, right, self._merged = rules.reshape(-1, 3).T.copy()
        self._ranks = _PairRanks(left, right)
        self._seams = _MergeBoundaries(merges)
        self._byte_symbols = np.array(
            [vocab[char] for char in bytes_to_unicode()], np.int32
        )
        self._splitter = PreTokenizer(config)

    def count(self, texts: Ragged) -> np.ndarray:
        pretokens, text_offsets = self._splitter.split(texts)
        distinct, inverse = pretokens.distinct()
        counts = np.concatenate(
            [self._count_by_parts(chunk) for chunk in distinct.chunks(_MERGE_SYMBOLS)]
        )
        counts[
            distinct.places_in(Ragged.from_bytes(list(self._splitter.added))) >= 0
        ] = 1
        return Ragged(counts[inverse], text_offsets).sums()

    def _count_by_parts(self, pretokens: Ragged) -> np.ndarray:
        parts, pretoken_offsets = self._seams.cut(pretokens)
        counts = np.concatenate(
            [self._surviving_symbols(chunk) for chunk in parts.chunks(_MERGE_SYMBOLS)]
        )
        return Ragged(counts, pretoken_offsets).sums()

    def _surviving_symbols(self, pretokens: Ragged) -> np.ndarray:
        symbols = self._byte_symbols[pretokens.values]
        lengths = pretokens.lengths
        counts = lengths.copy()
        active = np.arange(len(lengths))
        # Look up the rank of every adjacent pair once; later passes only refresh pairs next to a merge.
        ranks = self._ranks.of(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_RANK
            row_idx = np.repeat(np.arange(len(active)), lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = min_ranks[row_idx]
            keep_mask = target_ranks != _NO_RANK
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = -1
            keep_mask[merge_idx + 1] = False

            counts[active] = lengths - np.bincount(
                row_idx[merge_idx], minlength=len(active)
            )
            active = active[min_ranks != _NO_RANK]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            lengths = counts[active]
            new_symbol_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([new_symbol_idx - 1, new_symbol_idx])
            ranks[stale_idx] = self._ranks.of(
                symbols[stale_idx], symbols.take(stale_idx + 1, mode="clip")
            )
        return counts


@lru_cache(maxsize=2)
def _get_token_counter(tokenizer_file: bytes) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def count_tokens(
    docs: DataFrame, tokenizer: str | Path, limit: int = 1024, text: str = "text"
) -> DataFrame:
    """Add or replace the ``n_bytes``, ``n_tokens`` and ``over_limit`` columns.

    Counts match the ``tokenizers`` library on the full text, without BOS or EOS tokens; each occurrence of an added
    token counts as one token. Null texts have zero bytes and zero tokens. Rows are processed independently, with no
    deduplication or shuffle. Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    tokenizer_file = read_tokenizer(tokenizer)
    if not (
        tokenizer_file.lstrip().startswith(b"{")
        and is_plain_byte_bpe(json.loads(tokenizer_file))
    ):
        raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
    n_tokens = map_texts(
        lambda texts: pa.array(_get_token_counter(tokenizer_file).count(texts)),
        text,
        "long",
        _CHUNK_BYTES,
    )
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
