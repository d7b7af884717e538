"""Encode text as token ids with the ``tokenizers`` library, calling it only once per distinct pre-token."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickloom.llm.pretokens import PreTokenizer, bytes_to_unicode, is_plain_byte_bpe
from clickloom.llm.ragged import Ragged, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# Look up texts in batches of this size, since each lookup scans the entire pre-token cache.
_BATCH_BYTES = 20 << 20
_SPLIT_BYTES = 1 << 20
_ASKED_BYTES = 1 << 13
_REMEMBERED_BYTES = 12 << 20


class _RaggedBuffer:
    """An append-only buffer of ragged rows. Memory is preallocated once and touched only as it fills."""

    def __init__(self, capacity: int, dtype: np.dtype | type):
        self._values = np.empty(capacity, dtype)
        self._offsets = np.zeros(capacity + 1, np.int64)
        self.rows = Ragged(self._values[:0], self._offsets[:1])

    def add(self, rows: Ragged) -> None:
        n_values = len(self.rows.values)
        n_rows = len(self.rows)
        self._values[n_values : n_values + len(rows.values)] = rows.values
        self._offsets[n_rows : n_rows + len(rows) + 1] = n_values + rows.offsets
        self.rows = Ragged(
            self._values[: n_values + len(rows.values)],
            self._offsets[: n_rows + len(rows) + 1],
        )


class TokenEncoder:
    """Encodes batches of texts, matching ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    Plain byte-level BPE encodes each pre-token independently, so token ids are cached across batches, up to a fixed
    size. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_file: bytes):
        config = json.loads(tokenizer_file)
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splitter = PreTokenizer(config) if is_plain_byte_bpe(config) else None
        self._letters = np.array([ord(char) for char in bytes_to_unicode()], "<u2")
        added_tokens = self._splitter.added if self._splitter else {}
        # A pre-token never has more token ids than bytes, so both buffers can use the same capacity.
        self._capacity = _REMEMBERED_BYTES + sum(map(len, added_tokens))
        self._known, self._known_ids = _RaggedBuffer(
            self._capacity, np.uint8
        ), _RaggedBuffer(self._capacity, ID_TYPE)
        self._known.add(Ragged.from_bytes(list(added_tokens)))
        self._known_ids.add(
            Ragged(
                np.array(list(added_tokens.values()), ID_TYPE),
                np.arange(len(added_tokens) + 1),
            )
        )

    def encode(self, texts: Ragged, end_id: int) -> Ragged:
        """Return the token ids of each text, with ``end_id`` appended."""
        if not self._splitter:
            return Ragged.concatenate(
                [
                    self._by_text(chunk).ended_with(end_id)
                    for chunk in texts.chunks(_SPLIT_BYTES)
                ]
            )
        encoded = _RaggedBuffer(len(texts.values) + len(texts), ID_TYPE)
        for batch in texts.chunks(_BATCH_BYTES):
            for ids in self._by_pretoken(batch):
                encoded.add(ids.ended_with(end_id))
        # Arrow's memory pool would otherwise retain freed buffers while the caller allocates with NumPy.
        pa.default_memory_pool().release_unused()
        return encoded.rows

    def _by_text(self, texts: Ragged) -> Ragged:
        encodings = (
            self._tokenizer.encode(text.tobytes().decode(), add_special_tokens=False)
            for text in texts
        )
        return Ragged.from_bytes(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            ID_TYPE,
        )

    def _by_pretoken(self, texts: Ragged) -> Iterator[Ragged]:
        vocabs, indexed_chunks = [], []
        for chunk in texts.chunks(_SPLIT_BYTES):
            pretokens, text_offsets = self._splitter.split(chunk)
            distinct, local_idx = pretokens.distinct()
            vocabs.append(distinct)
            indexed_chunks.append(Ragged(local_idx, text_offsets))
        distinct, global_idx = Ragged.concatenate(vocabs).distinct()
        ids = self._look_up(distinct)
        for vocab_idx, chunk in zip(
            Ragged(global_idx, lengths_to_offsets([len(v) for v in vocabs])),
            indexed_chunks,
        ):
            yield ids.take(vocab_idx).take(chunk.values).joined(chunk.offsets)

    def _look_up(self, pretokens: Ragged) -> Ragged:
        """Return the token ids of distinct pre-tokens, tokenizing only cache misses."""
        positions = self._known.rows.places_in(pretokens)
        hit_idx = np.flatnonzero(positions >= 0)
        miss_idx = np.flatnonzero(
            np.bincount(positions[hit_idx], minlength=len(pretokens)) == 0
        )
        uncached = pretokens.take(miss_idx)
        new_ids = Ragged.concatenate(
            [self._ask_library(chunk) for chunk in uncached.chunks(_ASKED_BYTES)]
        )
        ids = Ragged.concatenate([self._known_ids.rows.take(hit_idx), new_ids])
        # Frequent pre-tokens tend to appear early, so the cache never evicts entries.
        if len(self._known.rows.values) + len(uncached.values) <= self._capacity:
            self._known.add(uncached)
            self._known_ids.add(new_ids)
        return ids.take(np.argsort(np.concatenate([positions[hit_idx], miss_idx])))

    def _ask_library(self, pretokens: Ragged) -> Ragged:
        chars = self._letters[pretokens.values].tobytes().decode("utf-16-le")
        offsets = pretokens.offsets.tolist()
        tokens = list(
            map(
                self._tokenizer.model.tokenize,
                [chars[start:end] for start, end in pairwise(offsets)],
            )
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), ID_TYPE)
        return Ragged(ids, lengths_to_offsets(list(map(len, tokens))))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: bytes) -> TokenEncoder:
    """Return this worker process's cached encoder, which is reused across tasks."""
    return TokenEncoder(tokenizer_file)
