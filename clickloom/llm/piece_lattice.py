"""Sample SentencePiece segmentations using forward filtering and backward sampling (Kudo, 2018).

A text's lattice has a node at every byte boundary and an edge for every matching piece. The forward pass sums the
weights of all paths into each node. The backward pass starts at the end and samples each edge by its share of that
sum, producing a segmentation with probability proportional to the product of its piece weights.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from clickloom.llm.ragged import Ragged, lengths_to_offsets

# Log weight of byte-fallback pieces, low enough that they are sampled only when no other piece covers the byte.
_FALLBACK_SCORE = -1e4
_PROBABILITY_BITS = 31
_LATTICE_BYTES = 5 << 18


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 pseudorandom number for each counter value."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class _PieceTrie:
    """A double-array trie. The transition to ``child = base[node] + byte`` is valid if ``parent[child] == node``."""

    def __init__(self, ids: Mapping[bytes, int]):
        transitions: dict[bytes, set[int]] = {}
        for piece in ids:
            for pos, byte in enumerate(piece):
                transitions.setdefault(piece[:pos], set()).add(byte)
        size = 512 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        self.base = np.zeros(size, np.int32)
        self.parent, self.piece = np.full((2, size), -1, np.int32)
        nodes, next_free = {b"": 0}, 256
        for prefix, next_bytes in transitions.items():
            node = nodes[prefix]
            base = next_free - min(next_bytes)
            self.base[node], next_free = base, base + max(next_bytes) + 1
            for byte in next_bytes:
                nodes[prefix + bytes([byte])] = base + byte
                self.parent[base + byte] = node
        self.piece[[nodes[piece] for piece in ids]] = list(ids.values())

    def matches(self, spans: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-byte index and piece id of every match within a span, longest matches first."""
        has_next = np.ones(len(spans.values), bool)
        has_next[spans.offsets[1:] - 1] = False
        pos = np.arange(len(spans.values))
        node = self.base[0] + spans.values.astype(np.int64)
        results = []
        while len(pos):
            pieces = self.piece[node]
            (matched,) = (pieces >= 0).nonzero()
            results.append((pos[matched], pieces[matched]))
            child = self.base[node] + spans.values.take(pos + 1, mode="clip").astype(
                np.int64
            )
            (active,) = (has_next[pos] & (self.parent[child] == node)).nonzero()
            pos, node = pos[active] + 1, child[active]
        ends, pieces = zip(*reversed(results))
        return np.concatenate(ends), np.concatenate(pieces)


class _Lattice(NamedTuple):
    """A segmentation lattice. Incoming edges of the node after byte ``i`` start at ``first_edge[i]``.

    Sampling selects the first edge whose cumulative probability exceeds the random draw.
    """

    first_edge: np.ndarray
    pieces: np.ndarray
    cumulative_chance: np.ndarray


class PieceSampler:
    """Encode and decode text with a SentencePiece model, which must support byte fallback.

    Text is not normalised and literal word-boundary markers are encoded as bytes, so the round trip is lossless.
    A piece's weight is its probability raised to the power ``alpha``. BPE models provide ranks rather than
    probabilities, so their pieces are assumed to follow Zipf's law.
    """

    def __init__(self, model_file: bytes, alpha: float = 1.0):
        model = SentencePieceProcessor(model_proto=model_file)
        vocab_ids = range(model.get_piece_size())
        byte_ids = {
            bytes([int(model.id_to_piece(i)[1:-1], 16)]): i
            for i in vocab_ids
            if model.is_byte(i)
        }
        if len(byte_ids) < 256:
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i for i in vocab_ids if not any(check(i) for check in special_checks)
        ]
        piece_ids = {
            model.id_to_piece(i).replace("▁", " ").encode(): i for i in normal_ids
        }

        id_to_bytes = {
            i: piece for ids in (byte_ids, piece_ids) for piece, i in ids.items()
        }
        self._spellings = Ragged.from_bytes(
            [id_to_bytes.get(i, b"") for i in vocab_ids]
        )
        self._lengths = self._spellings.lengths
        self._unknown_id = model.unk_id()
        self._trie = _PieceTrie(byte_ids | piece_ids)
        self._leading_blank = model.normalize("a").startswith("▁")
        self._spanned = np.zeros(1 << 16, bool)
        self._spanned[
            [
                left << 8 | right
                for piece in piece_ids
                for left, right in zip(piece, piece[1:])
            ]
        ] = True

        scores = np.array([model.get_score(i) for i in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_weights = np.full(len(vocab_ids), _FALLBACK_SCORE * max(alpha, 1))
        self.log_weights[normal_ids] = alpha * scores

    def sample(self, texts: Ragged, seeds: np.ndarray) -> Ragged:
        """Sample one segmentation per text and return its piece ids. Each depends only on the text and its seed."""
        if not len(texts.values):
            return Ragged(np.empty(0, np.int32), texts.offsets)
        if self._leading_blank:
            non_empty = texts.lengths > 0
            prefixed = np.insert(texts.values, texts.offsets[:-1][non_empty], ord(" "))
            texts = Ragged(prefixed, texts.offsets + lengths_to_offsets(non_empty))
        # Split at byte pairs that occur in no piece. No edge can cross them, so the resulting spans are independent.
        data = texts.values
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[texts.offsets] = True
        spans, bounds = texts.split(is_boundary[:-1])

        text_counters = (
            _splitmix64(seeds.view(np.uint64)).view(np.int64) - texts.offsets[:-1]
        )
        counters = np.repeat(text_counters, np.diff(bounds)) + spans.offsets[:-1]
        results = []
        for chunk in spans.chunks(_LATTICE_BYTES):
            (unique_spans, inverse), (chunk_counters, counters) = (
                chunk.distinct(),
                np.split(counters, [len(chunk)]),
            )
            lattice = self._filter_forward(unique_spans)
            results.append(
                self._sample_backward(
                    lattice, chunk, unique_spans.offsets[inverse], chunk_counters
                )
            )
        ids_by_end = np.concatenate(results)
        ends = np.flatnonzero(ids_by_end >= 0)
        return Ragged(ids_by_end[ends], np.searchsorted(ends, texts.offsets))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of ids to bytes, skipping control and unknown ids."""
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(self._spellings)),
            ids.values,
            self._unknown_id,
        )
        texts = self._spellings.take(valid_ids).joined(ids.offsets)
        has_prefix = (texts.lengths > 0) & self._leading_blank
        has_prefix[has_prefix] = texts.values[texts.offsets[:-1][has_prefix]] == ord(
            " "
        )
        return Ragged(
            np.delete(texts.values, texts.offsets[:-1][has_prefix]),
            texts.offsets - lengths_to_offsets(has_prefix),
        )

    def _filter_forward(self, spans: Ragged) -> _Lattice:
        size = len(spans.values)
        depth = np.arange(size) - np.repeat(spans.offsets[:-1], spans.lengths)
        # Number nodes by their depth within a span so that each step operates on a contiguous slice.
        node_ids = np.empty(size, np.int64)
        node_ids[
            np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        ] = np.arange(size)
        ends, pieces = self._trie.matches(spans)
        lengths = self._lengths[pieces]
        targets = node_ids[ends]
        sources = np.where(lengths > depth[ends], size, node_ids[ends - lengths])
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        sources = sources[order]
        pieces = pieces[order]
        first_edge = lengths_to_offsets(np.bincount(targets))

        forward = np.zeros(size + 1)
        scores = self.log_weights[pieces]
        level_offsets = lengths_to_offsets(np.bincount(depth)).tolist()
        for low, high in zip(level_offsets, level_offsets[1:]):
            edges = slice(first_edge[low], first_edge[high])
            scores[edges] += forward[sources[edges]]
            forward[low:high] = np.logaddexp.reduceat(
                scores[edges], first_edge[low:high] - edges.start
            )

        # Fixed-point sums are exact, so a span's probabilities do not depend on the preceding spans.
        cumsum = lengths_to_offsets(
            (np.exp(scores - forward[targets]) * (1 << _PROBABILITY_BITS))
            .round()
            .astype(np.int64)
        )
        start_sum = cumsum[first_edge[:-1]][targets]
        end_sum = cumsum[first_edge[1:]][targets]
        cdf = np.where(
            cumsum[1:] == end_sum, 1 << _PROBABILITY_BITS, cumsum[1:] - start_sum
        )
        return _Lattice(first_edge[node_ids], pieces, cdf.astype(np.uint32))

    def _sample_backward(
        self,
        lattice: _Lattice,
        spans: Ragged,
        lattice_offsets: np.ndarray,
        counters: np.ndarray,
    ) -> np.ndarray:
        """Return the sampled piece id ending at each byte, or -1. Each draw is a hash of the seed and byte offset."""
        ids_by_end = np.full(len(spans.values), -1, np.int32)
        starts, depth = spans.offsets[:-1], spans.lengths - 1
        while len(depth):
            draws = _splitmix64((counters + depth).view(np.uint64)) >> np.uint64(
                64 - _PROBABILITY_BITS
            )
            edges = lattice.first_edge[lattice_offsets + depth]
            (pending,) = (lattice.cumulative_chance[edges] <= draws).nonzero()
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    lattice.cumulative_chance[edges[pending]] <= draws[pending]
                ]
            ids_by_end[starts + depth] = pieces = lattice.pieces[edges]
            depth = depth - self._lengths[pieces]
            (active,) = (depth >= 0).nonzero()
            starts, depth, lattice_offsets, counters = (
                x[active] for x in (starts, depth, lattice_offsets, counters)
            )
        return ids_by_end
