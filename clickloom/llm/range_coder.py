"""Lossless compression of blocks of token ids with an adaptive context-mixing range coder.

Every block starts from a fresh model, so blocks can be decoded independently and in any order. This also allows
vectorization in NumPy: many blocks are coded in parallel lanes, one id per lane per step.

Block layout (little-endian): CRC-32 of the remaining bytes (4 bytes), CRC-32 of the ids (4), number of ids (2),
number of distinct ids (2), the delta-encoded sorted distinct ids (1 each; 255 is an escape for a delta stored
afterwards in 4 bytes), and the range code, a big-endian fraction with trailing zeros stripped.
"""

import struct
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from clickloom.llm.ragged import Ragged, lengths_to_offsets

MAX_BLOCK_IDS = 1 << 12
MAX_ID = (1 << 24) - 1

_ID_TYPE = np.dtype("<u4")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<IHH")
_WIDE_GAP = 255

# Ranges are integers stored as doubles, which are exact up to 2 ** 53 and faster to divide.
_FULL_RANGE = 2.0**52
_MIN_RANGE = 2.0**20
_WORD = 2.0**32

# Tile size for operations that process a few lanes at a time to stay within the CPU cache.
_STRIP = 32

_PAIR_BITS = 10
_RECOUNT_STEPS = frozenset((256, 768, 2048))


def _model_constant(value: int) -> np.ndarray:
    """Convert a constant to the model's uint16 dtype once, so NumPy does not convert it on every step."""
    return np.array(value, np.uint16)


_PAIR_HASH_MULTIPLIERS = _model_constant(48147), _model_constant(40503)
_SLOT_SHIFT = _model_constant(16 - _PAIR_BITS)
_TAG_SHIFT = _model_constant(13)
_SEEN = _model_constant(MAX_BLOCK_IDS)
_LEARNING_SHIFT = _model_constant(6)
_ROUND_UP = _model_constant(63)
# Capped so that two weights plus the counts of a full block do not overflow 16 bits.
_MAX_WEIGHT = _model_constant(28_000)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _MixtureModel:
    """Predicts the next symbol of every lane. A symbol is an id's index into its block's distinct ids.

    Order 0 uses symbol frequencies, refreshed at fixed steps. Orders 1 and 2 each predict the symbol that last
    followed the same one- or two-symbol context, and add their weight to that symbol's count. A weight grows on a
    hit and decays on a miss, so it converges to the odds of a correct prediction.
    """

    def __init__(self, alphabet_sizes: np.ndarray, symbols: np.ndarray):
        num_lanes = len(alphabet_sizes)
        self._symbols = symbols
        self._sizes = alphabet_sizes
        self._first = lengths_to_offsets(alphabet_sizes)[:-1]
        self._counts = np.ones(alphabet_sizes.sum(), np.int64)
        self._counted = 0
        self._recount(0)

        # Both orders share one prediction table: a slot per symbol, then hashed slots per lane. The top four bits
        # of an entry are a tag that detects unseen contexts and most hash collisions.
        self._successors = np.zeros(
            len(self._counts) + (num_lanes << _PAIR_BITS), np.uint16
        )
        self._bases = np.stack(
            [self._first, len(self._counts) + (np.arange(num_lanes) << _PAIR_BITS)]
        )
        self._contexts = np.zeros((2, num_lanes), np.uint16)
        self._slots = self._bases.copy()
        self._tags = np.full((2, num_lanes), _SEEN)
        self._weights = np.tile(self._counted_mass >> 3, (2, 1))
        self._max_weights = np.full((2, num_lanes), _MAX_WEIGHT)

    def _recount(self, step: int) -> None:
        for lane in range(0, len(self._first), _STRIP):
            starts = self._first[lane : lane + _STRIP]
            counts = np.bincount(
                (
                    self._symbols[self._counted : step, lane : lane + _STRIP]
                    + (starts - starts[0])
                ).ravel()
            )
            self._counts[starts[0] : starts[0] + len(counts)] += counts
        self._counted, self._counted_mass = step, (self._sizes + step).astype(np.uint16)
        self._rewards = np.tile(
            (self._counted_mass + _ROUND_UP) >> _LEARNING_SHIFT, (2, 1)
        )
        # Cumulative counts wrap around in 16 bits, but differences within a lane remain correct.
        cumulative = lengths_to_offsets(self._counts)
        self._cumulative, self._owners_from = (
            cumulative.astype(np.uint16),
            cumulative[self._first],
        )
        self._origins, self._owners = self._cumulative[self._first], None

    def predict(self, step: int) -> np.ndarray:
        """Compute each lane's symbol distribution for this step and return its total mass."""
        if step in _RECOUNT_STEPS:
            self._recount(step)
        self._guesses = self._successors.take(self._slots, mode="wrap")
        self._guesses ^= self._tags
        self._known = (self._guesses < _SEEN).astype(np.uint16)
        self._masses = self._weights * self._known
        return self._counted_mass + self._masses[0] + self._masses[1]

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain ``targets``."""
        if self._owners is None:
            symbols = np.arange(len(self._counts)) - np.repeat(self._first, self._sizes)
            self._owners = np.repeat(symbols.astype(np.uint16), self._counts)
        predictions = self._guesses * self._known
        masses = self._masses
        # A predicted symbol's weight directly precedes its count. Subtracting the weights gives the order-0 position.
        starts = (
            self._cumulative.take(predictions + self._first, mode="wrap")
            - self._origins
        )
        is_swapped = predictions[1] < predictions[0]
        starts[0] += masses[1] * is_swapped
        starts[1] += masses[0] * ~is_swapped
        mass_below = np.minimum(np.maximum(starts, targets) - starts, masses)
        return self._owners.take(
            self._owners_from + (targets - mass_below[0] - mass_below[1]), mode="wrap"
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval, and update the model."""
        contexts = self._contexts
        masses = self._masses
        weights = self._weights
        pair_hash = (
            contexts[0] * _PAIR_HASH_MULTIPLIERS[0]
            + symbols * _PAIR_HASH_MULTIPLIERS[1]
        )
        contexts[:] = symbols
        self._successors[self._slots.ravel()] = (self._tags | contexts).ravel()
        is_hit = (self._guesses == contexts).astype(np.uint16)
        mass_below = masses * (self._guesses < contexts)
        hit_mass = masses * is_hit
        weights += self._rewards * is_hit
        weights -= (masses - hit_mass + _ROUND_UP) >> _LEARNING_SHIFT
        np.minimum(weights, self._max_weights, out=weights)

        np.right_shift(pair_hash, _SLOT_SHIFT, out=contexts[1])
        np.bitwise_or(pair_hash << _TAG_SHIFT, _SEEN, out=self._tags[1])
        np.add(contexts, self._bases, out=self._slots)
        start = self._cumulative.take(self._slots[0], mode="wrap")
        end = self._cumulative[1:].take(self._slots[0], mode="wrap")
        return (
            start - self._origins + mass_below[0] + mass_below[1],
            end - start + hit_mass[0] + hit_mass[1],
        )


def _encode_lanes(symbols: np.ndarray, alphabet_sizes: np.ndarray) -> list[bytes]:
    """Range-encode each column of ``symbols``.

    Increments to the lower bound are accumulated between renormalizations, and carries are propagated once at the end.
    """
    num_steps, num_lanes = symbols.shape
    model = _MixtureModel(alphabet_sizes, symbols)
    sums = np.zeros((num_steps + 2) * num_lanes)
    write_pos = np.arange(num_lanes)
    low = np.zeros(num_lanes)
    range_size = np.full(num_lanes, _FULL_RANGE)
    for step in range(num_steps):
        scale = np.floor(range_size / model.predict(step))
        start, width = model.observe(symbols[step])
        low += scale * start
        range_size = scale * width
        (renorm_lanes,) = (range_size < _MIN_RANGE).nonzero()
        positions = write_pos[renorm_lanes]
        sums[positions] = low[renorm_lanes]
        write_pos[renorm_lanes], low[renorm_lanes] = positions + num_lanes, 0
        range_size[renorm_lanes] *= _WORD
    sums[write_pos] = low
    used_sums = sums.reshape(-1, num_lanes)[: (write_pos.max() // num_lanes + 2) & ~1]
    return [_propagate_carries(lane.astype(">u8")) for lane in used_sums.T]


def _propagate_carries(sums: np.ndarray) -> bytes:
    """Sum overlapping 64-bit values, each offset one 32-bit word to the right of the previous one."""
    even, odd = (int.from_bytes(sums[parity::2].tobytes()) for parity in (0, 1))
    return ((even << 32) + odd).to_bytes(4 * len(sums) + 4).rstrip(b"\0")


def _decode_lanes(
    codes: Sequence[bytes], alphabet_sizes: np.ndarray, num_steps: int
) -> np.ndarray:
    padded = Ragged.from_bytes(
        [code + bytes(12 - len(code) % 4) for code in codes], np.dtype(">u4")
    )
    words = padded.values.astype(np.uint32)
    last_pos = padded.offsets[1:] - 1
    symbols = np.zeros((num_steps, len(codes)), np.uint16)
    model = _MixtureModel(alphabet_sizes, symbols)
    read_pos = padded.offsets[:-1] + 2
    range_size = np.full(len(codes), _FULL_RANGE)
    code_value = words[read_pos - 2] * _WORD + words[read_pos - 1]
    for step in range(num_steps):
        scale = np.floor(range_size / model.predict(step))
        symbols[step] = model.symbols_at((code_value / scale).astype(np.uint16))
        start, width = model.observe(symbols[step])
        code_value -= scale * start
        range_size = scale * width
        (renorm_lanes,) = (range_size < _MIN_RANGE).nonzero()
        positions = np.minimum(read_pos[renorm_lanes], last_pos[renorm_lanes])
        code_value[renorm_lanes] = code_value[renorm_lanes] * _WORD + words[positions]
        read_pos[renorm_lanes] = positions + 1
        range_size[renorm_lanes] *= _WORD
    return symbols


class _Block(NamedTuple):
    size: int
    ids_checksum: int
    alphabet: np.ndarray
    code: bytes

    def to_bytes(self) -> bytes:
        deltas = self.alphabet.copy()
        deltas[1:] -= self.alphabet[:-1]
        narrow = np.minimum(deltas, _WIDE_GAP).astype(np.uint8)
        wide = deltas[deltas >= _WIDE_GAP].astype(_ID_TYPE)
        body = b"".join(
            [
                _HEADER.pack(self.ids_checksum, self.size, len(deltas)),
                narrow,
                wide,
                self.code,
            ]
        )
        return _CHECKSUM.pack(zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "_Block":
        body = data[_CHECKSUM.size :]
        if len(body) < _HEADER.size or _CHECKSUM.unpack_from(data) != (
            zlib.crc32(body),
        ):
            raise CorruptBlockError("the bytes of a block do not match their checksum")
        ids_checksum, size, num_distinct = _HEADER.unpack_from(body)
        deltas = np.frombuffer(body, np.uint8, num_distinct, _HEADER.size).astype(
            _ID_TYPE
        )
        wide = np.flatnonzero(deltas == _WIDE_GAP)
        deltas[wide] = np.frombuffer(
            body, _ID_TYPE, len(wide), _HEADER.size + num_distinct
        )
        return cls(
            size,
            ids_checksum,
            deltas.cumsum(dtype=_ID_TYPE),
            body[_HEADER.size + num_distinct + 4 * len(wide) :],
        )


def encode_blocks(blocks: Ragged) -> list[bytes]:
    """Compress each row independently. A row must contain 1 to ``MAX_BLOCK_IDS`` unsigned 32-bit ids."""
    if not len(blocks):
        return []
    id_range = int(blocks.values.max(initial=0)) + 1
    if (
        not 0 < blocks.lengths.min() <= blocks.lengths.max() <= MAX_BLOCK_IDS
        or id_range > MAX_ID + 1
    ):
        raise ValueError(
            f"a block holds from 1 to {MAX_BLOCK_IDS} ids of at most {MAX_ID}"
        )
    # Pad short lanes with symbol 0. Its interval starts at 0, so padding does not change the encoded output.
    symbols = np.zeros((len(blocks), blocks.lengths.max()), np.uint16)
    alphabets = []
    id_to_symbol = np.zeros(id_range, np.uint16)
    for lane, ids in enumerate(blocks):
        ids, is_present = ids.astype(np.intp), np.zeros(id_range, bool)
        is_present[ids] = True
        (alphabet,) = is_present.nonzero()
        id_to_symbol[alphabet] = np.arange(len(alphabet), dtype=np.uint16)
        alphabets.append(alphabet.astype(_ID_TYPE))
        id_to_symbol.take(ids, out=symbols[lane, : len(ids)], mode="wrap")
    symbols = _transpose(symbols)
    codes = _encode_lanes(symbols, np.array([len(alphabet) for alphabet in alphabets]))
    return [
        _Block(len(ids), zlib.crc32(ids), *payload).to_bytes()
        for ids, *payload in zip(blocks, alphabets, codes)
    ]


def decode_blocks(encoded_blocks: Sequence[bytes]) -> Ragged:
    """Decode each block's ids. Raises ``CorruptBlockError`` if the encoded bytes or decoded ids fail their checksum."""
    blocks = [_Block.from_bytes(block) for block in encoded_blocks]
    sizes = [block.size for block in blocks]
    decoded = Ragged(np.empty(sum(sizes), _ID_TYPE), lengths_to_offsets(sizes))
    if blocks:
        alphabet_sizes = np.array([len(block.alphabet) for block in blocks])
        symbols = _transpose(
            _decode_lanes([block.code for block in blocks], alphabet_sizes, max(sizes))
        )
        for block, lane, ids in zip(blocks, symbols, decoded):
            block.alphabet.take(lane[: block.size], out=ids, mode="wrap")
            if zlib.crc32(ids) != block.ids_checksum:
                raise CorruptBlockError(
                    "the decoded ids of a block do not match their checksum"
                )
    return decoded


def _transpose(matrix: np.ndarray) -> np.ndarray:
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _STRIP):
        result[:, start : start + _STRIP] = matrix[start : start + _STRIP].T
    return result
