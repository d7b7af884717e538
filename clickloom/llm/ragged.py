"""Ragged arrays: variable-length sequences stored as flat values and offsets for vectorized NumPy operations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Rows cover ``values`` without gaps."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype | type = np.uint8) -> Self:
        """View an Arrow string or binary array as rows of ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        if array.null_count:
            array = array.fill_null(b"")
        if not len(array):
            return cls(np.empty(0, dtype), lengths_to_offsets([]))
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_bytes(
        cls, rows: Sequence[bytes], dtype: np.dtype | type = np.uint8
    ) -> Self:
        return cls.from_binary(pa.array(rows, pa.large_binary()), dtype)

    @classmethod
    def from_list(cls, array: pa.Array, null_value: int) -> Self:
        """View an Arrow array of numeric lists as rows. Null lists become empty rows."""
        values = array.flatten()
        values = values.fill_null(null_value) if values.null_count else values
        return cls(
            values.to_numpy(),
            lengths_to_offsets(array.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def concatenate(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate the rows of one or more ragged arrays."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding each row's bytes."""
        byte_offsets = (
            self.offsets
            if self.values.itemsize == 1
            else self.offsets * self.values.itemsize
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self, nulls: pa.Array | None = None) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values, mask=nulls
        )

    def slice(self, start: int, end: int) -> Self:
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def chunks(self, max_size: int) -> Iterator[Self]:
        """Yield one or more chunks of whole rows, up to ``max_size`` values each. A longer row gets its own chunk."""
        start = 0
        while start < max(len(self), 1):
            end = max(
                start + 1,
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_size, "right"
                    )
                )
                - 1,
            )
            yield self.slice(start, end)
            start = end

    def take(self, indices: np.ndarray) -> Self:
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def ended_with(self, value: int) -> Self:
        """Return a copy with ``value`` appended to every row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def joined(self, row_offsets: np.ndarray) -> Self:
        """Merge the rows between each pair of consecutive ``row_offsets`` into a single row."""
        return Ragged(self.values, self.offsets[row_offsets])

    def split(self, is_start: np.ndarray) -> tuple[Self, np.ndarray]:
        """Split at ``is_start``, which must flag every row's first value. Also return the offsets for ``joined``."""
        offsets = np.append(np.flatnonzero(is_start), len(self.values))
        return Ragged(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def places_in(self, table: Self) -> np.ndarray:
        """Return each row's index in a table of distinct rows, or -1 if absent. Only the table is hash-indexed."""
        return pc.index_in(self.to_binary(), table.to_binary()).fill_null(-1).to_numpy()

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])
