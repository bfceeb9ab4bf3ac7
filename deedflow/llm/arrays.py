"""Flat NumPy representations for vectorized processing of batches of strings or lists."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa

_NUM_CODE_POINTS = 0x110000


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 output function."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[Iterable[int]], dtype: type) -> Self:
        """Build a ragged array from Python lists or byte strings."""
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Build a zero-copy view of the bytes of an Arrow string array, which must not contain nulls."""
        binary_array = strings.cast(pa.large_binary())
        _, offsets, data = binary_array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in that order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values.take(concat_ranges(starts, lengths), axis=0),
            lengths_to_offsets(lengths),
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate these rows with the rows of ``other``."""
        offsets = np.concatenate((self.starts, other.offsets + len(self.values)))
        return Ragged(np.concatenate((self.values, other.values)), offsets)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Dictionary-encode byte rows, returning the distinct rows and each input row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return Ragged.of_bytes(encoded.dictionary), encoded.indices.to_numpy()

    def to_binary(self) -> pa.Array:
        """Convert byte rows to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def decode_code_points(utf8: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's code points, and the byte offset of each code point followed by the total byte count."""
    byte_offsets = np.flatnonzero(np.append((utf8.values & 0xC0) != 0x80, True))
    code_points = np.frombuffer(
        utf8.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return (
        Ragged(code_points, np.searchsorted(byte_offsets, utf8.offsets)),
        byte_offsets,
    )


class CharacterClassTable:
    """A lazy lookup table from code points to small class ids that calls ``classify`` once per distinct character."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._table = np.full(_NUM_CODE_POINTS, -1, np.int8)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._table.take(code_points)
        uncached = np.unique(code_points[classes < 0])
        if not len(uncached):
            return classes
        self._table[uncached] = [
            self._classify(chr(code_point)) for code_point in uncached
        ]
        return self._table.take(code_points)
