"""Ragged arrays: variable-length sequences stored in one flat NumPy array with offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunk_ranges(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, end)`` ranges of sequences totaling at most ``max_values`` values.

    A sequence longer than ``max_values`` gets its own range.
    """
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            np.searchsorted(offsets, offsets[start] + max_values, side="right") - 1
        )
        end = max(int(max_end), start + 1)
        yield start, end
        start = end


@dataclass(frozen=True)
class RaggedArray:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]], dtype=np.uint32) -> RaggedArray:
        offsets = lengths_to_offsets([len(seq) for seq in lists])
        return cls(np.fromiter(chain.from_iterable(lists), dtype, offsets[-1]), offsets)

    @classmethod
    def of_binary(cls, array: pa.Array, dtype=np.uint8) -> RaggedArray:
        """View an Arrow string or binary array as ``dtype`` values. It must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate ragged arrays, preserving sequence order."""
        starts = lengths_to_offsets([len(part.values) for part in parts])
        offsets = [
            starts[:1],
            *(part.offsets[1:] + start for part, start in zip(parts, starts)),
        ]
        return cls(
            np.concatenate([part.values for part in parts]), np.concatenate(offsets)
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each sequence."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_list_array(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_sequence: np.ndarray) -> np.ndarray:
        """Repeat each sequence's entry once per value in that sequence."""
        return np.repeat(per_sequence, self.lengths)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum an integer or boolean array, aligned with ``values``, within each sequence."""
        totals = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return totals

    def slice(self, start: int, end: int) -> RaggedArray:
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at ``indices``, in the order given."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(offsets[-1])
        return RaggedArray(self.values[positions], offsets)

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each sequence by a boolean mask."""
        return RaggedArray(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def join(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate each group of consecutive sequences into a single sequence."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def ending_with(self, value: int) -> RaggedArray:
        """Append a value to every sequence."""
        values = np.insert(self.values, self.offsets[1:], value)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))
