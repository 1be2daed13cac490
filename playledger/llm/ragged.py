"""Ragged arrays backed by flat numpy arrays, used in tasks to store words, shingles and ids."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays ``(i, j)`` of all pairs where ``queries[i] == sorted_values[j]``."""
    starts = np.searchsorted(sorted_values, queries, "left")
    match_counts = np.searchsorted(sorted_values, queries, "right") - starts
    return np.repeat(np.arange(len(queries)), match_counts), concat_ranges(
        starts, match_counts
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> Self:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_groups(
        cls, values: np.ndarray, group_keys: np.ndarray, row_keys: np.ndarray
    ) -> Self:
        """Group ``values`` by ``group_keys``, producing one row per key in ``row_keys``.

        Both key arrays must be sorted ascending, and ``row_keys`` must include every group key.
        """
        return cls(
            values, np.append(np.searchsorted(group_keys, row_keys), len(values))
        )

    @classmethod
    def of_buffers(cls, buffers: list[bytes], dtype) -> Self:
        """Build one row from each buffer of packed ``dtype`` values."""
        values = np.frombuffer(b"".join(buffers), dtype)
        return cls.of_lengths(
            values, np.fromiter(map(len, buffers), np.int64) // values.itemsize
        )

    @classmethod
    def of_arrow(cls, list_array: pa.Array) -> Self:
        """Convert from an Arrow list array, treating null lists as empty rows."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(list_array.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self):
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def look_up(self, table: np.ndarray) -> Self:
        """Replace each value ``v`` with ``table[v]``."""
        return self.with_values(table.take(self.values))

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, table: Self) -> Self:
        """Replace each value ``v`` with all values of row ``table[v]``."""
        lengths = table.lengths[self.values]
        values = table.values[concat_ranges(table.offsets[self.values], lengths)]
        return RaggedArray(
            values, RaggedArray.of_lengths(values, lengths).offsets[self.offsets]
        )

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def sums(self) -> np.ndarray:
        """Sum each row in double precision."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(self))
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
