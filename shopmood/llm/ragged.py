"""Ragged arrays: variable-length rows stored in one flat NumPy array for vectorized batch processing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, compute_prefix_sums(lengths))

    @classmethod
    def from_strings(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of a string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Create a ragged array from a numeric list array. Null lists become empty rows."""
        return cls.from_lengths(lists.flatten().to_numpy(), list_lengths(lists))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged.from_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, keeping each in its original row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup`` at that index."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def chunks(self, split_mask: np.ndarray) -> tuple["Ragged", pa.Array]:
        """Split rows of bytes wherever ``split_mask``, a mask over the boundaries between adjacent bytes, is set.

        Returns each row's dictionary-encoded chunk ids and the dictionary of distinct chunks.
        """
        is_boundary = np.zeros(len(self.values) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary)
        encoded = Ragged(self.values, starts).to_binary().dictionary_encode()
        return (
            Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, self.offsets)),
            encoded.dictionary,
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def compute_prefix_sums(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    sums = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = compute_prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split on ASCII whitespace. Returns each text's word ids and the dictionary of distinct words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    return (
        Ragged.from_lengths(encoded.indices.to_numpy(), list_lengths(words)),
        encoded.dictionary,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
